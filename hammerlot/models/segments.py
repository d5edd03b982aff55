"""Cluster bidders into segments, such as snipers, bargain hunters and heavy buyers."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import to_micros, micros_between
from hammerlot.models.clustering import fit_best_k_means
from hammerlot.models.scaling import standardize
from hammerlot.operators.bidding import TOOK_LEAD, TOOK_PART
from hammerlot.session import materialize_with_count

N_SEGMENTS = 5
LATE_BID_WINDOW = timedelta(minutes=10)
BIDDER_FEATURES = ["ln(n_bids)", "mean_log_amount", "late_share", "lead_share"]


def build_bidder_features(outcomes: DataFrame) -> DataFrame:
    """Compute each bidder's bid count, mean log amount, and shares of late and lead-taking bids."""
    is_late = micros_between("placed_at", "closed_at") <= to_micros(LATE_BID_WINDOW)
    return (
        outcomes.filter(TOOK_PART)
        .groupBy("bidder_id")
        .agg(
            *alias_columns(
                n_bids="count(*)",
                mean_log_amount="avg(ln(amount))",
                late_share=avg(is_late.cast("int")),
                lead_share=f"avg(int({TOOK_LEAD}))",
            )
        )
    )


def segment_bidders(outcomes: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Return each bidder's features and k-means ``segment``, numbered from least to most active."""
    bidder_features, n_bidders = materialize_with_count(build_bidder_features(outcomes))
    if n_bidders == 0:
        return bidder_features.withColumn("segment", lit(0))
    scaled = bidder_features.withColumn(
        "features", array_to_vector(standardize(bidder_features, BIDDER_FEATURES))
    )
    model = fit_best_k_means(scaled, k)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(scaled).select(*bidder_features.columns, segment)
