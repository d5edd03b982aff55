"""Feature standardization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A standard deviation below this is treated as rounding error in a constant feature.
MIN_STDDEV = 1e-9


def standardize(df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of the SQL expressions' z-scores over ``df``, with 0 for constant ones."""
    moments = df.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in features)
    ).first()
    z_scores = (
        (
            f"(({feature}) - {mean!r}D) / {stddev!r}D"
            if (stddev or 0) > MIN_STDDEV
            else "0D"
        )
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    )
    return expr(f"array({', '.join(z_scores)})")
