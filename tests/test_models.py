"""Evaluate the models on held-out historical data."""

import math
import random
from collections import Counter

import pytest

from hammerlot.models import anomalies, categories, lapses, recommendations, topics
from hammerlot.plain_sql import render_sql
from hammerlot.plans import predictions
from hammerlot.plans.site import DEFAULT_AS_OF
from tests import small_site
from tests.awkward_site import EdgeCaseSite
from tests.support import (
    day,
    create_table_df,
    create_inferred_df,
    get_published_file_mtimes,
    run_duckdb_query,
    collect_sorted_rows,
    write_input_tables,
)


def query_scalar(input_dir, result, sql):
    return run_duckdb_query(input_dir, sql, result=result.toArrow())[0][0].as_py()


def compute_roc_auc(result, score_col, label_col):
    scored_rows = collect_sorted_rows(result, score_col, label_col)
    positives, negatives = (
        [score for score, label in scored_rows if label is target]
        for target in (True, False)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_price_predictions_outperform_median_baseline(spark, sample_dir):
    error_ratio_sql = """
        SELECT avg(abs(ln(predicted_price / actual_price))) / avg(abs(ln(
            (SELECT median(price) FROM {{settle_auctions 30 days earlier}}) / actual_price)))
        FROM result
    """
    result = predictions.predict_final_price(spark, sample_dir)
    assert query_scalar(sample_dir, result, render_sql(error_ratio_sql)) < 0.45


def test_sale_prediction_meets_auc_threshold_and_reuses_saved_model(
    spark, sample_dir, tmp_path
):
    result = predictions.predict_sale(spark, sample_dir, tmp_path)
    assert compute_roc_auc(result, "p_sale", "sold") > 0.7
    model_mtimes = get_published_file_mtimes(tmp_path)
    assert collect_sorted_rows(
        predictions.predict_sale(spark, sample_dir, tmp_path)
    ) == collect_sorted_rows(result)
    assert model_mtimes and get_published_file_mtimes(tmp_path) == model_mtimes


def test_bids_after_cutoff_do_not_leak_into_price_predictions(
    spark, awkward_dir, tmp_path
):
    tables = EdgeCaseSite(seed=1).tables()
    cutoff = DEFAULT_AS_OF - predictions.HOLDOUT_PERIOD
    tables["bids"] = [bid for bid in tables["bids"] if bid[4] < cutoff]
    pre_cutoff_dir = write_input_tables(tmp_path, **tables)
    full_history_prices, pre_cutoff_prices = (
        dict(
            collect_sorted_rows(
                predictions.predict_final_price(spark, input_dir),
                "item_id",
                "predicted_price",
            )
        )
        for input_dir in (awkward_dir, pre_cutoff_dir)
    )
    assert full_history_prices == pytest.approx(pre_cutoff_prices)
    assert (
        0
        < min(full_history_prices.values())
        <= max(full_history_prices.values())
        < float("inf")
    )


def test_lapse_prediction_meets_auc_threshold(spark, sample_dir):
    result = predictions.predict_unconfirmed_orders(spark, sample_dir)
    assert compute_roc_auc(result, "p_lapse", "lapsed") > 0.7


def test_order_affects_lapse_features_only_after_outcome_is_known(spark):
    def compute_lapse_odds(first_confirmed_at):
        timestamps = [(day(1), first_confirmed_at), (day(4), day(4)), (day(9), day(9))]
        rows = [
            (i, i, 2, 1, 5, sold_at, "any", confirmed_at, None)
            for i, (sold_at, confirmed_at) in enumerate(timestamps)
        ]
        orders = create_table_df(spark, "auction_orders", rows)
        feedback = create_table_df(spark, "feedback", [])
        features = lapses.order_features(orders, feedback)
        return dict(collect_sorted_rows(features, "order_id", "buyer_lapse_odds"))

    odds_if_confirmed = compute_lapse_odds(day(4))
    odds_if_lapsed = compute_lapse_odds(None)
    assert (odds_if_confirmed[0], odds_if_confirmed[1]) == (
        odds_if_lapsed[0],
        odds_if_lapsed[1],
    )
    assert odds_if_confirmed[2] < odds_if_lapsed[2]


def test_category_suggestions_meet_accuracy_threshold(spark, sample_dir):
    accuracy_sql = """
        SELECT avg((suggested_category_id = category_id)::INT)
        FROM result JOIN categories ON category_id = given_category_id
    """
    assert (
        query_scalar(
            sample_dir, predictions.suggest_category(spark, sample_dir), accuracy_sql
        )
        > 0.65
    )


def test_category_suggestion_depends_only_on_title_tokens(spark, tmp_path):
    titles = ["old kite", "  OLD   Kite ", "?!", "zzz", " \n", None]
    requests = [
        (i, 1, i, title, 1, None, day(2), day(1)) for i, title in enumerate(titles)
    ]
    input_dir = write_input_tables(
        tmp_path, **small_site.TABLES, item_requests=requests * 2
    )
    suggestions = collect_sorted_rows(predictions.suggest_category(spark, input_dir))
    normalized, unnormalized, *out_of_vocabulary = (row[2:] for row in suggestions)

    assert normalized == unnormalized and normalized[0] == 2
    assert len(out_of_vocabulary) == 2
    assert all(
        category in (1, 2) and confidence < normalized[1]
        for category, confidence in out_of_vocabulary
    )


def test_recommendations_outperform_random_baseline_on_next_week_bids(
    spark, sample_dir
):
    lift_sql = """
        WITH later AS (
            SELECT DISTINCT bidder_id AS user_id, item_id FROM bids
            WHERE placed_at > :as_of - INTERVAL 7 DAY
            QUALIFY count(DISTINCT bidder_id) OVER (PARTITION BY item_id) < 50
        ), on_offer AS {{available_items 7 days earlier}}
        SELECT (SELECT count(*) FROM result JOIN later USING (user_id, item_id))
            / (SELECT count(*) FROM later JOIN on_offer USING (item_id))
            / (10 / (SELECT count(*) FROM on_offer))
    """
    result = predictions.recommend_items(spark, sample_dir)
    assert query_scalar(sample_dir, result, render_sql(lift_sql)) > 2


@pytest.mark.parametrize("n_open", [12, 80])
def test_recommendations_match_brute_force_scoring(slicing_spark, n_open):
    rng = random.Random(n_open)
    items = {item: (rng.randint(1, 4), rng.randint(1, 9)) for item in range(100)}
    history = {
        (user, item)
        for user in range(1, 30)
        for item in rng.sample(range(100), 3 * user)
    }
    columns = "item_id category_id seller_id"
    bid_rows = [(user, item, *items[item]) for user, item in history]
    bids = create_inferred_df(slicing_spark, f"bidder_id {columns}", bid_rows)
    open_items = create_inferred_df(
        slicing_spark, columns, [(i, *items[i]) for i in range(n_open)]
    )

    def get_item_groups(item):
        return [("category", items[item][0]), ("seller", items[item][1]), "site"]

    item_counts = Counter(i for _, i in history)
    user_counts = Counter(u for u, _ in history)
    user_group_counts = Counter(
        (user, group) for user, item in history for group in get_item_groups(item)
    )
    popularity = {item: 1 + math.log1p(item_counts[item]) for item in range(n_open)}

    def compute_score(user, item, group):
        observed_affinity = (
            user_group_counts[user, group] - recommendations.DISCOUNT
        ) / user_counts[user]
        affinity = recommendations.EXPLORATION if group == "site" else observed_affinity
        return (
            affinity
            * popularity[item]
            / sum(popularity[i] for i in popularity if group in get_item_groups(i))
        )

    actual_rows = collect_sorted_rows(recommendations.recommend_items(bids, open_items))
    for user in user_counts:
        candidates = [
            i for i in popularity if (user, i) not in history and items[i][1] != user
        ]
        expected_scores = {
            i: max(compute_score(user, i, group) for group in get_item_groups(i))
            for i in candidates
        }
        actual_scores = {
            item: score for row_user, _, item, score in actual_rows if row_user == user
        }
        assert list(actual_scores.values()) == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:10]
        )
        assert actual_scores == pytest.approx(
            {item: expected_scores[item] for item in actual_scores}
        )


def test_bidder_segments_explain_most_feature_variance(spark, sample_dir):
    unexplained_variance_sql = """
        SELECT avg(error) FROM (
            SELECT (x - avg(x) OVER (PARTITION BY axis, segment)) ** 2
                   / var_pop(x) OVER (PARTITION BY axis) AS error
            FROM (SELECT segment, unnest([1, 2, 3, 4]) AS axis,
                         unnest([ln(n_bids), mean_log_amount, late_share, lead_share]) AS x
                  FROM result))
    """
    result = predictions.segment_bidders(spark, sample_dir)
    assert collect_sorted_rows(result.select("segment").distinct()) == [
        (segment,) for segment in range(5)
    ]
    assert query_scalar(sample_dir, result, unexplained_variance_sql) < 0.5


def test_topic_assignment_depends_on_complaint_not_greeting(spark):
    # These reports are synthetic test data.
    rng = random.Random(0)
    greetings = [
        "Dear support team",
        "Good morning everybody",
        "Terribly sorry to write again",
    ]
    complaints = [
        ["parcel never arrived", "courier lost track", "delivery is overdue"],
        ["screen came cracked", "photos were misleading", "obviously a fake"],
        ["sends rude messages", "threatened my family", "keeps insulting people"],
    ]
    reports = []
    for i in range(300):
        clauses = [
            rng.choice(greetings),
            *rng.sample(complaints[i % 3], rng.randint(1, 3)),
        ]
        reports.append((i, 1, ", ".join(clauses)))
    reports_df = create_inferred_df(
        spark, "report_id reported_user_id reason", [*reports, (-1, None, "???")]
    )
    unassigned, *assignments = collect_sorted_rows(
        topics.route_reports(reports_df, k=3), "report_id", "topic_id"
    )

    assert unassigned == (-1, topics.UNASSIGNED_TOPIC)
    assert (
        len({(i % 3, topic) for i, topic in assignments})
        == len({topic for _, topic in assignments})
        == 3
    )


def assert_routed_to_distinct_topics(spark, reports_by_topic):
    reasons = [
        (topic, text) for topic, texts in enumerate(reports_by_topic) for text in texts
    ]
    rows = [(report_id, *reason) for report_id, reason in enumerate(reasons)]
    reports_df = create_inferred_df(spark, "report_id reported_user_id reason", rows)
    assignments = set(
        collect_sorted_rows(
            topics.route_reports(reports_df, k=3), "reported_user_id", "topic_id"
        )
    )
    assert sorted(topic for _, topic in assignments) == [0, 1, 2]


def test_routes_single_clause_reports(spark):
    # These reports are synthetic test data.
    complaints = [
        "parcel never arrived",
        "obviously a fake watch",
        "sends rude messages",
    ]
    assert_routed_to_distinct_topics(spark, [[text] * 100 for text in complaints])


def test_detects_minority_topic_with_large_vocabulary(spark):
    rng = random.Random(0)

    def generate_report(topic):
        return ", ".join(
            " ".join(f"t{topic}w{rng.randrange(520)}" for _ in "1234") for _ in "123"
        )

    topic_sizes = enumerate([1500, 900, 300])
    assert_routed_to_distinct_topics(
        spark, [[generate_report(topic) for _ in range(n)] for topic, n in topic_sizes]
    )


def test_rare_term_determines_category_in_large_corpus(spark):
    listings = spark.range(100_035).selectExpr(
        "if(id < 35, 9, id % 3) AS category_id",
        "if(id < 35, 'saxophone', concat('thing', id % 3, ' no ', id)) AS title",
    )
    model = categories.word_counts(listings, spark.range(10).toDF("category_id"))
    titles_df = create_inferred_df(spark, "id title", [(1, "Saxophone")])
    assert (
        categories.suggest_categories(model, titles_df, "id")
        .first()
        .suggested_category_id
        == 9
    )


def test_multivariate_outlier_outranks_correlated_extreme_values(spark, site):
    inputs = site.tables(["users", "bids", "listings", "feedback"])
    activity = anomalies.account_activity(
        **inputs, attempts=site["login_attempts"], reports=site.reports
    )
    column_exprs = {
        "user_id": "id",
        "n_listings": "if(id = 0, 20, id)",
        "n_ratings_received": "if(id = 0, 250, id)",
        "n_raters": "if(id = 0, 250, id)",
    }
    accounts = spark.range(300).selectExpr(
        *(f"{column_exprs.get(c, 0)} AS {c}" for c in activity.columns)
    )
    top_anomaly = anomalies.anomaly_scores(accounts).filter("anomaly_rank = 1")
    assert collect_sorted_rows(top_anomaly, "user_id", "main_signal") == [
        (0, "listing_volume")
    ]


@pytest.mark.parametrize(
    ("job", "n_rows_on_small_site"),
    [
        (predictions.segment_bidders, 2),
        (predictions.account_anomaly_scores, 3),
        (predictions.recommend_items, 0),
        (predictions.report_topics, 0),
    ],
)
def test_jobs_handle_small_and_empty_inputs(
    spark, small_dir, empty_dir, job, n_rows_on_small_site
):
    assert len(collect_sorted_rows(job(spark, small_dir))) == n_rows_on_small_site
    assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_predictions_fall_back_to_baseline_without_training_data(spark, small_dir):
    cold_start_kwargs = {
        "input_dir": small_dir,
        "as_of": small_site.AS_OF,
        "cutoff": day(0),
    }
    prices = collect_sorted_rows(
        predictions.predict_final_price(spark, **cold_start_kwargs), "predicted_price"
    )
    assert prices == [(pytest.approx(10),)] * 6
    assert (
        collect_sorted_rows(
            predictions.predict_sale(spark, **cold_start_kwargs), "p_sale"
        )
        == [(0.5,)] * 6
    )
