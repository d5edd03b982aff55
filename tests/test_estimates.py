"""Check that each approximate result is within its error bound of the exact result."""

from datetime import timedelta
from itertools import combinations

import pytest

from hammerlot.operators import sketches
from hammerlot.plain_sql import render_sql
from hammerlot.plans import estimates
from tests.support import run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def input_dir(request, data_dir, awkward_dir, empty_dir):
    input_dirs = {
        "large": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return input_dirs[request.param]


def query_exact_values(input_dir, sql):
    """Run a two-column query in DuckDB and return a dict mapping the first column to the second."""
    keys, values = run_duckdb_query(input_dir, render_sql(sql)).to_pydict().values()
    return dict(zip(keys, values, strict=True))


def roughly(count, share_of=None):
    return pytest.approx(count, abs=max(2, 0.05 * (share_of or count)))


def test_active_bidders(spark, input_dir):
    bidders_by_date = query_exact_values(
        input_dir,
        "SELECT placed_at::DATE, list(DISTINCT bidder_id) FROM bids"
        " WHERE bidder_id IS NOT NULL GROUP BY ALL",
    )

    def count_active_bidders(end_date, days):
        return len(
            {
                user
                for offset in range(days)
                for user in bidders_by_date.get(end_date - timedelta(offset), [])
            }
        )

    assert collect_sorted_rows(estimates.approx_active_bidders(spark, input_dir)) == [
        (
            end_date,
            *(roughly(count_active_bidders(end_date, days)) for days in (1, 7, 30)),
        )
        for end_date in sorted(bidders_by_date)
    ]


def test_bid_quantiles(spark, input_dir):
    amounts_by_category = query_exact_values(
        input_dir,
        "SELECT category_id, list(amount ORDER BY amount) FROM (SELECT DISTINCT * FROM bids)"
        " JOIN listings USING (item_id) WHERE amount > 0 GROUP BY ALL",
    )
    quantile_rows = collect_sorted_rows(
        estimates.approx_bid_quantiles(spark, input_dir)
    )

    assert [row[0] for row in quantile_rows] == sorted(amounts_by_category)
    for category, n, min_amount, *quantiles, max_amount in quantile_rows:
        amounts = amounts_by_category[category]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = (
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_heavy_hitters(spark, input_dir):
    heavy_hitters = collect_sorted_rows(
        estimates.approx_heavy_hitters(spark, input_dir)
    )
    for kind in ("item", "bidder"):
        exact_counts = query_exact_values(
            input_dir, f"SELECT {kind}_id, count({kind}_id) FROM bids GROUP BY ALL"
        )
        total, reported = sum(exact_counts.values()), {
            row[1]: row[2:] for row in heavy_hitters if row[0] == kind
        }
        assert {
            key for key, n in exact_counts.items() if n >= 0.005 * total
        } <= reported.keys()
        for key, reported_counts in reported.items():
            assert exact_counts[key] >= 0.004 * total
            assert reported_counts == (
                pytest.approx(exact_counts[key], abs=0.001 * total),
                total,
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS item_id"
    bids = spark.range(1_000_000).selectExpr(item_id_expr, "bigint(NULL) AS bidder_id")
    assert collect_sorted_rows(sketches.estimate_heavy_hitters(bids)) == [
        ("item", -1, pytest.approx(5000, abs=1000), 1_000_000)
    ]


def test_audience_overlap(spark, input_dir):
    audiences = query_exact_values(
        input_dir,
        "SELECT category_id, list(user_id) FROM wishlist"
        " JOIN listings USING (item_id) GROUP BY ALL",
    )
    expected = []
    for category_a, category_b in combinations(sorted(audiences), 2):
        a = set(audiences[category_a])
        b = set(audiences[category_b])
        sizes = map(roughly, (len(a), len(b), len(a | b)))
        expected.append(
            (category_a, category_b, *sizes, roughly(len(a & b), share_of=len(a | b)))
        )
    assert (
        collect_sorted_rows(estimates.approx_audience_overlap(spark, input_dir))
        == expected
    )
