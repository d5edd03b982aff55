import random
from datetime import timedelta

import pytest

from hammerlot.operators import ordered
from hammerlot.operators.ordered import count_aggregate, largest, nearest, sum_aggregate
from tests.support import TICK, day, create_inferred_df, collect_sorted_rows


def generate_random_rows(n):
    """Generate `n` (key, position, value) rows, skewed towards the keys 1 and null."""
    rng = random.Random(0)

    def generate_row(position):
        key = rng.choice([1, 1, None, rng.randint(2, 40)])
        return key, position, rng.choice([None, rng.randint(-9, 999)])

    return [generate_row(position) for position in rng.sample(range(-n, n), n)]


def compute_expected_aggregates(values):
    """Return the expected results of `count_aggregate`, `sum_aggregate` and `largest`."""
    non_null = [value for value in values if value is not None]
    return (
        len(values) or None,
        sum(non_null) if non_null else None,
        max(non_null, default=None),
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("shuffle_partitions", [2, 150])
def test_scans_across_slices_match_sequential_scan(
    slicing_spark, backwards, shuffle_partitions
):
    rows = generate_random_rows(600)
    slicing_spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    df = create_inferred_df(slicing_spark, "key place value", rows)
    slicing = ordered.HotKeySlicing(df, ["key"], ["place"])
    slicing_spark.conf.set("spark.sql.shuffle.partitions", 2)
    result = slicing.scan(
        slicing.rows,
        backwards=backwards,
        n=count_aggregate(),
        total=sum_aggregate("value"),
        top=largest("value"),
        adjacent=nearest("place"),
    )

    expected, seen_by_key = [], {}
    for key, position, value in sorted(rows, key=lambda row: row[1], reverse=backwards):
        preceding = seen_by_key.setdefault(key, {})
        expected.append(
            (
                position,
                *compute_expected_aggregates(preceding.values()),
                next(reversed(preceding), None),
            )
        )
        preceding[position] = value
    assert collect_sorted_rows(
        result, "place", "n", "total", "top", "adjacent"
    ) == sorted(expected)


def test_hot_key_is_sliced_evenly_with_identical_timestamps(slicing_spark):
    df = slicing_spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id) AS key", "7 AS at", "id"
    )
    slice_counts = (
        ordered.HotKeySlicing(df, ["key"], ["at", "id"])
        .rows.groupBy("key", "_slice")
        .count()
    )
    assert slice_counts.selectExpr("max(count)").first()[0] < 90_000 / 16


def test_small_table_is_not_sliced(spark):
    slicing = ordered.HotKeySlicing(
        spark.range(1000).selectExpr("0 AS key", "id"), ["key"], ["id"]
    )
    assert collect_sorted_rows(slicing.rows.select("_slice").distinct()) == [(0,)]


def test_global_prefix_scan_counts_preceding_rows(slicing_spark):
    result = ordered.global_prefix_scan(
        slicing_spark.range(500), ["id"], n_ahead=count_aggregate()
    )
    assert collect_sorted_rows(result) == [(i, i or None) for i in range(500)]


def test_rank_ranges_cover_duplicate_values(slicing_spark):
    df = create_inferred_df(
        slicing_spark, "key value", [(1, 5), (1, 3), (1, 5), (1, 9), (2, 4)]
    )
    assert collect_sorted_rows(ordered.compute_rank_ranges(df, ["key"], "value")) == [
        (1, 3, 1, 1, 4),
        (1, 5, 2, 3, 4),
        (1, 9, 4, 4, 4),
        (2, 4, 1, 1, 1),
    ]


@pytest.mark.parametrize("span", [None, timedelta(days=3)])
def test_as_of_and_range_aggregates_match_nested_loop_join(slicing_spark, span):
    events = [
        (key, day(n % 20) + n % 3 * TICK, value)
        for key, n, value in generate_random_rows(400)
    ]
    facts = events[:300]
    probes = [(key, timestamp, i) for i, (key, timestamp, _) in enumerate(events[250:])]
    tables = (
        create_inferred_df(slicing_spark, "key at probe_id", probes),
        create_inferred_df(slicing_spark, "key at value", facts),
    )
    aggregates = {
        "n": count_aggregate(),
        "total": sum_aggregate("value"),
        "top": largest("value"),
    }
    if span is None:
        result = ordered.aggregate_as_of(*tables, ["key"], **aggregates)
    else:
        result = ordered.aggregate_in_range(*tables, ["key"], span, **aggregates)

    def is_in_window(probe_time, fact_time):
        return (
            fact_time < probe_time
            if span is None
            else probe_time <= fact_time < probe_time + span
        )

    assert collect_sorted_rows(result, "probe_id", *aggregates) == [
        (
            probe_id,
            *compute_expected_aggregates(
                [
                    value
                    for k, fact_time, value in facts
                    if k == key and is_in_window(probe_time, fact_time)
                ]
            ),
        )
        for key, probe_time, probe_id in probes
    ]
