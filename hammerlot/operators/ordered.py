"""Order-dependent aggregates that stay parallel under key skew.

A window function sorts all rows of a key in one task, which adaptive query execution cannot split.
This module range-partitions each hot key into consecutive *slices* using sampled boundaries. One
window runs within each slice, and a second over the slice totals propagates results across slices.
Sampling only determines the boundaries; every row is aggregated and the results are exact.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    size,
    struct,
    xxhash64,
)

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import period_index, shifted
from hammerlot.operators.joins import union_by_name
from hammerlot.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    shuffle_partitions,
)

# Keys with fewer rows than this are not worth splitting. The session config overrides this default.
MIN_SLICE_ROWS = 50_000
MIN_SLICE_ROWS_SETTING = "spark.hammerlot.minSliceRows"

# These cap the size of the sample, boundaries and slice totals, regardless of table size.
MAX_SLICES = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 50

# Temporary columns: a row's slice index within its key, and whether that key has multiple slices.
_SLICE_COLUMN = "_slice"
_IS_BOUNDARY_COLUMN = "_is_cut"
IS_DUPLICATE_COLUMN = "_is_repeat"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be merged.

    ``merge`` takes the result of the range nearer the current row first. Empty input yields null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def largest(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the maximum non-null ``value``."""
    return MergeableAggregate(value, F.max, greatest)


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return an aggregate that sums ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_aggregate() -> MergeableAggregate:
    """Return an aggregate that counts rows."""
    return sum_aggregate(lit(1))


def nearest(value: Column | str) -> MergeableAggregate:
    """Return an aggregate equivalent to ``lag`` or ``lead`` of ``value``, which must not be null."""
    return MergeableAggregate(value, last, coalesce, depends_on_order=True)


def _broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast ``small_df`` (at most about `MAX_SLICES` rows) in a null-safe left join."""
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = df.join(broadcast(small_df.withColumnsRenamed(aliases)), condition, "left")
    return joined.drop(*aliases.values())


def with_bucket_index(
    df: DataFrame, output_column: str, boundaries: str, value: str, max_boundaries: int
) -> DataFrame:
    """Add a column counting the elements of sorted array ``boundaries`` that are at most ``value``.

    Uses a binary search, unrolled into one projection per step so that it benefits from Spark's
    code generation.
    """
    df = df.withColumn(output_column, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        condition = f"get({boundaries}, {output_column} + {2**power - 1}) <= {value}"
        df = df.withColumn(
            output_column, expr(f"{output_column} + if({condition}, {2**power}, 0)")
        )
    return df


class HotKeySlicing:
    """Range partitioning of a table's hot keys into slices, by ``order_by`` within each key.

    The table is read several times, so it should be stored or materialized; the module-level `scan`
    materializes derived data. ``rows`` is the table with its slice column added. It may be joined
    and filtered before being passed to `HotKeySlicing.scan`.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._cuts = None
        self.has_hot_ties = False
        self.rows = table.selectExpr("*", f"0 AS {_SLICE_COLUMN}")

        n_rows = table.count() if n_rows is None else n_rows
        rows_per_slice = self._rows_per_slice(table, n_rows)
        if n_rows <= rows_per_slice:
            return
        boundaries, metrics = materialize_with_metrics(
            self._sample_cuts(table, rows_per_slice),
            most_cuts=F.max(size("_cuts")),
            ties=expr("any(size(array_distinct(_cuts)) < size(_cuts))"),
        )
        if metrics["most_cuts"]:
            self._cuts = boundaries
            self.has_hot_ties = metrics["ties"]
            self.rows = self._assign(table, metrics["most_cuts"])

    @staticmethod
    def _rows_per_slice(table: DataFrame, n_rows: int) -> int:
        spark = table.sparkSession
        n_slices = min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        return max(min_rows, math.ceil(n_rows / n_slices))

    def _sample_cuts(self, table: DataFrame, rows_per_slice: int) -> DataFrame:
        """Sample a sorted array of slice boundaries for each key larger than one slice."""
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        indices_sql = f"sequence({step}, size(_sample) - 1, {step})"
        return (
            table.select(*self._keys, struct(*self._order).alias("_position"))
            .sample(fraction=step / rows_per_slice, seed=0)
            .groupBy(*self._keys)
            .agg(*alias_columns(_sample="sort_array(collect_list(_position))"))
            .filter(f"size(_sample) > {step}")
            .selectExpr(
                *self._keys, f"transform({indices_sql}, i -> _sample[i]) AS _cuts"
            )
        )

    def _assign(self, table: DataFrame, max_boundaries: int) -> DataFrame:
        """Assign each row a slice index using its key's boundaries."""
        df = _broadcast_left_join(table, self._cuts, self._keys).selectExpr(
            "*",
            f"_cuts IS NOT NULL AS {_IS_BOUNDARY_COLUMN}",
            f"if(_cuts IS NULL, NULL, struct({', '.join(self._order)})) AS _position",
        )
        indexed = with_bucket_index(
            df, _SLICE_COLUMN, "_cuts", "_position", max_boundaries
        )
        return indexed.drop("_cuts", "_position")

    def join(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join the sliced ``df`` to ``table`` by key, sharing the shuffle that `scan` needs."""
        if self._cuts is None:
            return df.join(table, self._keys, how)
        slice_indices = expr("explode(sequence(0, coalesce(array_size(_cuts), 0)))")
        replicated = _broadcast_left_join(table, self._cuts, self._keys).withColumn(
            _SLICE_COLUMN, slice_indices
        )
        return df.join(replicated.drop("_cuts"), [*self._keys, _SLICE_COLUMN], how)

    def scan(
        self,
        df: DataFrame,
        *,
        backwards: bool = False,
        costly: bool = False,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add each aggregate over the key's preceding rows, or its following rows if ``backwards``.

        `IS_DUPLICATE_COLUMN` marks rows with the same key and sort values as the last row scanned.
        With hot keys, ``df`` is read twice; set ``costly`` to materialize it and avoid recomputation.
        """
        slice_key = [*self._keys, _SLICE_COLUMN]
        window = _preceding_rows_window(slice_key, self._order, backwards)
        window_columns = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        matches_previous = (
            last(name).over(window).eqNullSafe(col(name)) for name in self._order
        )
        window_columns[IS_DUPLICATE_COLUMN] = reduce(and_, matches_previous)
        if self._cuts is None:
            return df.withColumns(window_columns)
        if costly:
            df = scanned = materialize(df.withColumns(window_columns))
        else:
            scanned = df.repartition(*slice_key).withColumns(window_columns)
        merged = {
            name: agg.merge(col(name), col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            _broadcast_left_join(
                scanned, self._carried(df, aggregates, backwards), slice_key
            )
            .withColumns(merged)
            .drop(*(f"_carried_{name}" for name in aggregates))
        )

    def _carried(
        self,
        df: DataFrame,
        aggregates: Mapping[str, MergeableAggregate],
        backwards: bool,
    ) -> DataFrame:
        """For each slice of a hot key, aggregate all slices that precede it in scan order."""
        last_by = min_by if backwards else max_by
        sort_key = struct(*self._order)
        slice_totals = {
            name: (
                last_by(agg.value, sort_key)
                if agg.depends_on_order
                else agg.aggregate(agg.value)
            )
            for name, agg in aggregates.items()
        }
        window = _preceding_rows_window(self._keys, [_SLICE_COLUMN], backwards)
        prefix_totals = {
            f"_carried_{name}": agg.aggregate(name).over(window)
            for name, agg in aggregates.items()
        }
        return (
            df.filter(_IS_BOUNDARY_COLUMN)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*alias_columns(**slice_totals))
            .select(*self._keys, _SLICE_COLUMN, *alias_columns(**prefix_totals))
        )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
):
    direction = desc if backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def materialize_and_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> HotKeySlicing:
    """Materialize ``df`` to avoid recomputation and return its `HotKeySlicing`."""
    materialized, n_rows = materialize_with_count(df)
    return HotKeySlicing(materialized, keys, order_by, n_rows)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key."""
    slicing = materialize_and_slice(df, keys, order_by)
    return slicing.scan(slicing.rows, **aggregates).drop(
        _SLICE_COLUMN, _IS_BOUNDARY_COLUMN, IS_DUPLICATE_COLUMN
    )


def global_prefix_scan(
    df: DataFrame, order_by: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Run `scan` over the whole table as one group, for global row numbering or ranking."""
    return scan(
        df.withColumn("_table", lit(0)), ["_table"], order_by, **aggregates
    ).drop("_table")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``position``.

    Spark applies the limit in each task before the shuffle, so hot keys do not need slicing.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(f"position <= {k}")


def compute_rank_ranges(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the ascending rank range of each distinct ``value`` within its key.

    Adds the 1-based ``first_rank`` and ``last_rank``, and the key's total count ``n_values``.
    Filtering the result gives exact quantiles without collecting a key's values in one task.
    """
    value_counts = df.groupBy(*keys, value).agg(*alias_columns(_copies="count(*)"))
    slicing = materialize_and_slice(value_counts, keys, [value])
    cumulative_counts = slicing.scan(slicing.rows, _below=sum_aggregate("_copies"))
    return slicing.scan(
        cumulative_counts, backwards=True, _above=sum_aggregate("_copies")
    ).select(
        *keys,
        value,
        *alias_columns(
            first_rank="coalesce(_below, 0) + 1",
            last_rank="coalesce(_below, 0) + _copies",
            n_values="coalesce(_below, 0) + _copies + coalesce(_above, 0)",
        ),
    )


def _build_timeline(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> tuple[HotKeySlicing, dict[str, MergeableAggregate]]:
    """Union probes and facts into one timeline per key, with probes first at equal timestamps.

    Facts are pre-aggregated per timestamp and probes get a hash tiebreaker, so that even a
    single hot timestamp can be split across slices.
    """
    partial_aggs = {
        f"_fact_{name}": agg.aggregate(agg.value) for name, agg in aggregates.items()
    }
    aggregated_facts = facts.groupBy(*keys, "at").agg(*alias_columns(**partial_aggs))
    tagged_probes = probes.select(
        "*", *alias_columns(_is_fact="false", _tie=xxhash64(*probes.columns))
    )
    timeline = union_by_name(
        [tagged_probes, aggregated_facts.withColumn("_is_fact", lit(True))]
    )
    final_aggs = {
        name: MergeableAggregate(f"_fact_{name}", agg.aggregate, agg.merge)
        for name, agg in aggregates.items()
    }
    return materialize_and_slice(timeline, keys, ["at", "_is_fact", "_tie"]), final_aggs


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """As-of join: for each probe row, aggregate the strictly earlier facts with the same key.

    Both tables must have ``keys`` and the timestamp ``at``. No probe-fact pairs are generated.
    """
    slicing, final_aggs = _build_timeline(probes, facts, keys, aggregates)
    scanned = slicing.scan(slicing.rows, **final_aggs)
    return scanned.filter("NOT _is_fact").select(*probes.columns, *aggregates)


def aggregate_in_range(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Range join: for each distinct probe row, aggregate its key's facts within a time range.

    Each probe covers ``[at, at + length)``. With time bucketed into periods of ``length``, that
    range is a suffix of one period plus a prefix of the next, so two scans cover all probes,
    regardless of how many facts they share.
    """
    endpoints = inline(
        array(
            struct(*alias_columns(at="at", _is_start="true")),
            struct(*alias_columns(at=shifted("at", length), _is_start="false")),
        )
    )
    probe_endpoints = probes.select(
        *keys, struct(*probes.columns).alias("_probe"), endpoints
    )
    period = period_index("at", length)
    slicing, final_aggs = _build_timeline(
        probe_endpoints.withColumn("_period", period),
        facts.withColumn("_period", period),
        [*keys, "_period"],
        aggregates,
    )
    with_prefixes = slicing.scan(
        slicing.rows, **{f"_head_{name}": agg for name, agg in final_aggs.items()}
    )
    with_suffixes = slicing.scan(
        with_prefixes,
        backwards=True,
        **{f"_tail_{name}": agg for name, agg in final_aggs.items()},
    )
    range_aggs = {
        name: agg.aggregate(expr(f"if(_is_start, _tail_{name}, _head_{name})"))
        for name, agg in aggregates.items()
    }
    aggregated = (
        with_suffixes.filter("NOT _is_fact")
        .groupBy("_probe")
        .agg(*alias_columns(**range_aggs))
    )
    return aggregated.select("_probe.*", *aggregates)
