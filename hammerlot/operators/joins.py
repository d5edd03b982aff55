"""Join helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, greatest, min_by, struct

from hammerlot.session import materialize, shuffle_partitions

# Bloom filter size in 64-bit words, and the number of bits set per key.
KEY_SUMMARY_WORDS = 2**19
_BITS_PER_KEY = 4


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to a derived lookup ``table``.

    Adaptive query execution (AQE) splits a hot key across tasks only when both sides come directly
    from a shuffle. A table just grouped or joined on the same key would reuse its partitioning,
    leaving all rows of the hot key in one task. Recomputing the key hides that partitioning from
    the optimizer. A small table is still broadcast once Spark has checked its size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        table.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def flag_key_exists(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether ``column`` exists in ``parent_key``, which must be unique."""
    existing_keys = parent.selectExpr(
        f"{parent_key} AS {column}", f"true AS {flag_column}"
    )
    return lookup(df, existing_keys, column, "left").withColumn(
        flag_column, expr(f"{flag_column} IS NOT NULL")
    )


def flag_earliest_valid(
    df: DataFrame, group_keys: Sequence[str], time_column: str, key: str
) -> DataFrame:
    """Add ``is_first``, marking the earliest row with a null ``fault`` in each group.

    Ties are broken by the smallest ``key``, which must be unique. Unlike a window function, this
    partially aggregates a skewed group before the shuffle.
    """
    df = materialize(df)
    earliest = (
        df.filter("fault IS NULL")
        .groupBy(*group_keys)
        .agg(min_by(key, struct(time_column, key)).alias("first_key"))
    )
    return flag_key_exists(df, key, earliest, "first_key", "is_first")


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in ``keys``, a single-column table that may have duplicates."""
    return lookup(df, keys.toDF(column).distinct(), column, "left_semi")


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for the value of ``column``."""
    hash_sql = f"xxhash64(`{column}`)"
    bits = (
        f"shiftleft(1L, int(({hash_sql} >> {32 + 6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return expr(f"pmod({hash_sql}, {KEY_SUMMARY_WORDS})"), expr(" | ".join(bits))


def bloom_filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Prefilter for an exact join on ``column``: like `filter_by_keys`, but with false positives.

    ``df`` is scanned but never shuffled, so a stream can prune a large table for each micro-batch.
    The keys must have the same type as ``column`` and are broadcast as a size-bounded Bloom filter.
    """
    word_index, mask = _bloom_word_and_mask(column)
    bloom_filter = (
        keys.toDF(column)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing existing rows with the same key."""
    return target.join(updates, key, "left_anti").unionByName(
        updates.select(*target.columns)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out, since Spark would allocate too few tasks from the input size."""
    return df.repartition(shuffle_partitions(df.sparkSession))
