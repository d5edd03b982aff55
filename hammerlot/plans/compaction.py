"""Compaction of the small files that daily loads and late-arriving bids create in the bid log.

Rewritten date partitions are published atomically as a new version of the log. Old files are never
deleted, so in-flight readers are unaffected; new readers skip them.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, pmod, xxhash64

from hammerlot.functions.money import total
from hammerlot.functions.rules import collection_literal, alias_columns
from hammerlot.functions.times import utc_date
from hammerlot.operators.copies import CorruptCopyError, compare_copy
from hammerlot.plans.deliveries import BID_STORE
from hammerlot.plans.site import DEFAULT_AS_OF
from hammerlot.sources.store import COMPACTED, StagedVersion, Store

TARGET_FILE_BYTES = 128 << 20


def _get_file_sizes_by_day(
    store: Store, paths_by_day: dict[str, list[str]]
) -> dict[str, list[int]]:
    """Return the sizes of the Parquet files in each day's partition directories."""
    return {
        day: [
            size
            for path in paths
            for size in store.root.file_sizes(f"{path}/*.parquet")
        ]
        for day, paths in paths_by_day.items()
    }


def _lookup_by_placed_date(values: dict[str, int]) -> Column:
    return collection_literal(values, "map<string, bigint>")[
        col("placed_date").cast("string")
    ]


def _rewrite_partitions(
    staged: StagedVersion, bids: DataFrame, file_counts: dict[str, int]
) -> None:
    """Write each date partition as ``file_counts[day]`` files, one task each, and verify all rows."""
    *offsets, n_partitions = accumulate(file_counts.values(), initial=0)
    offset = _lookup_by_placed_date(dict(zip(file_counts, offsets, strict=True)))
    partition_id = (
        offset + pmod(xxhash64("bid_id"), _lookup_by_placed_date(file_counts))
    ).cast("int")
    path = f"{staged.path}/bid_log{COMPACTED}"
    bids.repartitionById(n_partitions, partition_id).write.partitionBy(
        "placed_date"
    ).parquet(path)

    compacted_bids = bids.sparkSession.read.schema(bids.schema).parquet(path)
    diff = compare_copy(bids, compacted_bids).first()
    if diff.n_missing or diff.n_extra:
        raise CorruptCopyError(
            f"The compacted bids in {path} differ from the log: {diff}."
        )


def compact_bids(
    spark: SparkSession,
    input_dir: str,
    before: date = DEFAULT_AS_OF.date(),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact bid log partitions written by multiple loads and return a daily summary of the log.

    ``input_dir`` is the output directory of `append_bid_delivery`. Only dates earlier than
    ``before`` are rewritten, into files of about ``target_bytes``. A compacted partition counts as
    one load, so reruns skip it until a late-arriving bid adds another.
    """
    store = Store(spark, input_dir, BID_STORE)
    # Choose the version first so that a concurrent delivery fails this run instead of being lost.
    version, paths_by_day = store.next_run(), store.day_folders("bid_log")
    fragmented_partitions = {
        day: paths
        for day, paths in paths_by_day.items()
        if day < str(before) and paths[1:]
    }
    file_sizes = _get_file_sizes_by_day(store, paths_by_day)
    if fragmented_partitions:
        with store.publishing(version) as staged:
            file_counts = {
                day: -(-sum(file_sizes[day]) // target_bytes)
                for day in fragmented_partitions
            }
            _rewrite_partitions(
                staged, store.read_days("bid_log", fragmented_partitions), file_counts
            )

    paths_by_day = store.day_folders("bid_log")
    files_before, files_after = (
        _lookup_by_placed_date({day: len(sizes) for day, sizes in sizes_by_day.items()})
        for sizes_by_day in (file_sizes, _get_file_sizes_by_day(store, paths_by_day))
    )
    return (
        store.read_days("bid_log", paths_by_day)
        .groupBy("placed_date")
        .agg(
            *alias_columns(
                n_loads=count_distinct(utc_date("received_at")),
                compacted=_lookup_by_placed_date(
                    dict.fromkeys(fragmented_partitions, 1)
                ).isNotNull(),
                n_bids="count(*)",
                total_amount=total("amount"),
                files_before=files_before,
                files_after=files_after,
            )
        )
    )
