"""Spark helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hammerlot.llm.arrays import to_binary_array
from hammerlot.session import apply_runtime_defaults, settings

type Batches = Iterator[pa.RecordBatch]

_PART_SIZE = 1 << 12
_PARTS_SCHEMA = "part int, counters binary"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for a block that materializes every step to a table."""
    apply_runtime_defaults(spark)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join.

    Use this for a narrow table that grows with the corpus and has no hot keys. It is hashed per
    partition, which avoids both broadcasting it and sorting the wide side.
    """
    return df.hint("shuffle_hash")


def count_slots(
    df: DataFrame,
    n_slots: int,
    extract_slots: Callable[[Batches], Iterator[np.ndarray]],
) -> np.ndarray:
    """Count how often ``extract_slots`` yields each index below ``n_slots`` across all rows.

    Each task builds a local histogram, and the histograms are shuffled and summed in fixed-size
    parts. No process holds more than ``n_slots`` counters, regardless of the row count.
    """
    n_parts = -(-n_slots // _PART_SIZE)

    def serialize_nonzero_parts(histogram: np.ndarray) -> pa.RecordBatch:
        part_ids = np.flatnonzero(histogram.any(axis=1)).astype(np.int32)
        counters = to_binary_array(
            histogram[part_ids].ravel(), np.arange(len(part_ids) + 1) * _PART_SIZE
        )
        return pa.record_batch({"part": part_ids, "counters": counters})

    def count_partition(batches: Batches) -> Batches:
        histogram = None
        for slots in extract_slots(batches):
            histogram = (
                np.zeros(n_parts * _PART_SIZE, np.int64)
                if histogram is None
                else histogram
            )
            np.add.at(histogram, slots, 1)
        if histogram is not None:
            yield serialize_nonzero_parts(histogram.reshape(n_parts, _PART_SIZE))

    def merge_counts(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for part, counters in zip(*batch.to_pydict().values(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counters, np.int64)
        if sums:
            counters = [values.tobytes() for values in sums.values()]
            yield pa.record_batch(
                {"part": pa.array(sums, pa.int32()), "counters": counters}
            )

    apply_runtime_defaults(df.sparkSession)
    totals = np.zeros((n_parts, _PART_SIZE), np.int64)
    parts = (
        df.mapInArrow(count_partition, _PARTS_SCHEMA)
        .repartition("part")
        .mapInArrow(merge_counts, _PARTS_SCHEMA)
    )
    for part, counters in parts.collect():
        totals[part] = np.frombuffer(counters, np.int64)
    return totals.ravel()[:n_slots]


def apply_preserving_columns(
    added_col: str, docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an ``operator`` that adds ``added_col``, and return only the columns of ``docs``.

    An existing column of that name is temporarily renamed and then restored unchanged.
    """
    temp_col = "_" * max(map(len, docs.columns)) + added_col
    renamed = docs.toDF(
        *(
            temp_col if column.lower() == added_col else column
            for column in docs.columns
        )
    )
    return operator(renamed).drop(added_col).toDF(*docs.columns)
