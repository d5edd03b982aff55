"""State tables persisted across micro-batches, at a cost proportional to the batch size.

Each batch writes only the rows it inserts or updates. Periodically, a batch also compacts earlier
writes, and later batches read from that point on. The versions to read are derived from the batch
ID alone, so the store directory is never listed, however long the stream has run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    struct,
)

from hammerlot.functions.rules import collection_literal
from hammerlot.operators.joins import (
    filter_by_keys,
    bloom_filter_by_keys,
    union_by_name,
)
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import StagedVersion, Store, format_number_label
from hammerlot.sources.tables import empty_table

COMPACTION_INTERVAL_BATCHES = 16


@dataclass(frozen=True)
class OpenRowState:
    """Keyed state for open entities, such as auctions, as of the start of ``draft``'s batch.

    Each row of ``table`` records the ID of the ``batch`` that wrote it and an ``is_over`` flag,
    which acts as a tombstone for its ``key``.
    """

    store: Store
    draft: StagedVersion
    table: str
    key: str

    def _written(self) -> DataFrame:
        """Read the latest full snapshot and all changes written since."""
        batch_id = int(self.draft.version)
        snapshot_id = (
            max(batch_id - 1, 0)
            // COMPACTION_INTERVAL_BATCHES
            * COMPACTION_INTERVAL_BATCHES
        )
        paths = [
            self.store.path(self.table, format_number_label(n))
            for n in range(snapshot_id, batch_id)
        ]
        if snapshot_id:
            paths.append(
                self.store.path(f"all_{self.table}", format_number_label(snapshot_id))
            )
        return self.store.read_folders(self.table, paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*SCHEMAS[self.table].names), "batch").alias("newest")
        return (
            df.groupBy(self.key)
            .agg(latest_row)
            .select("newest.*")
            .filter("is_over IS NOT TRUE")
        )

    def everything(self) -> DataFrame:
        """Return the latest row for every open key."""
        return self._newest(self._written())

    def touched(
        self, new_df: DataFrame, keys_df: DataFrame, is_due: Column | None = None
    ) -> DataFrame:
        """Return ``new_df`` plus the open rows that match ``keys_df`` or satisfy ``is_due``.

        A stored row takes precedence over a new row with the same key. ``is_due`` must reference
        only immutable columns.
        """
        stored_df = self._written()
        matched_df = filter_by_keys(
            stored_df, self.key, keys_df.union(new_df.select(self.key))
        )
        due_dfs = [] if is_due is None else [stored_df.filter(is_due)]
        return self._newest(
            union_by_name([matched_df, *due_dfs, new_df.withColumn("batch", lit(-1))])
        )

    def write(self, changed_df: DataFrame, is_over: str) -> DataFrame:
        """Write this batch's changed rows and return them as read back from the store."""
        batch_id = int(self.draft.version)
        if batch_id and batch_id % COMPACTION_INTERVAL_BATCHES == 0:
            self.draft.write(self.table, self.everything(), folder=f"all_{self.table}")
        versioned_df = changed_df.withColumns(
            {"batch": expr(f"{batch_id}L"), "is_over": expr(is_over)}
        )
        return self.draft.write(self.table, versioned_df)


def _iter_covering_batches(n_batches: int) -> Iterator[tuple[int, int]]:
    """Yield ``(batch_id, span)`` for the batches whose output covers the first ``n_batches``."""
    span = 1
    while n_batches:
        while n_batches % (span * COMPACTION_INTERVAL_BATCHES) == 0:
            span *= COMPACTION_INTERVAL_BATCHES
        yield n_batches - 1, span
        n_batches -= span


@dataclass(frozen=True)
class DeduplicationState:
    """Non-expiring deduplication state, as of the start of ``draft``'s batch.

    Each row of ``table`` has a ``day`` that all its duplicates share. Every 16th batch compacts
    the last 16 into daily partitions, every 256th the last 256, and so on.
    """

    store: Store
    draft: StagedVersion
    table: str

    def _read(self, batch_spans: list[tuple[int, int]], day_glob: str) -> DataFrame:
        dfs = [empty_table(self.store.spark, self.table)]
        for batch_id, span in batch_spans:
            folder = f"version={format_number_label(batch_id)}/{self.table}"
            if paths := self.store.root.find(
                folder if span == 1 else f"{folder}/day={day_glob}"
            ):
                dfs.append(self.store.read_folders(self.table, paths))
        return union_by_name(dfs)

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the days present in ``df``."""
        batch_spans = list(_iter_covering_batches(int(self.draft.version)))
        days = (
            list(map(str, df.agg(collect_set("day")).first()[0])) if batch_spans else []
        )
        stored_df = self._read(batch_spans, f"{{{','.join(days)}}}")
        return stored_df.filter(
            array_contains(collection_literal(days, "array<date>"), col("day"))
        )

    def write(self, new_df: DataFrame) -> None:
        """Append this batch's new rows to the state, compacting earlier batches when due."""
        batch_id, span = next(_iter_covering_batches(int(self.draft.version) + 1))
        if span == 1:
            self.draft.write(self.table, new_df)
        else:
            to_compact = [
                entry
                for entry in _iter_covering_batches(batch_id)
                if entry[0] > batch_id - span
            ]
            self.draft.write(
                self.table,
                union_by_name([self._read(to_compact, "*"), new_df]),
                divide_by="day",
            )


def deduplicate_against_seen(df: DataFrame, seen_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and drop keys already present in ``seen_df``.

    ``seen_df`` is prefiltered to the batch's keys to avoid shuffling all of it in every batch.
    """
    seen_keys_df = bloom_filter_by_keys(seen_df.select(key), key, df.select(key))
    return df.dropDuplicates([key]).join(seen_keys_df, key, "left_anti")
