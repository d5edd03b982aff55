"""Atomic publishing of a job's tables as plain Parquet folders.

A run writes its tables to a staging folder, then renames it to ``version=<label>``::

    <root>/version=2024-07-01T000000.000000Z/items/part-*.parquet
    <root>/version=2024-07-01T000000.000000Z/auction_orders/part-*.parquet

Readers therefore see all of a run's tables or none, a failed run leaves only an unread staging
folder, and a job can check for a label to skip completed work. Published files are never modified
or deleted. Like streaming checkpoints, this requires a file system with atomic renames.

Labels sort in publish order. The job decides what a version contains for each table: a full
snapshot (`Store.read`), appends (`Store.read_appended`) or upserts (`Store.read_upserted`).
For an append-only table partitioned by day, a version may also rewrite whole partitions in
``<table>_compacted``; readers then skip those partitions in earlier versions.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from hammerlot.functions.times import as_utc
from hammerlot.operators.joins import lookup
from hammerlot.session import (
    apply_runtime_defaults,
    run_concurrently,
    new_scratch_folder,
)
from hammerlot.sources.files import Folder
from hammerlot.sources.schemas import PARTITION_COLUMNS, SCHEMAS, TEXT, validate_schema
from hammerlot.sources.tables import empty_table

_TIME_LABEL_FORMAT = "%Y-%m-%dT%H%M%S.%fZ"
_METADATA_FILE = "_note.json"
COMPACTED = "_compacted"


def time_label(moment: datetime) -> str:
    """Format a timestamp as a version label in UTC."""
    return as_utc(moment).strftime(_TIME_LABEL_FORMAT)


def parse_time_label(label: str) -> datetime:
    """Parse a label produced by `time_label` into a UTC datetime."""
    return datetime.strptime(label, _TIME_LABEL_FORMAT).replace(tzinfo=UTC)


def format_number_label(number: int) -> str:
    """Format a run or micro-batch number as a zero-padded version label."""
    return f"{number:010d}"


def _parse_version_from_path(path: str) -> str:
    return path.rpartition("version=")[2].partition("/")[0]


def new_staging_name() -> str:
    """Return a unique staging path, relative to the store root, that readers ignore."""
    return f"_drafts/{uuid.uuid4().hex}"


class StagedVersion:
    """A version that is being written and is not yet visible to readers."""

    def __init__(self, spark: SparkSession, root: Folder, version: str):
        self._spark = spark
        self._root = root
        self.version = version
        self.name = new_staging_name()
        self.path = f"{root.path}/{self.name}"

    def write(
        self,
        table: str,
        df: DataFrame,
        folder: str | None = None,
        divide_by: str | None = None,
    ) -> DataFrame:
        """Write the declared columns of ``table`` and return a DataFrame over the written files.

        The result lets downstream steps avoid recomputing ``df`` and is valid until the version is
        published. ``folder`` and ``divide_by`` default to the table's name and partition column.
        """
        schema = SCHEMAS[table]
        path = f"{self.path}/{folder or table}"
        df = df.selectExpr(*schema.names)
        validate_schema(table, df.schema)
        if partition_col := divide_by or PARTITION_COLUMNS.get(table):
            df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(path)
        else:
            df.write.parquet(path)
        return self._spark.read.schema(schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return a DataFrame over each table's files."""
        writes = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._spark, writes), strict=True))

    def write_note(self, metadata: dict) -> None:
        """Write JSON metadata with this version for the next run to read."""
        self._root.write_text(f"{self.name}/{_METADATA_FILE}", json.dumps(metadata))


class Store:
    """A versioned table store rooted at ``<output_dir>/<name>``.

    Without ``output_dir``, the store starts empty in a new scratch folder under the shared folder.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.root = Folder(spark, f"{output_dir or new_scratch_folder(spark)}/{name}")
        self._last_visible: str | None = None

    def up_to(self, version: str) -> "Store":
        """Return a view of the store as of ``version``, for consistent reads across tables."""
        view = copy(self)
        view._last_visible = version
        return view

    def _find(self, pattern: str) -> list[str]:
        """List the paths matching ``pattern`` under the visible versions, oldest first."""
        paths = self.root.find(f"version=*{pattern}")
        as_of = self._last_visible
        return [
            path
            for path in paths
            if as_of is None or _parse_version_from_path(path) <= as_of
        ]

    def versions(self) -> list[str]:
        """List the published version labels, oldest first."""
        return [_parse_version_from_path(path) for path in self._find("")]

    def latest_version(self) -> str | None:
        return max(self.versions(), default=None)

    def next_run(self) -> str:
        """Return the next version label in a store of numbered runs, starting at 1."""
        return format_number_label(int(self.latest_version() or 0) + 1)

    def has(self, version: str) -> bool:
        return self.root.exists(f"version={version}")

    def path(self, table: str, version: str) -> str:
        return f"{self.root.path}/version={version}/{table}"

    def require_newest(self, version: str) -> None:
        """Raise if ``version`` is older than the latest, so incremental jobs publish in order."""
        latest = self.latest_version()
        if latest is not None and version < latest:
            raise ValueError(
                f"Cannot add {version} to {self.root.path}, which is at {latest}."
            )

    @contextmanager
    def publishing(self, version: str) -> Iterator[StagedVersion]:
        """Yield a staged version and publish it as ``version`` if the block succeeds.

        If two runs publish the same label, the second fails and changes nothing.
        """
        staged = StagedVersion(self.spark, self.root, version)
        yield staged
        self.root.rename(staged.name, f"version={version}")

    def publish(self, version: str, **tables: DataFrame) -> None:
        """Publish independent tables as a single version."""
        with self.publishing(version) as staged:
            staged.write_all(**tables)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read ``table`` at ``version``. Defaults to the latest, or no rows if there is none."""
        version = version or self.latest_version()
        if version is None:
            return empty_table(self.spark, table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table, version))

    def read_appended(self, table: str) -> DataFrame:
        """Read the rows appended to ``table`` across all versions."""
        if table in PARTITION_COLUMNS:
            return self.read_days(table, self.day_folders(table))
        return self.read_folders(table, self._find(f"/{table}"))

    def day_folders(self, table: str, day_glob: str = "*") -> dict[str, list[str]]:
        """Map each day matching ``day_glob`` to its partition folders, skipping superseded ones."""
        pattern = f"/{table}{{,{COMPACTED}}}/{PARTITION_COLUMNS[table]}={day_glob}"
        folders = {}
        for path in self._find(pattern):
            parent, _, name = path.rpartition("/")
            day = name.partition("=")[2]
            folders[day] = (
                [path] if parent.endswith(COMPACTED) else [*folders.get(day, []), path]
            )
        return folders

    def read_days(self, table: str, folders: Mapping[str, list[str]]) -> DataFrame:
        """Read the given partitions of ``table``, as returned by `day_folders`."""
        return self.read_folders(
            table, [path for paths in folders.values() for path in paths]
        )

    def read_folders(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read ``table`` from the given store paths, which may be individual day partitions."""
        if not paths:
            return empty_table(self.spark, table)
        reader = self.spark.read.schema(SCHEMAS[table])
        if "=" in paths[0].rpartition("/")[2]:
            # Discover the partition value from the path, and allow a partition to span versions.
            reader = reader.options(
                basePath=self.root.path, ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*paths)

    def read_history(self, table: str) -> DataFrame:
        """Read all versions of an unpartitioned ``table``, adding a ``version`` column."""
        paths = self._find(f"/{table}")
        if not paths:
            return empty_table(self.spark, table).withColumn(
                "version", lit(None).cast(TEXT)
            )
        schema = StructType([*SCHEMAS[table], StructField("version", TEXT)])
        return (
            self.spark.read.option("basePath", self.root.path)
            .schema(schema)
            .parquet(*paths)
        )

    def read_upserted(
        self, table: str, key_cols: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest published row per key, optionally limited to the keys in ``only``."""
        history = self.read_history(table)
        if only is not None:
            history = lookup(
                history, only.select(*key_cols).distinct(), key_cols, "left_semi"
            )
        latest_row = max_by(struct(*SCHEMAS[table].names), "version").alias("newest")
        return history.groupBy(*key_cols).agg(latest_row).select("newest.*")

    def latest_note(self) -> dict:
        """Return the latest version's metadata, or an empty dict if nothing is published."""
        version = self.latest_version()
        return {} if version is None else self.read_note(version)

    def read_note(self, version: str) -> dict:
        """Read the metadata written for ``version`` by `StagedVersion.write_note`."""
        return json.loads(self.root.read_text(f"version={version}/{_METADATA_FILE}"))

    def unseen(self, table: str, df: DataFrame, key_col: str) -> DataFrame:
        """Deduplicate ``df`` on ``key_col`` and drop keys already in the append-only ``table``.

        Duplicates fall on the same day, so for a table partitioned by day only the partitions
        present in ``df`` are scanned.
        """
        if partition_col := PARTITION_COLUMNS.get(table):
            days = ",".join(map(str, df.agg(collect_set(partition_col)).first()[0]))
            existing = self.read_days(table, self.day_folders(table, f"{{{days}}}"))
        else:
            existing = self.read_appended(table)
        return df.dropDuplicates([key_col]).join(existing, key_col, "left_anti")

    def append_new(self, version: str, table: str, df: DataFrame, key_col: str) -> None:
        """Publish the rows with new keys as ``version``. No-op if that version already exists."""
        if not self.has(version):
            self.publish(version, **{table: self.unseen(table, df, key_col)})
