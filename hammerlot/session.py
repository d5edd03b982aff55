"""Spark session configuration, the shared working directory and lineage truncation."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hammerlot.sources.files import TemporaryFolder

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative and multi-batch jobs repeatedly generate the same code, so use a larger cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # A single item, bidder or name can be a hot key, so always split skewed join partitions,
    # even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the micro-batches, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Rows can contain long strings, so cap the byte size of Arrow batches sent to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_CLUSTER_PARTITIONS = 200
MAX_CONCURRENT_ACTIONS = 8

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_temp_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def build_session(app_name: str = "hammerlot") -> SparkSession:
    """Get or create a session; master, memory and parallelism come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_runtime_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the default runtime configuration without overriding options that are already set."""
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        n_cores if _is_local(spark) else max(MIN_CLUSTER_PARTITIONS, 3 * n_cores)
    )
    for key, value in (RUNTIME_DEFAULTS | {SHUFFLE_PARTITIONS: n_partitions}).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _add_package_to_worker_path(spark)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable on Python workers when running from a source checkout."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the config ``values`` without overriding options that are already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hammerlot-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/hammerlot-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Uses Parquet rather than a checkpoint so that downstream steps get column pruning and accurate
    size statistics for join planning. The files are deleted by `discard` or on application exit.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.discard)
    rows.write.mode("append").parquet(folder.path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _temp_folders[materialized] = folder
    return materialized


def discard(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`; others are ignored."""
    for table in tables:
        if folder := _temp_folders.pop(table, None):
            folder.discard()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in this block on exit. Required in long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
