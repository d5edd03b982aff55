"""Find the distinct schemas among a table's Parquet files by reading only their footers."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hammerlot.session import apply_runtime_defaults

# Reading up to this many footers on the driver is faster than launching a Spark job.
# Larger file lists are distributed across tasks.
FILES_PER_TASK = 64


@lru_cache(maxsize=16)
def _file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def _read_schema_signature(uri: str) -> str:
    """Return a signature of the file's column names and types.

    Falls back to the URI if Arrow cannot open the file, so its schema is treated as unique.
    """
    parts = urlsplit(uri)
    try:
        file_system, root = _file_system(parts.scheme, parts.netloc)
        footer = pq.read_metadata(
            root.rstrip("/") + unquote(parts.path), filesystem=file_system
        )
    except (OSError, pa.ArrowException):
        return uri
    return repr([(field.name, field.type) for field in footer.schema.to_arrow_schema()])


def one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return one representative file for each distinct schema in ``files``."""
    if len(files) <= FILES_PER_TASK:
        return list({_read_schema_signature(uri): uri for uri in files}.values())

    def add_schema_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(_read_schema_signature, batch["uri"].to_pylist())),
            )

    apply_runtime_defaults(spark)
    representative_files = (
        spark.createDataFrame(pa.table({"uri": files}))
        .repartition(len(files) // FILES_PER_TASK + 1)
        .mapInArrow(add_schema_signatures, "uri string, layout string")
        .groupBy("layout")
        .agg(F.min("uri").alias("uri"))
    )
    return [row.uri for row in representative_files.collect()]
