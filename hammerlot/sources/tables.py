"""Parquet table readers with schema validation."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hammerlot.sources.footers import one_file_per_schema
from hammerlot.sources.schemas import SCHEMAS, validate_schema

_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``table``, raising if any file's schema differs.

    By default Spark fills a missing column with nulls, which for bids would void their auctions.
    The table may be partitioned by declared columns or by extra ones, such as a date.
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).parquet(path)
    if not (files := df.inputFiles()):
        raise FileNotFoundError(f"{path} holds no files of the table {table}.")
    for file in map(unquote, one_file_per_schema(spark, files)):
        file_schema = spark.read.parquet(_GLOB_CHARACTERS.sub(r"\\\g<0>", file)).schema
        partition_path = re.search(r"(/[^/=]+=[^/]*)*/[^/]*$", file)[0]
        missing = (field for field in schema if field.name not in file_schema.names)
        partition_fields = [
            field for field in missing if f"/{field.name}=" in partition_path
        ]
        validate_schema(table, StructType([*file_schema, *partition_fields]), file)
    return df.select(*schema.names)


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the input ``<input_dir>/<table>.parquet``, which may be a file or a folder."""
    return read_checked(spark, f"{input_dir}/{table}.parquet", table)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``. Joins with it are optimized away."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS[table]
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
