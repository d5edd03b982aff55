"""Test helpers for building small tables, collecting results and comparing them with SQL."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hammerlot.sources.schemas import INPUTS, PRICE, SCHEMAS

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def day(day_of_month: float) -> datetime:
    """Return midnight UTC on the given day of January 2024."""
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day_of_month)


def create_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows in schema column order. Prices may be plain numbers."""
    schema = SCHEMAS[table_name]
    records = [
        {
            field.name: (
                Decimal(str(value)) if field.dataType == PRICE and value else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_inferred_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the space-separated ``columns``, inferring types from the values."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def write_input_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUTS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def nulls_last_key(row: tuple) -> tuple:
        return tuple((value is None, value) for value in row)

    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=nulls_last_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_duckdb_query(input_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for table_name in INPUTS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
            )
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, input_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, within floating-point tolerance."""

    def cast_to_utc(table: pa.Table) -> pa.Table:
        utc = pa.timestamp("us", "UTC")
        fields = [
            (f.name, utc if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]
        return table.cast(pa.schema(fields))

    actual = cast_to_utc(result)
    expected = cast_to_utc(run_duckdb_query(input_dir, sql))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        approx_row = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_row)


def get_published_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file in every published version."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.glob("*/version=*/**/*.parquet")
    }


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the tests selected to run in the requesting module."""
    return [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
