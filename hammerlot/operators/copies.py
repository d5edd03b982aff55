"""Compute table checksums and verify that a copy matches the original."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hammerlot.functions.rules import alias_columns


class CorruptCopyError(RuntimeError):
    """Raised when a table copy does not contain exactly the expected rows."""


def checksum(columns: list[str], count_expr: str = "1") -> Column:
    """Build a checksum from the row count and summed row hashes, independent of order and layout.

    The hash skips nulls, so each column is preceded by a null flag; otherwise swapping a value and
    a null would go undetected. Unlike XOR, a sum also detects a pair of extra duplicate rows.
    """
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in sorted(columns))
    hash_sum = f"sum(CAST(xxhash64({fields}) AS decimal(19,0)) * CAST({count_expr} AS decimal(18,0)))"
    return expr(
        f"concat_ws(':', coalesce(sum({count_expr}), 0), coalesce({hash_sum}, 0))"
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``n_rows`` and ``checksum``."""
    return df.agg(*alias_columns(n_rows="count(*)", checksum=checksum(df.columns)))


def compare_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return a single row with the `fingerprint` of ``copy`` and its missing and extra row counts.

    Rows are compared on all columns with null-safe equality, and duplicates are counted. Missing
    and extra rows are both computed in a single shuffle.
    """
    row_counts = (
        original.selectExpr("*", "1 AS _in_original", "0 AS _in_copy")
        .unionByName(copy.selectExpr("*", "0 AS _in_original", "1 AS _in_copy"))
        .groupBy(*original.columns)
        .agg(*alias_columns(_expected="sum(_in_original)", _found="sum(_in_copy)"))
    )
    return row_counts.agg(
        *alias_columns(
            n_rows="coalesce(sum(_found), 0)",
            n_missing="coalesce(sum(greatest(_expected - _found, 0)), 0)",
            n_extra="coalesce(sum(greatest(_found - _expected, 0)), 0)",
            checksum=checksum(original.columns, "_found"),
        )
    )
