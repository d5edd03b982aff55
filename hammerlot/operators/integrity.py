"""Full-table checks of uniqueness, foreign key and range constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.text import to_lossless_json
from hammerlot.operators.intake import HIGHEST_RATING, LOWEST_RATING
from hammerlot.operators.joins import lookup, union_by_name
from hammerlot.session import materialize
from hammerlot.sources.schemas import SCHEMAS, TEXT


class IntegrityCheck(NamedTuple):
    table: str
    column: str
    rule: str
    parent: str | None = None


CHECKS = [
    IntegrityCheck("users", "username", "unique"),
    IntegrityCheck("categories", "category_name", "unique"),
    IntegrityCheck("listings", "seller_id", "reference", "users"),
    IntegrityCheck("listings", "category_id", "reference", "categories"),
    IntegrityCheck("bids", "bid_id", "unique"),
    IntegrityCheck("bids", "item_id", "reference", "listings"),
    IntegrityCheck("bids", "bidder_id", "reference", "users"),
    IntegrityCheck("wishlist", "user_id", "reference", "users"),
    IntegrityCheck("wishlist", "item_id", "reference", "listings"),
    IntegrityCheck("order_events", "event_id", "unique"),
    IntegrityCheck("order_events", "order_id", "reference", "listings"),
    IntegrityCheck("feedback", "order_id", "reference", "listings"),
    IntegrityCheck("feedback", "author_id", "reference", "users"),
    IntegrityCheck("feedback", "target_id", "reference", "users"),
    IntegrityCheck("feedback", "rating", "range"),
]
PRIMARY_KEYS = {"users": "user_id", "categories": "category_id", "listings": "item_id"}
CHECKED_TABLES = list(dict.fromkeys(check.table for check in CHECKS))

_VALUE_KEY_COLUMNS = ["check_id", "number", "text"]


def _check_metadata_sql(check: IntegrityCheck) -> str:
    return f"'{check.table}' AS table_name, '{check.column}' AS column_name, '{check.rule}' AS rule"


def _value_struct(check: IntegrityCheck) -> str:
    """Build SQL for the checked value in a common schema, so checks can share one shuffle."""
    is_text = SCHEMAS[check.table][check.column].dataType == TEXT
    number_sql, text_sql = ("0", check.column) if is_text else (check.column, "''")
    return f"struct({CHECKS.index(check)} AS check_id, bigint({number_sql}) AS number, {text_sql} AS text)"


def _extract_checked_values(
    tables: Mapping[str, DataFrame], checks: list[IntegrityCheck]
) -> DataFrame:
    """Extract every row's value for each of ``checks``, dropping nulls, which always pass."""
    value_dfs = []
    for table in CHECKED_TABLES:
        if value_structs := ", ".join(
            _value_struct(c) for c in checks if c.table == table
        ):
            value_dfs.append(
                tables[table].selectExpr(f"inline(array({value_structs}))")
            )
    return union_by_name(value_dfs).dropna()


def find_invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that fails a check, with its number of invalid rows."""

    def count_values(rule: str) -> DataFrame:
        checks = [check for check in CHECKS if check.rule == rule]
        return (
            _extract_checked_values(tables, checks)
            .groupBy(*_VALUE_KEY_COLUMNS)
            .agg(*alias_columns(n_bad="count(*)"))
        )

    def get_parent_keys(parent: str) -> DataFrame:
        check_ids = [
            check_id for check_id, check in enumerate(CHECKS) if check.parent == parent
        ]
        return tables[parent].select(
            *alias_columns(
                check_id=explode(lit(check_ids)), number=PRIMARY_KEYS[parent]
            )
        )

    duplicates = (
        count_values("unique")
        .filter("n_bad > 1")
        .withColumn("n_bad", expr("n_bad - 1"))
    )
    parent_keys = union_by_name(map(get_parent_keys, PRIMARY_KEYS))
    orphaned_keys = count_values("reference").join(
        parent_keys, ["check_id", "number"], "left_anti"
    )
    out_of_range = count_values("range").filter(
        ~col("number").between(LOWEST_RATING, HIGHEST_RATING)
    )
    return union_by_name([duplicates, orphaned_keys, out_of_range])


def integrity_report(
    tables: Mapping[str, DataFrame], invalid_values: DataFrame
) -> DataFrame:
    """Summarize `find_invalid_values` output as one row per check, including passing checks."""

    def count_rows_and_nulls(table: str) -> DataFrame:
        check_structs = ", ".join(
            f"struct({check_id} AS check_id, {_check_metadata_sql(check)}, count(*) AS n_rows,"
            f" count_if({check.column} IS NULL) AS n_null)"
            for check_id, check in enumerate(CHECKS)
            if check.table == table
        )
        return tables[table].selectExpr(f"inline(array({check_structs}))")

    failures = invalid_values.groupBy("check_id").agg(
        *alias_columns(n_bad="sum(n_bad)", n_bad_values="count(*)")
    )
    report = union_by_name(map(count_rows_and_nulls, CHECKED_TABLES)).join(
        failures, "check_id", "left"
    )
    return report.drop("check_id").fillna(0)


def build_quarantine_rows(
    tables: Mapping[str, DataFrame], invalid_values: DataFrame
) -> DataFrame:
    """Return each invalid row as JSON with its failed check; ``n_copies`` counts identical rows.

    For uniqueness checks, one row per duplicated value is excluded from quarantine.
    """

    def get_candidate_rows(table: str) -> DataFrame:
        value_structs = ", ".join(
            _value_struct(check) for check in CHECKS if check.table == table
        )
        df = tables[table].selectExpr(
            "struct(*) AS record", f"inline(array({value_structs}))"
        )
        return lookup(df, invalid_values, _VALUE_KEY_COLUMNS, "left_semi").withColumn(
            "record", to_lossless_json("record")
        )

    metadata_structs = ", ".join(
        f"struct({_check_metadata_sql(check)})" for check in CHECKS
    )
    records = materialize(
        union_by_name(map(get_candidate_rows, CHECKED_TABLES))
        .groupBy(*_VALUE_KEY_COLUMNS, "record")
        .agg(
            *alias_columns(
                n_copies="count(*)", name=f"array({metadata_structs})[check_id]"
            )
        )
    )
    retained = (
        records.filter("name.rule = 'unique'")
        .groupBy(*_VALUE_KEY_COLUMNS)
        .agg(*alias_columns(kept="min(record)"))
    )
    return (
        lookup(records, retained, _VALUE_KEY_COLUMNS, "left")
        .selectExpr(
            "name.*", "record", "n_copies - if(record <=> kept, 1, 0) AS n_copies"
        )
        .filter("n_copies > 0")
    )
