"""Helpers for declaring business rules and aggregates as mappings of names to SQL expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def first_match(rules: Mapping[str, str], otherwise: str | None = None) -> Column:
    """Return the label of the first rule whose SQL condition is true; null does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    fallback = "" if otherwise is None else f"ELSE '{otherwise}'"
    return expr(f"CASE {branches} {fallback} END")


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or column with its keyword, for use in ``select`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal from JSON, to avoid sending it to Spark element by element."""
    return from_json(lit(json.dumps(values)), data_type)
