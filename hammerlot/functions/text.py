"""Text predicates and normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    to_json,
    translate,
    when,
)

WHITE_SPACE = " \t\r\n"
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_blank_sql(column: str) -> str:
    """Return a SQL predicate: ``column`` is null, empty, or only spaces, tabs and line breaks."""
    return f"coalesce(btrim({column}, {WHITE_SPACE!r}), '') = ''"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of letters or digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def to_lossless_json(record: Column | str) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": ISO_MICROSECONDS,
        "timeZone": "UTC",
    }
    return to_json(record, options)


def normalize_nfkc(text: Column) -> Column:
    """Normalize to Unicode NFKC, which maps full-width letters, ligatures, etc. to plain forms.

    Spark has no built-in for this. ASCII is already normalized, so only other text goes to the UDF.
    """

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFKC", value), na_action="ignore"
        )

    return coalesce(normalize(when(octet_length(text) > length(text), text)), text)


def normalize_name(name: Column) -> Column:
    """Apply NFKC, ASCII lowercasing and trimming so that lookalike names compare equal."""
    return btrim(ascii_lower(normalize_nfkc(name)), lit(WHITE_SPACE))
