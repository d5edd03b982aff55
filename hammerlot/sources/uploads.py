"""Read and write bulk CSV uploads: UTF-8, a header row, and quotes escaped by doubling.

An empty unquoted field is null and ``""`` is an empty string. Strings are never trimmed. Timestamps
are ISO 8601, in UTC unless they include an offset. Fields may span lines, so each file's lines are
ordered by a single task: split large uploads into many files for parallelism.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructField

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.text import ISO_MICROSECONDS, WHITE_SPACE, to_lossless_json
from hammerlot.operators.joins import flag_key_exists
from hammerlot.session import materialize
from hammerlot.sources.csv_records import parse_fields, is_well_formed, read_records
from hammerlot.sources.schemas import ID, INT, PRICE, SCHEMAS, TEXT, TIME

CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Formats checked before casting. A cast alone would round 1.005 and accept 2024 as a timestamp.
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
FIELD_PATTERNS = {
    ID: r"[+-]?\d+",
    INT: r"[+-]?\d+",
    PRICE: r"[+-]?\d+(\.\d{1,2}0*)?",
    TIME: rf"{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d(:\d\d)?)?",
}

# Sentinel ``bad_field`` values for a malformed record (unclosed quote or wrong field count), and
# for all records in a file whose header is missing or does not match the expected columns.
WHOLE_RECORD = "(record)"
WHOLE_FILE = "(header)"

BYTE_ORDER_MARK = "\ufeff"


def write_upload(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files that round-trip losslessly through `read_upload`."""
    df.write.options(**CSV_DIALECT, header=True, timestampFormat=ISO_MICROSECONDS).csv(
        path
    )


def _cast_field(field: StructField) -> Column:
    """Cast a raw field to its declared type, returning null if it cannot be parsed."""
    if field.dataType == TEXT:
        return col(f"raw.{field.name}")
    trimmed = btrim(f"raw.{field.name}", lit(WHITE_SPACE))
    well_formed = when(trimmed.rlike(f"^{FIELD_PATTERNS[field.dataType]}$"), trimmed)
    if field.dataType == TIME:
        well_formed = regexp_replace(well_formed, f"^{_LOCAL_TIME_PATTERN}$", "$0Z")
    return well_formed.try_cast(field.dataType)


def _read_raw_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read string fields into ``raw``, setting ``has_header`` if the file's header is valid."""
    record, values = col("record"), col("values")
    header_candidate = btrim(
        array_join(values, ","), lit(BYTE_ORDER_MARK + WHITE_SPACE)
    )
    records = (
        read_records(spark, path, len(columns))
        .withColumn(
            "values", when(is_well_formed(record, len(columns)), parse_fields(record))
        )
        .select(
            "source_file",
            *alias_columns(
                raw=struct(
                    *(values[index].alias(name) for index, name in enumerate(columns))
                ),
                misshapen=when(values.isNull(), record),
                is_header=header_candidate.eqNullSafe(",".join(columns)),
            ),
        )
    )
    records = materialize(records)
    files_with_header = records.filter("is_header").select("source_file").distinct()
    data_rows = records.filter("NOT is_header")
    return flag_key_exists(
        data_rows, "source_file", files_with_header, "source_file", "has_header"
    )


def read_upload(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read all CSV records at ``path`` with the schema of ``table``, without failing on bad ones.

    Unparseable fields become null, and ``bad_field`` and ``bad_text`` identify the first one.
    ``status`` is ``loaded`` or ``quarantined``; quarantined rows are kept as JSON in ``record``.
    """
    schema = SCHEMAS[table]
    parsed = _read_raw_records(spark, path, schema.names).withColumns(
        {field.name: _cast_field(field) for field in schema}
    )
    error_cases = [
        f"WHEN NOT has_header THEN array('{WHOLE_FILE}', NULL)",
        f"WHEN misshapen IS NOT NULL THEN array('{WHOLE_RECORD}', misshapen)",
        *(
            f"WHEN {name} IS NULL AND raw.{name} IS NOT NULL THEN array('{name}', raw.{name})"
            for name in schema.names
        ),
    ]
    return parsed.withColumn("fault", expr(f"CASE {' '.join(error_cases)} END")).select(
        *schema.names,
        *alias_columns(
            status="if(fault IS NULL, 'loaded', 'quarantined')",
            bad_field="fault[0]",
            bad_text="fault[1]",
            record=when(col("fault").isNotNull(), to_lossless_json("raw")),
        ),
        "source_file",
    )
