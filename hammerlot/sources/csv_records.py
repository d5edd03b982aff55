"""Split CSV files into records so that a malformed record does not corrupt others.

After an unclosed quote, a standard CSV parser reads up to the next quote and consumes every record
in between. This module reads files line by line instead. A multiline record spans from one line
with an odd number of quotes to the next such line, and is accepted only if it is well formed.
Otherwise, each of its lines is treated as a separate record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from hammerlot.functions.rules import alias_columns
from hammerlot.session import discard, materialize

# Maximum size of a multiline record. Lines in a larger span are treated as separate records.
MAX_RECORD_BYTES = 64 << 20

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?:[^",\n][^,\n]*+)?+)'


def _strip_trailing_cr(column_name: str) -> Column:
    return regexp_replace(column_name, r"\r\z", "")


def is_well_formed(record: Column, n_fields: int) -> Column:
    """Return whether ``record`` has exactly ``n_fields`` fields and no unclosed quoted field."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z")


def parse_fields(record: Column) -> Column:
    """Split a well-formed record into fields and unquote them. Empty unquoted fields are null."""

    def unquote_field(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return transform(raw_fields, unquote_field)


def _assemble_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Return the assembled ``record`` for each ``span`` that forms a valid multiline record.

    Span n runs from the nth line with an odd number of quotes through the next such line.
    """
    span_window = Window.partitionBy("source_file", "span")
    candidates = (
        lines.withColumn("span", expr("explode(sequence(span - is_odd, span))"))
        .filter("span > 0")
        .withColumn("n_bytes", F.sum(octet_length("line") + 1).over(span_window))
        .filter(col("n_bytes") <= MAX_RECORD_BYTES)
        .groupBy("source_file", "span")
        .agg(
            *alias_columns(
                n_ends="sum(is_odd)",
                lines="sort_array(collect_list(struct(place, line)))",
            )
        )
        .withColumn("record", array_join("lines.line", "\n"))
        .withColumn("record", _strip_trailing_cr("record"))
        .filter((col("n_ends") == 2) & is_well_formed(col("record"), n_fields))
    )
    # Adjacent spans overlap by one line, so keep every other span in each run of well-formed ones.
    run_id_expr = (
        "span - row_number() OVER (PARTITION BY source_file ORDER BY span) AS run"
    )
    run_position_expr = (
        "row_number() OVER (PARTITION BY source_file, run ORDER BY span) AS turn"
    )
    numbered = candidates.selectExpr("*", run_id_expr).selectExpr(
        "*", run_position_expr
    )
    return numbered.filter("turn % 2 = 1").select("source_file", "span", "record")


def read_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Read each raw CSV ``record`` at ``path`` with its ``source_file``, skipping empty lines."""
    cumulative_window = Window.partitionBy("source_file").orderBy("place")
    lines = materialize(
        spark.read.text(path, lineSep="\n")
        .select(
            *alias_columns(
                source_file="_metadata.file_path",
                place="struct(_metadata.file_block_start, monotonically_increasing_id() AS number)",
                line="value",
                is_odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
            )
        )
        .withColumn("span", F.sum("is_odd").over(cumulative_window))
    )
    multiline_records = materialize(_assemble_multiline_records(lines, n_fields))
    single_lines = lines.join(multiline_records, ["source_file", "span"], "left_anti")
    single_lines = single_lines.withColumn("span", expr("span - is_odd"))
    single_lines = single_lines.join(
        multiline_records, ["source_file", "span"], "left_anti"
    )
    records = single_lines.select(
        "source_file", _strip_trailing_cr("line").alias("record")
    )
    records = materialize(
        records.filter("record != ''").unionByName(multiline_records.drop("span"))
    )
    discard(lines, multiline_records)
    return records
