"""Reference implementations of each job in plain DuckDB SQL, not optimized for scale.

The queries live in the ``sql`` directories next to the jobs. They are a concise specification of
each job's output, and the tests compare the jobs against them. In a SQL file, ``:as_of`` expands to
the reporting time, and ``{{name}}`` or ``{{name 7 days earlier}}`` includes another file as a
subquery.
"""

import re
from datetime import datetime, timedelta
from importlib.resources import files

from hammerlot.functions.times import as_utc
from hammerlot.plans.site import DEFAULT_AS_OF
from hammerlot.sources.schemas import INPUTS, TIME

SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for package in ("hammerlot.plans", "hammerlot.streaming")
    for path in (files(package) / "sql").iterdir()
}

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\d+) days earlier)?\}\}")


def _expand_template(template: str, as_of: datetime) -> str:
    def expand_include(match: re.Match) -> str:
        include_as_of = as_of - timedelta(days=int(match[2] or 0))
        return f"(\n{_expand_template(SQL_FILES[match[1]].read_text(), include_as_of)})"

    timestamp = f"TIMESTAMP '{as_utc(as_of).replace(tzinfo=None)}'"
    return _INCLUDE_PATTERN.sub(expand_include, template.replace(":as_of", timestamp))


def _utc_table_sql(table: str) -> str:
    """Build a CTE for ``table`` with naive UTC timestamps, independent of the session time zone."""
    columns = (
        (
            f"make_timestamp(epoch_us({field.name})) AS {field.name}"
            if field.dataType == TIME
            else field.name
        )
        for field in INPUTS[table]
    )
    return f"{table} AS (SELECT {', '.join(columns)} FROM {table})"


def render_sql(template: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    """Render ``template`` as a self-contained query over views named after the input tables."""
    body = _expand_template(template, as_of)
    input_ctes = ",\n".join(
        _utc_table_sql(table) for table in INPUTS if re.search(rf"\b{table}\b", body)
    )
    return f"WITH {input_ctes}\nSELECT * FROM (\n{body})"


def render_job_sql(job_name: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    """Render the self-contained reference query for ``job_name``."""
    return render_sql(SQL_FILES[job_name].read_text(), as_of)
