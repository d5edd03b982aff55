"""Corpus mixing by iterative proportional fitting (raking), using only DataFrame operations.

Token counts are aggregated into cells, one per combination of the target dimensions, such as
source, language and topic. Cell weights are then scaled to match each dimension's marginals in
turn, repeating until convergence (Deming and Stephan, 1940). A cell's weight, capped at 1, is the
sampling probability of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hammerlot.functions.rules import collection_literal
from hammerlot.llm.steps import stored_steps
from hammerlot.session import discard, materialize_with_metrics

# Lowercase keywords used to infer a topic when the corpus has no topic column.
TOPIC_KEYWORDS = {
    "commerce": ("auction", "price", "shipping", "discount"),
    "contact": ("@", "phone", "address"),
    "legal": ("license", "copyright", "rights reserved", "court"),
    "science": ("theorem", "experiment", "hypothesis"),
    "software": ("token", "http", "function", "import "),
}
GENERAL_TOPIC = "general"

# Cell tables up to this size are raked in one task and broadcast. Larger ones are shuffled, with
# the same result.
MAX_SMALL_CELLS = 100_000
_SWEEPS_PER_STEP = 8
_MAX_WEIGHT, _MIN_WEIGHT = 1e9, 1e-30


@dataclass(frozen=True)
class TemperatureTarget:
    """Temperature sampling target: weights each value by its share raised to ``exponent``."""

    exponent: float


type Target = Mapping[str, float] | TemperatureTarget


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keyword matches in ``text``.

    Ties go to the first topic listed. Returns `GENERAL_TOPIC` if no keyword matches.
    """

    def select_best_topic(lower_text: Column) -> Column:
        match_counts = {GENERAL_TOPIC: lit(0)} | {
            topic: reduce(
                add, (lower_text.contains(phrase).cast("int") for phrase in phrases)
            )
            for topic, phrases in keywords.items()
        }
        candidates = (
            struct(
                n.alias("hits"), lit(-index).alias("rank"), lit(topic).alias("topic")
            )
            for index, (topic, n) in enumerate(match_counts.items())
        )
        return array_max(array(*candidates))["topic"]

    return transform(array(lower(coalesce(text, lit("")))), select_best_topic)[0]


def _target_weight(dim_col: str, target: Target) -> Column:
    """Return the unnormalised weight that ``target`` assigns to the value in ``dim_col``."""
    if isinstance(target, TemperatureTarget):
        return F.pow(F.sum("tokens").over(Window.partitionBy(dim_col)), target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights must not be negative.")
    weights = collection_literal(dict(target), "map<string, double>")
    return coalesce(try_element_at(weights, col(dim_col)), lit(0.0))


def _run_raking_sweep(cells: DataFrame, marginals: Mapping[str, Column]) -> DataFrame:
    """Scale the weights to each dimension's target marginals once, in reverse dimension order.

    A cell's contribution is capped at its available tokens.
    """
    for dim_col, marginal in reversed(marginals.items()):
        expected_tokens = F.sum(expr("tokens * least(weight, 1)")).over(
            Window.partitionBy(dim_col)
        )
        scaled = col("weight") * try_divide(marginal, expected_tokens)
        clamped = least(greatest(scaled, lit(_MIN_WEIGHT)), lit(_MAX_WEIGHT))
        cells = cells.withColumn("weight", clamped)
    return cells


def _calibrate(
    docs: DataFrame,
    dimensions: Sequence[tuple[Column, Target]],
    tokens: Column,
    fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, bool]:
    """Rake the cell weights until they converge.

    Returns the ``tokens`` and ``probability`` of each cell whose targets are all positive, and
    whether that table is small enough to broadcast.
    """
    dim_cols = [f"cell_{i}" for i in range(len(dimensions))]
    dim_exprs = [
        value.cast("string").alias(dim_cols[i])
        for i, (value, _) in enumerate(dimensions)
    ]
    cell_counts, corpus_metrics = materialize_with_metrics(
        docs.groupBy(*dim_exprs)
        .agg(F.sum(tokens).alias("tokens"))
        .filter("tokens > 0"),
        cells=count("*"),
        tokens=F.sum("tokens"),
    )
    is_small = corpus_metrics["cells"] <= MAX_SMALL_CELLS

    def coalesce_if_small(cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if is_small else cells

    cell_targets = coalesce_if_small(cell_counts).withColumn(
        "weight", lit(float(fraction))
    )
    for name, (_, target) in zip(dim_cols, dimensions, strict=True):
        cell_targets = cell_targets.withColumns(
            {
                f"{name}_wanted": _target_weight(name, target),
                f"{name}_cells": count("*").over(Window.partitionBy(name)),
            }
        )
    current_cells, weight_totals = materialize_with_metrics(
        cell_targets,
        **{name: expr(f"sum({name}_wanted / {name}_cells)") for name in dim_cols},
    )
    discard(cell_counts)
    budget = fraction * (corpus_metrics["tokens"] or 0)
    marginals = {
        name: col(f"{name}_wanted") * (budget / (weight_totals[name] or 1))
        for name in dim_cols
    }

    has_positive_targets = reduce(
        and_, (marginal > 0 for marginal in marginals.values())
    )
    for _ in range(0, max_sweeps, _SWEEPS_PER_STEP):
        cells = (
            coalesce_if_small(current_cells)
            .filter(has_positive_targets)
            .withColumn("before", expr("least(weight, 1)"))
        )
        for _ in range(_SWEEPS_PER_STEP):
            cells = _run_raking_sweep(cells, marginals)
        raked_cells, step_metrics = materialize_with_metrics(
            cells.withColumn("probability", expr("least(weight, 1)")),
            moved=expr("coalesce(sum(tokens * abs(probability - before)), 0)"),
        )
        discard(current_cells)
        current_cells = raked_cells
        if step_metrics["moved"] <= tolerance * budget:
            return current_cells.select(*dim_cols, "tokens", "probability"), is_small
    raise RuntimeError(f"The weights did not settle within {max_sweeps} sweeps.")


def sample_to_targets(
    docs: DataFrame,
    dimensions: Sequence[tuple[Column, Target]],
    tokens: Column,
    fraction: float,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Sample about ``fraction`` of all ``tokens``, matching each dimension's target marginals.

    Each dimension pairs a column with a target: a value-to-weight mapping or a `TemperatureTarget`.
    Returns the sampled rows with all input columns plus ``probability``, which overwrites any
    existing column of that name. Sampling hashes ``seed`` with ``doc_id``, or with ``text`` if the
    id is null, so it is deterministic and duplicate rows are kept or dropped together.

    Sampling is without replacement: a value with too few tokens contributes all of them. If targets
    conflict, the earlier dimension takes precedence. `TemperatureTarget` treats null as a separate
    value, while a mapping gives weight 0 to nulls and unlisted values. Cells with no tokens are
    excluded. Raking converges once a step reallocates at most ``tolerance`` of the token budget,
    and raises `RuntimeError` if it does not converge within ``max_sweeps``.
    """
    if not dimensions or not 0 < fraction <= 1:
        raise ValueError(
            "Mixing needs a dimension, and a fraction above 0 and up to 1."
        )
    with stored_steps(docs.sparkSession):
        cells, is_small = _calibrate(
            docs, dimensions, tokens, fraction, tolerance, max_sweeps
        )
    dim_cols = cells.columns[: len(dimensions)]
    cells = cells.select(
        array(*dim_cols).alias("cell"), col("probability").alias("chance")
    )
    # Compute the join key once and hold it in "probability", which is overwritten after the join.
    cell_key = array(*(value.cast("string") for value, _ in dimensions))
    keyed_docs = docs.withColumn("probability", cell_key)
    row_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    uniform_draw = shiftrightunsigned(row_hash, 11) / float(1 << 53)
    return (
        keyed_docs.join(
            broadcast(cells) if is_small else cells,
            keyed_docs["probability"] == cells["cell"],
        )
        .filter(uniform_draw < cells["chance"])
        .withColumn("probability", cells["chance"])
        .drop(cells["cell"], cells["chance"])
    )
