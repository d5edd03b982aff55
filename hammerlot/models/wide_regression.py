"""Model-parallel ridge and logistic regression with low per-process memory use.

Spark's estimators keep over twenty full weight vectors on the driver, and transfer two more through
it in each iteration. Above `MAX_CENTRAL_WEIGHTS`, this module therefore minimizes the same loss
with the same algorithm, but partitions the examples into blocks and the weights into shards. Each
shard sends each block the weights it needs and receives their gradient. Only the final weights are
collected to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, count, unwrap_udt

from hammerlot.models.descent import HISTORY_SIZE, Point, minimize
from hammerlot.session import apply_runtime_defaults, get_shared_folder
from hammerlot.sources.files import TemporaryFolder

MAX_CENTRAL_WEIGHTS = 60_000

# Maximum number of examples per block and weights per shard.
PART_SIZE = 2**17

# Checkpoint the shards at this interval to truncate their lineage.
CHECKPOINT_INTERVAL = 16

# Sentinel sender ID that sorts a block or shard ahead of its incoming messages.
_LOCAL_KEY = -1

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _logistic_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    normalizer = np.logaddexp(0, margins)
    return normalizer - labels * margins, np.exp(margins - normalizer) - labels


def _squared_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (margins - labels) ** 2 / 2, margins - labels


class _Problem(NamedTuple):
    """Optimization settings. The intercept is the weight of a final feature that is always 1."""

    loss: Loss
    penalty: float
    first_intercept: float
    n_examples: int
    shard_bounds: np.ndarray


class _ExampleBlock(NamedTuple):
    """Training examples as sparse rows; ``columns`` indexes into the sorted ``features`` array."""

    labels: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_shard(
        self, problem: _Problem, feature_values: np.ndarray
    ) -> list[np.ndarray]:
        return np.split(
            feature_values, np.searchsorted(self.features, problem.shard_bounds[1:-1])
        )


class _FeatureShard(NamedTuple):
    """Optimizer state for a feature range. ``position`` and ``basis`` are in standardized space."""

    used_by_block: list[np.ndarray]
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    position: np.ndarray
    basis: np.ndarray
    value: float = 0.0


def _build_block(batches: Iterable[pa.RecordBatch]) -> _ExampleBlock:
    chunks = [[np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0)]]
    for labels, indices, values in (batch.columns for batch in batches):
        chunks.append(
            [labels, indices.value_lengths(), indices.flatten(), values.flatten()]
        )
    labels, lengths, indices, values = map(np.concatenate, zip(*chunks, strict=True))
    features, columns = np.unique(indices, return_inverse=True)
    return _ExampleBlock(labels, lengths, features, columns.astype(np.int32), values)


def _serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"block": [pickle.dumps(_build_block(batches))]})


def _deserialize_block(row: Row | None) -> tuple[int, _ExampleBlock]:
    return _LOCAL_KEY, pickle.loads(row.block) if row else _build_block([])


def _compute_moments(problem: _Problem, block: _ExampleBlock) -> Iterator[tuple]:
    """Return the block's row count, features, means and sums of squared deviations per shard."""
    n_rows = len(block.labels)
    means = np.bincount(block.columns, block.values) / max(n_rows, 1)
    sum_squares = np.bincount(block.columns, (block.values - means[block.columns]) ** 2)
    sum_squares = sum_squares + (n_rows - np.bincount(block.columns)) * means**2
    splits = (
        block.by_shard(problem, values)
        for values in (block.features, means, sum_squares)
    )
    return ((n_rows, *shard_stats) for shard_stats in zip(*splits, strict=True))


def _init_shard(problem: _Problem, number: int, moments: list[tuple]) -> _FeatureShard:
    start, end = problem.shard_bounds[number : number + 2].tolist()
    means, sum_squares, position = np.zeros((3, end - start))
    for n_rows, features, block_means, _ in moments:
        means[features - start] += block_means * n_rows / problem.n_examples
    for n_rows, features, block_means, block_sum_squares in moments:
        mean_deltas = -means
        mean_deltas[features - start] += block_means
        sum_squares += n_rows * mean_deltas**2
        sum_squares[features - start] += block_sum_squares
    stddevs = np.sqrt(sum_squares / (problem.n_examples - 1))
    # Features that are constant up to rounding error get zero weight.
    scales = 1 / np.where(stddevs > 1e-10 * abs(means), stddevs, np.inf)
    penalties = np.full(end - start, problem.penalty)
    if end == problem.shard_bounds[-1]:
        means[-1], scales[-1], penalties[-1], position[-1] = (
            0,
            1,
            0,
            problem.first_intercept,
        )
    used_by_block = [features - start for _, features, _, _ in moments]
    return _FeatureShard(
        used_by_block, means, scales, penalties, position, np.empty((0, end - start))
    )


def _scatter_weights(step: np.ndarray, shard: _FeatureShard) -> Iterator[tuple]:
    """Return the weights each block needs after ``step``, along with the mean-centering offset."""
    weights = (shard.position + step @ shard.basis) * shard.scales
    offset = weights @ shard.means
    return ((weights[indices], offset) for indices in shard.used_by_block)


def _compute_gradients(
    problem: _Problem, block: _ExampleBlock, received: list[tuple]
) -> list[tuple]:
    """Return the block's partial gradient, residual sum and share of the loss for each shard."""
    weights, offsets = zip(*received, strict=True)
    terms = block.values * np.concatenate(weights)[block.columns]
    margins = np.add.reduceat(terms, np.cumsum(block.lengths) - block.lengths) - sum(
        offsets
    )
    losses, residuals = problem.loss(margins, block.labels)
    gradient = np.bincount(
        block.columns, block.values * np.repeat(residuals, block.lengths)
    )
    totals = residuals.sum(), losses.sum() / len(received)
    return [
        (shard_gradient, *totals)
        for shard_gradient in block.by_shard(problem, gradient)
    ]


def _update_shard(
    problem: _Problem, step: np.ndarray, shard: _FeatureShard, received: list[tuple]
) -> _FeatureShard:
    block_gradients, residual_sums, losses = zip(*received, strict=True)
    delta = step @ shard.basis
    weights = (shard.position + delta) * shard.scales
    gradient = -sum(residual_sums) * shard.means
    for indices, block_gradient in zip(
        shard.used_by_block, block_gradients, strict=True
    ):
        gradient[indices] += block_gradient
    gradient = (
        gradient / problem.n_examples + shard.penalties * weights
    ) * shard.scales
    history = (
        [delta, gradient - shard.basis[0], *shard.basis[1:]] if len(shard.basis) else []
    )
    return shard._replace(
        position=shard.position + delta,
        basis=np.array([gradient, *history[: 2 * HISTORY_SIZE]]),
        value=sum(losses) / problem.n_examples + shard.penalties @ weights**2 / 2,
    )


def _shard_to_point(shard: _FeatureShard) -> Point:
    return Point(shard.value, shard.basis @ shard.basis.T)


def _finalize_weights(shard: _FeatureShard) -> tuple[np.ndarray, float]:
    weights = shard.position * shard.scales
    return weights, weights @ shard.means


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _exchange_messages(
    senders: RDD, send: Callable, receivers: RDD, receive: Callable
) -> RDD:
    """Send each receiver one message per sender, in sender order. Only messages are shuffled."""

    def emit_messages(record: tuple) -> Iterator[tuple]:
        sender_id, (_, sender) = record
        return (
            (receiver_id, (sender_id, message))
            for receiver_id, message in enumerate(send(sender))
        )

    def deliver_messages(records: Iterator[tuple]) -> tuple[int, Any]:
        receiver, *messages = (
            payload for _, payload in sorted(records, key=lambda record: record[0])
        )
        return _LOCAL_KEY, receive(receiver, messages)

    n_partitions = receivers.getNumPartitions()
    messages = senders.flatMap(emit_messages).partitionBy(n_partitions)
    return (
        receivers.union(messages).groupByKey(n_partitions).mapValues(deliver_messages)
    )


def _collect_summaries(rdd: RDD, summarize: Callable) -> Iterator[tuple]:
    """Collect each partition's summary and return one tuple per field, in partition order."""
    return zip(*rdd.map(lambda record: summarize(record[1][1])).collect(), strict=True)


class _ShardedLoss:
    """A distributed `Objective`. Block ``n`` and shard ``n`` are stored in partition ``n``."""

    def __init__(self, problem: _Problem, examples: DataFrame):
        spark = examples.sparkSession
        n_partitions = len(problem.shard_bounds) - 1
        self._problem, self._n_steps = problem, 0
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        self._blocks = _persist(
            examples.repartition(n_partitions)
            .mapInArrow(_serialize_block, "block binary")
            .rdd.mapPartitionsWithIndex(lambda n, rows: [(n, next(rows, None))])
            .partitionBy(n_partitions)
            .mapValues(_deserialize_block)
        )
        shard_ids = spark.sparkContext.parallelize(
            [(n, (_LOCAL_KEY, n)) for n in range(n_partitions)], 1
        )
        self._shards = self._attempted = _persist(
            _exchange_messages(
                self._blocks,
                partial(_compute_moments, problem),
                shard_ids.partitionBy(n_partitions),
                partial(_init_shard, problem),
            )
        )

    def attempt(self, step: np.ndarray) -> Point:
        if self._attempted is not self._shards:
            self._attempted.unpersist()
        problem, shards = self._problem, self._shards
        gradients = _exchange_messages(
            shards,
            partial(_scatter_weights, step),
            self._blocks,
            partial(_compute_gradients, problem),
        )
        self._attempted = _persist(
            _exchange_messages(
                gradients, iter, shards, partial(_update_shard, problem, step)
            )
        )
        return Point(*map(sum, _collect_summaries(self._attempted, _shard_to_point)))

    def accept(self) -> None:
        self._shards.unpersist()
        self._shards = shards = self._attempted
        self._n_steps += 1
        if self._n_steps % CHECKPOINT_INTERVAL == 0:
            shards.saveAsPickleFile(path := f"{self._folder.path}/{self._n_steps}")
            checkpointed = shards.context.pickleFile(path).partitionBy(
                shards.getNumPartitions()
            )
            self._shards = self._attempted = _persist(checkpointed)
            shards.unpersist()

    def solution(self) -> tuple[np.ndarray, float]:
        """Return the weights and intercept on the original feature scale."""
        shard_weights, offsets = _collect_summaries(self._shards, _finalize_weights)
        weights = np.concatenate(shard_weights)
        return weights[:-1], float(weights[-1] - sum(offsets))

    def close(self) -> None:
        for rdd in (self._blocks, self._shards, self._attempted):
            rdd.unpersist()
        self._folder.discard()


class WideRegression(Estimator):
    """Estimator that fits ``learner`` on sparse vectors whose size is in the schema metadata.

    ``learner`` must use an intercept and L2 regularization, with standardization disabled.
    """

    def __init__(self, learner: LinearRegression | LogisticRegression):
        super().__init__()
        self.learner = learner

    def _fit(self, dataset: DataFrame) -> Model:
        learner = self.learner
        spark = dataset.sparkSession
        features = learner.getFeaturesCol()
        label = col(learner.getLabelCol())
        n_features = dataset.schema[features].metadata["ml_attr"]["num_attrs"]
        if n_features <= MAX_CENTRAL_WEIGHTS:
            return learner.fit(dataset)
        n_examples, mean, stddev = dataset.agg(
            count("*"), avg(label), F.stddev(label)
        ).first()
        # Spark handles a constant label without iterating.
        if not stddev:
            return learner.fit(dataset)

        if isinstance(learner, LogisticRegression):
            loss = _logistic_loss
            label_offset = 0
            label_scale = 1
            intercept = math.log(mean / (1 - mean))
        else:
            loss = _squared_loss
            label_offset = mean
            label_scale = stddev
            intercept = 0
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            max(n_examples, n_features) // PART_SIZE + 1,
        )
        bounds = np.arange(n_partitions + 1) * (n_features + 1) // n_partitions
        problem = _Problem(
            loss, learner.getRegParam() / label_scale, intercept, n_examples, bounds
        )
        examples = dataset.select(
            ((label - label_offset) / label_scale).alias("label"),
            array_append(unwrap_udt(features)["indices"], n_features).alias("indices"),
            array_append(unwrap_udt(features)["values"], 1.0).alias("values"),
        )
        apply_runtime_defaults(spark)
        with closing(_ShardedLoss(problem, examples)) as objective:
            initial_point = objective.attempt(np.empty(0))
            objective.accept()
            minimize(objective, initial_point, learner.getMaxIter(), learner.getTol())
            weights, intercept = objective.solution()
        return self._model(
            weights * label_scale, intercept * label_scale + label_offset
        )

    def _model(self, weights: np.ndarray, intercept: float) -> Model:
        """Build a native Spark ML model, so both training paths save and score the same way."""
        learner = self.learner
        class_name = f"{learner._java_obj.getClass().getName()}Model"
        java_model = learner._new_java_obj(
            class_name, learner.uid, Vectors.dense(weights), intercept
        )
        return learner._copyValues(learner._create_model(java_model))
