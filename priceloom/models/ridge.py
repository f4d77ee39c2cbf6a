"""Ridge regression on binary features too numerous to collect to the driver every iteration.

`LinearRegression` collects a full-length gradient per iteration. This solver takes the same L-BFGS
steps on the same objective, but keeps its vectors on the executors, partitioned by feature into
*shards*. Shards and *blocks* of rows exchange the values of their shared features via a shuffle.
Each step is computed from the vectors' inner products; only the final model is collected.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEWEST_ROWS_PER_BLOCK = 50_000
_MOST_ROWS_PER_BLOCK = 500_000
_REMEMBERED_STEPS, _COMPARED_LOSSES = 10, 20

# Records are (receiver, (sender, payload)). This sender ID marks the block or shard itself.
_LOCAL_SENDER_ID = -1


def fit_sharded(
    estimator: LinearRegression,
    train_df: DataFrame,
    num_features: int,
    parts: int | None = None,
) -> LinearRegressionModel:
    """Fit the same model as `estimator.fit(train_df)` for an L2 penalty without standardization.

    `train_df` has a `label` and sparse binary `features` of length `num_features`. `parts` is
    the number of blocks and of shards, derived from the row count by default.
    """
    is_weighted = estimator.isSet(estimator.weightCol)
    weight = F.col(estimator.getWeightCol()) if is_weighted else F.lit(1.0)
    features = F.unwrap_udt("features")["indices"].alias("features")
    df = train_df.select(features, "label", weight.alias("weight"))
    label, weight = F.col("label"), F.col("weight")
    row_count, weight_sum, weight_sq_sum, weighted_label_sum, is_constant_label = (
        df.agg(
            F.count("*"),
            F.sum(weight),
            F.sum(weight * weight),
            F.sum(weight * label),
            F.min(label) == F.max(label),
        ).first()
    )

    coefficients = np.zeros(num_features)
    intercept = weighted_label_sum / weight_sum
    if not is_constant_label:
        df = df.withColumn("label", label - intercept)
        bias_correction = 1 - weight_sq_sum / weight_sum**2
        label_std = math.sqrt(
            df.agg(F.sum(weight * label * label)).first()[0]
            / weight_sum
            / bias_correction
        )
        scaled_df = df.withColumns(
            {"label": label / label_std, "weight": weight / weight_sum}
        )
        blocks = _build_blocks(
            scaled_df, parts or _choose_num_partitions(df, row_count)
        )
        try:
            shards = _init_shards(blocks, row_count, bias_correction)
            penalty = estimator.getRegParam() / label_std
            for indices, values, offset in _minimize(
                blocks, shards, penalty, bias_correction / 2, estimator
            ):
                coefficients[indices] = values * label_std
                intercept -= offset * label_std
        finally:
            blocks.unpersist()

    java_class = "org.apache.spark.ml.regression.LinearRegressionModel"
    model_args = (estimator.uid, Vectors.dense(coefficients), float(intercept))
    return LinearRegressionModel(
        LinearRegressionModel._new_java_obj(java_class, *model_args)
    )


def _choose_num_partitions(df: DataFrame, row_count: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, math.ceil(row_count / _FEWEST_ROWS_PER_BLOCK))
    return max(usable_cores, math.ceil(row_count / _MOST_ROWS_PER_BLOCK))


def _build_blocks(df: DataFrame, parts: int) -> RDD:
    """Pack rows into array blocks. Rows index into a block's `features`, ordered by shard."""

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            feature_lists = table["features"].combine_chunks()
            indices = feature_lists.flatten().to_numpy().astype(np.int64)
            keys, inverse = np.unique(
                (indices % parts) << 32 | indices, return_inverse=True
            )
            shard_ids, offsets = np.unique(keys >> 32, return_index=True)
            block = SimpleNamespace(
                features=keys.astype(np.int32),
                shards=shard_ids.tolist(),
                cuts=offsets[1:],
                places=inverse.astype(np.int32),
                lengths=feature_lists.value_lengths().to_numpy(),
                labels=table["label"].to_numpy(),
                weights=table["weight"].to_numpy(),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def deserialize_block(block_id: int, rows: Iterator) -> Iterator:
        return ((block_id, (_LOCAL_SENDER_ID, pickle.loads(row.block))) for row in rows)

    serialized = df.repartition(parts).mapInArrow(serialize_block, "block binary").rdd
    blocks = serialized.mapPartitionsWithIndex(deserialize_block).partitionBy(parts)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _init_shards(blocks: RDD, row_count: int, bias_correction: float) -> RDD:
    """Create shards whose `vectors` are the feature means, a zero solution and its gradient.

    Each feature is scaled to unit standard deviation; constant features are left at 0.
    """

    def compute_block_stats(record: tuple) -> Iterator:
        block_id, (_, block) = record
        per_row = (
            np.ones(len(block.labels)),
            block.weights,
            block.weights * block.labels,
        )
        sums = (_sum_per_feature(block, values) for values in per_row)
        return _scatter_to_shards(
            block_id, block, np.column_stack([block.features, *sums])
        )

    def build_shard(messages: Iterator) -> tuple:
        stats_by_block = dict(sorted(messages))
        indices, *sums = np.concatenate(list(stats_by_block.values())).T
        features, inverse = np.unique(indices.astype(np.int32), return_inverse=True)
        counts, mean, label_sums = (np.bincount(inverse, values) for values in sums)
        scale = (
            np.where(counts < row_count, mean * (1 - mean) / bias_correction, np.inf)
            ** -0.5
        )
        return _LOCAL_SENDER_ID, SimpleNamespace(
            features=features,
            blocks=list(stats_by_block),
            cuts=np.cumsum([len(stats) for stats in stats_by_block.values()])[:-1],
            places=inverse.astype(np.int32),
            scale=scale,
            vectors=np.array([mean, np.zeros_like(mean), -label_sums]) * scale,
        )

    return (
        blocks.flatMap(compute_block_stats)
        .groupByKey(blocks.getNumPartitions())
        .mapValues(build_shard)
    )


def _minimize(
    blocks: RDD,
    shards: RDD,
    penalty: float,
    initial_loss: float,
    estimator: LinearRegression,
) -> list[tuple]:
    """Run L-BFGS and return each shard's features, coefficients and mean prediction offset.

    The driver represents each vector only as a linear combination of the shards' `vectors`,
    and computes inner products from their Gram matrix.
    """
    losses = [initial_loss]
    tolerance = estimator.getTol()
    try:
        gram = _compute_gram_matrix(shards)
        mean, solution, gradient, *history = np.eye(len(gram))
        for _ in range(estimator.getMaxIter()):
            recent = losses[1:][-_COMPARED_LOSSES:]
            has_converged = (
                len(recent) > 1 and recent[0] - recent[-1] <= tolerance * losses[0]
            )
            if (
                has_converged
                or gradient @ gram @ gradient <= max(tolerance * losses[-1], 1e-8) ** 2
            ):
                break
            direction = _lbfgs_direction(gradient, history, gram)
            transform = np.array([mean, solution, gradient, *history, direction])
            previous_shards = shards
            shards = _with_curvature(
                blocks, shards, transform, mean @ gram @ direction, penalty
            )
            gram = _compute_gram_matrix(shards)
            previous_shards.unpersist()

            mean, solution, gradient, *history, direction, grad_delta = np.eye(
                len(gram)
            )
            slope, curvature = (
                gradient @ gram @ direction,
                grad_delta @ gram @ direction,
            )
            initial_step = 1.0 if history else (direction @ gram @ direction) ** -0.5
            step = _wolfe_step(initial_step, -slope / curvature)
            solution, gradient = (
                solution + step * direction,
                gradient + step * grad_delta,
            )
            history = [*history, step * direction, step * grad_delta][
                -2 * _REMEMBERED_STEPS :
            ]
            losses.append(losses[-1] + step * slope + step * step * curvature / 2)

        def extract_coefficients(record: tuple) -> tuple:
            _, (_, shard) = record
            values = solution @ shard.vectors
            return shard.features, values * shard.scale, values @ shard.vectors[0]

        return shards.map(extract_coefficients).collect()
    finally:
        shards.unpersist()


def _lbfgs_direction(
    gradient: np.ndarray, history: list[np.ndarray], gram: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS search direction. `history` alternates steps `s` and gradient deltas `y`."""
    pairs = list(zip(history[::2], history[1::2]))
    direction, alphas = -gradient, []
    for s, y in reversed(pairs):
        alphas.append(s @ gram @ direction / (s @ gram @ y))
        direction = direction - alphas[-1] * y
    for s, y in pairs[-1:]:
        direction = direction * (s @ gram @ y) / (y @ gram @ y)
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction = direction + (alpha - y @ gram @ direction / (s @ gram @ y)) * s
    return direction


def _wolfe_step(step: float, optimal_step: float) -> float:
    """Return the first trial step that reduces the slope's magnitude by at least 10%.

    This is the strong Wolfe curvature condition for a quadratic minimized at `optimal_step`.
    """
    if optimal_step <= 0:
        return optimal_step
    while step < 0.1 * optimal_step:
        step *= 1.5
    while step > 1.9 * optimal_step:
        step = max(optimal_step, step / 10)
    return step


def _with_curvature(
    blocks: RDD, shards: RDD, transform: np.ndarray, mean_shift: float, penalty: float
) -> RDD:
    """Apply `transform` to each shard's vectors and append the Hessian-vector product of the last.

    `mean_shift` is the change in mean prediction along that direction, offset by the intercept.
    """

    def scatter_direction(record: tuple) -> Iterator:
        shard_id, (_, shard) = record
        chunks = np.split(
            (transform[-1] @ shard.vectors * shard.scale)[shard.places], shard.cuts
        )
        return (
            (block_id, (shard_id, chunk))
            for block_id, chunk in zip(shard.blocks, chunks)
        )

    def compute_partials(
        block_id: int, block: SimpleNamespace, direction: np.ndarray
    ) -> Iterator:
        row_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
        pred_deltas = np.bincount(
            row_indices, direction[block.places], len(block.lengths)
        )
        return _scatter_to_shards(
            block_id, block, _sum_per_feature(block, pred_deltas * block.weights)
        )

    def update_shard(
        shard_id: int, shard: SimpleNamespace, sums: np.ndarray
    ) -> Iterator:
        vectors = transform @ shard.vectors
        scale = shard.scale
        raw_grad_delta = np.bincount(shard.places, sums) + penalty * vectors[-1] * scale
        extended = np.vstack(
            [vectors, raw_grad_delta * scale - mean_shift * vectors[0]]
        )
        yield shard_id, (
            _LOCAL_SENDER_ID,
            SimpleNamespace(**vars(shard) | {"vectors": extended}),
        )

    partials = _process_messages(
        blocks, shards.flatMap(scatter_direction), compute_partials, stays=False
    )
    return _process_messages(shards, partials, update_shard, stays=True)


def _process_messages(
    receivers: RDD, messages: RDD, handler: Callable, stays: bool
) -> RDD:
    """Call `handler` on each block or shard with its messages, concatenated in sender order.

    Only the messages are shuffled. Set `stays` if `handler` preserves the partitioning.
    """

    def dispatch(record: tuple) -> Iterator:
        receiver_id, entries = record
        receiver, *chunks = (payload for _, payload in sorted(entries))
        return handler(receiver_id, receiver, np.concatenate([[], *chunks]))

    parts = receivers.getNumPartitions()
    grouped = receivers.union(messages.partitionBy(parts)).groupByKey(parts)
    return grouped.flatMap(dispatch, preservesPartitioning=stays)


def _compute_gram_matrix(shards: RDD) -> np.ndarray:
    """Persist the shards and return the pairwise inner products of their vectors."""
    vectors = (
        shards.persist(StorageLevel.MEMORY_AND_DISK)
        .values()
        .map(lambda entry: entry[1].vectors)
    )
    return vectors.map(lambda matrix: matrix @ matrix.T).sum()


def _sum_per_feature(block: SimpleNamespace, row_values: np.ndarray) -> np.ndarray:
    return np.bincount(block.places, np.repeat(row_values, block.lengths))


def _scatter_to_shards(
    block_id: int, block: SimpleNamespace, feature_values: np.ndarray
) -> Iterator:
    chunks = np.split(feature_values, block.cuts)
    return (
        (shard_id, (block_id, chunk)) for shard_id, chunk in zip(block.shards, chunks)
    )
