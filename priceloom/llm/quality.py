"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's strength is a piecewise linear function of its text signals, and one document is
preferred to another with probability `sigmoid(difference of strengths)`. The model is fitted with
logistic loss on the feature differences of a bounded sample of pairs. Strengths are only defined up
to an additive constant, so the pass threshold is a quantile of the strengths of all documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.learning import hash_sample, clean_labels, sample_labels, sigmoid
from priceloom.llm.text_signals import SIGNALS, text_signals
from priceloom.sources.scratch import materialize

MAX_TRAINING_ROWS = 10_000
MAX_PAIRS = 40_000
PASS_SCORE = 0.3

# Sample quantiles of each signal, used as the knots of its piecewise linear function.
_KNOTS = (0, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 1)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
# Histogram bins per unit of strength. Quantiles are computed from the exact bin counts.
_STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear model; each feature ramps from 0 to 1 between two sorted `knots[signal]`."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self, signals: Column | str) -> Column:
        """Compute a document's strength from its `text_signals`."""

        @F.arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                (_build_features(_to_matrix(batch), self.knots) * self.weights).sum(
                    axis=1
                )
            )

        return predict_batch(signals)


def extract_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `signals` for each row, materialized so the texts are read only once.

    Null text is treated as empty. Other columns of `docs` are ignored.
    """
    return materialize(docs.select("doc_id", text_signals("text").alias("signals")))


def build_preference_pairs(
    signals_df: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Build preference pairs of a `winner` with label 1 and a `loser` with label 0.

    Samples at most `max_rows` labelled documents and pairs each at least `pairs_per_doc` times with
    a random document of the opposite label. The result is empty unless both labels are present.
    """
    sample = sample_labels(signals_df, labels, max_rows).toArrow()
    ids = sample["doc_id"]
    is_positive = sample["label"].to_numpy() == 1
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    num_pairs = (
        pairs_per_doc * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    rng = np.random.default_rng(0)
    winner, loser = (
        ids.take(rng.permutation(np.resize(idx, num_pairs))) for idx in class_indices
    )
    return signals_df.sparkSession.createDataFrame(
        pa.table({"winner": winner, "loser": loser})
    )


def fit_ranker(
    signals_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on a hash sample of at most `max_pairs` (`winner`, `loser`) id pairs.

    Pairs with a null or unknown id are ignored; if none remain, all strengths are zero. Rows that
    share an id are deduplicated by taking the minimum `signals` array.
    """
    id_cols = ["winner", "loser"]
    sample = materialize(
        hash_sample(pairs.select(*id_cols).dropna(), id_cols, max_pairs)
    )
    sampled_ids = F.broadcast(
        sample.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    )
    rows = (
        signals_df.join(sampled_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("signals"))
    )
    ids, signals = rows.toArrow().sort_by("doc_id").columns

    index_by_id = {doc_id: i for i, doc_id in enumerate(ids.to_pylist())}
    valid_pairs = (
        pair
        for pair in sample.collect()
        if all(doc_id in index_by_id for doc_id in pair)
    )
    index_pairs = sorted(
        (index_by_id[winner], index_by_id[loser]) for winner, loser in valid_pairs
    )
    winners, losers = np.array(index_pairs, np.int64).reshape(-1, 2).T

    signals = (
        _to_matrix(signals.combine_chunks())
        if index_pairs
        else np.zeros((1, len(SIGNALS)))
    )
    knots = np.quantile(signals, _KNOTS, axis=0).T
    features = _build_features(signals, knots).astype(np.float32)
    return Ranker(knots, _fit_logistic_weights(features[winners] - features[losers]))


def predict_strengths(signals_df: DataFrame, ranker: Ranker) -> DataFrame:
    """Return `doc_id` and `strength` for each row, materialized for downstream reuse."""
    return materialize(
        signals_df.select("doc_id", ranker.strength("signals").alias("strength"))
    )


def find_best_drop_fraction(strengths_df: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of lowest-strength documents to drop that minimises misclassifications.

    Ties resolve to the middle candidate. Returns zero if there are no labels.
    """
    labelled = strengths_df.select("doc_id", "strength").join(
        clean_labels(labels), "doc_id", "left"
    )
    _, counts, positives, negatives = _histogram(
        labelled, F.col("label") == 1, F.col("label") == 0
    )
    if not positives.any() and not negatives.any():
        return 0.0
    errors = np.append(0, np.cumsum(positives - negatives))
    best_splits = np.flatnonzero(errors == errors.min())
    return float(counts[: best_splits[len(best_splits) // 2]].sum() / counts.sum())


def with_scores(
    strengths_df: DataFrame, drop_fraction: float, pass_score: float = PASS_SCORE
) -> DataFrame:
    """Add a `score` in [0, 1] and a `kept` flag that is false for the bottom `drop_fraction`.

    The score is the win probability against a reference strength, calibrated so that the cutoff
    quantile scores exactly `pass_score`. Rows in the same strength bin are kept or dropped together,
    so the split closest to `drop_fraction` is used. Existing columns with these names are replaced.
    """
    bins, counts = _histogram(strengths_df)
    split_index = np.abs(
        np.append(0, counts.cumsum()) - drop_fraction * counts.sum()
    ).argmin()
    # Place the threshold midway between the last dropped bin and the first kept bin.
    midpoints = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2, [0]]
    )
    threshold = midpoints[split_index] / _STEPS_PER_UNIT
    logit = F.col("strength") - float(threshold - np.log(pass_score / (1 - pass_score)))
    scored = strengths_df.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("kept", F.col("score") >= pass_score)


def _histogram(strengths_df: DataFrame, *conditions: Column) -> list[np.ndarray]:
    """Return non-empty strength bins and counts. Size is bounded by the weights, not row count."""
    strength_bin = F.floor(F.col("strength") * _STEPS_PER_UNIT).alias("step")
    counts = strengths_df.groupBy(strength_bin).agg(
        F.count("*"), *map(F.count_if, conditions)
    )
    return [column.to_numpy() for column in counts.toArrow().sort_by("step").columns]


def _fit_logistic_weights(differences: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights on winner-minus-loser feature differences."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + _RIDGE_PENALTY * (weights @ weights) / 2
        )

    weights = np.zeros(differences.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        error_prob = sigmoid(-(differences @ weights))
        scaled = differences * np.sqrt(error_prob * (1 - error_prob))[:, None]
        hessian = scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_prob @ differences - _RIDGE_PENALTY * weights
        ).astype(np.float32)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _build_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    widths = np.where(np.diff(knots) > 0, np.diff(knots), np.inf)
    return (
        ((signals[:, :, None] - knots[:, :-1]) / widths)
        .clip(0, 1)
        .reshape(len(signals), -1)
    )


def _to_matrix(signals: pa.Array) -> np.ndarray:
    return signals.flatten().to_numpy().reshape(-1, len(SIGNALS)).astype(np.float64)
