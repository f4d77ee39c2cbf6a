"""Toxicity filtering using a convolutional classifier with per-language thresholds.

The model is trained on a bounded sample of labelled documents. Each text is scored in full
without a shuffle, and thresholds are calibrated on all labelled rows. Scores depend only on the
text. Null text is scored as an empty string, and each input row produces one output row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.convnet import ConvNet, ConvNetConfig, train
from priceloom.llm.learning import clean_labels, sample_labels
from priceloom.llm.texts import map_texts
from priceloom.operators.salting import join_lookup
from priceloom.sources.scratch import job_scratch, materialize

DEFAULT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 64 * 1024 * 1024

_THRESHOLD_STEPS = 100
# Cost, in errors, of each step away from the default. Regularizes languages with few labels.
_PENALTY_PER_STEP = 0.05


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    settings: ConvNetConfig = ConvNetConfig(),
) -> ConvNet:
    """Train the classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

    Label 1 means toxic. The sample is capped at `max_rows` distinct, untruncated texts and
    `max_bytes` in total, and skips texts larger than one eighth of `max_bytes`. If there are no
    labels, the model scores every text 0.5.
    """
    return train(*_sample_training_data(docs, labels, max_rows, max_bytes), settings)


def toxicity_score(text: Column | str, model: ConvNet) -> Column:
    """Return the probability, from 0 to 1, that the text is toxic."""
    return map_texts(text, lambda texts: pa.array(model.scores(texts)), "double")


def fit_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the `threshold` on `score` that minimizes errors for each `lang` with labels.

    Thresholds are multiples of 0.01, regularized towards `default`. Null `lang` is its own group.
    """
    labelled_df = scored_df.select("doc_id", "lang", "score").join(
        clean_labels(labels), "doc_id"
    )
    score_bucket = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = labelled_df.groupBy("lang", score_bucket, "label").count()
    grid = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )

    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("label") == 1)
    errors = F.sum(F.when(is_misclassified, F.col("count")).otherwise(0))
    cost = errors + F.abs(F.col("cut") - default * _THRESHOLD_STEPS) * _PENALTY_PER_STEP
    costs = grid.groupBy("lang", "cut").agg(cost.alias("cost"))
    best_cutoff = F.min_by("cut", F.struct("cost", "cut"))
    return costs.groupBy("lang").agg(
        (best_cutoff / _THRESHOLD_STEPS).alias("threshold")
    )


def with_rejection_flag(
    scored_df: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language `threshold` and a `rejected` flag to rows of `doc_id`, `lang`, `score`.

    Languages without labels use `default`. Existing columns with these names are replaced.
    """
    scored_df = materialize(scored_df.drop("threshold", "rejected"))
    thresholds = fit_language_thresholds(scored_df, labels, default)
    packed_df = scored_df.select("lang", F.struct("*").alias("row"))
    joined_df = join_lookup(
        packed_df, thresholds, ["lang"], F.spark_partition_id(), "left"
    )
    result = joined_df.select(
        "row.*", F.coalesce("threshold", F.lit(default)).alias("threshold")
    )
    return result.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Return the documents that score below their language's threshold, preserving the schema."""
    score = toxicity_score("text", model).alias("score")
    scored_df = docs.select("doc_id", "lang", score, F.struct("*").alias("doc"))
    return (
        with_rejection_flag(scored_df, labels)
        .filter(~F.col("rejected"))
        .select("doc.*")
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect a sample of texts and their labels, ordered deterministically by text hash."""
    text = F.concat_ws("", "text").cast("binary").alias("text")
    with job_scratch():
        sampled_labels = F.broadcast(sample_labels(docs, labels, max_rows))
        examples = materialize(
            docs.select("doc_id", text)
            .join(sampled_labels, "doc_id")
            .filter(F.length("text") <= max_bytes // 8)
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumns({"digest": F.md5("text"), "size": F.length("text")})
        )
        sizes = (
            examples.select("digest", "size")
            .orderBy("digest")
            .limit(max_rows)
            .toArrow()
        )
        digests = sizes["digest"].filter(
            np.cumsum(sizes["size"], dtype=np.int64) <= max_bytes
        )
        max_digest = max(digests.to_pylist(), default="")
        sample = examples.filter(F.col("digest") <= max_digest).toArrow()
    # Sort indices instead of the table to avoid holding a third copy of every text.
    order = pc.sort_indices(sample["digest"]).to_numpy()
    texts = sample["text"].to_pylist()
    return [texts[i] for i in order], sample["label"].to_numpy()[order]
