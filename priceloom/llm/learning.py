"""Shared classifier utilities: label cleaning, deterministic sampling and the sigmoid function."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.sources.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    Null ids belong to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one binary `label` per `doc_id`, resolving conflicts to 1.

    Rows with a null id or a label other than 0 or 1 are dropped.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return cleaned labels for at most `max_rows` documents in `docs`, sampled by id hash."""
    matched = clean_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return hash_sample(materialize(matched), ["doc_id"], max_rows)


def hash_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes, ordered by hash.

    A loose hash prefilter stops every task from sending `max_rows` rows to the final merge.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2**53
    candidates = df.filter(uniform * df.count() < 2 * max_rows + 100)
    return candidates.orderBy(uniform, *key_cols).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
