"""Corpus table readers and the settings shared by the corpus reports and pipeline.

A data directory stores each table as `<name>.parquet`: `documents` (`doc_id`, `text`, `lang`,
`source`, `n_chars`), `labels` (`doc_id`, `quality`, `toxic`), `benchmark` (`item_id`, `text`),
`pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.llm.learning import in_fold

# (number of folds, fold held out from training to evaluate the classifier)
TOXICITY_HELD_OUT = (3, 1)
QUALITY_HELD_OUT = (5, 0)

SOURCE_EXPONENT = 0.5
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    """Load `doc_id` and `label_col` (as `label`) from `labels`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*held_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))
