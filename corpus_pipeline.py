"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the data directory
with the auxiliary tables. All but the last preserve their input columns. Handling of nulls,
empty texts and duplicate rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.llm import corpus, mixing
from priceloom.llm.decontamination import drop_contaminated
from priceloom.llm.sharding import assign_hilbert_shards
from priceloom.llm.simhash import drop_near_duplicates
from priceloom.llm.toxicity import drop_toxic, fit_toxicity
from priceloom.sources.scratch import job_scratch, create_scratch_folder


def screen_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    labels = corpus.load_training_labels(
        spark, sf_dir, "toxic", corpus.TOXICITY_HELD_OUT
    )
    model = fit_toxicity(corpus.read_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(docs, model, labels)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size."""
    rates = mixing.compute_repetition_rates(
        docs, mixing.tempered_weights(corpus.SOURCE_EXPONENT)
    )
    return mixing.replicate(docs, rates).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards along a Hilbert curve, adding `curve_index`, `shard` and `slot`."""
    tie_breakers = [F.xxhash64("text"), "doc_id"]
    return assign_hilbert_shards(
        docs, corpus.SHARD_DIMENSIONS, corpus.SHARDS, tie_breakers
    )


STAGES = [
    ("toxicity", screen_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch folder.

    A stage's intermediate output is deleted as soon as the next stage completes.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with job_scratch():
            stage(spark, docs, sf_dir).write.parquet((folder / "docs").path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet((folder / "docs").path)
        previous_folder = folder
    return docs
