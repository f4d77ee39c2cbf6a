"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.llm import captures, maxscore, mixing, quality, toxicity, warc
from priceloom.llm.corpus import (
    QUALITY_HELD_OUT,
    SHARD_DIMENSIONS,
    SHARDS,
    SOURCE_EXPONENT,
    TOXICITY_HELD_OUT,
    read_table,
    load_training_labels,
)
from priceloom.llm.decontamination import find_contamination
from priceloom.llm.learning import in_fold
from priceloom.llm.license_scan import find_license_spans
from priceloom.llm.license_templates import BASE_PHRASES
from priceloom.llm.secret_scan import BASE_RULES, find_secret_spans
from priceloom.llm.sharding import assign_hilbert_shards
from priceloom.llm.simhash import find_near_duplicate_groups
from priceloom.sources.datasets import repartition_if_few_splits
from priceloom.sources.scratch import create_scratch_folder

_ROW_OVERHEAD_BYTES = 16
_EMBEDDING_SCALE = 256
_QUERY_STRIDE = 50
_NEIGHBOURS = 5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    score = toxicity.toxicity_score("text", toxicity.fit_toxicity(docs, labels))
    scored = repartition_if_few_splits(docs).select(
        "doc_id", "lang", score.alias("score")
    )
    return toxicity.with_rejection_flag(scored, labels).select(
        "doc_id",
        in_fold(*TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and length."""
    text = F.concat_ws("", "text").cast("binary")
    size = (F.length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size")
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), *SHARD_DIMENSIONS
    )
    return assign_hilbert_shards(
        rows, SHARD_DIMENSIONS, SHARDS, ["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vectors = maxscore.quantise_embeddings(
        read_table(spark, data_dir, "embeddings"), _EMBEDDING_SCALE
    )
    return maxscore.top_k(
        vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0), vectors, _NEIGHBOURS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarise each assembled capture."""
    path = (create_scratch_folder(spark, "warc") / "archives").path
    captures.archive_pages(read_table(spark, data_dir, "pages"), path)

    # Replace each response payload with its size and digest immediately after reading it.
    summary = F.concat_ws(
        " ", F.length("payload").cast("string"), F.sha1("payload")
    ).cast("binary")
    payload = F.when(F.col("record_type") == "response", summary).otherwise(
        F.col("payload")
    )
    records = warc.read_records(spark, path).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        payload.alias("payload"),
    )
    parts = F.split(F.col("payload").cast("string"), " ")
    return captures.restore_pages(captures.assemble_captures(records)).select(
        "page_id",
        parts[0].cast("long").alias("payload_bytes"),
        parts[1].alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base rule matches."""
    docs = repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return docs.select("doc_id", find_secret_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the matching items."""
    docs = repartition_if_few_splits(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and pass those above a quantile tuned on the labels."""
    signals_df = quality.extract_signals(
        repartition_if_few_splits(read_table(spark, data_dir, "documents"))
    )
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    ranker = quality.fit_ranker(
        signals_df, quality.build_preference_pairs(signals_df, labels)
    )
    strengths_df = quality.predict_strengths(signals_df, ranker)
    return quality.with_scores(
        strengths_df, quality.find_best_drop_fraction(strengths_df, labels)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document and count the base phrase matches."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{spans_col}.label")), ",")

    matches = find_license_spans(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return matches.withColumn("base", base_spans).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus so each source's share is proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    rates = mixing.compute_repetition_rates(
        docs, mixing.tempered_weights(SOURCE_EXPONENT)
    )
    return mixing.replicate(docs, rates).select(
        "doc.*", "rate", "copies", "copy", "shuffle_key"
    )
