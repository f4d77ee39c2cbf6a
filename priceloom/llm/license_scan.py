"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. A match
votes for its diagonal: its document position minus its template position. An exact copy puts all
its votes on one diagonal, while each inserted or deleted word shifts later votes to an adjacent
one, so nearby diagonals are merged before a span is verified.

Document text is read once and never shuffled. The scan emits only matches and one row per document.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceloom.llm.license_templates import TEMPLATES, LicenseTemplate
from priceloom.sources.scratch import materialize_lookup, materialize

GRAM_WORDS = 3
MAX_SHIFT = 6

_DOC_TEMPLATE_KEY = ("doc", "template")


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted, verified license `spans` for each input row.

    Each span has a zero-based `first_word` and exclusive `end_word`, a `template` index, that
    template's `label`, and a `score` from 0 to 1 (Dice coefficient: twice the shared word count
    over the combined length of span and template). Diagonals up to `max_shift` apart are merged,
    except for exact-match templates, where each occurrence is a separate span.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased; null text has
    no words. Rows with a null or duplicate id each get the spans of their own text. Other columns
    are ignored.
    """
    ngrams = materialize_lookup(
        _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    )
    widths = sorted(ngrams.agg(F.collect_set(F.size("gram"))).first()[0]) or [1]
    # Keep each document's first row even if unmatched, so every document appears in the output.
    joined = _build_document_ngrams(docs, widths).join(ngrams, "hash", "left")
    is_match = F.col("gram") == F.slice("ahead", 1, F.size("gram"))
    positions = F.when(is_match, F.col("places")).alias("places")
    scanned = joined.filter(F.col("is_first") | F.col("gram").isNotNull())
    scanned = materialize(
        scanned.select("doc", "n_words", "is_first", "word", positions)
    )

    votes = scanned.select("doc", "word", F.inline("places"))
    spans = _verified(_merge_diagonals(votes, max_shift))
    doc_spans = spans.groupBy("doc").agg(
        F.array_sort(F.collect_list("span")).alias("spans")
    )
    result = scanned.filter("is_first").join(doc_spans, "doc", "left")
    return result.select(
        "doc.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def tokenize(text: Column | str) -> Column:
    """Split text into an array of words, lowercasing ASCII letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowercased = F.translate(F.concat_ws("", text), letters.upper(), letters)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return each distinct `gram` with its `hash` and template positions (`places`).

    A template shorter than `ngram_size` produces a single n-gram.
    """
    specs = F.lit(json.dumps([template._asdict() for template in templates]))
    specs = F.from_json(
        specs, "array<struct<label: string, text: string, min_score: double>>"
    )
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(specs).alias("template", "own")
    )
    df = df.select("template", "own.*", tokenize("own.text").alias("words"))
    length = F.size("words")
    width = F.least(F.size("words"), F.lit(ngram_size))
    df = df.filter(length > 0).withColumns({"length": length, "width": width})

    df = df.withColumn("place", F.explode(F.sequence(F.lit(0), length - width)))
    ngram = F.slice("words", F.col("place") + 1, width).alias("gram")
    position = F.struct("template", "label", "min_score", "length", "width", "place")
    ngrams = df.groupBy(ngram).agg(F.collect_list(position).alias("places"))
    # xxhash64 ignores null arguments, so a shorter n-gram gets the same hash as in a document.
    return ngrams.withColumn(
        "hash", F.xxhash64(*(F.get("gram", i) for i in range(ngram_size)))
    )


def _build_document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the n-gram `hash` and lookahead words (`ahead`) per `word` position and width."""
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc")
    df = docs.select(doc_key, tokenize("text").alias("words"))
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(widths[-1])
    )
    df = df.withColumns({"n_words": F.size("words"), "runs": F.arrays_zip(*shifted)})
    df = df.select("doc", "n_words", F.posexplode_outer("runs").alias("word", "run"))

    words = [F.col("run")[f"w{i}"] for i in range(widths[-1])]
    hashes = (
        F.when(words[width - 1].isNotNull(), F.xxhash64(*words[:width]))
        for width in widths
    )
    df = df.select("*", F.posexplode(F.array(*hashes)).alias("width_number", "hash"))
    is_first = (F.zeroifnull("word") == 0) & (F.col("width_number") == 0)
    return df.withColumns({"is_first": is_first, "ahead": F.array(*words)})


def _merge_diagonals(votes: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands, each with its matched template and document positions."""
    template_cols = ("label", "min_score", "length")
    diagonal = (F.col("word") - F.col("place")).alias("diagonal")
    covered = F.explode(F.sequence("place", F.col("place") + F.col("width") - 1))
    diagonals = (
        votes.select(
            *_DOC_TEMPLATE_KEY, *template_cols, diagonal, covered.alias("covered")
        )
        .groupBy(*_DOC_TEMPLATE_KEY, *template_cols, "diagonal")
        .agg(F.collect_set("covered").alias("in_template"))
        .withColumn(
            "in_doc", F.transform("in_template", lambda pos: pos + F.col("diagonal"))
        )
    )

    window = Window.partitionBy(*_DOC_TEMPLATE_KEY).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    max_gap = F.when(F.col("min_score") < 1, max_shift).otherwise(0)
    banded = diagonals.withColumn("band", F.count_if(gap > max_gap).over(window))
    matched_positions = (
        F.array_distinct(F.flatten(F.collect_list(col_name))).alias(col_name)
        for col_name in ("in_template", "in_doc")
    )
    return banded.groupBy(*_DOC_TEMPLATE_KEY, *template_cols, "band").agg(
        *matched_positions
    )


def _verified(bands: DataFrame) -> DataFrame:
    """Return a `span` for each band whose Dice score meets its template's `min_score`."""
    start = F.array_min("in_doc").cast("long")
    end = F.array_max("in_doc").cast("long") + 1
    overlap = F.least(F.size("in_doc"), F.size("in_template"))
    score = 2 * overlap / (F.col("length") + end - start)
    span = F.struct(
        start.alias("first_word"),
        end.alias("end_word"),
        "template",
        "label",
        score.alias("score"),
    )
    return bands.filter(score >= F.col("min_score")).select("doc", span.alias("span"))
