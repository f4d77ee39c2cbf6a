"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df_from_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "key",
        "score",
        "threshold",
        "rejected",
        "label",
        "fingerprint",
        "leads",
    ),
    *(
        "found",
        "spans",
        "items",
        "rate",
        "copy",
        "draw",
        "size",
        "weight",
        "tile",
        "tiles",
    ),
    *(
        "position",
        "range",
        "serial",
        "count",
        "words",
        "hash",
        "content",
        "signals",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İ K ß 漢字 🙂 a b c\x1fd e\x85f",
    "nul\x00inside\nand a break\n",
    "x" * 70_000,
)


def generate_random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_df_from_tuples(spark, DOCUMENTS_SCHEMA, full_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
