"""Span replacement for text columns."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in `text`, merging overlapping spans. Null text stays null.

    `spans` is an array of `start` and `end` code point offsets, sorted by start.
    """

    def replace_in_text(text: str | None, spans: list[dict]) -> str | None:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return replacement.join([*segments, text[cursor:]]) if spans else text

    @F.arrow_udf("string")
    def replace_in_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return replace_in_batch(F.make_valid_utf8(text), spans)
