"""Detect benchmark contamination in training documents, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes each shard's words. It
looks up every benchmark n-gram by backward search, locates the matches and merges them into spans.
Words are compared exactly, not by hash, and the documents are never shuffled.

The benchmark is sent to the tasks in blocks of bounded size, with one pass over the documents per
block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.fm_index import FMIndex
from priceloom.llm.spans import replace_spans
from priceloom.llm.texts import (
    NON_ALPHANUMERIC,
    TextBuffer,
    WordBuffer,
    lists,
    map_texts,
    find_segment_indices,
    concat_ranges,
)
from priceloom.operators.running import with_running_total_by_range
from priceloom.sources.scratch import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
BLOCK_BYTES = 16 * 1024 * 1024
SHARD_BYTES = 2 * 1024 * 1024

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds, plus block and shard sizes that do not affect the results.

    An n-gram is `window_words` consecutive words of a benchmark item, or all of a shorter item. A
    document is contaminated if matches cover at least `1 / words_per_hit` of its words.
    """

    window_words: int = WINDOW_WORDS
    words_per_hit: int = WORDS_PER_HIT
    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = SHARD_BYTES


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Compute the overlap of each row of `docs` (`text`) with `benchmark` (`item_id`, `text`).

    - `doc`: the input row with all its columns.
    - `n_words`: word count. Words are runs of letters, digits and non-ASCII, with A-Z lowercased.
    - `spans`: the merged matches, as zero-based, end-exclusive word and code point offsets.
    - `n_hit`: the number of words in these spans.
    - `items`: the distinct ids, as sorted strings, of the items with an n-gram in the text.
    - `contaminated`: see `ContaminationConfig`.

    Null document or item text is treated as empty. An item with a null id contributes spans but
    is omitted from `items`. Matches never cross document boundaries.
    """
    df = docs.select(F.struct("*").alias("doc"))
    result_schema = f"n_words long, spans {_SPANS_SCHEMA}, items array<string>"
    for block_index, phrases in enumerate(_iter_benchmark_blocks(benchmark, config)):
        search_fn = partial(_search_shard, phrases=phrases)
        matches = map_texts("doc.text", search_fn, result_schema, config.shard_bytes)
        if block_index == 0:
            df = df.withColumn("found", matches).select("doc", "found.*")
        else:
            spans = _merge_spans(F.concat("spans", "found.spans"))
            merged_cols = {
                "spans": spans,
                "items": F.array_union("items", "found.items"),
            }
            df = (
                materialize(df)
                .withColumn("found", matches)
                .withColumns(merged_cols)
                .drop("found")
            )

    span_lengths = F.transform(
        "spans", lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    is_contaminated = (n_hit > 0) & (config.words_per_hit * n_hit >= F.col("n_words"))
    return df.withColumns(
        {
            "items": F.array_sort("items"),
            "n_hit": n_hit,
            "contaminated": is_contaminated,
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated documents, preserving the input columns."""
    return (
        find_contamination(docs, benchmark, config)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Replace each benchmark passage in `text` with a newline, keeping all rows."""
    cleaned = F.col("doc").withField(
        "text", replace_spans(F.col("doc.text"), F.col("spans"), "\n")
    )
    return (
        find_contamination(docs, benchmark, config)
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items. `words` holds indices into `vocabulary`."""

    item_ids: pa.Array
    words: np.ndarray
    vocabulary: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[_BenchmarkNgrams]:
    """Yield one or more benchmark blocks, each exceeding `block_bytes` by at most its last item."""
    text = F.concat_ws("", "text").cast("binary").alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    items = items.withColumns({"size": F.length("text") + 1, "digest": F.md5("text")})
    items = with_running_total_by_range(
        items, [], ["item_id", "digest"], "size", benchmark.count()
    )
    block = F.floor(F.col("size_before") / config.block_bytes)
    items = materialize(items.select("item_id", "text", block.alias("block")))
    for block_id in items.agg(F.collect_set("block")).first()[0] or [0]:
        block_items = items.filter(F.col("block") == block_id).toArrow()
        words = TextBuffer.of(block_items["text"].to_pylist()).words(NON_ALPHANUMERIC)
        ngrams = words.windows(config.window_words)
        yield _BenchmarkNgrams(
            block_items["item_id"].combine_chunks(), *words.numbered(), *ngrams
        )


def _search_shard(texts: TextBuffer, phrases: _BenchmarkNgrams) -> pa.Array:
    words = texts.words(NON_ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    # A unique sentinel after each text stops cross-text matches and breaks ties between duplicates.
    sentinels = len(vocabulary) + np.arange(len(texts))
    index = FMIndex(np.insert(word_ids, words.bounds[1:], sentinels))

    shard_word_ids = (
        pc.index_in(phrases.vocabulary, vocabulary).fill_null(-1).to_numpy()
    )
    low, high = index.search(
        shard_word_ids[phrases.words], phrases.starts, phrases.lengths
    )
    is_match = low < high
    matches = np.stack([low, high - low, phrases.lengths])[:, is_match]
    (low, counts, lengths), ngram_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )

    positions = index.locate(concat_ranges(low, counts))
    match_idx = np.repeat(np.arange(len(counts)), counts)
    text_idx = find_segment_indices(
        words.bounds + np.arange(len(words.bounds)), positions
    )
    spans = _build_spans(texts, words, text_idx, positions, lengths[match_idx])

    text_hits = _distinct(match=match_idx, text=text_idx)
    item_hits = _distinct(
        match=ngram_to_match, item=phrases.item_ids.take(phrases.items[is_match])
    )
    pairs = text_hits.join(
        item_hits.drop_null(), "match", join_type="inner", use_threads=False
    )
    pairs = _distinct(text=pairs["text"], item=pairs["item"]).sort_by("text")
    items = lists(pairs["item"].combine_chunks(), pairs["text"].to_numpy(), len(texts))
    return pa.StructArray.from_arrays(
        [words.counts, spans, items], ["n_words", "spans", "items"]
    )


def _build_spans(
    texts: TextBuffer,
    words: WordBuffer,
    text_idx: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans. `positions` offsets count the sentinels."""
    order = positions.argsort()
    text_idx = text_idx[order]
    starts = positions[order]
    max_ends = np.maximum.accumulate(starts + lengths[order])
    is_span_start = starts > np.append(-1, max_ends[:-1])
    is_span_end = np.roll(is_span_start, -1)
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start] - text_idx
    ends = max_ends[is_span_end] - text_idx
    char_offsets = texts.code_points(
        np.stack([words.starts[starts], words.ends[ends - 1]])
    )
    columns = [
        starts - words.bounds[text_idx],
        ends - words.bounds[text_idx],
        *char_offsets,
    ]
    spans = pa.StructArray.from_arrays(
        columns, ["first_word", "end_word", "start", "end"]
    )
    return lists(spans, text_idx, len(texts))


def _distinct(**columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from two passes."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        ends = {
            name: F.greatest(last[name], span[name]) for name in ("end_word", "end")
        }
        extended = last.withField("end_word", ends["end_word"]).withField(
            "end", ends["end"]
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_SCHEMA), merge_span)
