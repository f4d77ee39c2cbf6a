"""Test the FM-index and contamination detection against brute-force search."""

from random import Random

import numpy as np
import pytest

from priceloom.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    remove_passages,
)
from priceloom.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def sequence(alphabet_size, length):
    return np.append(
        np.random.default_rng(length).integers(0, alphabet_size, length), alphabet_size
    )


def compute_reference_overlap(text, items, ngram_size):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        for ngram in (
            item_words[pos : pos + ngram_size]
            for pos in range(max(1, len(item_words) - ngram_size + 1))
            if item_words
        ):
            for pos in range(len(words)):
                if words[pos : pos + len(ngram)] == ngram:
                    matched_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
    return matched_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@pytest.mark.parametrize(
    "shape", [(0, 0), (1, 1), (1, 300), (2, 255), (70_000, 500), (5, 64)]
)
def test_suffix_array_matches_naive_sort(shape):
    symbols = sequence(*shape)
    expected = sorted(range(len(symbols)), key=lambda pos: symbols[pos:].tolist())
    assert build_suffix_array(symbols).tolist() == expected


def test_wavelet_tree_rank_and_access():
    symbols = sequence(11, 191)
    tree = WaveletTree(symbols)
    positions = np.arange(len(symbols) + 1)
    for symbol in range(12):
        ranks = tree.rank(np.full(len(positions), symbol), positions)
        assert ranks.tolist() == [0, *np.cumsum(symbols == symbol)]
    assert tree.access(positions[:-1])[0].tolist() == symbols.tolist()


@pytest.mark.parametrize("sample_rate", [1, 5, 1000])
def test_fm_index_locates_all_phrase_occurrences(sample_rate):
    symbols = sequence(3, 400)
    query_symbols = sequence(4, 600)[:-1] - 1
    starts = np.arange(500)
    lengths = np.arange(500) % 5 + 1
    index = FMIndex(symbols, sample_rate)
    for start, length, low, high in zip(
        starts, lengths, *index.search(query_symbols, starts, lengths)
    ):
        phrase = query_symbols[start : start + length].tolist()
        expected = [
            pos for pos in range(400) if symbols[pos : pos + length].tolist() == phrase
        ]
        assert high - low == len(expected)
        assert start % 9 or sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(4), ContaminationConfig(4, block_bytes=150, shard_bytes=400)],
)
def test_spans_and_items_match_brute_force(spark, small_batches, search):
    rng = Random(1)
    items = [
        (item_id, generate_random_text(rng, rng.randint(3, 9), 5))
        for item_id in range(5, 20)
    ]
    items += [
        (5, "ÉCOLE, école"),
        (None, "two words"),
        (30, None),
        (31, "?!"),
        (32, "one"),
    ]
    items += [(33, items[0][1]), items[1]]
    texts = [generate_random_text(rng, rng.randrange(60), 5) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:3],
        "é " + items[2][1].upper().replace(" ", ",\n "),
    ]

    docs = fail_first_task_attempt(
        create_documents_df(spark, [(i % 100 or None, t) for i, t in enumerate(texts)])
    )
    rows = find_contamination(
        docs, create_df_from_tuples(spark, BENCHMARK_SCHEMA, items), search
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.doc.text
        words = plain_words(row.doc.text)
        matched_positions, matched_ids = compute_reference_overlap(text, items, 4)
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words),
            len(matched_positions),
            matched_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        for first_word, end_word, start, end in row.spans:
            assert plain_words(text[start:end]) == words[first_word:end_word]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_text = " ".join(f"q{n}" for n in range(30))
    passage = " ".join(benchmark_text.split()[5:18])
    clean_rows = [
        (1, passage + " w" * 248),
        (2, passage.rsplit(" ", 1)[0]),
        (3, "q17 q18"),
        (4, None),
    ]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (5, passage + " w" * 247),
            (6, benchmark_text),
            (6, benchmark_text),
        ],
    ).coalesce(1)
    actual = drop_contaminated(
        with_conflicting_columns(docs),
        create_df_from_tuples(spark, BENCHMARK_SCHEMA, [(1, benchmark_text)]),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        with_conflicting_columns(create_documents_df(spark, clean_rows))
    )


def test_removes_passages_from_long_text(spark):
    filler = "é la " * 200_000
    docs = create_documents_df(
        spark, [(1, f"To BE, or not! {filler}(to be or not)"), (2, None)]
    )
    cleaned = remove_passages(
        docs, create_df_from_tuples(spark, BENCHMARK_SCHEMA, [(1, "to be or not")])
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (1, f"\n! {filler}(\n)"),
        (2, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    benchmark = create_df_from_tuples(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
