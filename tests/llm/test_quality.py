"""Tests for text quality signals, the pairwise ranker and quantile-based filtering."""

from collections import Counter
from itertools import pairwise
from random import Random
from zlib import crc32

import numpy as np
import pytest

from priceloom.llm import quality, queries
from priceloom.llm.text_signals import SIGNALS, compute_signals
from priceloom.llm.texts import TextBuffer
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.comparison import read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
RANKED_SCHEMA = "doc_id long, strength double"


def signals(*texts):
    signal_matrix = compute_signals(TextBuffer.of([text.encode() for text in texts]))
    return [dict(zip(SIGNALS, row)) for row in signal_matrix]


def score_documents(docs_df, labels_df):
    signals_df = quality.extract_signals(docs_df)
    ranker = quality.fit_ranker(
        signals_df, quality.build_preference_pairs(signals_df, labels_df)
    )
    ranked_df = quality.predict_strengths(signals_df, ranker)
    return quality.with_scores(
        ranked_df, quality.find_best_drop_fraction(ranked_df, labels_df)
    )


def test_signals_match_hand_computed_values():
    blank_signals, actual = signals(" ", "Go go, GO 42 | now.")
    assert not any(blank_signals.values())
    assert actual["bytes_that_are_capitals"] == pytest.approx(3 / 14)
    assert (
        actual["words_with_symbols"]
        == actual["words_with_digits"]
        == pytest.approx(1 / 6)
    )
    assert (
        actual["commonest_word"] == actual["short_plain_words"] == pytest.approx(2 / 6)
    )


def test_repetition_signals_match_reference_counts():
    rng = Random(1)
    texts = [generate_random_text(rng, rng.randint(1, 80), 2) for _ in range(50)] + [
        "a " * 9
    ] * 2
    for text, actual in zip(texts, signals(*texts)):
        words = text.split()
        expected = {"doubled_words": sum(a == b for a, b in pairwise(words))}
        expected["commonest_word"] = max(Counter(words).values())
        for size in (1, 2, 4, 8):
            ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
            expected[f"repeated_runs_of_{size}"] = len(ngrams) - len(set(ngrams))
        assert {name: round(actual[name] * len(words)) for name in expected} == expected


def test_ranker_learns_ranking_from_pairwise_preferences(spark):
    rng = Random(2)
    noise_counts = [rng.randrange(40) for _ in range(300)]
    rows = [
        (n, generate_random_text(rng, 100) + " #" * count)
        for n, count in enumerate(noise_counts)
    ]
    preferences = [
        sorted(rng.sample(range(200), 2), key=noise_counts.__getitem__)
        for _ in range(1500)
    ]
    pairs_df = create_df_from_tuples(
        spark, "winner long, loser long", [*preferences, (None, 1), (1, 9999), (1, 1)]
    )

    signals_df = quality.extract_signals(create_documents_df(spark, rows))
    ranked_df = quality.predict_strengths(
        signals_df, quality.fit_ranker(signals_df, pairs_df, max_pairs=1000)
    )
    held_out_strengths = [
        strength for _, strength in collect_sorted_rows(ranked_df)[200:]
    ]
    assert np.corrcoef(held_out_strengths, noise_counts[200:])[0, 1] < -0.95


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.25, 25), (0.55, 50), (0.9, 100), (1, 100)]
)
def test_uses_nearest_cutoff_that_does_not_split_ties(spark, share, dropped):
    ranked_df = create_df_from_tuples(
        spark, RANKED_SCHEMA, [(n, min(n, 50) / 10) for n in range(100)]
    )
    actual = collect_sorted_rows(
        quality.with_scores(ranked_df, share), "doc_id", "score", "kept"
    )
    assert [is_kept for _, _, is_kept in actual] == [n >= dropped for n in range(100)]
    assert all(
        0 <= previous[1] <= current[1] <= 1 for previous, current in pairwise(actual)
    )


def test_drop_fraction_includes_unlabeled_documents(spark):
    ranked_df = create_df_from_tuples(
        spark, RANKED_SCHEMA, [(n, float(n)) for n in range(100)]
    )
    labels_df = create_df_from_tuples(
        spark,
        LABELS_SCHEMA,
        [(3, 1), (10, 0), (20, 0), (29, 0), (30, 1), (31, 1), (90, 0)],
    )
    assert quality.find_best_drop_fraction(ranked_df, labels_df) == 0.3


@pytest.mark.parametrize(
    "known", [[], [(1, 1)], [(1, 0), (4, 1), (4, None), (None, 0)]]
)
def test_scores_edge_case_rows_regardless_of_labels(spark, known):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, EDGE_CASE_TEXTS[4])]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = collect_sorted_rows(
        score_documents(docs_df, create_df_from_tuples(spark, LABELS_SCHEMA, known)),
        "doc_id",
        "score",
        "kept",
    )
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert actual[1][1] == actual[2][1]
    assert all(is_kept for _, _, is_kept in actual) == (len(known) < 2)


def test_scoring_handles_empty_input(spark):
    assert (
        score_documents(
            create_documents_df(spark, []),
            create_df_from_tuples(spark, LABELS_SCHEMA, [(1, 1)]),
        ).count()
        == 0
    )


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    pairs = [
        (labels_by_id.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    true_positives = pairs.count((0, 0))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.9
