"""Test license detection on exact phrases, edited notices and near misses."""

from random import Random

import pytest

from priceloom.llm import queries
from priceloom.llm.license_scan import find_license_spans
from priceloom.llm.license_templates import NOTICES, LicenseTemplate
from tests.builders import collect_sorted_rows
from tests.comparison import read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_words,
    generate_random_text,
    with_conflicting_columns,
)


def test_finds_exact_phrases_at_any_position(spark, no_broadcasts):
    rng = Random(1)
    phrases = [
        "w0",
        "w1 w1",
        "W0-w1, w2",
        "w2 w0 w2 w0 w2",
        "w1 w2 w0 w0 w1 w2",
        "école",
        "?",
    ]
    texts = [generate_random_text(rng, rng.randrange(300), 3) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, texts[0], "filler " * 100_000 + "W1\nw1"]
    doc_ids = [None, None, *range(2, 48), None, 2]
    docs = with_conflicting_columns(
        create_documents_df(spark, list(zip(doc_ids, texts)))
    )
    actual = find_license_spans(
        docs, [LicenseTemplate(phrase, phrase) for phrase in phrases]
    )

    expected = []
    for doc_id, words in zip(doc_ids, map(plain_words, texts)):
        spans = [
            (pos, pos + len(phrase_words), template_id, phrases[template_id], 1.0)
            for template_id, phrase_words in enumerate(map(plain_words, phrases))
            for pos in range(len(words))
            if phrase_words and words[pos : pos + len(phrase_words)] == phrase_words
        ]
        expected.append((doc_id, len(words), sorted(spans)))
    actual = [
        (doc_id, num_words, list(map(tuple, spans)))
        for doc_id, num_words, spans in actual.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_merges_edited_notices_across_diagonals_and_rejects_fragments(spark):
    words = plain_words(NOTICES[0].text)
    num_words = len(words)
    edited_words = [
        *words[:10],
        "quite",
        "freely",
        *words[10:25],
        *words[26:40],
        "other",
        *words[41:],
    ]
    word_lists = [
        words,
        edited_words,
        words + words,
        words[:12],
        Random(2).sample(words, num_words),
    ]
    word_lists.append(
        [*words[: num_words // 2], *["far"] * 50, *words[num_words // 2 :]]
    )
    docs = create_documents_df(
        spark,
        [
            (doc_id, " ".join(["a", "b", *doc_words, "c"]))
            for doc_id, doc_words in enumerate(word_lists)
        ],
    )

    actual = [
        list(map(tuple, spans))
        for _, _, spans in collect_sorted_rows(find_license_spans(docs))
    ]
    assert actual == [
        [(2, 2 + num_words, 13, "mit", 1.0)],
        [
            (
                2,
                3 + num_words,
                13,
                "mit",
                pytest.approx(2 * (num_words - 2) / (2 * num_words + 1)),
            )
        ],
        [
            (2, 2 + num_words, 13, "mit", 1.0),
            (2 + num_words, 2 + 2 * num_words, 13, "mit", 1.0),
        ],
        [],
        [],
        [],
    ]
    unmerged = find_license_spans(docs.filter("doc_id = 1"), max_shift=0)
    assert unmerged.first().spans == []


def test_handles_empty_corpus_or_template_list(spark):
    assert find_license_spans(create_documents_df(spark, [])).count() == 0
    assert collect_sorted_rows(
        find_license_spans(create_documents_df(spark, [(1, "MIT License")]), [])
    ) == [(1, 2, [])]


def test_license_findings_match_brute_force(spark, sample_dir):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    rows = queries.license_findings(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = plain_words(texts[row.doc_id])
        label_by_pos = {
            pos: label
            for label, phrase_words in zip(phrases, map(str.split, phrases.values()))
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        }
        labels = set(label_by_pos.values())
        pos_bounds = (min(label_by_pos, default=None), max(label_by_pos, default=None))
        assert row[1:6] == (
            len(words),
            len(label_by_pos),
            *pos_bounds,
            ",".join(sorted(labels)),
        )
        labels |= {"cc-by-nc"} if "CC BY-NC" in texts[row.doc_id] else set()
        assert (row.labels, row.score) == (",".join(sorted(labels)), bool(labels))
