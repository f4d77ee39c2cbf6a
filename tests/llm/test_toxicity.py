"""Tests for the convolutional toxicity classifier, threshold tuning and document filtering."""

from copy import deepcopy
from random import Random
from zlib import crc32

import numpy as np
import pytest

from priceloom.llm import convnet, queries, toxicity
from priceloom.llm.convnet import ConvNetConfig, hash_words, train
from priceloom.llm.corpus import TOXICITY_HELD_OUT, load_training_labels
from priceloom.llm.texts import TextBuffer
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.comparison import read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

SMALL_HASH_SETTINGS = ConvNetConfig(hash_bits=16)
LABELS_SCHEMA = "doc_id long, label int"

# Synthetic placeholders for real insults.
INSULTS = ("grumbleton", "snarkface", "blörpish")


def generate_labeled_texts(seed, count):
    rng = Random(seed)
    labels = np.array([i % 4 == 0 for i in range(count)], np.int64)
    inserted_words = [rng.choice(INSULTS) if label else "" for label in labels]
    return [
        f"{generate_random_text(rng, 40, 300)} {word} {generate_random_text(rng, 40, 300)}"
        for word in inserted_words
    ], labels


def scores(model, *texts):
    return model.scores(TextBuffer.of([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def net():
    texts, labels = generate_labeled_texts(1, 400)
    return train([text.encode() for text in texts], labels, SMALL_HASH_SETTINGS)


def test_classifies_unseen_texts(net):
    texts, labels = generate_labeled_texts(2, 200)
    assert ((scores(net, *texts) >= 0.7) == labels).all()


@pytest.mark.parametrize("before", [0, 32_767, 32_768, 99_999])
def test_detects_single_toxic_word_anywhere_in_long_text(net, before):
    words = generate_random_text(Random(3), 100_000, 300).split()
    clean_text = " ".join(words)
    words[before] = "SNARKFACE!"
    assert list(scores(net, clean_text, " ".join(words)) >= 0.7) == [False, True]


def test_score_is_independent_of_other_texts_in_batch(net):
    assert scores(net, "snarkface", "w1 w2", "", "snarkface")[1:3].tolist() == [
        *scores(net, "w1 w2"),
        *scores(net, ""),
    ]


def test_wider_filters_learn_word_order():
    rng = Random(4)
    labels = np.arange(1600) % 2
    phrases = ["get lost" if label else "lost get" for label in labels]
    texts = [
        f"{generate_random_text(rng, 5, 30)} {phrase} {generate_random_text(rng, 5, 30)}"
        for phrase in phrases
    ]
    model = train(
        [text.encode() for text in texts[:1400]], labels[:1400], SMALL_HASH_SETTINGS
    )
    assert ((scores(model, *texts[1400:]) >= 0.7) == labels[1400:]).mean() > 0.95


@pytest.mark.parametrize("part", ["embeddings", "filters", "filter_bias", "weights"])
def test_sgd_step_follows_loss_gradient(net, part):
    text = "w1 w2 snarkface w3"
    (token_ids,) = hash_words(TextBuffer.of([text.encode()]), len(net.embeddings))
    updated_net = deepcopy(net)
    perturbed_net = deepcopy(net)
    convnet._sgd_step(updated_net, token_ids, 0, 1e-3, net.filters != 0)
    setattr(perturbed_net, part, getattr(updated_net, part))

    loss_reduction = np.log1p(-scores(perturbed_net, text)[0]) - np.log1p(
        -scores(net, text)[0]
    )
    param_delta = getattr(updated_net, part) - getattr(net, part)
    assert loss_reduction == pytest.approx((param_delta**2).sum() / 1e-3, rel=0.05)


def test_thresholds_are_tuned_per_language_from_labels(spark):
    groups = [
        ("de", 0.2, 0),
        ("de", 0.405, 1),
        (None, 0.8, 0),
        (None, 0.95, 1),
        ("en", 0.99, 1),
    ]
    rows = [group for group in groups for _ in range(20)] + [
        ("fr", 0.05, 1),
        ("es", 0.75, None),
    ]
    scored_df = create_df_from_tuples(
        spark,
        "doc_id long, lang string, score double",
        [(n, *row) for n, row in enumerate(rows)],
    )
    labels_df = create_df_from_tuples(
        spark, LABELS_SCHEMA, [(n, row[2]) for n, row in enumerate(rows)]
    )
    flagged_df = toxicity.with_rejection_flag(scored_df, labels_df)
    assert collect_sorted_rows(flagged_df.drop("doc_id").distinct()) == [
        (None, 0.8, 0.81, False),
        (None, 0.95, 0.81, True),
        ("de", 0.2, 0.4, False),
        ("de", 0.405, 0.4, True),
        ("en", 0.99, 0.7, True),
        ("es", 0.75, 0.7, True),
        ("fr", 0.05, 0.7, False),
    ]


def test_drops_toxic_rows_and_preserves_edge_case_rows_and_columns(
    spark, no_broadcasts
):
    texts, labels = generate_labeled_texts(5, 300)
    edge_case_rows = [
        (1000 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        (None, "w1 w2"),
        (None, "w1 snarkface"),
        (1, texts[1]),
        (0, texts[0]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    )
    edge_case_labels = [
        (None, 1),
        (1000, 0),
        (1001, 0),
        (1002, None),
        (1003, 7),
        (0, 0),
        (9999, 1),
    ]
    labels_df = create_df_from_tuples(
        spark, LABELS_SCHEMA, [*enumerate(labels.tolist()), *edge_case_labels]
    )

    result_df = toxicity.drop_toxic(
        docs_df,
        toxicity.fit_toxicity(docs_df, labels_df, settings=SMALL_HASH_SETTINGS),
        labels_df,
    )
    expected_df = docs_df.filter(
        ~docs_df.text.rlike("|".join(INSULTS)) | docs_df.text.isNull()
    )
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, settings: texts)
    docs_df = create_documents_df(spark, [(n, f"{n:0100}") for n in range(100)])
    labels_df = create_df_from_tuples(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1000)]
    )
    assert len(toxicity.fit_toxicity(docs_df, labels_df, max_rows=30)) == 30
    assert len(toxicity.fit_toxicity(docs_df, labels_df, max_bytes=1050)) == 10


def test_handles_empty_documents_and_labels(spark):
    docs_df = create_documents_df(spark, [])
    labels_df = create_df_from_tuples(spark, LABELS_SCHEMA, [])
    untrained_net = toxicity.fit_toxicity(
        docs_df, labels_df, settings=SMALL_HASH_SETTINGS
    )
    assert scores(untrained_net, "", "any text").tolist() == [0.5, 0.5]
    assert toxicity.drop_toxic(docs_df, untrained_net, labels_df).count() == 0


def test_predicts_held_out_labels_without_training_on_them(spark, large_dir):
    training_labels = load_training_labels(
        spark, large_dir, "toxic", TOXICITY_HELD_OUT
    ).collect()
    assert all(crc32(str(row.doc_id).encode()) % 3 != 1 for row in training_labels)

    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (labels_by_id.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.88
