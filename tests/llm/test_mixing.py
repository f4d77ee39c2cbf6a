"""Tests for Poisson sampling, source proportions and shuffle order in data mixing."""

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from priceloom.llm import mixing, queries
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def compute_reference_quantile(rate, uniform):
    pmf = (
        math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in range(6000)
    )
    return bisect_right(list(accumulate(pmf)), uniform)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 8000 + ["books"] * 1500 + [None] * 400 + ["spam"] * 100
    rows = [
        (n, "long text" if s == "books" else "abc", "en", s)
        for n, s in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product([1e-9, 0.3, 1.0, 7.5, 800.0, 5000.0], [1e-6, 0.2, 0.5, 0.9, 0.999999])
    )
    df = create_df_from_tuples(spark, "rate double, uniform double", cases)
    result_df = df.select("*", mixing.poisson_quantile(df.rate, df.uniform))
    assert collect_sorted_rows(result_df) == [
        (*case, compute_reference_quantile(*case)) for case in cases
    ]


def test_repetition_rates_reflect_weights_sizes_and_epochs(docs):
    weights = mixing.fixed_weights({"web": 2, "books": 1, None: 1, "absent": 5})
    rates_df = mixing.compute_repetition_rates(
        docs, weights, epochs=2, size=F.octet_length("text")
    )
    assert collect_sorted_rows(rates_df) == [
        (None, 1200, 0.25, 16.25),
        ("books", 13_500, 0.25, pytest.approx(19_500 / 13_500)),
        ("spam", 300, 0, 0),
        ("web", 24_000, 0.5, 1.625),
    ]


def test_mix_matches_target_proportions_overall_and_at_both_ends(docs, no_broadcasts):
    targets = {"web": 0.5, "books": 0.3, None: 0.2}
    mixed_df = mixing.replicate(
        docs, mixing.compute_repetition_rates(docs, mixing.fixed_weights(targets), 2)
    )
    rows = mixed_df.collect()
    assert len(rows) == pytest.approx(20_000, rel=0.03)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    for subset in (rows, rows[:5000], rows[-5000:]):
        proportions = {
            s: n / len(subset)
            for s, n in Counter(row.doc.source for row in subset).items()
        }
        assert proportions == pytest.approx(targets, abs=0.025)
    copy_counts = {row.doc.doc_id: row.copies for row in rows}
    expected = sorted(
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    )
    assert sorted((row.doc.doc_id, row["copy"]) for row in rows) == expected


def test_mix_is_deterministic_per_seed(docs):
    rates_df = mixing.compute_repetition_rates(docs, mixing.tempered_weights(0.5))

    def collect_mixed_ids(df, seed):
        return mixing.replicate(df, rates_df, seed).select("doc.doc_id").collect()

    assert (
        collect_mixed_ids(docs, 1)
        == collect_mixed_ids(fail_first_task_attempt(docs.repartition(3, "doc_id")), 1)
        != collect_mixed_ids(docs, 2)
    )


def test_replicate_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [(1, "twice")] * 2
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    mixed_df = mixing.replicate(
        docs_df,
        mixing.compute_repetition_rates(docs_df, mixing.tempered_weights(1), 30),
    )
    assert set(collect_sorted_rows(mixed_df.select("doc.*"))) == set(
        collect_sorted_rows(docs_df)
    )


def test_mix_is_empty_for_empty_input_or_zero_weights(docs):
    for df, weights in ((docs.limit(0), {"web": 1}), (docs, {"web": 0}), (docs, {})):
        rates_df = mixing.compute_repetition_rates(df, mixing.fixed_weights(weights))
        assert mixing.replicate(df, rates_df).count() == 0


def test_source_mix_returns_about_one_epoch(spark, large_dir):
    assert queries.source_mix(spark, large_dir).count() == pytest.approx(
        10_000, rel=0.04
    )
