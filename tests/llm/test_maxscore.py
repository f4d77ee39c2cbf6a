"""Test that MaxScore pruning returns the same results as brute-force scoring."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from priceloom.llm.maxscore import Postings, quantise_embeddings, top_k
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, terms array<struct<term: long, weight: long>>"


def generate_sparse_vectors(seed, num_vectors, vocab_size, min_weight, max_weight):
    rng = Random(seed)
    term_lists = (
        rng.sample(range(vocab_size), rng.randint(0, 6)) for _ in range(num_vectors)
    )
    return {
        vec_id: {term: rng.randint(min_weight, max_weight) for term in terms}
        for vec_id, terms in enumerate(term_lists)
    }


def listed(vector):
    return [{"term": term, "weight": weight} for term, weight in vector.items()]


def brute_force_top_k(query, vectors, k):
    scores = {
        vec_id: sum(w * query.get(t, 0) for t, w in vector.items())
        for vec_id, vector in vectors.items()
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def build_postings(vectors):
    terms = list(map(listed, vectors.values()))
    return Postings(pa.table({"vec_id": list(vectors), "terms": terms}))


def search_postings(postings, query, k):
    terms, weights = np.array(list(query.items()), np.int64).reshape(-1, 2).T
    return list(zip(*postings.search(terms, weights, k)))


@pytest.mark.parametrize(
    "shape", [(6, -2, 2), (40, 1, 9), (8, -9, -1), (12, -(2**28), 2**28)]
)
@pytest.mark.parametrize("k", [1, 5, 500])
def test_single_shard_matches_brute_force(shape, k):
    vectors = generate_sparse_vectors(1, 300, *shape)
    postings = build_postings(vectors)
    for query in [
        *generate_sparse_vectors(2, 40, 50, -3, 3).values(),
        *list(vectors.values())[:40],
    ]:
        assert search_postings(postings, query, k) == brute_force_top_k(
            query, vectors, k
        )


def test_skips_most_postings_of_common_low_weight_term():
    vectors = {
        vec_id: {0: 1 + vec_id % 3} | ({1: 50 + vec_id} if vec_id % 500 == 0 else {})
        for vec_id in range(10_000)
    }
    postings = build_postings(vectors)
    assert search_postings(postings, {0: 1, 1: 1}, 5) == brute_force_top_k(
        {0: 1, 1: 1}, vectors, 5
    )
    assert postings.postings_read < 100


@pytest.mark.parametrize("skip_own", [True, False])
def test_merges_shards_and_blocks_breaking_ties_by_lowest_id(spark, skip_own):
    vectors = generate_sparse_vectors(3, 200, 6, -1, 1)
    vectors_df = create_df_from_tuples(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, listed(vector)) for vec_id, vector in vectors.items()],
    )
    actual = top_k(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        4,
        skip_own,
        shard_rows=45,
        block_rows=12,
    )
    expected = []
    for query_id in range(0, 200, 7):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own
        }
        expected += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(
                brute_force_top_k(vectors[query_id], candidates, 4), 1
            )
        ]
    assert collect_sorted_rows(actual) == expected


def test_handles_invalid_duplicate_and_empty_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [(0, [0.5, -0.001]), (1, [-1.0]), (1, [-1.0]), (2, []), (None, [1.0])]
    rows += list(enumerate(invalid_embeddings, 3))
    embeddings = create_df_from_tuples(
        spark, "vec_id long, embedding array<float>", rows
    )
    vectors = quantise_embeddings(with_conflicting_columns(embeddings), 256)
    actual = top_k(
        vectors.filter("vec_id != 1"),
        with_conflicting_columns(vectors),
        5,
        shard_rows=1,
    )
    assert collect_sorted_rows(actual) == [
        (0, 1, 2, 0),
        (0, 2, 1, -128 * 256),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_df_from_tuples(spark, VECTORS_SCHEMA, [(1, listed({1: 1}))])
    empty_df = create_df_from_tuples(spark, VECTORS_SCHEMA, [])
    assert [
        top_k(*inputs, 5).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0] * 3
