"""Tests for SimHash, pigeonhole search and near-duplicate grouping against brute-force results."""

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from priceloom.llm import pigeonhole, queries
from priceloom.llm.hamming_join import find_hamming_edges, plan_search
from priceloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.comparison import find_connected_components, read_input_rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_fingerprints():
    """Generate pairs at Hamming distances 0 to 8 and a dense cluster varying in only 12 bits."""
    rng, fingerprints = Random(1), {0, 2**64 - 1, 2**63}
    for distance in list(range(9)) * 25:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 12)
    fingerprints |= {
        center ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(300)
    }
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


def create_fingerprints_df(spark, fingerprints):
    return create_df_from_tuples(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )


def test_simhash_matches_reference(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a  B\tc d e",
        "a b " * 50,
        generate_random_text(rng, 30_000),
    ]
    result_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", simhash("text")
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result_df)] == list(
        map(plain_simhash, texts)
    )


def test_threshold_allocation_minimizes_exact_search_cost():
    costs = np.random.default_rng(3).random((3, 6, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query_costs, query_thresholds in zip(costs.T, thresholds.T):
        min_cost = min(
            query_costs[allocation, range(3)].sum() for allocation in valid_allocations
        )
        assert query_costs[query_thresholds + 1, range(3)].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(4)
    group_ids = rng.permutation(64) % 4
    bits = rng.integers(0, 2, (3000, 4))[:, group_ids] ^ (rng.random((3000, 64)) < 0.2)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, 3000, 4)
    assert sorted(sorted(set(group_ids[group])) for group in groups) == [
        [0],
        [1],
        [2],
        [3],
    ]


def test_larger_corpora_use_fewer_bit_partitions():
    counts = [
        pigeonhole.choose_partition_count(10**power, 4) for power in (4, 6, 8, 11)
    ]
    assert counts == sorted(counts, reverse=True) and counts[0] == 5 and counts[-1] == 2


def test_dense_cluster_gets_uneven_thresholds_and_is_split_across_cells(spark):
    rng = np.random.default_rng(5)
    cluster = np.unique(rng.integers(0, 2**26, 30_000))
    fingerprints = np.concatenate([cluster, rng.integers(-(2**63), 2**63, 60_000)])
    plan = plan_search(
        create_fingerprints_df(spark, fingerprints.tolist()),
        4,
        partitions=4,
        tile_rows=2000,
    )

    thresholds = plan.thresholds(cluster)
    assert (thresholds.sum(axis=0) == 1).all() and (thresholds.min(axis=0) == -1).all()
    entries = pa.Table.from_batches(
        plan.entries([pa.record_batch({"fingerprint": fingerprints})])
    )
    assert np.unique(entries["cell"], return_counts=True)[1].max() < 6000


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [
        (4, None, 2048),
        (4, 4, 16),
        (4, 3, 5),
        (3, 2, 2048),
        (7, None, 30),
        (0, None, 2048),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, set_option, distance, partitions, tile_rows
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "301")
    fingerprints = generate_clustered_fingerprints()
    edges = collect_sorted_rows(
        find_hamming_edges(
            create_fingerprints_df(spark, fingerprints), distance, partitions, tile_rows
        )
    )
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group(spark, no_broadcasts):
    rng = Random(6)
    long_text, frequent_text, other_text, null_id_text = (
        generate_random_text(rng, word_count) for word_count in (3000, 30, 30, 30)
    )
    expected_rows = [
        (1, long_text),
        (2, None, None, None),
        (10, frequent_text),
        (500, other_text),
        (None, null_id_text),
        (1, "a b"),
    ]
    duplicate_rows = [
        (7, long_text + " more"),
        (None, long_text.upper()),
        (3, ""),
        (4, " \n"),
        (500, other_text),
    ]
    duplicate_rows += [(n, frequent_text) for n in range(11, 300)] + [
        (None, null_id_text)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, duplicate_rows + expected_rows)
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_conflicting_columns(create_documents_df(spark, expected_rows))
    )


def test_grouping_preserves_all_rows_after_task_retries(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  B"),
        (9, "a b"),
        (None, "c"),
        (3, None),
        (2, ""),
    ]
    groups_df = find_near_duplicate_groups(
        fail_first_task_attempt(create_documents_df(spark, rows))
    )
    expected = [(None, None), (None, 5), (2, 2), (3, 2), (5, 5), (5, 5), (9, 5)]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == expected


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_simhash_groups_match_brute_force(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: plain_simhash(row["text"]) for row in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = {
        doc_id: min(group)
        for group in find_connected_components(edges)
        for doc_id in group
    }
    expected = sorted(
        (n, f"{value:016x}", component_ids.get(n, n))
        for n, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
