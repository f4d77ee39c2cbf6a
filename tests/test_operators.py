"""Test the distributed operators against brute-force results on skewed inputs."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from priceloom.operators.components import connected_components
from priceloom.operators.quantiles import log_price_bucket, with_price_ntile
from priceloom.operators.relational import null_safe_join
from priceloom.operators.running import with_running_total_by_range, with_running_totals
from priceloom.operators.salting import join_lookup, salted_join, hot_key_salt_count
from priceloom.operators.similarity import SimilarityJoin
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.comparison import find_connected_components


@pytest.fixture
def priced(spark):
    rng = Random(3)
    groups = ["hot"] * 400 + [None] * 37 + ["three"] * 3 + ["one"]
    prices = [Decimal("9.99")] * 4 + [
        Decimal(-5),
        Decimal(0),
        Decimal("9999999999999999.99"),
    ]
    rows = [
        (group, rng.choice([*prices, Decimal(rng.randint(1, 5000)) / 100]), number)
        for number, group in enumerate(rng.sample(groups, len(groups)))
    ]
    return create_df_from_tuples(
        spark, "name string, price decimal(18,2), number long", rows
    ).repartition(4)


def preceding_rows_window():
    window = Window.partitionBy("name").orderBy("price", "number")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def test_running_totals_by_block_match_window_function(priced):
    block = log_price_bucket(F.col("price"))
    actual_df = with_running_totals(
        priced, ["name"], ["price", "number"], block, ["number"], ["price"]
    )
    expected_df = priced.select(
        "number",
        F.zeroifnull(F.sum("number").over(preceding_rows_window())),
        F.sum("number").over(Window.partitionBy("name")),
        F.max("price").over(preceding_rows_window()),
    )
    columns = ("number", "number_before", "number_total", "price_before")
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(expected_df)


def test_running_totals_by_range_match_window_function(priced, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order_cols = ["price", "number"]
    actual_df = with_running_total_by_range(
        priced, ["name"], order_cols, "number", 441, rows_per_task=10
    )
    expected_df = priced.select(
        "number", F.zeroifnull(F.sum("number").over(preceding_rows_window()))
    )
    assert collect_sorted_rows(
        actual_df, "number", "number_before"
    ) == collect_sorted_rows(expected_df)

    ungrouped_df = with_running_total_by_range(
        priced, [], ["number"], "number", 441, rows_per_task=10
    )
    assert all(
        row.number_before == sum(range(row.number)) for row in ungrouped_df.collect()
    )


@pytest.mark.parametrize(
    ("tiles", "rows_per_task"), [(1, 1000), (4, 1000), (4, 1), (7, 1)]
)
def test_price_ntile_matches_builtin_ntile(priced, set_option, tiles, rows_per_task):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual_df = with_price_ntile(
        priced, ["name"], ["number"], tiles, "tile", rows_per_task
    )
    expected_ntile = F.ntile(tiles).over(
        Window.partitionBy("name").orderBy("price", "number")
    )
    assert collect_sorted_rows(actual_df, "number", "tile") == collect_sorted_rows(
        priced.select("number", expected_ntile)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, priced, how):
    lookup_df = create_df_from_tuples(
        spark, "name string, note string", [("hot", "a"), (None, "b"), ("none", "c")]
    )
    joined_df = salted_join(
        priced, lookup_df, ["name"], hot_key_salt_count(priced, ["name"]), "number", how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        null_safe_join(priced, lookup_df, ["name"], how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).withColumn("key", F.greatest("id", F.lit(3000)))
    lookup_df = spark.range(9000).toDF("key")
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        hot_key_salt_count(skewed_df, ["key"]),
        "id",
        "inner",
    )
    key_partitions = collect_sorted_rows(
        joined_df.select("key", F.spark_partition_id())
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == 3000}) > 1
    )


@pytest.mark.parametrize("links_in_memory", [20, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, set_option, links_in_memory
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = Random(5)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, n) for n in range(1001, 1200)
    ]
    edges += [(rng.randint(2000, 2150), rng.randint(2000, 2150)) for _ in range(90)]
    edges += [(5000, 5000), (1, 0)]

    edges_df = create_df_from_tuples(spark, "one long, other long", edges)
    labels_df = connected_components(edges_df, links_in_memory)
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == find_connected_components(
        edges
    )
    assert all(len(nodes) == len(set(nodes)) for _, nodes in components)


def generate_word_sets():
    """Generate small, medium and large word sets with many near-duplicates, in two scopes."""
    rng, word_sets = Random(11), set()
    for size, vocab_size, num_clusters in (
        (2, 5, 6),
        (7, 14, 12),
        (16, 30, 4),
        (50, 90, 3),
    ):
        for _ in range(num_clusters):
            base_ids = rng.sample(range(vocab_size), size)
            for _ in range(9):
                sampled_ids = rng.sample(
                    base_ids, size - rng.randint(0, size // 4 + (size == 2))
                )
                extra_ids = rng.sample(range(vocab_size), rng.randint(0, 2))
                word_sets.add(
                    (
                        rng.choice("aab"),
                        tuple(sorted({f"w{n}" for n in sampled_ids + extra_ids})),
                    )
                )
    large_cluster = {("a", (*"abcdefg", f"unit{n}")) for n in range(40)}
    return [
        (set_id, *scoped_words)
        for set_id, scoped_words in enumerate(sorted(word_sets | large_cluster))
    ]


@pytest.mark.parametrize(
    ("threshold", "tile_rows"),
    [
        (Fraction(3, 4), 256),
        (Fraction(3, 4), 2),
        (Fraction(1, 2), 4),
        (Fraction(1), 256),
    ],
)
def test_similarity_join_matches_brute_force_jaccard(spark, threshold, tile_rows):
    word_sets = generate_word_sets()
    expected = {
        (left_id, right_id): float(similarity)
        for (left_id, left_scope, left_words), (
            right_id,
            right_scope,
            right_words,
        ) in combinations(word_sets, 2)
        if (
            similarity := Fraction(
                len({*left_words} & {*right_words}), len({*left_words, *right_words})
            )
        )
        >= threshold
        and left_scope == right_scope
    }
    word_sets_df = create_df_from_tuples(
        spark, "set_id long, scope string, words array<string>", word_sets
    )
    join = SimilarityJoin(word_sets_df, threshold, tile_rows)

    pairs = [(tuple(sorted(row[:2])), row.similarity) for row in join.pairs().collect()]
    assert Counter(pairs) == Counter(expected.items())
    edges = [tuple(sorted(row)) for row in join.links().collect()]
    assert find_connected_components(edges) == find_connected_components(expected)


def test_dissimilar_clusters_in_same_bucket_skip_pairwise_comparison(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Filler sets make the words that distinguish the two clusters more frequent than the shared ones.
    word_sets = [
        (*"abcd", *markers, f"{markers}{n}")
        for markers in ("stuv", "wxyz")
        for n in range(30)
    ]
    word_sets += [
        (*"stuvwxyz", *(f"other{n} {i}" for i in range(6))) for n in range(70)
    ]
    rows = [(set_id, "", words) for set_id, words in enumerate(word_sets)]
    rows = create_df_from_tuples(
        spark, "set_id long, scope string, words array<string>", rows
    )
    join = SimilarityJoin(rows, Fraction(3, 4), tile_rows=8)

    assignments_df = join._families()
    member_counts_df = (
        assignments_df.filter("is_member AND family IS NOT NULL")
        .groupBy("signature")
        .count()
    )
    assert 60 in {count for _, count in member_counts_df.collect()}
    assert not collect_sorted_rows(join._across_families(assignments_df))
    expected_clusters = {frozenset(range(start, start + 30)) for start in (0, 30)}
    assert find_connected_components(join.links().collect()) == expected_clusters


def test_single_similar_pair_connects_clusters_in_same_bucket(spark):
    markers_per_set = ["stu"] * 29 + ["stx", "sxy"] + ["xyz"] * 29
    word_sets = [
        (*"abcdefghij", *markers, f"unit{n}")
        for n, markers in enumerate(markers_per_set)
    ]
    word_sets += [(*"stuxyz", *(f"other{n} {i}" for i in range(6))) for n in range(70)]
    rows = [(set_id, "", words) for set_id, words in enumerate(word_sets)]
    rows = create_df_from_tuples(
        spark, "set_id long, scope string, words array<string>", rows
    )
    edges = SimilarityJoin(rows, Fraction(3, 4), tile_rows=8).links().collect()
    assert find_connected_components(edges) == {frozenset(range(60))}


def test_large_lookup_join_distributes_hot_key_evenly(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "40")
    skewed_df = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(10_000)))
    joined_df = join_lookup(skewed_df, spark.range(30_000).toDF("key"), ["key"], "id")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3 * 30_000 / 40
