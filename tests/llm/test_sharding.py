"""Tests for Hilbert curve indexing, shard balancing and shard pruning."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from priceloom.llm import queries, sharding
from priceloom.llm.hilbert import with_hilbert_index
from priceloom.llm.sharding import assign_hilbert_shards, read_shards, write_shards
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.comparison import read_input_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

DIMENSIONS = ["lang", "source", "n_chars"]


def assert_shards_follow_curve_order(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = list(product(range(2**bits), repeat=dimensions))
    grid_df = create_df_from_tuples(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    )
    indexed_cells = collect_sorted_rows(
        with_hilbert_index(grid_df.withColumn("cell", F.array(*axes)), axes, bits, "at")
    )
    indexed_cells = sorted(indexed_cells, key=lambda row: row[1])
    assert [index for _, index in indexed_cells] == list(range(len(cells)))
    for (previous_cell, _), (current_cell, _) in pairwise(indexed_cells):
        assert sum(abs(a - b) for a, b in zip(previous_cell, current_cell)) == 1
    first_orthant = indexed_cells[: len(cells) >> dimensions]
    assert max(max(cell) for cell, _ in first_orthant) == 2 ** (bits - 1) - 1


def test_shards_are_balanced_with_skewed_and_edge_case_rows(spark):
    rows = [(n, "the same") for n in range(300)] + [(None, "twice", None, "é")] * 2
    rows += [(1, text, "de", None) for text in EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = assign_hilbert_shards(
        docs_df.withColumn("shard", F.lit("old")), DIMENSIONS, 7, ["doc_id"]
    )

    actual = sharded_df.collect()
    assert_shards_follow_curve_order(actual)
    assert sorted(Counter(row.shard for row in actual).values()) == [44] * 5 + [45] * 2
    assert collect_sorted_rows(
        sharded_df.drop("curve_index", "shard", "slot")
    ) == collect_sorted_rows(docs_df)


def collect_task_totals(sharded_df, agg_expr):
    totals_df = (
        sharded_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(agg_expr)
    )
    return [total for _, total in totals_df.collect()]


def test_skewed_cell_is_split_across_all_partitions(spark):
    docs_df = create_documents_df(spark, [(n, "the same") for n in range(800)])
    row_counts = collect_task_totals(
        assign_hilbert_shards(docs_df, DIMENSIONS, 2, ["doc_id"]), F.count("slot")
    )
    assert len(row_counts) == 8 and max(row_counts) < 130


def test_clustered_long_texts_are_balanced_across_partitions(spark):
    docs_df = create_documents_df(
        spark, [(n, "x" * (20_000 if n % 10 == 0 else 50)) for n in range(2000)]
    )
    partition_sizes = collect_task_totals(
        assign_hilbert_shards(docs_df, DIMENSIONS, 4, ["doc_id"]), F.sum("n_chars")
    )
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8


def test_shard_assignments_are_independent_of_range_boundaries(spark, monkeypatch):
    # Timestamps this close serialize to the same JSON string, making range boundaries imprecise.
    timestamp_col = F.timestamp_micros(F.when(F.col("id") > 0, F.col("id") * 7)).alias(
        "at"
    )
    df = spark.range(900).select("id", timestamp_col, F.lit("en").alias("lang"))
    monkeypatch.setattr(sharding, "RANGE_BYTES", 1000)
    sharded_df = assign_hilbert_shards(df, ["lang"], 3, ["at"])
    assert sharded_df.rdd.getNumPartitions() == 24
    assert collect_sorted_rows(sharded_df, "id", "shard", "slot") == [
        (n, *divmod(n, 300)) for n in range(900)
    ]
    assert collect_sorted_rows(sharded_df.filter("id = 450"), "shard", "slot") == [
        (1, 150)
    ]


def test_shard_weights_are_within_max_row_weight_of_mean(spark):
    rng = Random(1)
    rows = [(n, "x" * int(rng.paretovariate(2) * 20)) for n in range(600)] + [
        (600, None)
    ]
    weight = F.octet_length("text")
    actual = assign_hilbert_shards(
        create_documents_df(spark, rows), DIMENSIONS, 9, ["doc_id"], weight
    ).collect()
    assert_shards_follow_curve_order(actual)
    totals = [
        sum(row.n_chars for row in actual if row.shard == shard) for shard in range(9)
    ]
    max_row_weight = max(row.n_chars for row in actual)
    assert all(abs(total - sum(totals) / 9) <= max_row_weight for total in totals)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    docs_df = create_documents_df(spark, [(n, "a") for n in range(count)])
    actual = collect_sorted_rows(
        assign_hilbert_shards(docs_df, DIMENSIONS, 40, ["doc_id"]), "shard", "slot"
    )
    assert len(set(actual)) == count and all(slot == 0 for _, slot in actual)


def test_sharding_handles_all_null_dimensions(spark):
    df = spark.range(6).withColumns(
        {name: F.lit(None).cast("string") for name in DIMENSIONS}
    )
    actual = collect_sorted_rows(
        assign_hilbert_shards(df, DIMENSIONS, 2, ["id"]), "id", "shard", "slot"
    )
    assert actual == [(n, *divmod(n, 3)) for n in range(6)]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    points_df = spark.range(4096).select(
        "id", (F.col("id") % 64).alias("x"), F.expr("id DIV 64 AS y")
    )
    write_shards(
        assign_hilbert_shards(points_df, ["x", "y"], 16, ["id"]),
        ["x", "y"],
        str(tmp_path),
    )

    bounds = spark.read.parquet(str(tmp_path / "bounds")).collect()
    assert [sum(row[name].low <= 9 for row in bounds) for name in "xy"] == [4, 4]
    result_df = read_shards(spark, str(tmp_path), {"x": (3, 9), "y": (30, 40)})
    expected_df = points_df.filter("x BETWEEN 3 AND 9 AND y BETWEEN 30 AND 40")
    assert collect_sorted_rows(result_df, "id") == collect_sorted_rows(
        expected_df, "id"
    )


def test_shard_assignments_are_complete_ordered_and_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample_dir, "documents")
    }
    actual = queries.shard_assignments(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_follow_curve_order(actual)
    sizes = Counter(row.shard for row in actual)
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
