"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from priceloom.analysis import queries as analyses
from priceloom.analysis import slices
from priceloom.ingest import queries as parsing
from priceloom.plans.clean_load import import_history
from priceloom.quality import queries as audits
from priceloom.quality.raw import duplicate_conflicts
from priceloom.reports import REPORTS, discover_reports
from priceloom.sources.datasets import read_listings
from tests.builders import (
    make_date,
    create_raw_listings_df,
    make_raw_listing,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def plan_of(set_option, capsys):
    """Return a function that captures a physical plan as if the inputs were too large to broadcast."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", discover_reports(parsing, analyses, audits))
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_scan_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(analyses.location_mix(spark, tiny_dir))
    assert "ReadSchema: struct<category:string,seller_location:string>" in plan


def test_top_listings_use_partial_window_group_limit(spark, tiny_dir, plan_of):
    plan = plan_of(analyses.top_listings_per_category(spark, tiny_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_quartiles_are_assigned_without_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(analyses.price_quartiles(spark, tiny_dir))
    assert not re.search(r"\bExchange|Window", plan)


def test_missing_row_audit_uses_anti_join(spark, tiny_dir, plan_of):
    assert "LeftAnti" in plan_of(audits.audit_missing_in_clean(spark, tiny_dir))


def test_records_are_parsed_once_and_deduplicated_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(audits.currency_mix(spark, tiny_dir))
    assert plan.count("from_json") == 1
    assert "partial_min_by" in plan


def test_duplicate_conflict_partitions_scale_with_row_count(spark, plan_of):
    duplicate_pairs = [
        record(f"item{n // 2:03d}", price=f"{n % 2}", category=None) for n in range(600)
    ]
    hot_key_records = [
        record("promoted", price=f"{n % 7}", category=[None, ""][n % 2])
        for n in range(400)
    ]
    raw_df = create_raw_listings_df(
        spark,
        *(
            make_raw_listing(n, 1 + n % 5, payload)
            for n, payload in enumerate(duplicate_pairs + hot_key_records)
        ),
    )
    conflicts_df = duplicate_conflicts(raw_df, rows_per_task=10)

    num_partitions = max(100, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"partitioning\(item_id\S+ snapshot_date\S+ {num_partitions}\)",
        plan_of(conflicts_df),
    )
    assert collect_sorted_rows(conflicts_df) == [
        *(
            (f"item{n:03d}", make_date(1), 2, 2 * n, 0, 0, 1, 2, 1, 2)
            for n in range(300)
        ),
        ("promoted", make_date(1), 400, 600, 0, 0, 6, 7, 2, 5),
    ]


def test_selection_prunes_date_partitions_and_pushes_down_category_filter(
    spark, tiny_dir, warehouse, plan_of
):
    import_history(read_listings(spark, tiny_dir), warehouse)
    plan = plan_of(
        slices.compute_selection_metrics(
            warehouse.clean.read(), ["Gadgets"], make_date(1), make_date(5)
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date\S* >= 2026-01-01", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(category,Gadgets\)", plan)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("rank_categories", lambda row: row.price_rank),
        ("price_spread_by_category", lambda row: -row.price_spread),
        ("day_over_day_change", lambda row: (row.category is None, *row[:2])),
        (
            "top_listings_per_category",
            lambda row: (row.category is None, row.category, -row.price),
        ),
    ],
)
def test_ordered_reports_return_sorted_rows(spark, sample_dir, name, order):
    rows = REPORTS[name](spark, sample_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)
