"""Test publishing of the dashboard tables."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from priceloom.analysis import category_page, overview
from priceloom.plans import clean_load, publish
from priceloom.sources.datasets import read_listings
from priceloom.sources.folders import Folder
from tests.builders import (
    make_date,
    make_listing,
    create_listings_df,
    create_raw_listings_df,
    make_raw_listing,
    record,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows
from tests.faults import InjectedFailure, stop_while_writing


def test_refresh_overwrites_all_overview_and_category_tables(
    spark, warehouse, awkward_dir
):
    listings_df = read_listings(spark, awkward_dir)
    for df in (create_listings_df(spark, make_listing("outdated", 99, 1)), listings_df):
        publish.publish_overview(df, warehouse)
        publish.publish_categories(df, warehouse)

    analyses = {
        "overview_figures": overview.headline_figures,
        "market_trend": overview.market_trend,
        "condition_mix": overview.condition_mix,
        "top_active_listings": overview.top_active_listings,
        "category_figures": category_page.category_figures,
        "category_cards": category_page.cards,
        "location_mix": category_page.location_mix,
        "bucket_distribution": category_page.bucket_distribution,
    }
    assert set(warehouse.stored_tables()) == set(analyses)
    for table_name, analysis in analyses.items():
        assert_same_rows(
            warehouse.table(table_name).read().toArrow(),
            analysis(listings_df).toArrow(),
        )


def test_summary_recomputes_only_changed_dates_and_updates_next_comparison(
    spark, warehouse
):
    history = [
        make_listing("a", 1, 10),
        make_listing("a", 2, 10),
        make_listing("a", 4, 30),
    ]
    clean_load.import_history(create_listings_df(spark, *history), warehouse)
    publish.refresh_daily_summary(warehouse)
    late_df = create_raw_listings_df(
        spark, make_raw_listing(1, 9, record("b", on=2, price="30"))
    )
    clean_load.insert_new(late_df, warehouse)

    assert publish.refresh_daily_summary(warehouse) == ["2026-01-02"]
    assert publish.refresh_daily_summary(warehouse) == []
    assert collect_sorted_rows(warehouse.daily_summary.read().drop("category")) == [
        (make_date(1), 1, 0, 10, None, None),
        (make_date(2), 2, 1, 20, 10, 100),
        (make_date(4), 1, 0, 30, 20, 50),
    ]

    clean_load.rebuild(late_df, warehouse, discard_history=True)
    publish.refresh_daily_summary(warehouse)
    assert collect_sorted_rows(
        warehouse.daily_summary.read(), "snapshot_date", "avg_price"
    ) == [(make_date(2), 30)]


def test_late_replayed_and_interrupted_merges_converge_to_same_state(spark, warehouse):
    newer_df = create_listings_df(spark, make_listing("a", 9, 5, listing_title=None))
    older_df = create_listings_df(
        spark, make_listing("a", 1, 8), make_listing("b", 1, 1)
    )
    publish.merge_current_listings(newer_df, warehouse)
    with stop_while_writing(warehouse.current_listings):
        publish.merge_current_listings(older_df, warehouse)
    merge_results = [
        publish.merge_current_listings(batch_df, warehouse)
        for batch_df in (older_df, newer_df, older_df)
    ]
    assert [result.count() for result in merge_results] == [2, 1, 2]

    assert collect_sorted_rows(
        warehouse.current_listings.read().drop("category", "item_condition")
    ) == [
        ("a", make_date(1), make_date(9), None, 5, Decimal(0), 5, 8),
        ("b", make_date(1), make_date(1), "plain lamp", 1, Decimal(0), 1, 1),
    ]
    assert warehouse.current_listings.compact() == 2


def test_external_reader_sees_each_current_row_exactly_once(
    spark, warehouse, monkeypatch
):
    export_dir = warehouse.folder("for tools")

    def list_files(table_name):
        return sorted(Path(export_dir.path, table_name).rglob("*.parquet"))

    def read_column(table_name, column):
        return sorted(pq.read_table(list_files(table_name))[column].to_pylist())

    history = [
        make_listing("a", 1, 1),
        make_listing("a", 2, 2),
        make_listing("a", 3, 3),
    ]
    clean_load.import_history(create_listings_df(spark, *history), warehouse)
    publish.export(warehouse, export_dir)
    first_day_stat = list_files("listings")[0].stat()
    raw_df = create_raw_listings_df(
        spark,
        *(
            make_raw_listing(day, 5, record("a", day, price=f"{day}0"))
            for day in (2, 3)
        ),
    )
    clean_load.backfill(raw_df, warehouse, make_date(5), make_date(5))

    def move_then_fail(source, destination, original_move=Folder.move_onto):
        original_move(source, destination)
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "move_onto", move_then_fail)
        publish.export(warehouse, export_dir)
    assert publish.export(warehouse, export_dir, with_pages=False) == [
        "2026-01-02",
        "2026-01-03",
    ]
    assert read_column("listings", "price") == [1, 20, 30]
    assert list_files("listings")[0].stat().st_mtime_ns == first_day_stat.st_mtime_ns

    clean_load.rebuild(raw_df.filter("raw_id = 3"), warehouse, discard_history=True)
    publish.export(warehouse, export_dir)
    assert (
        read_column("listings", "snapshot_date")
        == read_column("market_trend", "snapshot_date")
        == [make_date(3)]
    )
    assert (
        spark.read.parquet(f"{export_dir.path}/listings").dtypes
        == warehouse.clean.read().dtypes
    )
