"""Tests for streaming jobs across restarts and micro-batch replays."""

import gc
import json
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import GroupedData

from priceloom import schemas
from priceloom.sources.inbox import read_parquet_stream
from priceloom.streaming import loads, monitors
from priceloom.streaming.runner import StreamSettings
from tests.builders import (
    make_date,
    create_df,
    make_item,
    make_listing,
    create_listings_df,
    make_timestamp,
    make_response_page,
    make_raw_listing,
    record,
    collect_sorted_rows,
    create_categories_df,
)
from tests.faults import stop_while_writing

SETTINGS = StreamSettings(state_partitions=2)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feeder(spark, warehouse, inbox):
    """Return a factory for functions that append rows to the inbox and run a job to completion."""

    def make_runner(job, schema):
        def run_stream(*rows):
            if rows:
                create_df(spark, schema, list(rows)).write.mode("append").parquet(
                    str(inbox)
                )
            query = job(
                read_parquet_stream(spark, str(inbox), schema), warehouse, SETTINGS
            )
            query.awaitTermination()
            return query

        return run_stream

    return make_runner


def test_load_raw_ingests_each_file_exactly_once(warehouse, inbox):
    def run_stream():
        loads.load_raw(str(inbox), warehouse).awaitTermination()

    (inbox / "first.json").write_text(json.dumps([record("a")]))
    # Simulate a truncated file.
    (inbox / "cut.json").write_text('[{"item_id": "x"}, {')
    with stop_while_writing(warehouse.raw, finished=True):
        run_stream()
    (inbox / "same text.json").write_text(json.dumps([record("a")]))
    run_stream()
    run_stream()

    assert collect_sorted_rows(warehouse.raw.read(), "raw_id", "item_id") == [
        (1, "a"),
        (2, "a"),
    ]
    assert collect_sorted_rows(warehouse.deliveries.read(), "outcome") == [
        ("broken",),
        ("ok",),
        ("ok",),
    ]


def test_load_raw_reports_empty_files_once(warehouse, inbox):
    for filename, content in (
        ("only.json", ""),
        ("whole.json", "[{}]"),
        ("late one.json", ""),
    ):
        (inbox / filename).write_text(content)
        loads.load_raw(str(inbox), warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.deliveries.read(), "outcome") == [
        ("broken",),
        ("broken",),
        ("ok",),
    ]


def test_load_raw_ingests_files_regardless_of_age(warehouse, inbox):
    for name, mtime in (("recent", 1_700_000_000), ("years older", 1_500_000_000)):
        path = inbox / f"{name}.json"
        path.write_text(json.dumps([record(name)]))
        os.utime(path, (mtime, mtime))
        loads.load_raw(str(inbox), warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.raw.read(), "item_id") == [
        ("recent",),
        ("years older",),
    ]


def test_load_clean_keeps_first_row_per_key_across_batches_and_replays(
    warehouse, feeder
):
    run_stream = feeder(loads.load_clean, schemas.RAW_LISTINGS)
    with stop_while_writing(warehouse.clean, finished=True):
        run_stream(
            make_raw_listing(1, 50, record("a", on=50, price="1")),
            make_raw_listing(2, 50, record("")),
        )
    run_stream(
        make_raw_listing(3, 99, record("a", on=50, price="2")),
        make_raw_listing(4, 99, record("a", price="3")),
    )
    run_stream()

    assert collect_sorted_rows(warehouse.clean.read(), "raw_id", "price") == [
        (1, 1),
        (4, 3),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "raw_id") == [(2,)]


def test_deduplication_retains_recent_keys_across_restarts_and_expires_old_keys(
    warehouse, feeder
):
    run_stream = feeder(loads.drop_repeats, schemas.RAW_LISTINGS)
    with stop_while_writing(warehouse.fresh_sightings, finished=True):
        run_stream(
            *(make_raw_listing(raw_id, 1, record("flood")) for raw_id in range(200))
        )
    run_stream(make_raw_listing(200, 3, record("flood"), hour=11))
    run_stream(make_raw_listing(201, 30, record("flood")))
    assert collect_sorted_rows(warehouse.fresh_sightings.read(), "raw_id") == [
        (0,),
        (201,),
    ]


def test_deduplication_emits_late_rows_with_new_keys(warehouse, feeder):
    run_stream = feeder(loads.drop_repeats, schemas.RAW_LISTINGS)
    run_stream(make_raw_listing(1, 1, record("early")))
    run_stream(make_raw_listing(2, 300, record("much later")))
    run_stream(
        make_raw_listing(3, 2, record("never seen")),
        make_raw_listing(4, 2, record("early")),
    )
    assert collect_sorted_rows(warehouse.fresh_sightings.read(), "raw_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_daily_prices_count_late_and_replayed_rows_once(warehouse, feeder):
    run_stream = feeder(monitors.daily_prices, schemas.LISTINGS)
    table = warehouse.table(monitors.DAILY_PRICES)
    run_stream(
        make_listing("a", 1, 1, category=None), make_listing("a", 300, 7, category=None)
    )
    with stop_while_writing(table, finished=True):
        run_stream(make_listing("b", 1, 2, category=None))
    run_stream()
    assert collect_sorted_rows(table.read()) == [
        (None, make_date(1), 2, 1.5, 1, 2),
        (None, make_date(300), 1, 7, 7, 7),
    ]


def test_stream_with_trigger_interval_stays_active(spark, warehouse, inbox):
    settings = StreamSettings("100 milliseconds", state_partitions=1)
    stream_df = read_parquet_stream(spark, str(inbox), schemas.LISTINGS)
    query = monitors.daily_prices(stream_df, warehouse, settings)
    try:
        for item_id in "ab":
            create_listings_df(spark, make_listing(item_id, 1, 1)).write.mode(
                "append"
            ).parquet(str(inbox))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.table(monitors.DAILY_PRICES).read(), "total_listings"
    ) == [(2,)]


def test_page_monitor_deduplicates_pages_regardless_of_arrival_time(
    spark, warehouse, feeder
):
    def start_page_monitor(pages_df, *args):
        return monitors.page_monitor(pages_df, create_categories_df(spark), *args)

    run_stream = feeder(start_page_monitor, schemas.RESPONSE_PAGES)
    page = make_response_page(
        1, 0, make_item("a"), make_item("b"), fetched_at=make_timestamp(1, 12, 59)
    )
    run_stream(
        page, make_response_page(2, 0, category_id="99", fetched_at=make_timestamp(300))
    )
    with stop_while_writing(warehouse.page_monitor):
        run_stream(page, make_response_page(1, 200, http_status=None))
    run_stream()
    assert collect_sorted_rows(warehouse.page_monitor.read()) == [
        (make_timestamp(1), "20", "Gadgets", 2, 1, 2),
        (make_timestamp(300), "99", None, 1, 0, 0),
    ]


@pytest.mark.parametrize("finished", [True, False])
def test_price_drop_alerts_are_emitted_exactly_once(warehouse, feeder, finished):
    run_stream = feeder(monitors.price_drops, schemas.LISTINGS)
    run_stream(
        make_listing("a", 1, 100), make_listing("b", 1, 100), make_listing("free", 1, 0)
    )
    with stop_while_writing(warehouse.price_drops, finished):
        run_stream(
            make_listing("a", 3, 45),
            make_listing("a", 2, 90),
            make_listing("free", 2, -1),
        )
    run_stream(make_listing("b", 200, 90.01), make_listing("a", 200, 9))

    alerts = collect_sorted_rows(
        warehouse.price_drops.read(), "item_id", "previous_date", "drop_share"
    )
    assert alerts == [
        ("a", make_date(1), 0.1),
        ("a", make_date(2), 0.5),
        ("a", make_date(3), 0.8),
    ]


def test_price_drops_updates_state_only_for_items_in_batch(warehouse, feeder):
    run_stream = feeder(monitors.price_drops, schemas.LISTINGS)
    run_stream(
        *(make_listing(f"item{i}", 1, "9999999999999999.99") for i in range(100))
    )
    (state_metrics,) = run_stream(
        make_listing("item7", 2, 5)
    ).lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (100, 1)
    alerts = collect_sorted_rows(
        warehouse.price_drops.read(), "item_id", "previous_price"
    )
    assert alerts == [("item7", Decimal("9999999999999999.99"))]


def test_state_for_unchanged_prices_does_not_accumulate_in_worker_memory(
    warehouse, feeder, set_option, monkeypatch, tmp_path
):
    original_apply = GroupedData.applyInPandasWithState
    df_counts_path = tmp_path / "frames held"

    def apply_with_tracking(grouped_data, update_state, *args):
        def update_state_with_tracking(key, batches, state):
            if key[0].endswith("00"):
                gc.collect()
                with df_counts_path.open("a") as file:
                    print(
                        sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                        file=file,
                    )
            yield from update_state(key, batches, state)

        return original_apply(grouped_data, update_state_with_tracking, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_with_tracking)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    run_stream = feeder(monitors.price_drops, schemas.LISTINGS)
    run_stream(
        *(make_listing(f"item{i}", 1, 10) for i in range(1200)),
        make_listing("item7", 2, 5),
    )

    assert max(map(int, df_counts_path.read_text().split())) < 100
    assert collect_sorted_rows(
        warehouse.price_drops.read(), "item_id", "drop_share"
    ) == [("item7", 0.5)]
