"""Tests for loading raw listings into the clean table."""

from decimal import Decimal

import pytest

from priceloom.plain_sql import prepend_ctes
from priceloom.plans import clean_load
from priceloom.plans.clean_load import CleanLoadResult
from priceloom.plans.raw_load import load_files
from priceloom.plans.repair import repair
from priceloom.reports import REPORTS
from priceloom.rules import CleaningRules
from priceloom.schemas import NUMBERED_LISTINGS
from tests.builders import (
    make_date,
    make_extract_file,
    create_extract_files_df,
    create_df,
    make_listing,
    create_listings_df,
    create_raw_listings_df,
    make_raw_listing,
    record,
    collect_sorted_rows,
)
from tests.comparison import read_input_rows, run_sql
from tests.faults import fail_first_task_attempt, stop_while_writing


def read_clean_prices(warehouse):
    return collect_sorted_rows(warehouse.clean.read(), "item_id", "price")


def test_daily_load_inserts_first_valid_row_per_new_key(spark, warehouse):
    clean_load.import_history(
        create_listings_df(spark, make_listing("stored", 1, 1)), warehouse
    )
    raw_df = create_raw_listings_df(
        spark,
        make_raw_listing(1, 2, record("stored", price="2")),
        make_raw_listing(2, 2, record("new", price="N/A")),
        make_raw_listing(4, 2, record("new", price="4")),
        make_raw_listing(3, 2, record("new", price="3")),
        make_raw_listing(5, 2, record("undated", snapshot_date=None)),
        make_raw_listing(6, 3, record("tomorrow")),
    )
    assert clean_load.load_day(raw_df, warehouse, make_date(2)) == CleanLoadResult(
        5, 2, 1, 2
    )
    assert clean_load.load_day(raw_df, warehouse, make_date(2)) == CleanLoadResult(
        5, 2, 0, 3
    )

    assert read_clean_prices(warehouse) == [("new", 3), ("stored", 1)]
    assert warehouse.clean.read().filter("scraped_at is null").count() == 0
    reasons = collect_sorted_rows(warehouse.quarantine.read(), "raw_id", "reason")
    assert reasons == [(2, "bad_price"), (5, "bad_snapshot_date")]


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    history_df = create_listings_df(
        spark, make_listing("a", 1, 1), make_listing("b", 2, 1)
    )
    records = [record(item_id) for item_id in ("a", "c", "c", "")]
    raw_df = create_raw_listings_df(
        spark,
        *(
            make_raw_listing(raw_id, 1, payload)
            for raw_id, payload in enumerate(records)
        ),
    )
    clean_load.import_history(fail_first_task_attempt(history_df), warehouse)
    assert clean_load.insert_new(
        fail_first_task_attempt(raw_df), warehouse
    ) == CleanLoadResult(4, 1, 1, 2)
    assert read_clean_prices(warehouse) == [("a", 1), ("b", 1), ("c", 10)]


def test_history_is_not_imported_twice(spark, warehouse):
    history_df = create_listings_df(spark, make_listing("a", 1, 1))
    assert [clean_load.import_history(history_df, warehouse) for _ in range(2)] == [
        1,
        0,
    ]
    with pytest.raises(FileExistsError):
        clean_load.import_history(
            create_listings_df(spark, make_listing("b", 1, 1)), warehouse
        )
    assert read_clean_prices(warehouse) == [("a", 1)]


@pytest.mark.parametrize("spacing", [1, 2**60])
def test_new_listing_ids_exceed_imported_ids_and_are_stable(spark, warehouse, spacing):
    history = [
        make_listing("a", 1, 1, listing_id=7),
        make_listing("a", 1, 2, listing_id=90),
    ]
    clean_load.import_history(create_df(spark, NUMBERED_LISTINGS, history), warehouse)
    load_info_by_item = {
        "a": (0, 1),
        "b": (3, 1),
        "c": (5, 1),
        "d": (-4, 2),
        "e": (-5, 3),
    }
    rows = (
        make_raw_listing(raw_id * spacing, load_day, record(item_id))
        for item_id, (raw_id, load_day) in load_info_by_item.items()
    )
    raw_df = create_raw_listings_df(spark, *rows)
    for batch_df in (raw_df.filter(raw_df.load_date < make_date(3)), raw_df, raw_df):
        clean_load.insert_new(batch_df, warehouse)

    id_assignments = collect_sorted_rows(
        warehouse.clean.read(), "listing_id", "item_id"
    )
    listing_ids, item_ids = zip(*id_assignments)
    assert (
        "".join(item_ids) == "abcde"
        and listing_ids[0] == 7
        and listing_ids[1] > 90
        and len(set(listing_ids)) == 5
    )
    clean_load.backfill(raw_df, warehouse, make_date(1), make_date(3))
    clean_load.rebuild(raw_df, warehouse)
    assert (
        collect_sorted_rows(warehouse.clean.read(), "listing_id", "item_id")
        == id_assignments
    )


def test_rebuild_raises_if_imported_rows_would_be_lost(spark, warehouse):
    clean_load.import_history(
        create_listings_df(spark, make_listing("imported", 1, 1)), warehouse
    )
    with pytest.raises(FileExistsError, match="imported rows"):
        clean_load.rebuild(
            create_raw_listings_df(spark, make_raw_listing(1, 1, record("a"))),
            warehouse,
        )
    assert read_clean_prices(warehouse) == [("imported", 1)]


def test_rows_are_quarantined_once(spark, warehouse):
    raw_df = create_raw_listings_df(
        spark,
        make_raw_listing(1, 1, record("")),
        make_raw_listing(2, 2, record("a", price=None)),
    )
    inserted_counts = [
        clean_load.quarantine(batch_df, warehouse)
        for batch_df in (raw_df.limit(1), raw_df, raw_df)
    ]
    assert inserted_counts == [1, 1, 0]


def test_catch_up_processes_only_dates_with_new_rows(spark, warehouse):
    files = [
        make_extract_file(1, 1, record("a")),
        make_extract_file(2, 2, record("a"), record(None)),
    ]
    load_files(create_extract_files_df(spark, *files), warehouse)
    with stop_while_writing(warehouse.load_counters):
        clean_load.catch_up(warehouse)
    assert clean_load.catch_up(warehouse).raw_rows == 3
    assert clean_load.catch_up(warehouse) == CleanLoadResult()

    load_files(
        create_extract_files_df(spark, make_extract_file(3, 1, record("late"))),
        warehouse,
    )
    assert clean_load.catch_up(warehouse) == CleanLoadResult(2, 0, 1, 1)
    assert collect_sorted_rows(warehouse.load_counters.read()) == [
        (make_date(1), 2, 0, 2, 0),
        (make_date(2), 2, 1, 0, 1),
    ]


def test_catch_up_prefers_earlier_load_date_over_lower_raw_id(spark, warehouse):
    rows = [
        make_raw_listing(1, 3, record("a", price="3")),
        make_raw_listing(2, 2, record("a", price="2")),
    ]
    clean_load.catch_up_from(create_raw_listings_df(spark, *rows), warehouse)
    assert (
        clean_load.catch_up_from(create_raw_listings_df(spark, *rows), warehouse)
        == CleanLoadResult()
    )
    updated_raw_df = create_raw_listings_df(
        spark, *rows, make_raw_listing(3, 3, record("b"))
    )
    assert clean_load.catch_up_from(updated_raw_df, warehouse) == CleanLoadResult(
        2, 0, 1, 1
    )
    assert read_clean_prices(warehouse) == [("a", 2), ("b", 10)]


def test_rebuild_applies_custom_rules(spark, warehouse):
    raw_df = create_raw_listings_df(
        spark,
        make_raw_listing(1, 1, record("a", price="22", condition="Newly refurbished")),
    )
    clean_load.rebuild(raw_df, warehouse)
    rules = CleaningRules(Decimal(25), Decimal(150), (("refurb", "Refurbished"),))
    clean_load.rebuild(raw_df, warehouse, rules)
    labels = collect_sorted_rows(
        warehouse.clean.read(), "price_bucket", "item_condition"
    )
    assert labels == [("Low", "Refurbished")]


def test_backfill_upserts_atomically_and_preserves_other_rows(spark, warehouse):
    history = [
        make_listing("redone", 1, 1),
        make_listing("neighbour", 1, 1),
        make_listing("other day", 2, 1),
    ]
    clean_load.import_history(create_listings_df(spark, *history), warehouse)
    original_prices = read_clean_prices(warehouse)
    untouched_files = warehouse.clean.read([make_date(2)]).inputFiles()
    raw_df = create_raw_listings_df(
        spark,
        make_raw_listing(1, 5, record("redone", price="2", listing_title=None)),
        make_raw_listing(2, 6, record("added", price="2")),
        make_raw_listing(3, 7, record("other day", on=2, price="2")),
    )

    with stop_while_writing(warehouse.clean):
        clean_load.backfill(raw_df, warehouse, make_date(5), make_date(6))
    assert read_clean_prices(warehouse) == original_prices

    clean_load.backfill(raw_df, warehouse, make_date(5), make_date(6))
    backfilled_rows = collect_sorted_rows(warehouse.clean.read())
    assert read_clean_prices(warehouse) == [
        ("added", 2),
        ("neighbour", 1),
        ("other day", 1),
        ("redone", 2),
    ]
    assert ("redone", None) in collect_sorted_rows(
        warehouse.clean.read(), "item_id", "listing_title"
    )
    assert warehouse.clean.read([make_date(2)]).inputFiles() == untouched_files

    clean_load.backfill(raw_df, warehouse, make_date(5), make_date(6))
    assert collect_sorted_rows(warehouse.clean.read()) == backfilled_rows


def test_repair_rewrites_only_partitions_with_stale_rows(spark, warehouse):
    valid_row = make_listing("a", 1, 30, total_price=Decimal(30), price_bucket="Mid")
    stale_row = make_listing("a", 2, 30, shipping_cost=None, item_condition="Brand new")
    clean_load.import_history(
        create_listings_df(spark, valid_row, stale_row), warehouse
    )

    assert (repair(warehouse), repair(warehouse)) == ([make_date(2)], [])
    derived_columns = ("shipping_cost", "total_price", "price_bucket", "item_condition")
    assert (
        collect_sorted_rows(warehouse.clean.read(), *derived_columns)
        == [(0, 30, "Mid", "New")] * 2
    )


def test_history_import_preserves_ids_and_assigns_new_ids_in_load_order(
    spark, data_dir
):
    new_rows_sql = prepend_ctes(
        """-- uses: valid_rows
        SELECT raw_id, load_date FROM valid_rows ANTI JOIN listings USING (item_id, snapshot_date)
        QUALIFY rank() OVER (PARTITION BY item_id, snapshot_date ORDER BY load_date, raw_id) = 1"""
    )
    expected_raw_ids = run_sql(f"{new_rows_sql} ORDER BY load_date, raw_id", data_dir)[
        "raw_id"
    ].to_pylist()
    imported_rows = sorted(
        (row["listing_id"], None) for row in read_input_rows(data_dir, "listings")
    )

    actual = collect_sorted_rows(
        REPORTS["import_clean_history"](spark, data_dir), "listing_id", "raw_id"
    )
    assert actual[: len(imported_rows)] == imported_rows and len(dict(actual)) == len(
        actual
    )
    assert [raw_id for _, raw_id in actual[len(imported_rows) :]] == expected_raw_ids
