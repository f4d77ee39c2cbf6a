"""Tests for extracting saved pages to files. Failed and truncated responses are synthetic."""

import json
from pathlib import Path

from priceloom.plans.extract import extract
from priceloom.schemas import RECORD
from tests.builders import (
    make_item,
    make_response_page,
    create_response_pages_df,
    collect_sorted_rows,
    create_categories_df,
)
from tests.faults import stop_while_writing


def run(warehouse, *pages, **options):
    spark = warehouse.spark
    return extract(
        create_response_pages_df(spark, *pages),
        create_categories_df(spark),
        warehouse,
        **options,
    )


def test_extract_files_are_utf8_and_include_all_fields(warehouse):
    run(warehouse, make_response_page(1, 0, make_item("a", title="Café 限定")))
    files = Path(warehouse.extracts.folder.path).rglob("*.json")
    (line,) = [line for path in files for line in path.read_text("utf-8").splitlines()]
    assert "Café 限定" in line
    assert set(RECORD.names) <= set(json.loads(line))
    assert json.loads(line)["condition"] is None


def test_pull_stops_at_first_bad_page_or_record_limit(warehouse):
    valid_pages = [
        make_response_page(1, offset, make_item(f"a{offset}"), make_item(f"b{offset}"))
        for offset in (400, 0, 0, 600)
    ]
    pages_with_truncation = [
        make_response_page(1, 0, make_item("c"), category_id="10"),
        make_response_page(
            1, 200, category_id="10", response_body='{"itemSummaries": [{"itemId": "d"}'
        ),
        make_response_page(1, 400, make_item("e"), category_id="10"),
    ]
    untracked_page = make_response_page(1, 0, make_item("f"), category_id="99")
    empty_page = make_response_page(1, 0, category_id="30")
    extraction = run(
        warehouse,
        *valid_pages,
        *pages_with_truncation,
        untracked_page,
        empty_page,
        records_per_category=3,
    )

    assert (extraction.records, extraction.pulls) == (4, 3)
    assert (extraction.stopped_early, extraction.ran_dry) == (1, 1)
    assert collect_sorted_rows(
        extraction.extracts, "run_record_no", "record_no", "item_id"
    ) == [
        (1, 1, "a0"),
        (2, 2, "b0"),
        (3, 3, "a400"),
        (4, 1, "c"),
    ]
    report_df = warehouse.pull_report.read()
    assert collect_sorted_rows(
        report_df, "category", "records", "stopped_at_offset", "stop_reason"
    ) == [
        ("Café", 0, 0, "empty"),
        ("Gadgets", 3, None, None),
        ("House & Yard", 1, 200, "unreadable"),
    ]


def test_shipping_cost_uses_first_option_or_zero_without_options(warehouse):
    paid_option = {"shippingCost": {"value": "4.50"}}
    options_by_item = {
        "null": None,
        "empty": [],
        "unknown": [{}, paid_option],
        "paid": [paid_option, {}],
    }
    items = [
        make_item(item_id, shippingOptions=options)
        for item_id, options in options_by_item.items()
    ]
    extracts_df = run(
        warehouse, make_response_page(1, 0, make_item("missing"), *items)
    ).extracts
    costs = dict(collect_sorted_rows(extracts_df, "item_id", "shipping_cost"))
    assert costs == {
        "missing": "0",
        "null": "0",
        "empty": "0",
        "unknown": None,
        "paid": "4.50",
    }


def test_rerun_overwrites_only_its_own_extract(warehouse):
    run(
        warehouse,
        make_response_page(1, 0, make_item("old")),
        make_response_page(2, 0, make_item("kept")),
        make_response_page(3, 0, make_item("gone")),
    )
    rerun_pages = (
        make_response_page(1, 0, make_item("new")),
        make_response_page(3, 0, http_status=500),
    )

    with stop_while_writing(warehouse.pull_report):
        run(warehouse, *rerun_pages)
    assert collect_sorted_rows(warehouse.extracts.read(), "item_id") == [
        ("gone",),
        ("kept",),
        ("old",),
    ]

    run(warehouse, *rerun_pages)
    assert collect_sorted_rows(warehouse.extracts.read(), "run_id", "item_id") == [
        (1, "new"),
        (2, "kept"),
    ]
    assert [Path(folder.path).name for folder in warehouse.extracts.superseded()] == [
        "commit=00000002-append"
    ]
    assert (warehouse.extracts.compact(), warehouse.pull_report.compact()) == (2, 3)
    warehouse.create_views()
    assert collect_sorted_rows(warehouse.spark.sql("SELECT item_id FROM extracts")) == [
        ("kept",),
        ("new",),
    ]
