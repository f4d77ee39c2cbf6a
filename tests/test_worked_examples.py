"""Tests for analyses and audits on small, hand-checkable inputs with ties, nulls and gaps."""

import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from priceloom import schemas
from priceloom.analysis.selection import Selection, compute_selection_cards
from priceloom.reports import REPORTS
from tests.builders import (
    CATEGORIES,
    create_arrow_table,
    make_date,
    make_listing,
    create_listings_df,
    make_raw_listing,
    record,
    collect_sorted_rows,
)

SCHEMAS = {
    "categories": schemas.CATEGORIES,
    "listings": schemas.NUMBERED_LISTINGS,
    "raw_listings": schemas.RAW_LISTINGS,
    "item_endings": schemas.ITEM_ENDINGS,
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on given tables, checks types and collects the rows."""

    def run_report(report_name, column_types, **tables):
        for table_name, rows in {"categories": CATEGORIES, **tables}.items():
            pq.write_table(
                create_arrow_table(SCHEMAS[table_name], rows),
                tmp_path / f"{table_name}.parquet",
            )
        result_df = REPORTS[report_name](spark, str(tmp_path))
        expected_types = column_types.replace("money", "decimal(18,2)").split()
        assert [dtype for _, dtype in result_df.dtypes] == expected_types
        return collect_sorted_rows(result_df)

    return run_report


def make_listings_from_prices(category=None, **prices_by_item):
    """Build listing rows from a day-to-price mapping for each item."""
    return [
        make_listing(item_id, day, price, category=category)
        for item_id, prices_by_day in prices_by_item.items()
        for day, price in prices_by_day.items()
    ]


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def test_price_position(report):
    rows = make_listings_from_prices(
        a={1: 100}, b={1: 100}, c={1: 95}, d={1: 105.01, 2: 7}
    )
    column_types = "string date money bigint bigint bigint money"
    assert report("price_position", column_types, listings=rows) == [
        ("a", make_date(1), 100, 3, 1, 2, 95),
        ("b", make_date(1), 100, 3, 1, 2, 95),
        ("c", make_date(1), 95, 3, 0, 0, None),
        ("d", make_date(1), Decimal("105.01"), 3, 3, 2, 100),
        ("d", make_date(2), 7, 0, 0, 0, None),
    ]


def test_price_segments(report):
    rows = make_listings_from_prices(
        a={1: 1, 2: 4, 3: 0}, b={1: 100, 2: 400}
    ) + make_listings_from_prices("Café", c={1: 5, 2: 5})
    column_types = "string string bigint money money double"
    assert report("price_segments", column_types, listings=rows) == approx_rows(
        (None, "budget", 2, 1, 4, 2.0),
        (None, "premium", 2, 100, 400, 200.0),
        ("Café", "budget", 2, 5, 5, 5.0),
    )


def test_price_distribution_shift(report):
    rows = make_listings_from_prices(
        a={1: 1, 4: 2, 5: 2}, b={1: 2, 4: 3, 5: 3}, c={1: 2}, d={1: 2}
    )
    column_types = "string date date bigint bigint double"
    assert report("price_distribution_shift", column_types, listings=rows) == [
        (None, make_date(4), make_date(1), 2, 4, 0.5),
        (None, make_date(5), make_date(4), 2, 2, 0.0),
    ]


def test_matched_price_index(report):
    rows = make_listings_from_prices(
        a={1: 10, 3: 40}, b={1: 5, 3: 5}, c={4: 8, 6: 2}, free={1: 0, 3: 9}
    )
    column_types = "string date bigint double double"
    assert report("matched_price_index", column_types, listings=rows) == approx_rows(
        (None, make_date(1), 0, None, 100.0),
        (None, make_date(3), 2, 2.0, 200.0),
        (None, make_date(4), 0, None, 200.0),
        (None, make_date(6), 1, 0.25, 50.0),
    )


def test_price_move_breakdown(report):
    rows = make_listings_from_prices(a={1: 10, 3: 14}) + make_listings_from_prices(
        "Café", b={1: 30}
    )
    rows += make_listings_from_prices("Gadgets", c={3: 100}, d={3: 100}, e={3: 40})
    column_types = "date string date double double"
    assert report("price_move_breakdown", column_types, listings=rows) == approx_rows(
        (make_date(3), None, make_date(1), 2.0, -3.5),
        (make_date(3), "Café", make_date(1), 0.0, -15.0),
        (make_date(3), "Gadgets", make_date(1), 0.0, 60.0),
    )


def test_price_forecast(report):
    rows = make_listings_from_prices(
        a={1: 10, 2: 20, 9: 13}
    ) + make_listings_from_prices("Café", b={1: 5})
    column_types = "string date bigint double double double"
    assert report("price_forecast", column_types, listings=rows) == approx_rows(
        (None, make_date(9), 3, 0.3, 13.0, math.sqrt(50)),
        ("Café", make_date(1), 1, 0.1, 5.0, None),
    )


def test_finding_ranges(report):
    rows = make_listings_from_prices(a={1: 10, 3: 30}) + make_listings_from_prices(
        "Café", b={1: 10}
    )
    rows.append(
        make_listing("c", 3, 20, category="Café", seller_location=None, shipping_cost=5)
    )
    column_types = "string string double double double bigint bigint"
    assert report("finding_ranges", column_types, listings=rows) == [
        ("category_avg_price", None, 20, 10, 30, 2, 2),
        ("category_avg_price", "Café", 15, 10, 20, 2, 1),
        ("free_shipping_rate", None, 0.75, 0.5, 1, 2, 2),
        ("location_share", None, 0.5, 0.5, 0.5, 1, 1),
        ("location_share", "US", 0.75, 0.5, 1, 2, 2),
        ("new_condition_rate", None, 1, 1, 1, 2, 2),
    ]


def test_robust_daily_prices(report):
    rows = make_listings_from_prices(**{f"i{n}": {1: n} for n in [*range(1, 20), 9810]})
    column_types = "string date bigint double double double"
    assert report("robust_daily_prices", column_types, listings=rows) == [
        (None, make_date(1), 20, 500, 10.5, 10.5)
    ]


def test_sold_prices(report):
    rows = make_listings_from_prices(
        a={1: 50, 5: 20, 9: 1}, b={4: 30}, c={1: 9}, d={1: 9}, unseen_yet={30: 9}
    )
    ending_events = [
        ("c", "sold", 9),
        ("a", "sold", 10),
        ("b", "sold", 25),
        ("d", "sold", 0),
    ]
    ending_events += [("c", "Sold", 9), ("unseen_yet", "sold", 9)]
    ending_rows = [
        dict(
            zip(
                schemas.ITEM_ENDINGS.names,
                (event_id, item_id, make_date(5), outcome, sold_price),
            )
        )
        for event_id, (item_id, outcome, sold_price) in enumerate(ending_events)
    ]
    column_types = "string" + " bigint" * 4 + " double" * 4
    assert report(
        "sold_prices", column_types, listings=rows, item_endings=ending_rows
    ) == [(None, 2026, 1, 4, 3, 0.75, 3.0, 17.5, 0.7)]


def test_selection_cards_keep_ties_and_look_back_one_day_before_date_filter(spark):
    rows = (
        make_listings_from_prices(a={1: 8, 2: 10})
        + make_listings_from_prices("Café", b={2: 10})
        + make_listings_from_prices("Gadgets", c={2: 99, 4: 1})
    )
    selections = {
        "tied": Selection(
            categories=("Café", None), first_date=make_date(2), last_date=make_date(3)
        ),
        "gap": Selection(categories=("Gadgets",)),
        "none": Selection(locations=()),
    }
    cards_df = compute_selection_cards(create_listings_df(spark, *rows), selections)
    columns = (
        "selection",
        "total_listings",
        "price_growth",
        "top_categories",
        "top_locations",
    )
    assert collect_sorted_rows(cards_df, *columns, "top_location_share") == [
        ("gap", 2, None, ["Gadgets"], ["US"], 1),
        ("none", 0, None, [], [], None),
        ("tied", 2, 0.25, ["Café", None], ["US"], 1),
    ]


def test_raw_table_audits(report):
    raw_rows = [
        make_raw_listing(3, 1, record("a", price="1.004")),
        make_raw_listing(2, 1, record("a", price="3", category=None)),
        make_raw_listing(4, 3, record("a", price="1")),
        make_raw_listing(1, 3, record("unpriced", price="N/A")),
        make_raw_listing(5, 3, record("undated", snapshot_date="2026-02-30")),
    ]
    column_types = "string date bigint bigint money money money bigint bigint bigint"
    assert report("duplicate_conflicts", column_types, raw_listings=raw_rows) == [
        ("a", make_date(1), 3, 2, 3, 1, 3, 2, 2, 2)
    ]
    assert report("late_loads", "date date bigint bigint double") == [
        (make_date(1), make_date(1), 0, 2, 0.5),
        (make_date(1), make_date(3), 2, 2, 1.0),
    ]
    clean_rows = make_listings_from_prices(a={1: 1, 2: 1}, b={1: 1})
    assert report(
        "audit_counts_by_day", "date" + " bigint" * 5, listings=clean_rows
    ) == [
        (None, 1, 1, 0, 1, 0),
        (make_date(1), 4, 2, 2, 1, 1),
        (make_date(2), 0, 0, 1, 0, 1),
    ]


def test_clean_table_audits(report):
    valid_row = make_listing("a", 1, 20, total_price=Decimal(20), price_bucket="Mid")
    invalid_row = make_listing(
        "", 4, 0, category=None, shipping_cost=None, item_condition="as new"
    )
    rows = [
        valid_row,
        valid_row | {"snapshot_date": make_date(3)},
        invalid_row | {"item_creation_date": make_date(5)},
    ]
    failed_checks = report("clean_table_checks", "string date string", listings=rows)
    assert {row[:2] for row in failed_checks} == {("", make_date(4))} and len(
        failed_checks
    ) == 8
    assert report(
        "snapshot_gaps", "string date date bigint", categories=CATEGORIES[:2]
    ) == [
        ("Gadgets", make_date(2), make_date(2), 1),
        ("Gadgets", make_date(4), make_date(4), 1),
        ("House & Yard", make_date(1), make_date(4), 4),
    ]
