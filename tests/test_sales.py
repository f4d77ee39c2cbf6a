"""Test sales metrics derived from listing end events against hand-calculated values."""

from decimal import Decimal

import pytest

from priceloom import schemas
from priceloom.analysis.sales import sold_prices
from tests.builders import make_date, create_df, make_listing, collect_sorted_rows


def make_listing_ending(ending_id, item_id, day, outcome, sold_price=None):
    values = (
        ending_id,
        item_id,
        make_date(day),
        outcome,
        sold_price and Decimal(sold_price),
    )
    return dict(
        zip(("ending_id", "item_id", "ended_date", "outcome", "sold_price"), values)
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_item_with_many_duplicate_listings_counts_as_one_sale(
    spark, set_option, broadcast_limit
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        make_listing("flood", 1, 50),
        make_listing("flood", 3, 20),
        *[make_listing("flood", 3, 99)] * 200,
    ]
    rows += [
        make_listing("flood", 9, 1),
        make_listing("b", 2, 20),
        make_listing("c", 1, 5, category=None),
    ]
    rows_with_ids = [
        row | {"listing_id": listing_id} for listing_id, row in enumerate(rows)
    ]
    endings = [
        make_listing_ending(1, "flood", 5, "sold", 12),
        make_listing_ending(2, "b", 4, "withdrawn"),
        make_listing_ending(3, "b", 4, "sold", 18),
        make_listing_ending(4, "c", 32, "withdrawn"),
        make_listing_ending(5, "never listed", 4, "sold", 7),
    ]
    metrics_df = sold_prices(
        create_df(spark, schemas.ITEM_ENDINGS, endings),
        create_df(spark, schemas.NUMBERED_LISTINGS, rows_with_ids),
    )
    assert collect_sorted_rows(metrics_df) == [
        (None, 2026, 2, 1, 0, 0.0, None, None, None),
        ("Gadgets", 2026, 1, 2, 2, 1.0, 3.0, 15.0, 0.75),
    ]
