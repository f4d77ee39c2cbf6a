"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from priceloom.analysis import sketches
from priceloom.sources.datasets import read_listings
from tests.builders import make_date, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty", "large"])
def listings(request, spark, data_dirs):
    if request.param in data_dirs:
        return read_listings(spark, data_dirs[request.param])
    # Generate more rows and distinct items than any of the sketches can represent exactly.
    return spark.range(120_000).select(
        (F.col("id") % 50_021).cast("string").alias("item_id"),
        F.date_add(F.lit(make_date(1)), (F.col("id") % 4 * 14).cast("int")).alias(
            "snapshot_date"
        ),
        F.lit("Gadgets").alias("category"),
        F.greatest(F.hash("id") % 10**6 / 100, F.lit(9.99))
        .cast("decimal(18,2)")
        .alias("price"),
    )


def get_sorted_prices(listings_df):
    prices = defaultdict(list)
    for category, price in (
        listings_df.select("category", "price").orderBy("price").collect()
    ):
        prices[category].append(price)
    return prices


def is_within_quantile_range(price, sorted_prices, lower_quantile, upper_quantile):
    count = len(sorted_prices)
    within_upper_bound = (
        bisect_left(sorted_prices, price) <= (upper_quantile + 0.01) * count + 1
    )
    return (
        within_upper_bound
        and bisect_right(sorted_prices, price) >= (lower_quantile - 0.01) * count - 1
    )


def test_percentile_rank_error_is_within_one_percent(listings):
    prices = get_sorted_prices(listings)
    estimates = sketches.estimate_price_percentiles(listings).collect()
    assert len(estimates) == len(prices) * len(sketches.PERCENT_LEVELS)
    for category, percentile, row_count, price in estimates:
        assert row_count == len(prices[category])
        assert is_within_quantile_range(
            price, prices[category], percentile / 100, percentile / 100
        )


def test_quartile_labels_are_within_bounds_and_monotonic_in_price(listings):
    prices = get_sorted_prices(listings)
    quartiles_df = sketches.estimate_price_quartiles(listings)
    labels = collect_sorted_rows(
        quartiles_df.select("category", "price", "price_quartile").distinct()
    )
    assert quartiles_df.count() == listings.count()
    for category, price, quartile in labels:
        assert is_within_quantile_range(
            price, prices[category], (quartile - 1) / 4, quartile / 4
        )
    for lower, higher in zip(labels, labels[1:]):
        assert lower[0] != higher[0] or (lower[1] < higher[1] and lower[2] <= higher[2])


def test_distinct_item_count_error_is_within_five_percent(listings):
    items_by_category_date = defaultdict(list)
    for category, day, item_id in listings.select(
        "category", "snapshot_date", "item_id"
    ).collect():
        items_by_category_date[category, day].append(item_id)
    estimates = sketches.estimate_trailing_distinct_items(listings).collect()
    assert len(estimates) == len(items_by_category_date)
    for category, end_date, row_count, estimate in estimates:
        window_dates = (
            day
            for name, day in items_by_category_date
            if name == category and 0 <= (end_date - day).days < 28
        )
        item_ids = [
            item_id
            for day in window_dates
            for item_id in items_by_category_date[category, day]
        ]
        assert row_count == len(item_ids)
        assert estimate >= 1 and abs(estimate - len(set(item_ids))) <= max(
            2, 0.05 * len(set(item_ids))
        )


def test_finds_frequent_items_in_long_tail_distribution(spark):
    row_id = F.col("id")
    item_id = (
        F.when(row_id % 3 == 0, "promoted")
        .when(row_id % 450 == 1, "frequent")
        .when(row_id % 1500 == 2, "too rare")
        .when(row_id % 100 == 5, "")
        .otherwise(row_id.cast("string"))
    )
    frequent_items_df = sketches.find_frequent_items(
        spark.range(180_000).select(item_id.alias("item_id"))
    )
    assert collect_sorted_rows(frequent_items_df) == [
        ("frequent", 400),
        ("promoted", 60_000),
    ]
