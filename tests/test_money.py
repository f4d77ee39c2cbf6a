"""Test exact monetary arithmetic against Python's fractions."""

from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from priceloom.analysis import categories, category_page
from priceloom.functions import measures, money
from tests.builders import (
    make_listing,
    create_listings_df,
    collect_sorted_rows,
    create_df_from_tuples,
)

MAX_AMOUNT = Decimal("9999999999999999.99")


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(-cents if value < 0 else cents) / 100


def test_mean_is_rounded_only_once(spark):
    rng = Random(1)
    cases = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8)) for _ in range(300)
    ]
    cases += [
        (Decimal("4999999999.99"), 10**12),
        (Decimal("-5000000000"), 10**12),
        (MAX_AMOUNT, 1),
    ]
    totals_df = create_df_from_tuples(spark, "total decimal(28,2), rows long", cases)
    means_df = totals_df.select(
        "*", money.rounded_mean_of(totals_df.total, totals_df.rows)
    )
    for total, row_count, mean in means_df.collect():
        assert mean == round_to_cents(Fraction(total) / row_count)


def test_percent_change_rounds_half_away_from_zero(spark):
    amounts = [
        Decimal(text)
        for text in ("-200", "-0.01", "0", "0.01", "199.99", "200", "200.01")
    ]
    cases = [
        (current, previous)
        for current in [*amounts, MAX_AMOUNT]
        for previous in [*amounts, -MAX_AMOUNT, None]
    ]
    pairs_df = create_df_from_tuples(
        spark, "now decimal(18,2), then decimal(18,2)", cases
    )
    changes_df = pairs_df.select("*", money.percent_change(pairs_df.now, pairs_df.then))
    for current, previous, change in changes_df.collect():
        assert change == (
            round_to_cents(Fraction(current - previous) / Fraction(previous) * 100)
            if previous
            else None
        )


def test_mean_sort_key_exceeds_double_precision(spark):
    row_count = 10**12
    groups = [
        ("lower", Decimal(row_count * 50) + Decimal("0.01"), row_count),
        ("same as lower", Decimal(row_count * 100) + Decimal("0.02"), row_count * 2),
        ("higher", Decimal((row_count - 1) * 50) + Decimal("0.01"), row_count - 1),
    ]
    totals_df = create_df_from_tuples(
        spark, "name string, total decimal(28,2), rows long", groups
    )
    sort_keys = dict(
        totals_df.select(
            "name", money.exact_mean_sort_key(totals_df.total, totals_df.rows)
        ).collect()
    )
    assert sort_keys["lower"] == sort_keys["same as lower"] < sort_keys["higher"]


def test_ranks_tie_only_on_exactly_equal_means(spark):
    prices_by_category = {"a": [10, 20], None: [15], "b": [15, 15, 14.99], "c": [-1]}
    listings_df = create_listings_df(
        spark,
        *(
            make_listing(f"{category}{index}", 1, price, category=category)
            for category, prices in prices_by_category.items()
            for index, price in enumerate(prices)
        ),
    )
    ranked = [
        tuple(row)
        for row in categories.rank_categories_by_mean_price(listings_df).collect()
    ]
    assert ranked == [("a", 15, 1), (None, 15, 1), ("b", 15, 3), ("c", -1, 4)]
    top_categories_df = category_page.top_category(listings_df).filter("scope = 'all'")
    assert collect_sorted_rows(top_categories_df, "category") == [(None,), ("a",)]


def test_measures_respect_caller_filter_and_grouping(spark):
    listings_df = create_listings_df(
        spark,
        make_listing("a", 1, 10, shipping_cost=None, price_bucket="High"),
        make_listing("b", 1, 30, shipping_cost=Decimal(2), item_condition=None),
        make_listing("c", 2, 99),
    )
    agg_exprs = (
        measures.avg_price(),
        measures.price_spread(),
        measures.free_shipping_rate(),
        measures.new_condition_rate(),
        measures.high_bucket_rate(),
    )
    metrics_df = (
        listings_df.filter(F.col("price") < 50).groupBy("category").agg(*agg_exprs)
    )
    assert collect_sorted_rows(metrics_df) == [("Gadgets", 20, 20, 0.5, 0.5, 0.5)]
    assert collect_sorted_rows(listings_df.limit(0).agg(*agg_exprs)) == [(None,) * 5]
