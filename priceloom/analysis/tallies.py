"""Dashboard measures computed from partial aggregates.

A partial aggregate holds the counts, sums, minimum and maximum for one group of listings. These
roll up to any coarser grain, so a whole dashboard page needs only one scan of the clean table.
The column functions here operate on partial aggregates; those in `measures` operate on listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions import measures
from priceloom.functions.money import mean_of

BUCKET_COUNT_COLUMNS = {
    "Low": "low_listings",
    "Mid": "mid_listings",
    "High": "high_listings",
}


def pre_aggregate(listings: DataFrame, *group_keys: str) -> DataFrame:
    """Compute partial aggregates per group. Spark prunes unused aggregates and their inputs."""
    paid_shipping = F.when(F.col("shipping_cost") > 0, F.col("shipping_cost"))
    bucket = F.col("price_bucket")
    return listings.groupBy(*group_keys).agg(
        measures.total_listings(),
        measures.price_sum(),
        *measures.price_range(),
        F.count_if(measures.ships_free()).alias("free_listings"),
        F.count_if(measures.is_new()).alias("new_listings"),
        F.count(paid_shipping).alias("paid_listings"),
        F.sum(paid_shipping).alias("paid_shipping_sum"),
        *(
            F.count_if(bucket == label).alias(name)
            for label, name in BUCKET_COUNT_COLUMNS.items()
        ),
    )


def aggregate_with_totals(
    aggregates: DataFrame, column: str, scope: str, group_keys: Sequence[str]
) -> DataFrame:
    """Sum counts and prices by `group_keys` and `column`, adding group totals as scope `all`."""
    return aggregates.groupingSets(
        [[column, *group_keys], group_keys], column, *group_keys
    ).agg(
        F.when(F.grouping(column) == 1, "all").otherwise(scope).alias("scope"),
        total_listings(),
        price_sum(),
    )


def total_listings() -> Column:
    """Return the number of listings, or 0 if there are none."""
    return F.zeroifnull(F.sum("total_listings")).alias("total_listings")


def price_sum() -> Column:
    """Return the exact sum of prices."""
    return F.sum("price_sum").alias("price_sum")


def avg_price() -> Column:
    """Return the unrounded mean price."""
    return mean_of(F.sum("price_sum"), F.sum("total_listings")).alias("avg_price")


def avg_paid_shipping() -> Column:
    """Return the mean of the positive shipping costs."""
    return mean_of(F.sum("paid_shipping_sum"), F.sum("paid_listings")).alias(
        "avg_paid_shipping"
    )


def price_range() -> list[Column]:
    """Return the minimum and maximum price."""
    return [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def price_spread() -> Column:
    """Return the difference between the maximum and minimum price."""
    return (F.max("max_price") - F.min("min_price")).alias("price_spread")


def free_shipping_rate() -> Column:
    """Return the fraction of listings with free shipping."""
    return _rate("free_listings").alias("free_shipping_rate")


def new_condition_rate() -> Column:
    """Return the fraction of listings in new condition."""
    return _rate("new_listings").alias("new_condition_rate")


def high_bucket_rate() -> Column:
    """Return the fraction of listings in the High price bucket."""
    return _rate("high_listings").alias("high_bucket_rate")


def _rate(count_column: str) -> Column:
    return F.sum(count_column) / F.sum("total_listings")
