"""Dashboard measures as aggregate expressions over clean listings.

Each measure is evaluated under the filter and grouping that the caller applies:

    listings.where(...).groupBy("category").agg(avg_price(), free_shipping_rate())
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.functions.cleaning import shipping_cost_or_zero
from priceloom.functions.money import mean_of, rounded_mean_of


def ships_free() -> Column:
    """Return true if the shipping cost is zero or null, the dashboard's definition of free."""
    return shipping_cost_or_zero(F.col("shipping_cost")) == 0


def has_explicit_free_shipping() -> Column:
    """Return true if the shipping cost is exactly 0. Shipping comparisons treat null as paid."""
    return F.col("shipping_cost").eqNullSafe(0)


def is_new() -> Column:
    """Return true if the stored condition is New."""
    return F.col("item_condition") == "New"


def is_high_priced() -> Column:
    """Return true if the stored price bucket is High."""
    return F.col("price_bucket") == "High"


def total_listings() -> Column:
    """Count rows, including every snapshot of an item."""
    return F.count("*").alias("total_listings")


def price_sum() -> Column:
    """Return the exact sum of prices, from which rollups can derive their own mean."""
    return F.sum("price").alias("price_sum")


def mean_amount(amount: Column) -> Column:
    """Return the unrounded mean of the non-null amounts."""
    return mean_of(F.sum(amount), F.count(amount))


def avg_price() -> Column:
    """Return the unrounded mean price."""
    return mean_amount(F.col("price")).alias("avg_price")


def rounded_avg_price() -> Column:
    """Return the mean price, rounded once to cents."""
    return rounded_mean_of(F.sum("price"), F.count("price")).alias("avg_price")


def price_range() -> list[Column]:
    """Return the minimum and maximum price."""
    return [F.min("price").alias("min_price"), F.max("price").alias("max_price")]


def price_spread() -> Column:
    """Return the difference between the maximum and minimum price."""
    return (F.max("price") - F.min("price")).alias("price_spread")


def rate(predicate: Column) -> Column:
    """Return the fraction of all rows that satisfy `predicate`; null if there are no rows."""
    return F.try_divide(F.count_if(predicate), F.count("*"))


def free_shipping_rate() -> Column:
    """Return the fraction of listings with free shipping."""
    return rate(ships_free()).alias("free_shipping_rate")


def new_condition_rate() -> Column:
    """Return the fraction of listings in new condition."""
    return rate(is_new()).alias("new_condition_rate")


def high_bucket_rate() -> Column:
    """Return the fraction of listings in the High price bucket."""
    return rate(is_high_priced()).alias("high_bucket_rate")
