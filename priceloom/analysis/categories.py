"""Price comparisons across categories. Null is its own category, and every item snapshot counts.

Windows here run over aggregates, one row per category or per category and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.functions import measures
from priceloom.functions.money import exact_mean_sort_key, percent_change


def rank_categories_by_mean_price(listings: DataFrame) -> DataFrame:
    """Rank categories by descending mean price, using the exact rather than the rounded mean."""
    means = listings.groupBy("category").agg(
        measures.rounded_avg_price(),
        exact_mean_sort_key(F.sum("price"), F.count("*")).alias("exact"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("exact"))).cast("long")
    ranked = means.select("category", "avg_price", rank.alias("price_rank"))
    return ranked.orderBy("price_rank", _category_sort_order())


def compute_daily_means(listings: DataFrame) -> DataFrame:
    """Compute the row count and mean price, rounded to cents, per category and day."""
    by_day = listings.groupBy("category", "snapshot_date")
    return by_day.agg(measures.total_listings(), measures.rounded_avg_price())


def with_previous_mean(daily_means: DataFrame) -> DataFrame:
    """Add the previous mean and percent change to the output of `compute_daily_means`.

    The baseline is the category's previous snapshot, regardless of gaps between dates.
    """
    previous = F.lag("avg_price").over(
        Window.partitionBy("category").orderBy("snapshot_date")
    )
    change = percent_change(F.col("avg_price"), F.col("previous_avg_price"))
    return daily_means.withColumn("previous_avg_price", previous).withColumn(
        "pct_change", change
    )


def day_over_day_change(listings: DataFrame) -> DataFrame:
    """Compare daily mean prices with the previous snapshot, sorted by category and date."""
    changes = with_previous_mean(compute_daily_means(listings).drop("total_listings"))
    return changes.orderBy(_category_sort_order(), "snapshot_date")


def top_listings(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` rows by price per category. Each task shuffles only its local top rows."""
    price_desc_window = Window.partitionBy("category").orderBy(
        F.desc("price"), "item_id", "snapshot_date"
    )
    ranked = listings.withColumn("place", F.row_number().over(price_desc_window))
    detail_cols = ("item_id", "snapshot_date", "listing_title", "price")
    return (
        ranked.filter(F.col("place") <= top_n)
        .select("category", F.col("place").cast("long"), *detail_cols)
        .orderBy(_category_sort_order(), "place")
    )


def compute_price_spreads(
    listings: DataFrame, row_count_threshold: int = 100
) -> DataFrame:
    """Compute price ranges for categories with over `row_count_threshold` rows, widest first."""
    ranges = listings.groupBy("category").agg(
        *measures.price_range(),
        measures.price_spread(),
        F.count("*").alias("total_listing")
    )
    large_categories = ranges.filter(F.col("total_listing") > row_count_threshold)
    return large_categories.orderBy(F.desc("price_spread"), _category_sort_order())


def price_by_shipping_type(listings: DataFrame) -> DataFrame:
    """Compute the mean price, excluding shipping, of listings with free and with paid shipping."""
    label = F.when(measures.has_explicit_free_shipping(), "Free Shipping").otherwise(
        "Paid Shipping"
    )
    return listings.groupBy(label.alias("shipping_type")).agg(
        measures.rounded_avg_price(), F.count("*").alias("total_listing")
    )


def free_shipping_correlation(listings: DataFrame) -> DataFrame:
    """Compute the correlation between free shipping and price per category and condition."""
    is_free = measures.has_explicit_free_shipping()
    price = F.col("price")
    free_mean = measures.mean_amount(F.when(is_free, price))
    paid_mean = measures.mean_amount(F.when(~is_free, price))
    # Pearson's coefficient in its point-biserial form, which is null where `corr` would fail.
    is_free_stddev = F.sqrt(measures.rate(is_free) * measures.rate(~is_free))
    correlation = F.try_divide(
        (free_mean - paid_mean) * is_free_stddev, F.stddev_pop(price)
    )
    return listings.groupBy("category", "item_condition").agg(
        F.count_if(is_free).alias("free_listings"),
        F.count_if(~is_free).alias("paid_listings"),
        free_mean.alias("free_avg_price"),
        paid_mean.alias("paid_avg_price"),
        F.when(F.min(price) < F.max(price), correlation).alias("correlation"),
    )


def _category_sort_order() -> Column:
    return F.asc_nulls_last("category")
