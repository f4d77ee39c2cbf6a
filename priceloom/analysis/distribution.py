"""Exact price distribution statistics.

Categories can be heavily skewed, so nothing here sorts a whole category in a single task:
all results are derived from counts per price and their running totals.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.analysis.trends import expand_to_comparison_pairs, category_date_window
from priceloom.functions.cleaning import shipping_cost_or_zero
from priceloom.functions.money import mean_of
from priceloom.operators.quantiles import (
    interpolated_quantile,
    nearest_rank_quantile,
    log_price_bucket,
    count_by_price,
    cumulative_price_counts,
    trimmed_mean,
    with_price_ntile,
)
from priceloom.operators.relational import null_safe_join
from priceloom.operators.running import with_running_totals
from priceloom.operators.salting import salted_join, hot_key_salt_count
from priceloom.schemas import LISTING_KEY, MONEY
from priceloom.sources.scratch import materialize_lookup

_QUARTER = Decimal("0.25")
_HALF = Decimal("0.5")
_THREE_QUARTERS = Decimal("0.75")


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Assign each row to one of four equal-sized price quartiles within its category."""
    prices = listings.select(*LISTING_KEY, "listing_title", "category", "price")
    return with_price_ntile(prices, ["category"], LISTING_KEY, 4, "price_quartile")


def competitive_price_band(listings: DataFrame) -> DataFrame:
    """Compute quartiles of price plus shipping per condition, on each category's latest date."""
    latest_dates = listings.groupBy("category").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    current = null_safe_join(
        listings, materialize_lookup(latest_dates), ["category", "snapshot_date"]
    )
    with_shipping = current.withColumn(
        "price", F.col("price") + shipping_cost_or_zero(F.col("shipping_cost"))
    )
    group_cols = ["category", "item_condition", "snapshot_date"]
    return (
        cumulative_price_counts(with_shipping, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("total_listings"),
            interpolated_quantile(_QUARTER).alias("low_price"),
            interpolated_quantile(_HALF).alias("median_price"),
            interpolated_quantile(_THREE_QUARTERS).alias("high_price"),
        )
    )


def price_by_listing_age(listings: DataFrame) -> DataFrame:
    """Compute the mean and median price per category and listing age band."""
    age_days = F.datediff("snapshot_date", "item_creation_date")
    age_band = (
        F.when(age_days.isNull() | (age_days < 0), "unknown")
        .when(age_days < 7, "week")
        .when(age_days < 30, "month")
        .when(age_days < 365, "year")
        .otherwise("older")
    )
    group_cols = ["category", "age_band"]
    price_counts = cumulative_price_counts(
        listings.withColumn("age_band", age_band), group_cols
    )
    return price_counts.groupBy(*group_cols).agg(*_price_summary_aggs())


def robust_daily_prices(
    listings: DataFrame, trim_fraction: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compute the daily mean, median and trimmed mean price per category.

    A single placeholder price can distort a day's mean. A change that also appears in the median
    and trimmed mean reflects a real price movement.
    """
    group_cols = ["category", "snapshot_date"]
    return (
        cumulative_price_counts(listings, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_price_summary_aggs(),
            trimmed_mean(trim_fraction).alias("trimmed_avg_price"),
        )
    )


def price_outliers(listings: DataFrame, factor: int = 10) -> DataFrame:
    """Return rows priced above Q3 * `factor` or below Q1 / `factor` for their category."""
    quartiles = (
        cumulative_price_counts(listings, ["category"])
        .groupBy("category")
        .agg(
            nearest_rank_quantile(_QUARTER).alias("lower_quartile"),
            nearest_rank_quantile(_THREE_QUARTERS).alias("upper_quartile"),
        )
    )
    price = F.col("price")
    outlier_side = F.when(price > F.col("upper_quartile") * factor, "high").when(
        price * factor < F.col("lower_quartile"), "low"
    )
    prices = listings.select(*LISTING_KEY, "category", "price")
    flagged = null_safe_join(
        prices, materialize_lookup(quartiles), ["category"]
    ).withColumn("side", outlier_side)
    return flagged.filter(F.col("side").isNotNull())


def price_position(
    listings: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Count each row's cheaper and similarly priced competitors by day, category and condition.

    To avoid a pairwise self-join, each distinct price is exploded into three markers: the price
    itself and the lower and upper bounds of its relative tolerance range. A single running count
    per group, evaluated at the markers, gives the number of rows below and between them.
    """
    group_cols = ["snapshot_date", "category", "item_condition"]
    price = F.col("price")
    lower_marker = -1
    price_marker = 0
    upper_marker = 1
    is_price_marker = F.col("mark") == price_marker
    markers = (
        count_by_price(listings, group_cols)
        .withColumn(
            "mark", F.explode(F.lit([lower_marker, price_marker, upper_marker]))
        )
        .withColumns(
            {
                "point": price + F.abs(price) * F.lit(tolerance) * F.col("mark"),
                "rows": F.when(is_price_marker, F.col("rows")),
                "asked": F.when(is_price_marker, price),
            }
        )
    )
    running_totals = with_running_totals(
        markers,
        group_cols,
        ["point", "mark"],
        log_price_bucket(F.col("point")),
        ["rows"],
        ["asked"],
    )

    def value_at(marker: int, col_name: str) -> Column:
        return F.max(F.when(F.col("mark") == marker, F.col(col_name)))

    positions = running_totals.groupBy(*group_cols, "price").agg(
        (F.max("rows_total") - 1).alias("rivals"),
        value_at(price_marker, "rows_before").alias("cheaper_rivals"),
        (
            value_at(upper_marker, "rows_before")
            - value_at(lower_marker, "rows_before")
            - 1
        ).alias("close_rivals"),
        value_at(price_marker, "asked_before").cast(MONEY).alias("next_lower_price"),
    )
    metric_cols = ("rivals", "cheaper_rivals", "close_rivals", "next_lower_price")
    join_keys = [*group_cols, "price"]
    salt_count = hot_key_salt_count(listings, join_keys)
    joined = salted_join(listings, positions, join_keys, salt_count, "item_id", "left")
    return joined.select(*LISTING_KEY, "price", *metric_cols)


def distribution_shift(listings: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between a category's prices on successive dates."""
    join_keys = ["category", "snapshot_date"]
    adjacent_dates = (
        listings.select(*join_keys)
        .distinct()
        .withColumn("day_before", F.lag("snapshot_date").over(category_date_window()))
        .withColumn("day_after", F.lead("snapshot_date").over(category_date_window()))
    )
    group_cols = [*join_keys, "previous_date"]
    price_counts = (
        expand_to_comparison_pairs(
            null_safe_join(
                listings.select(*join_keys, "price"),
                materialize_lookup(adjacent_dates),
                join_keys,
            )
        )
        .groupBy(*group_cols, "price")
        .agg(
            F.count_if("is_current").alias("now"),
            F.count_if(~F.col("is_current")).alias("then"),
        )
    )
    running_totals = with_running_totals(
        price_counts,
        group_cols,
        ["price"],
        log_price_bucket(F.col("price")),
        ["now", "then"],
    )

    def empirical_cdf(count_col: str) -> Column:
        return (F.col(f"{count_col}_before") + F.col(count_col)) / F.col(
            f"{count_col}_total"
        )

    return running_totals.groupBy(*group_cols).agg(
        F.sum("now").alias("total_listings"),
        F.sum("then").alias("previous_listings"),
        F.max(F.abs(empirical_cdf("now") - empirical_cdf("then"))).alias("distance"),
    )


def _price_summary_aggs() -> list[Column]:
    return [
        F.sum("rows").alias("total_listings"),
        mean_of(F.sum(F.col("price") * F.col("rows")), F.sum("rows")).alias(
            "avg_price"
        ),
        interpolated_quantile(_HALF).alias("median_price"),
    ]
