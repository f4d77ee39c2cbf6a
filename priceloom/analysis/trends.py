"""Price time series. Sequential calculations run on one aggregated row per category and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from priceloom.analysis.tallies import pre_aggregate
from priceloom.functions import measures
from priceloom.functions.money import mean_of, rounded_mean_of
from priceloom.operators.relational import null_safe_join

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))


def category_date_window() -> WindowSpec:
    """Return a window partitioned by category and ordered by date, with range frames in days."""
    return Window.partitionBy("category").orderBy(F.unix_date("snapshot_date"))


def monthly_rollup(listings: DataFrame) -> DataFrame:
    """Aggregate each category by calendar month, adding yearly totals with a null month.

    Only the distinct item count needs a large shuffle: one narrow row per item and year, with
    the item's months encoded as a bitmask. All other metrics roll up from daily totals.
    """
    with_year = listings.withColumn(
        "snapshot_year", F.year("snapshot_date").cast("long")
    )
    year_keys = ["category", "snapshot_year"]
    null_month = F.array(F.lit(None).cast("long"))
    period_keys = [*year_keys, "snapshot_month"]

    def group_by_period(df: DataFrame, months: Column) -> GroupedData:
        exploded_months = F.explode(F.concat(months, null_month))
        return df.withColumn("snapshot_month", exploded_months).groupBy(*period_keys)

    daily_totals = pre_aggregate(with_year, *year_keys, "snapshot_date")
    totals = group_by_period(daily_totals, F.array(F.month("snapshot_date"))).agg(
        F.sum("total_listings").alias("total_listings"),
        F.count("*").alias("snapshot_days"),
        rounded_mean_of(F.sum("price_sum"), F.sum("total_listings")).alias("avg_price"),
    )

    month_mask = F.bit_or(F.expr("shiftleft(1, month(snapshot_date))")).alias("mask")
    mask_counts = (
        with_year.groupBy(*year_keys, "item_id")
        .agg(month_mask)
        .groupBy(*year_keys, "mask")
        .count()
    )
    months = F.filter(
        F.sequence(F.lit(1), F.lit(12)), lambda month: F.getbit("mask", month) == 1
    )
    item_counts = group_by_period(mask_counts, months).agg(
        F.sum("count").alias("distinct_items")
    )

    metric_columns = ("total_listings", "distinct_items", "snapshot_days", "avg_price")
    return null_safe_join(totals, item_counts, period_keys).select(
        *period_keys, *metric_columns
    )


def rolling_mean_price(listings: DataFrame, days: int = 7) -> DataFrame:
    """Compute each category's mean price and volatility over a trailing window of calendar days.

    Volatility is the sample standard deviation of the daily mean prices.
    """
    window = category_date_window().rangeBetween(1 - days, Window.currentRow)
    listing_count = F.sum("total_listings").over(window)
    return _compute_daily_totals(listings).select(
        "category",
        "snapshot_date",
        F.count("*").over(window).alias("days_present"),
        listing_count.alias("total_listings"),
        mean_of(F.sum("price_sum").over(window), listing_count).alias(
            "rolling_avg_price"
        ),
        F.stddev_samp("avg_price").over(window).alias("volatility"),
    )


def matched_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category from items present in consecutive snapshots."""
    item_window = Window.partitionBy("item_id", "category").orderBy("snapshot_date")
    price = F.col("price").cast("double")
    log_relatives = listings.filter(F.col("price") > 0).select(
        "category",
        "snapshot_date",
        F.lag("snapshot_date").over(item_window).alias("seen_before"),
        F.log(price / F.lag(price).over(item_window)).alias("log_relative"),
    )
    # For each date, only items with the latest `seen_before` can be in the previous snapshot.
    daily_relatives = (
        log_relatives.groupBy("category", "snapshot_date", "seen_before")
        .agg(F.count("*").alias("items"), F.avg("log_relative").alias("log_relative"))
        .groupBy("category", "snapshot_date")
        .agg(F.max(F.struct("seen_before", "items", "log_relative")).alias("freshest"))
    )
    is_matched = F.col("freshest.seen_before") == F.lag("snapshot_date").over(
        category_date_window()
    )
    log_level = F.zeroifnull(F.sum("matched.log_relative").over(category_date_window()))
    return daily_relatives.withColumn(
        "matched", F.when(is_matched, F.col("freshest"))
    ).select(
        "category",
        "snapshot_date",
        F.zeroifnull("matched.items").alias("matched_items"),
        F.exp("matched.log_relative").alias("price_relative"),
        (100 * F.exp(log_level)).alias("price_index"),
    )


def price_move_breakdown(listings: DataFrame) -> DataFrame:
    """Decompose daily changes in the overall mean price into price and mix effects by category."""
    date_window = Window.orderBy("snapshot_date")
    market_totals = (
        listings.groupBy("snapshot_date")
        .agg(F.count("*").alias("market_rows"))
        .withColumn("day_before", F.lag("snapshot_date").over(date_window))
        .withColumn("day_after", F.lead("snapshot_date").over(date_window))
    )
    weight = F.col("total_listings") / F.col("market_rows")
    comparisons = expand_to_comparison_pairs(
        _compute_daily_totals(listings).join(market_totals, "snapshot_date")
    )

    def get_period_value(is_current: bool, value: Column) -> Column:
        return F.max(F.when(F.col("is_current") == is_current, value))

    old_weight, new_weight = (
        F.zeroifnull(get_period_value(is_current, weight))
        for is_current in (False, True)
    )
    old_mean, new_mean = (
        get_period_value(is_current, F.col("avg_price")) for is_current in (False, True)
    )
    return comparisons.groupBy("snapshot_date", "category", "previous_date").agg(
        (old_weight * F.zeroifnull(new_mean - old_mean)).alias("price_effect"),
        ((new_weight - old_weight) * F.coalesce(new_mean, old_mean)).alias(
            "mix_effect"
        ),
    )


def expand_to_comparison_pairs(df: DataFrame) -> DataFrame:
    """Explode each row into one comparison with `day_before` and one with `day_after`.

    A comparison is keyed by `snapshot_date` and `previous_date`, and `is_current` marks rows from
    the later date. Grouping by this key avoids a full outer self-join.
    """

    def build_comparison(current_column: str, previous_column: str) -> Column:
        return F.struct(
            F.col(current_column).alias("snapshot_date"),
            F.col(previous_column).alias("previous_date"),
            F.lit(current_column == "snapshot_date").alias("is_current"),
        )

    comparisons = F.array(
        build_comparison("snapshot_date", "day_before"),
        build_comparison("day_after", "snapshot_date"),
    )
    other_columns = df.drop("snapshot_date", "day_before", "day_after").columns
    return df.select(*other_columns, F.inline(comparisons)).dropna(
        subset=["snapshot_date", "previous_date"]
    )


def forecast_mean_price(
    listings: DataFrame, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Forecast each category's next daily mean price using exponential smoothing.

    The smoothing weight with the lowest squared error is chosen for each category.
    """
    series = (
        _compute_daily_totals(listings)
        .groupBy("category")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshot_days"),
            F.sort_array(F.collect_list(F.struct("snapshot_date", "avg_price"))).alias(
                "days"
            ),
        )
    )
    daily_means = F.col("days.avg_price")
    fits = F.transform(
        F.lit(list(weights)),
        lambda weight: _fit_exponential_smoothing(daily_means, weight),
    )
    mean_squared_error = F.try_divide("best.squared_error", F.col("snapshot_days") - 1)
    return series.withColumn("best", F.array_min(fits)).select(
        "category",
        "last_date",
        "snapshot_days",
        F.col("best.weight").alias("smoothing_weight"),
        F.col("best.level").alias("forecast_price"),
        F.sqrt(mean_squared_error).alias("typical_error"),
    )


def _fit_exponential_smoothing(daily_means: Column, weight: Column) -> Column:
    """Fit the series with one weight. Squared error is the first field, so fits sort by error."""

    def build_state(squared_error: Column, level: Column) -> Column:
        return F.struct(
            squared_error.alias("squared_error"),
            weight.alias("weight"),
            level.alias("level"),
        )

    def update_state(state: Column, mean: Column) -> Column:
        error = mean - state["level"]
        return build_state(
            state["squared_error"] + error * error, state["level"] + weight * error
        )

    return F.aggregate(
        daily_means, build_state(F.lit(0.0), F.get(daily_means, 0)), update_state
    )


def _compute_daily_totals(listings: DataFrame) -> DataFrame:
    grouped = listings.groupBy("category", "snapshot_date")
    return grouped.agg(
        measures.total_listings(), measures.price_sum(), measures.avg_price()
    )
