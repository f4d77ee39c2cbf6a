"""Budget and premium segments: k-means clustering (k=2) of log prices within each category.

Lloyd's algorithm starts with a threshold at the mean and repeatedly moves it to the midpoint of the
two centroids. In one dimension a higher threshold never gives a lower midpoint, so the threshold
moves monotonically and converges at the first fixed point. Running totals evaluate every candidate
split at once, which finds that fixed point in a single pass instead of one per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions import measures
from priceloom.operators.quantiles import log_price_bucket, count_by_price
from priceloom.operators.running import with_running_totals

# A log price this close to a threshold counts as equal to it. For example, 2 must match the
# geometric mean of 1, 2 and 4 despite floating-point error.
_BOUNDARY_TOLERANCE = 1e-13


def price_segments(listings: DataFrame) -> DataFrame:
    """Return the size, price range and geometric mean price of each category's non-empty segments."""
    price = F.col("price")
    total_count = F.col("rows_total")
    total_log_sum = F.col("logs_total")
    # Logarithms are summed as decimals, so the split does not depend on the partitioning.
    weighted_log = F.log(price).cast("decimal(17,15)") * F.col("rows").cast(
        "decimal(15,0)"
    )
    price_counts = count_by_price(listings.filter(price > 0), ["category"]).withColumn(
        "logs", weighted_log
    )
    splits = with_running_totals(
        price_counts,
        ["category"],
        ["price"],
        log_price_bucket(price),
        ["rows", "logs"],
        ["price"],
    )

    # Each row is a candidate split, with its price as the lowest in the premium segment.
    budget_mean = _mean_log_price(F.col("logs_before"), F.col("rows_before"))
    premium_mean = _mean_log_price(
        total_log_sum - F.col("logs_before"), total_count - F.col("rows_before")
    )
    initial_threshold = (
        _mean_log_price(total_log_sum, total_count) + _BOUNDARY_TOLERANCE
    )
    next_threshold = (budget_mean + premium_mean) / 2 + _BOUNDARY_TOLERANCE
    max_budget_log = F.log("price_before")
    min_premium_log = F.log(price)
    split = F.struct("price", "price_before", "rows_before", "logs_before")
    stops_rising = (min_premium_log > initial_threshold) & (
        min_premium_log > next_threshold
    )
    stops_falling = (max_budget_log <= initial_threshold) & (
        max_budget_log <= next_threshold
    )
    initial_split_price = F.min(F.when(min_premium_log > initial_threshold, price))
    upper_split = F.min(F.when(stops_rising, split))
    lower_split = F.max(F.when(stops_falling, split))
    final_splits = splits.groupBy("category").agg(
        F.when(upper_split["price"] > initial_split_price, upper_split)
        .otherwise(lower_split)
        .alias("split"),
        F.max(total_count).alias("rows_total"),
        F.max(total_log_sum).alias("logs_total"),
        *measures.price_range(),
    )

    budget_count = F.coalesce("split.rows_before", total_count)
    budget_log_sum = F.coalesce("split.logs_before", total_log_sum)
    budget_max_price = F.coalesce("split.price_before", "max_price")
    budget = _segment_struct(
        "budget", budget_count, budget_log_sum, F.col("min_price"), budget_max_price
    )
    premium = _segment_struct(
        "premium",
        total_count - budget_count,
        total_log_sum - budget_log_sum,
        F.col("split.price"),
        F.col("max_price"),
    )
    segments = final_splits.select("category", F.inline(F.array(budget, premium)))
    return segments.filter(F.col("total_listings") > 0)


def _mean_log_price(log_sum: Column, count: Column) -> Column:
    return F.try_divide(log_sum.cast("double"), count)


def _segment_struct(
    name: str, count: Column, log_sum: Column, min_price: Column, max_price: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("segment"),
        count.alias("total_listings"),
        min_price.alias("min_price"),
        max_price.alias("max_price"),
        F.exp(_mean_log_price(log_sum, count)).alias("typical_price"),
    )
