"""Exact order statistics of prices, computed without sorting the input rows.

Rows are first counted per price. This aggregates map-side, before the shuffle, which handles skew
in both groups and prices. Ranks are then derived from running totals over these counts.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.money import mean_of, integer_divide
from priceloom.operators.relational import null_safe_join
from priceloom.operators.running import (
    ROWS_PER_TASK,
    with_running_total_by_range,
    with_running_totals,
)
from priceloom.sources.scratch import materialize_lookup

# Each bucket spans about 6% in price, so roughly 1,300 buckets cover all monetary values.
_BUCKETS_PER_LOG_UNIT = 16


def log_price_bucket(price: Column) -> Column:
    """Return a log-scale bucket number that is non-decreasing in price."""
    cents = price.cast("double") * 100
    return F.floor(F.signum(cents) * F.log1p(F.abs(cents)) * _BUCKETS_PER_LOG_UNIT)


def count_by_price(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and `price`, with the row count in `rows`."""
    return df.groupBy(*group_cols, "price").agg(F.count("*").alias("rows"))


def cumulative_price_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `count_by_price` with `rows_before` (lower-priced rows) and `rows_total` (group size)."""
    bucket = log_price_bucket(F.col("price"))
    return with_running_totals(
        count_by_price(df, group_cols), group_cols, ["price"], bucket, ["rows"]
    )


def price_at_rank(rank: Column) -> Column:
    """Aggregate a group's `cumulative_price_counts` to the price at the 1-based `rank`."""
    return F.max(F.when(F.col("rows_before") < rank, F.col("price")))


def nearest_rank_quantile(fraction: Decimal) -> Column:
    """Aggregate a group's `cumulative_price_counts` to the price at rank `ceil(fraction * n)`."""
    return price_at_rank(F.ceil(F.col("rows_total") * F.lit(fraction)))


def interpolated_quantile(fraction: Decimal) -> Column:
    """Aggregate a group's `cumulative_price_counts` to the linearly interpolated quantile."""
    rank = (F.col("rows_total") - 1) * F.lit(fraction) + 1
    lower = price_at_rank(F.floor(rank))
    upper = price_at_rank(F.ceil(rank))
    return (lower + F.max(rank % 1) * (upper - lower)).cast("double")


def trimmed_mean(fraction: Decimal) -> Column:
    """Aggregate a group's `cumulative_price_counts` to the mean, trimming `fraction` per tail."""
    rows_before = F.col("rows_before")
    total = F.col("rows_total")
    trim_count = F.floor(total * F.lit(fraction)).cast("long")
    last_rank = F.least(rows_before + F.col("rows"), total - trim_count)
    retained_count = F.greatest(
        last_rank - F.greatest(rows_before, trim_count), F.lit(0)
    )
    return mean_of(F.sum(F.col("price") * retained_count), F.sum(retained_count))


def with_price_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    tie_break_cols: Sequence[str],
    num_tiles: int,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the equivalent of `ntile` per group, ordered by price and then unique `tie_break_cols`.

    Only the boundary rows that start each tile are located: their price from the cumulative price
    counts, and their position among rows tied at that price from running totals. Every row is
    then labelled by comparing it with these boundaries, without being shuffled.
    """
    if num_tiles < 1:
        raise ValueError("there must be at least one tile")
    price_key = [*group_cols, "price"]
    tie_offsets = F.filter(
        F.transform(
            _ntile_offsets(num_tiles), lambda offset: offset - F.col("rows_before")
        ),
        lambda offset: (offset >= 0) & (offset < F.col("rows")),
    )
    boundary_prices = cumulative_price_counts(df, group_cols).select(
        *price_key, "rows", tie_offsets.alias("_places")
    )
    boundary_prices = materialize_lookup(boundary_prices.filter(F.size("_places") > 0))
    tied_count = boundary_prices.agg(F.zeroifnull(F.sum("rows"))).first()[0]

    tied_df = null_safe_join(
        df.select(*price_key, *tie_break_cols, F.lit(1).alias("_tied")),
        boundary_prices,
        price_key,
    )
    sort_key = F.struct("price", *tie_break_cols)
    boundaries = (
        with_running_total_by_range(
            tied_df, price_key, tie_break_cols, "_tied", tied_count, rows_per_task
        )
        .filter(F.array_contains("_places", F.col("_tied_before")))
        .groupBy(*group_cols)
        .agg(F.collect_list(sort_key).alias("_openers"))
    )

    tile = ntile_number(
        F.col("_openers"), num_tiles, lambda boundary: boundary <= sort_key
    )
    return (
        null_safe_join(df, materialize_lookup(boundaries), group_cols, "left")
        .withColumn(output_col, tile)
        .drop("_openers")
    )


def ntile_number(
    boundaries: Column, num_tiles: int, is_crossed: Callable[[Column], Column]
) -> Column:
    """Return a row's tile number: one plus the number of `boundaries` that satisfy `is_crossed`."""
    indicators = (
        F.when(is_crossed(F.get(boundaries, i)), 1).otherwise(0)
        for i in range(num_tiles - 1)
    )
    return sum(indicators, F.lit(1)).cast("long")


def _ntile_offsets(num_tiles: int) -> Column:
    """Return the row offset of each tile after the first; remainder rows go to the earlier tiles."""
    tile_size = integer_divide(F.col("rows_total"), F.lit(num_tiles))
    remainder = F.col("rows_total") % num_tiles
    offsets = (
        tile_size * i + F.least(remainder, F.lit(i)) for i in range(1, num_tiles)
    )
    return F.array(*offsets).cast("array<long>")
