"""Approximate aggregations that shuffle mergeable sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis.trends import category_date_window
from priceloom.functions import measures
from priceloom.functions.cleaning import is_missing
from priceloom.operators.quantiles import ntile_number
from priceloom.operators.relational import null_safe_join
from priceloom.schemas import LISTING_KEY, MONEY
from priceloom.sources.scratch import materialize_lookup

PERCENT_LEVELS = (10, 25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2 ** 15 registers give distinct counts a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15


def estimate_price_percentiles(
    listings: DataFrame, levels: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Estimate the given price percentiles for each category."""
    percentiles = listings.groupBy("category").agg(
        measures.total_listings(),
        F.lit(list(levels)).cast("array<long>").alias("levels"),
        _approx_percentiles(levels).alias("estimates"),
        *measures.price_range(),
    )
    # Clamp to the category's range: the sketch uses doubles, which can round large prices past it.
    price = F.greatest(
        F.least(F.col("estimate").cast("decimal(19,2)"), "max_price"), "min_price"
    )
    level_estimates = F.inline(F.arrays_zip("levels", "estimates")).alias(
        "percent_level", "estimate"
    )
    return percentiles.select("*", level_estimates).select(
        "category",
        "percent_level",
        "total_listings",
        price.cast(MONEY).alias("estimated_price"),
    )


def estimate_price_quartiles(listings: DataFrame) -> DataFrame:
    """Assign each row an approximate price quartile within its category.

    Equal prices get the same quartile. The boundaries are materialized before use so that
    retried tasks see the same estimates.
    """
    boundaries = listings.groupBy("category").agg(
        _approx_percentiles([25, 50, 75]).alias("limits")
    )
    quartile = ntile_number(
        F.col("limits"), 4, lambda boundary: boundary < F.col("price")
    )
    return null_safe_join(
        listings, materialize_lookup(boundaries), ["category"]
    ).select(*LISTING_KEY, "category", "price", quartile.alias("price_quartile"))


def estimate_trailing_distinct_items(listings: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct items per category over a trailing window of calendar days.

    Each row is added to one daily HyperLogLog sketch, and sketches are merged over the window.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("item_id"), _HLL_LOG_REGISTERS)
    daily_sketches = listings.groupBy("category", "snapshot_date").agg(
        measures.total_listings(), sketch.alias("items")
    )
    window = category_date_window().rangeBetween(1 - days, Window.currentRow)
    return daily_sketches.select(
        "category",
        "snapshot_date",
        F.sum("total_listings").over(window).alias("total_listings"),
        F.hll_sketch_estimate(F.hll_union_agg("items").over(window)).alias(
            "estimated_items"
        ),
    )


def find_frequent_items(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find item IDs that account for at least `min_share` of the raw rows with an ID.

    A frequent-items sketch yields at most `2 / min_share` candidates, with no false negatives.
    A second pass counts only those candidates, so long-tail IDs are never shuffled.
    """
    item_ids = raw.filter(~is_missing(F.col("item_id"))).select("item_id")
    summary = item_ids.stat.freqItems(["item_id"], min_share / 2)
    candidates = materialize_lookup(
        summary.select(F.explode("item_id_freqItems").alias("suspect"))
    )
    counts = (
        item_ids.join(candidates, F.col("item_id") == F.col("suspect"), "left")
        .groupBy(F.col("suspect").alias("item_id"))
        .agg(F.count("*").alias("estimated_rows"))
    )
    share = F.col("estimated_rows") / F.sum("estimated_rows").over(Window.partitionBy())
    frequent_items = counts.withColumn("share", share).filter(
        F.col("share") >= min_share
    )
    return frequent_items.filter(F.col("item_id").isNotNull()).drop("share")


def _approx_percentiles(levels: Sequence[int]) -> Column:
    fractions = [level / 100 for level in levels]
    return F.percentile_approx(F.col("price").cast("double"), fractions, _RANK_ACCURACY)
