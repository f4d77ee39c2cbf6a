"""Available dashboard filter values and the measures for each filter selection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.analysis import tallies
from priceloom.functions import measures

SLICERS = ("category", "item_condition", "seller_location", "price_bucket")


def slicer_values(listings: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Return each slicer's distinct values with their listing counts and date ranges."""
    unpivoted = listings.unpivot(
        "snapshot_date", list(slicers), "slicer", "slicer_value"
    )
    return unpivoted.groupBy("slicer", "slicer_value").agg(
        measures.total_listings(),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )


def measures_by_slice(listings: DataFrame) -> DataFrame:
    """Compute all measures over a cube of category and snapshot date.

    The cube is built from partial aggregates, so listings are aggregated once, not four times.
    """
    is_all_categories = F.grouping("category") == 1
    is_all_dates = F.grouping("snapshot_date") == 1
    scope = (
        F.when(is_all_categories & is_all_dates, "all")
        .when(is_all_dates, "category")
        .when(is_all_categories, "day")
        .otherwise("category_day")
    )
    dimensions = ("category", "snapshot_date")
    slices = (
        tallies.pre_aggregate(listings, *dimensions)
        .cube(*dimensions)
        .agg(
            scope.alias("scope"),
            tallies.total_listings(),
            tallies.avg_price(),
            tallies.price_spread(),
            tallies.free_shipping_rate(),
            tallies.new_condition_rate(),
            tallies.high_bucket_rate(),
        )
    )
    return slices.select("scope", *slices.drop("scope").columns)


def compute_selection_metrics(
    listings: DataFrame, categories: Sequence[str], first_date: date, last_date: date
) -> DataFrame:
    """Compute one row of metrics for the given categories and inclusive date range."""
    selected = listings.filter(
        F.col("category").isin(*categories)
        & F.col("snapshot_date").between(first_date, last_date)
    )
    return selected.agg(
        measures.total_listings(),
        F.count_distinct("item_id").alias("distinct_items"),
        measures.avg_price(),
        measures.price_spread(),
        measures.free_shipping_rate(),
    )
