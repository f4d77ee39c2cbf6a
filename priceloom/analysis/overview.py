"""KPI cards, charts and table for the dashboard's market overview page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis import tallies
from priceloom.analysis.tallies import pre_aggregate
from priceloom.functions.money import mean_of
from priceloom.operators.relational import scalar_aggregate
from priceloom.sources.scratch import materialize

TOP_N = 10


def page_tables(listings: DataFrame) -> dict[str, DataFrame]:
    """Build the page's tables, keyed by name, from one full scan and one scan of the latest day."""
    aggregates = materialize(pre_aggregate(listings, "snapshot_date", "item_condition"))
    return {
        "overview_figures": _compute_kpis(aggregates),
        "market_trend": _compute_market_trend(aggregates),
        "condition_mix": _compute_condition_mix(
            aggregates, scalar_aggregate(aggregates, F.sum("total_listings"))
        ),
        "top_active_listings": _get_top_priced_listings(
            listings, _latest_date(aggregates), TOP_N
        ),
    }


def headline_figures(listings: DataFrame) -> DataFrame:
    """Return one row of market KPIs: listing count, mean price, rates and latest price growth."""
    return _compute_kpis(pre_aggregate(listings, "snapshot_date"))


def market_trend(listings: DataFrame) -> DataFrame:
    """Compute the market-wide mean price and shipping metrics per day."""
    return _compute_market_trend(pre_aggregate(listings, "snapshot_date"))


def condition_mix(listings: DataFrame) -> DataFrame:
    """Compute the listing share and mean price of each stored item condition."""
    return _compute_condition_mix(
        pre_aggregate(listings, "item_condition"),
        scalar_aggregate(listings, F.count("*")),
    )


def top_active_listings(listings: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the highest-priced listings on the latest snapshot date."""
    return _get_top_priced_listings(listings, _latest_date(listings), places)


def price_growth(listings: DataFrame) -> DataFrame:
    """Compare the latest day's mean price with the previous calendar day, overall and per category.

    Unlike the day-over-day change, this is unrounded and does not fall back to an earlier
    snapshot when the previous day is missing.
    """
    aggregates = pre_aggregate(listings, "category", "snapshot_date")
    daily_totals = tallies.aggregate_with_totals(
        aggregates, "category", "category", ["snapshot_date"]
    )
    group_cols = ["scope", "category"]
    return (
        _with_days_ago(daily_totals, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("snapshot_date").alias("latest_date"),
            _mean_price(days_ago=0).alias("current_avg"),
            _mean_price(days_ago=1).alias("previous_avg"),
            _price_growth(),
        )
    )


def _compute_kpis(aggregates: DataFrame) -> DataFrame:
    days_ago = F.datediff(_latest_date(aggregates), "snapshot_date")
    return aggregates.withColumn("days_ago", days_ago).agg(
        tallies.total_listings(),
        tallies.avg_price(),
        tallies.free_shipping_rate(),
        tallies.new_condition_rate(),
        F.max("snapshot_date").alias("latest_date"),
        _price_growth(),
    )


def _compute_market_trend(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("snapshot_date").agg(
        tallies.total_listings(),
        tallies.avg_price(),
        tallies.free_shipping_rate(),
        tallies.avg_paid_shipping(),
    )


def _compute_condition_mix(aggregates: DataFrame, total_count: Column) -> DataFrame:
    mix = aggregates.groupBy("item_condition").agg(
        tallies.total_listings(), tallies.avg_price()
    )
    share = (F.col("total_listings") / total_count).alias("listing_share")
    return mix.select("item_condition", "total_listings", share, "avg_price")


def _get_top_priced_listings(
    listings: DataFrame, target_date: Column, places: int
) -> DataFrame:
    sort_order = [F.desc("price"), F.asc("item_id")]
    top_listings = (
        listings.filter(F.col("snapshot_date") == target_date)
        .orderBy(*sort_order)
        .limit(places)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    detail_cols = (
        "listing_title",
        "category",
        "price",
        "item_condition",
        "seller_location",
    )
    return top_listings.select(
        rank.alias("place"), "item_id", "snapshot_date", *detail_cols
    )


def _latest_date(rows: DataFrame) -> Column:
    return scalar_aggregate(rows, F.max("snapshot_date"))


def _with_days_ago(days: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    latest_date = F.max("snapshot_date").over(Window.partitionBy(*partition_cols))
    return days.withColumn("days_ago", F.datediff(latest_date, "snapshot_date"))


def _mean_price(days_ago: int) -> Column:
    def sum_on_day(col_name: str) -> Column:
        return F.sum(F.when(F.col("days_ago") == days_ago, F.col(col_name)))

    return mean_of(sum_on_day("price_sum"), sum_on_day("total_listings"))


def _price_growth() -> Column:
    current = _mean_price(days_ago=0)
    previous = _mean_price(days_ago=1)
    return F.try_divide(current - previous, previous).alias("price_growth")
