"""KPI cards, charts and table for the dashboard's category page.

Ranks and shares use windows over pre-aggregated data: one row per category, location or day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis import tallies
from priceloom.analysis.tallies import pre_aggregate
from priceloom.functions.money import exact_mean_sort_key, mean_of
from priceloom.sources.scratch import materialize

_GRAIN = ("category", "seller_location")


def page_tables(listings: DataFrame) -> dict[str, DataFrame]:
    """Build all tables for the page, keyed by name, from a single scan of the history."""
    aggregates = materialize(pre_aggregate(listings, *_GRAIN))
    return {
        "category_figures": _compute_category_metrics(aggregates),
        "category_cards": _build_kpi_cards(aggregates),
        "location_mix": _compute_location_mix(aggregates),
        "bucket_distribution": _compute_bucket_distribution(aggregates),
    }


def category_figures(listings: DataFrame) -> DataFrame:
    """Compute listing count, price metrics, High bucket rate and top location share per category.

    `is_top_category` flags the categories with the highest mean price.
    """
    return _compute_category_metrics(pre_aggregate(listings, *_GRAIN))


def cards(listings: DataFrame) -> DataFrame:
    """Return the KPI cards as `card`, `label` and `figure`; ties produce multiple rows."""
    return _build_kpi_cards(materialize(pre_aggregate(listings, *_GRAIN)))


def location_mix(listings: DataFrame) -> DataFrame:
    """Compute the share and rank of each seller location within its category."""
    return _compute_location_mix(pre_aggregate(listings, *_GRAIN))


def bucket_distribution(listings: DataFrame) -> DataFrame:
    """Count each category's rows per stored price bucket."""
    return _compute_bucket_distribution(pre_aggregate(listings, "category"))


def top_category(listings: DataFrame) -> DataFrame:
    """Return the categories with the highest mean price, overall and per day, including ties."""
    aggregates = pre_aggregate(listings, "snapshot_date", "category")
    by_scope = tallies.aggregate_with_totals(
        aggregates, "snapshot_date", "day", ["category"]
    )
    partition_cols = ["scope", "snapshot_date"]
    return _get_top_priced_categories(by_scope, partition_cols).select(
        *partition_cols, "category", "avg_price", "total_listings"
    )


def top_location(listings: DataFrame) -> DataFrame:
    """Return top locations by listing count and their combined share, overall and per category."""
    aggregates = pre_aggregate(listings, *_GRAIN)
    by_scope = tallies.aggregate_with_totals(
        aggregates, "category", "category", ["seller_location"]
    )
    partition_cols = ["scope", "category"]
    metric_cols = ("total_listings", "top_location_share")
    return _get_top_locations(by_scope, partition_cols).select(
        *partition_cols, "seller_location", *metric_cols
    )


def _compute_category_metrics(aggregates: DataFrame) -> DataFrame:
    metrics = (
        _with_top_listing_count(aggregates, ["category"])
        .groupBy("category")
        .agg(
            tallies.total_listings(),
            tallies.avg_price(),
            *tallies.price_range(),
            tallies.price_spread(),
            tallies.high_bucket_rate(),
            (F.sum("top_listings") / F.sum("total_listings")).alias(
                "top_location_share"
            ),
            tallies.price_sum(),
        )
    )
    return metrics.withColumn("is_top_category", _has_max_mean_price([])).drop(
        "price_sum"
    )


def _build_kpi_cards(aggregates: DataFrame) -> DataFrame:
    def build_card(
        df: DataFrame, name: str, metric_col: str, label_col: str | None = None
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("card"),
            (F.col(label_col) if label_col else F.lit(None)).alias("label"),
            F.col(metric_col).cast("double").alias("figure"),
        )

    categories = aggregates.groupBy("category").agg(
        tallies.total_listings(), tallies.price_sum()
    )
    locations = aggregates.groupBy("seller_location").agg(tallies.total_listings())
    top_locations = _get_top_locations(locations, [])
    market_metrics = aggregates.agg(tallies.price_spread(), tallies.high_bucket_rate())
    return (
        build_card(
            _get_top_priced_categories(categories, []),
            "top_category",
            "avg_price",
            "category",
        )
        .union(
            build_card(
                top_locations, "top_location", "top_location_share", "seller_location"
            )
        )
        .union(build_card(market_metrics, "price_spread", "price_spread"))
        .union(build_card(market_metrics, "high_bucket_rate", "high_bucket_rate"))
    )


def _compute_location_mix(aggregates: DataFrame) -> DataFrame:
    category_window = Window.partitionBy("category")
    row_count = F.col("total_listings")
    return aggregates.select(
        *_GRAIN,
        row_count,
        (row_count / F.sum(row_count).over(category_window)).alias("listing_share"),
        F.rank()
        .over(category_window.orderBy(row_count.desc()))
        .cast("long")
        .alias("location_rank"),
    )


def _compute_bucket_distribution(aggregates: DataFrame) -> DataFrame:
    bucket_cols = tallies.BUCKET_COUNT_COLUMNS.values()
    return aggregates.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in bucket_cols),
        (F.sum("total_listings") - sum(F.sum(name) for name in bucket_cols)).alias(
            "other_listings"
        ),
        tallies.total_listings(),
    )


def _get_top_priced_categories(
    categories: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    mean = mean_of(F.col("price_sum"), F.col("total_listings"))
    return categories.withColumns(
        {"avg_price": mean, "wins": _has_max_mean_price(partition_cols)}
    ).filter("wins")


def _get_top_locations(
    locations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols)
    share = F.sum("top_listings").over(window) / F.sum("total_listings").over(window)
    with_share = _with_top_listing_count(locations, partition_cols).withColumn(
        "top_location_share", share
    )
    return with_share.filter(F.col("top_listings").isNotNull())


def _has_max_mean_price(partition_cols: Sequence[str]) -> Column:
    mean = exact_mean_sort_key(F.col("price_sum"), F.col("total_listings"))
    return mean == F.max(mean).over(Window.partitionBy(*partition_cols))


def _with_top_listing_count(
    locations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `top_listings`: a location's row count if it is the partition maximum, otherwise null."""
    row_count = F.col("total_listings")
    max_count = F.max(row_count).over(Window.partitionBy(*partition_cols))
    return locations.withColumn(
        "top_listings", F.when(row_count == max_count, row_count)
    )
