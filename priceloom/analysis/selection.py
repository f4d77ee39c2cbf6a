"""KPI cards for both dashboard pages, computed for any filter selection."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.analysis import tallies
from priceloom.functions.money import exact_mean_sort_key, mean_of
from priceloom.sources.scratch import materialize

FilterValues = Collection[str | None] | None


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. A filter set to None is disabled; None among its values matches null."""

    categories: FilterValues = None
    conditions: FilterValues = None
    locations: FilterValues = None
    buckets: FilterValues = None
    first_date: date | None = None
    last_date: date | None = None

    def condition(self) -> Column:
        """Combine all filters into a predicate on the clean table. Strings must match exactly."""
        values_by_column = {
            "category": self.categories,
            "item_condition": self.conditions,
            "seller_location": self.locations,
            "price_bucket": self.buckets,
        }
        predicates = [
            _null_safe_isin(name, values)
            for name, values in values_by_column.items()
            if values is not None
        ]
        if self.first_date:
            predicates.append(F.col("snapshot_date") >= self.first_date)
        if self.last_date:
            predicates.append(F.col("snapshot_date") <= self.last_date)
        return reduce(lambda acc, predicate: acc & predicate, predicates, F.lit(True))


def compute_selection_cards(
    listings: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute one row of card metrics per named selection in a single pass over matching rows.

    `price_growth` compares the latest selected date with the previous calendar day, even if that
    day is outside the date filter. Top categories and locations include all ties, with nulls last.
    A selection with no rows has a count of 0, empty arrays and nulls for the other metrics.
    """
    lookback_filters = {
        name: _include_previous_day(selection).condition()
        for name, selection in selections.items()
    }
    selection_flags = (
        F.struct(
            F.lit(name).alias("selection"),
            lookback_filters[name].alias("is_wanted"),
            selection.condition().alias("is_selected"),
        )
        for name, selection in selections.items()
    )
    filtered = listings.filter(
        reduce(lambda acc, predicate: acc | predicate, lookback_filters.values())
    )
    filtered = filtered.select("*", F.inline(F.array(*selection_flags))).filter(
        "is_wanted"
    )
    group_keys = (
        "selection",
        "is_selected",
        "snapshot_date",
        "category",
        "seller_location",
    )
    aggregates = materialize(tallies.pre_aggregate(filtered, *group_keys))
    selected = aggregates.filter("is_selected")

    metrics = selected.groupBy("selection").agg(
        tallies.total_listings(),
        tallies.avg_price(),
        tallies.price_spread(),
        tallies.free_shipping_rate(),
        tallies.new_condition_rate(),
        tallies.high_bucket_rate(),
        F.max("snapshot_date").alias("latest_date"),
    )
    listing_count = F.col("total_listings")
    top_categories = _get_top_values(
        selected, "category", exact_mean_sort_key(F.col("price_sum"), listing_count)
    )
    top_locations = _get_top_values(selected, "seller_location", listing_count)
    selection_names = (
        listings.sparkSession.range(1)
        .select(F.explode(F.lit([*selections])))
        .toDF("selection")
    )
    return (
        selection_names.join(metrics, "selection", "left")
        .join(_compute_price_growth(aggregates), "selection", "left")
        .join(
            top_categories.drop("rows").toDF("selection", "top_categories"),
            "selection",
            "left",
        )
        .join(
            top_locations.toDF("selection", "top_locations", "rows"),
            "selection",
            "left",
        )
        .withColumns(
            {
                "total_listings": F.zeroifnull(listing_count),
                "top_categories": F.coalesce("top_categories", F.array()),
                "top_locations": F.coalesce("top_locations", F.array()),
                "top_location_share": F.col("rows") / listing_count,
            }
        )
        .drop("rows")
    )


def _null_safe_isin(column: str, values: Collection[str | None]) -> Column:
    matches_value = F.col(column).isin([value for value in values if value is not None])
    return matches_value | F.isnull(column) if None in values else matches_value


def _include_previous_day(selection: Selection) -> Selection:
    has_start = selection.first_date and selection.first_date > date.min
    return replace(
        selection, first_date=selection.first_date - timedelta(1) if has_start else None
    )


def _compute_price_growth(aggregates: DataFrame) -> DataFrame:
    daily_means = aggregates.groupBy("selection", "is_selected", "snapshot_date").agg(
        mean_of(F.sum("price_sum"), F.sum("total_listings")).alias("mean")
    )
    date_window = Window.partitionBy("selection").orderBy(F.unix_date("snapshot_date"))
    growth = (
        F.try_divide("mean", F.max("mean").over(date_window.rangeBetween(-1, -1))) - 1
    )
    grouped = (
        daily_means.withColumn("growth", growth)
        .filter("is_selected")
        .groupBy("selection")
    )
    return grouped.agg(F.max_by("growth", "snapshot_date").alias("price_growth"))


def _get_top_values(aggregates: DataFrame, column: str, measure: Column) -> DataFrame:
    """Return each selection's top `column` values by `measure`, with ties, and their row count."""
    grouped = aggregates.groupBy("selection", column)
    totals = grouped.agg(tallies.total_listings(), tallies.price_sum())
    rank = F.rank().over(Window.partitionBy("selection").orderBy(measure.desc()))
    sorted_values = F.array_sort(F.collect_list(F.struct(F.isnull(column), column)))[
        column
    ]
    top_ranked = totals.withColumn("rank", rank).filter("rank = 1").groupBy("selection")
    return top_ranked.agg(sorted_values, F.sum("total_listings").alias("rows"))
