"""Publish tables derived from the clean history for dashboards and other downstream consumers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.analysis import categories, category_page, items, overview
from priceloom.operators.relational import null_safe_join
from priceloom.sources.fixed_files import publish_slices, publish_table
from priceloom.sources.folders import Folder
from priceloom.sources.scratch import job_scratch
from priceloom.sources.table import WriteResult
from priceloom.sources.warehouse import Warehouse

PRICE_HISTORY = "price_history"


@job_scratch()
def publish_overview(
    listings: DataFrame, warehouse: Warehouse
) -> dict[str, WriteResult]:
    """Overwrite the tables behind the market overview page."""
    return _publish(overview.page_tables(listings), warehouse)


@job_scratch()
def publish_categories(
    listings: DataFrame, warehouse: Warehouse
) -> dict[str, WriteResult]:
    """Overwrite the tables behind the category page."""
    return _publish(category_page.page_tables(listings), warehouse)


def publish_price_history(
    listings: DataFrame, warehouse: Warehouse
) -> dict[str, WriteResult]:
    """Overwrite the price history table with intervals of constant price and shipping."""
    return _publish({PRICE_HISTORY: items.build_price_intervals(listings)}, warehouse)


def refresh_daily_summary(warehouse: Warehouse) -> list[str]:
    """Incrementally refresh the day-over-day summary and return the recomputed dates.

    The summary records the last clean table version it processed. Only snapshot dates written
    since then are re-aggregated. The comparisons are then recomputed over the whole summary, which
    is small, because a late-arriving row also affects the following date. `added_listings` is the
    number of listings that the latest refresh added to a row.
    """
    summary = warehouse.daily_summary
    clean = warehouse.clean
    checkpoint = summary.latest()
    version = clean.latest().version
    changed_dates = clean.changed_since(checkpoint.basis)
    # A summary date that is in neither list has been dropped from the clean table by a rebuild.
    unchanged_dates = sorted(set(clean.changed_since(0)) - set(changed_dates))
    if unchanged_dates and not changed_dates:
        return []

    key = ["category", "snapshot_date"]
    existing = summary.read()
    previous_counts = existing.select(
        *key, F.col("total_listings").alias("listings_before")
    )
    added = F.col("total_listings") - F.zeroifnull("listings_before")
    recomputed = (
        null_safe_join(
            categories.compute_daily_means(clean.read(changed_dates)),
            previous_counts,
            key,
            "left",
        )
        .withColumn("added_listings", added if checkpoint.version else F.lit(0))
        .drop("listings_before")
    )
    unchanged = existing.filter(
        F.col("snapshot_date").cast("string").isin(unchanged_dates)
    )
    combined = recomputed.union(
        unchanged.withColumn("added_listings", F.lit(0)).select(*recomputed.columns)
    )
    summary.replace(categories.with_previous_mean(combined), basis=version)
    return changed_dates


def merge_current_listings(snapshots: DataFrame, warehouse: Warehouse) -> WriteResult:
    """Merge a batch of snapshots into the table of each item's latest state.

    Only states for items in the batch are written. The table merges them with earlier states on
    read or compaction using min/max aggregates, so late or replayed batches give the same result.
    """
    return warehouse.current_listings.append(
        items.merge_states(items.to_item_states(snapshots))
    )


@job_scratch()
def export(warehouse: Warehouse, target: Folder, with_pages: bool = True) -> list[str]:
    """Incrementally export the tables to `target` as plain Parquet; return the rewritten dates.

    The clean table is exported to `listings`, copying only the snapshot dates written since the
    last export. `with_pages` adds a folder for each table of both dashboard pages. An interrupted
    export is completed by the next one. Each target must be used with only one clean table.
    """
    clean = warehouse.clean
    markers = target / "_exported"
    version = clean.latest().version
    exported_version = max(map(int, markers.names("*")), default=0)
    changed_dates = clean.changed_since(exported_version)
    if version > exported_version:
        unchanged_dates = set(clean.changed_since(0)) - set(changed_dates)
        publish_slices(
            clean.read(changed_dates),
            target / "listings",
            "snapshot_date",
            unchanged_dates,
        )
        (markers / str(version)).create()
    if with_pages:
        for page in (overview, category_page):
            for name, df in page.page_tables(clean.read()).items():
                publish_table(df, target / name)
    return changed_dates


def _publish(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, WriteResult]:
    return {name: warehouse.table(name).replace(df) for name, df in tables.items()}
