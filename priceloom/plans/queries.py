"""Dry runs of the pipeline jobs against a data directory.

Each function runs the real job in a temporary warehouse and returns the job's output. The data
directory is not modified.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.analysis import slices
from priceloom.functions import measures
from priceloom.ingest.records import with_record
from priceloom.plans import (
    clean_load,
    daily,
    extract,
    hand_over,
    publish,
    raw_load,
    repair,
)
from priceloom.schemas import DATE, LISTING, LISTING_KEY, TIMESTAMP_NTZ
from priceloom.sources.datasets import (
    read_categories,
    read_listings,
    read_numbered_listings,
    read_pages,
    read_raw,
    scan_raw,
)
from priceloom.sources.inbox import read_inbox
from priceloom.sources.scratch import materialize
from priceloom.sources.warehouse import Warehouse

_BACKFILL_FROM = date(2026, 1, 19)
_BACKFILL_TO = date(2026, 1, 25)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extract files from the saved search pages, and read their records back."""
    pages = read_pages(spark, data_dir)
    categories = read_categories(spark, data_dir)
    return extract.extract(
        pages, categories, Warehouse.temporary(spark)
    ).extracts.select(
        "run_id",
        "category",
        "record_no",
        "item_id",
        "listing_title",
        "price",
        "currency",
        "shipping_cost",
        F.col("condition").alias("item_condition"),
        "seller_location",
        "item_creation_date",
        F.col("snapshot_date").cast(DATE),
        F.col("scraped_at").cast(TIMESTAMP_NTZ),
    )


def hand_over_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON array file per run, load the files into raw, and return the loaded rows."""
    warehouse = Warehouse.temporary(spark)
    outbox = warehouse.folder("outbox")
    hand_over.write_run_files(
        read_pages(spark, data_dir), read_categories(spark, data_dir), outbox
    )
    raw_load.load_files(read_inbox(spark, outbox.path), warehouse)
    return with_record(warehouse.raw.read(), "category", "snapshot_date").select(
        F.col("file_id").alias("run_id"),
        "record_no",
        "item_id",
        "record.category",
        F.col("record.snapshot_date").cast(DATE).alias("snapshot_date"),
        "raw_json",
    )


def import_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table with its surrogate keys after an import and two incremental loads."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    raw = read_raw(spark, data_dir)
    latest_date = F.lit(_latest_load_date(spark, data_dir))
    for batch_filter in (
        F.col("load_date") < latest_date,
        F.col("load_date") == latest_date,
    ):
        clean_load.catch_up_from(
            raw.filter(batch_filter), Warehouse(spark, warehouse.root.path)
        )
    return warehouse.clean.read().select(
        *LISTING_KEY, "listing_id", "category", "price", "raw_id"
    )


def transform_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after running the daily load for the latest load date."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    _load_latest_day(spark, data_dir, warehouse)
    return warehouse.clean.read().select(*LISTING.names, "raw_id")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages and return the new clean rows with their source run ids."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    daily.run_daily(
        read_pages(spark, data_dir), read_categories(spark, data_dir), warehouse
    )
    run_ids = warehouse.raw.read().select("raw_id", F.col("file_id").alias("run_id"))
    return (
        warehouse.clean.read().join(run_ids, "raw_id").select(*LISTING.names, "run_id")
    )


def rebuild_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from the full raw history and return it."""
    warehouse = Warehouse.temporary(spark)
    clean_load.rebuild(read_raw(spark, data_dir), warehouse)
    return warehouse.clean.read().select(*LISTING.names, "raw_id")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: date = _BACKFILL_FROM,
    last_date: date = _BACKFILL_TO,
) -> DataFrame:
    """Return the clean table after a backfill, labelling each row inserted, replaced or kept."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    clean_load.backfill(read_raw(spark, data_dir), warehouse, first_date, last_date)
    backfilled = warehouse.clean.read()
    unchanged = backfilled.filter(F.col("raw_id").isNull()).withColumn(
        "outcome", F.lit("kept")
    )
    existing_keys = read_listings(spark, data_dir).select(
        *LISTING_KEY, F.lit("replaced").alias("outcome")
    )
    reprocessed = backfilled.filter(F.col("raw_id").isNotNull()).join(
        existing_keys, list(LISTING_KEY), "left"
    )
    labelled = unchanged.unionByName(reprocessed.fillna({"outcome": "inserted"}))
    return labelled.select(*LISTING.names, "outcome")


def catch_up_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending dates and return the counters for each load date."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    clean_load.catch_up_from(read_raw(spark, data_dir), warehouse)
    return warehouse.load_counters.read()


def repair_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after applying the current cleaning rules to outdated rows."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    repair.repair(warehouse)
    return warehouse.clean.read().select(*LISTING.names)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid raw rows and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    clean_load.quarantine(read_raw(spark, data_dir), warehouse)
    return warehouse.quarantine.read()


def publish_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics of the export, read as plain Parquet after each table operation."""
    warehouse = Warehouse.temporary(spark)
    raw = read_raw(spark, data_dir)
    history = read_numbered_listings(spark, data_dir)
    export_dir = warehouse.folder("exported")
    stages = {
        "import": lambda: clean_load.import_history(history, warehouse),
        "load": lambda: _load_latest_day(spark, data_dir, warehouse),
        "backfill": lambda: clean_load.backfill(
            raw, warehouse, _BACKFILL_FROM, _BACKFILL_TO
        ),
        "repair": lambda: repair.repair(warehouse),
        "compact": warehouse.clean.compact,
    }
    stage_metrics = []
    for stage, run_stage in stages.items():
        run_stage()
        # Compaction changes no values, so the dashboard tables do not need a refresh.
        publish.export(warehouse, export_dir, with_pages=stage != "compact")
        exported = spark.read.parquet((export_dir / "listings").path)
        daily_metrics = exported.groupBy(
            F.lit(stage).alias("stage"), "snapshot_date"
        ).agg(
            measures.total_listings(),
            F.count_distinct("item_id").alias("distinct_items"),
            *(
                F.zeroifnull(F.sum(name)).alias(f"{name}_sum")
                for name in ("price", "total_price")
            ),
            F.count_if(measures.is_high_priced()).alias("high_listings"),
        )
        stage_metrics.append(materialize(daily_metrics))
    return reduce(DataFrame.union, stage_metrics)


def overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market overview page and return its KPIs."""
    tables = publish.publish_overview(
        read_listings(spark, data_dir), Warehouse.temporary(spark)
    )
    return tables["overview_figures"].read()


def category_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category page and return its metrics per category."""
    tables = publish.publish_categories(
        read_listings(spark, data_dir), Warehouse.temporary(spark)
    )
    return tables["category_figures"].read()


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Gadgets", "House & Yard"),
    first_date: date = date(2026, 1, 1),
    last_date: date = date(2026, 1, 31),
) -> DataFrame:
    """Compute the KPIs for one dashboard selection, reading only the selected date partitions."""
    listings = _create_warehouse_with_history(spark, data_dir).clean.read()
    return slices.compute_selection_metrics(listings, categories, first_date, last_date)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the day-over-day summary, refresh it after the daily load, and return it."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    publish.refresh_daily_summary(warehouse)
    _load_latest_day(spark, data_dir, warehouse)
    publish.refresh_daily_summary(warehouse)
    return warehouse.daily_summary.read()


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the intervals in which each item's price and shipping were unchanged."""
    listings = read_listings(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return publish.publish_price_history(listings, warehouse)[
        publish.PRICE_HISTORY
    ].read()


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    clean_load.import_history(read_numbered_listings(spark, data_dir), warehouse)
    return warehouse


def _latest_load_date(spark: SparkSession, data_dir: str) -> date | None:
    return scan_raw(spark, data_dir).agg(F.max("load_date")).first()[0]


def _load_latest_day(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    if run_date := _latest_load_date(spark, data_dir):
        clean_load.load_day(scan_raw(spark, data_dir), warehouse, run_date)
