"""Queries that show the parsing and cleaning results for the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.ingest import pages, records
from priceloom.sources.datasets import read_categories, read_pages, read_raw


def pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's record count, and the offset and reason if it stopped early."""
    outcomes = pages.page_outcomes(read_pages(spark, data_dir))
    selected_pages = pages.select_pages(outcomes, read_categories(spark, data_dir))
    return pages.summarize_pulls(selected_pages)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with its JSON fields as uncleaned string columns."""
    return records.with_record(read_raw(spark, data_dir)).select(
        "raw_id", "load_date", "record.*"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, shipping cost, total price and price bucket of every raw row."""
    parsed = records.with_record(read_raw(spark, data_dir), "price", "shipping_cost")
    amounts = records.with_amounts(parsed)
    return amounts.select(
        "raw_id", "price", "shipping_cost", "total_price", "price_bucket"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation and snapshot dates of every raw row, and the days between them."""
    date_cols = ("item_creation_date", "snapshot_date")
    dates = records.with_dates(
        records.with_record(read_raw(spark, data_dir), *date_cols)
    )
    age_days = F.datediff("snapshot_date", "item_creation_date").cast("long")
    return dates.select("raw_id", *date_cols, age_days.alias("age_days"))
