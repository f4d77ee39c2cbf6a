"""Readers for the input datasets of the named reports.

A *data folder* stores each input as `<name>.parquet`. A warehouse root also works as a data
folder: when an export is missing, readers fall back to its stored raw and clean tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom import schemas
from priceloom.sources.folders import Folder
from priceloom.sources.warehouse import Warehouse

_listing_filter: ContextVar[Column | None] = ContextVar("listing_filter", default=None)


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked categories."""
    return _read(spark, data_dir, "categories", schemas.CATEGORIES)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved search API responses."""
    return repartition_if_few_splits(
        _read(spark, data_dir, "response_pages", schemas.RESPONSE_PAGES)
    )


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered extract files, with the full text of one file per row."""
    return repartition_if_few_splits(
        _read(spark, data_dir, "extract_files", schemas.EXTRACT_FILES)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with `load_date`, repartitioning if needed to parallelize parsing."""
    return repartition_if_few_splits(scan_raw(spark, data_dir))


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with `load_date`, without repartitioning, for little or no parsing."""
    return with_load_date(_read(spark, data_dir, "raw_listings", schemas.RAW_LISTINGS))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean table without `listing_id`."""
    return read_numbered_listings(spark, data_dir).drop("listing_id")


def read_numbered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean table, including the sequential `listing_id`."""
    listings = _read(spark, data_dir, "listings", schemas.NUMBERED_LISTINGS)
    condition = _listing_filter.get()
    return listings if condition is None else listings.filter(condition)


@contextmanager
def only_listings(condition: Column) -> Iterator[None]:
    """Filter the clean table by `condition` for reports built within this context."""
    token = _listing_filter.set(condition)
    try:
        yield
    finally:
        _listing_filter.reset(token)


def read_item_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reported outcomes of ended listings."""
    return _read(spark, data_dir, "item_endings", schemas.ITEM_ENDINGS)


def with_load_date(raw: DataFrame) -> DataFrame:
    """Add a `load_date` column derived from `scraped_at`."""
    return raw.withColumn("load_date", F.col("scraped_at").cast("date"))


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition the input if its splits would leave at least 75% of the cores idle.

    JSON compresses well, so even a single-split file can be expensive to parse. Inputs that
    already have enough partitions for the cluster are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = df.select().rdd.getNumPartitions() * 4 <= parallelism
    return df.repartition(parallelism) if has_few_splits else df


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    export = Folder(spark, f"{data_dir}/{name}.parquet")
    warehouse = Warehouse(spark, data_dir)
    if not export.exists() and warehouse.table(name).commits():
        return warehouse.table(name).read().select(*schema.names)
    return spark.read.schema(schema).parquet(export.path)
