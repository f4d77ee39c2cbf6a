"""Test data builders with sensible defaults, so tests specify only the relevant fields."""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom import schemas
from priceloom.sources.datasets import with_load_date

CATEGORIES = [
    {"category_id": "20", "category": "Gadgets", "pull_order": 1},
    {"category_id": "10", "category": "House & Yard", "pull_order": 2},
    {"category_id": "30", "category": "Café", "pull_order": 2},
    {"category_id": "40", "category": "Never offered", "pull_order": 3},
]


def make_date(day: int) -> date:
    """Convert a day number to a date, where day 1 is 1 January 2026."""
    return date(2025, 12, 31) + timedelta(days=day)


def make_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime.combine(make_date(day), time(hour, minute))


def create_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_listing(item_id: str, on: int, price, **overrides) -> dict:
    return {
        "item_id": item_id,
        "snapshot_date": make_date(on),
        "price": Decimal(str(price)),
        "listing_title": "plain lamp",
        "category": "Gadgets",
        "shipping_cost": Decimal(0),
        "item_condition": "New",
        "seller_location": "US",
        "scraped_at": make_timestamp(on),
        **overrides,
    }


def create_listings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.LISTINGS, list(rows))


def record(item_id: str | None, on: int = 1, price="10.00", **overrides) -> dict:
    return {
        "item_id": item_id,
        "listing_title": "plain lamp",
        "category": "Gadgets",
        "price": price,
        "shipping_cost": 0,
        "condition": "New",
        "snapshot_date": make_date(on).isoformat(),
        **overrides,
    }


def make_raw_listing(raw_id: int, load_day: int, payload: dict, hour: int = 12) -> dict:
    return {
        "raw_id": raw_id,
        "item_id": payload.get("item_id"),
        "raw_json": json.dumps(payload),
        "scraped_at": make_timestamp(load_day, hour),
    }


def create_raw_listings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return with_load_date(create_df(spark, schemas.RAW_LISTINGS, list(rows)))


def make_extract_file(file_id: int, load_day: int, *records: dict, **overrides) -> dict:
    text = json.dumps(records, indent=2, ensure_ascii=False)
    return {
        "file_id": file_id,
        "loaded_at": make_timestamp(load_day),
        "file_text": text,
        **overrides,
    }


def create_extract_files_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.EXTRACT_FILES, list(rows))


def make_item(item_id: str, price: str = "10.00", **overrides) -> dict:
    return {
        "itemId": item_id,
        "price": {"value": price, "currency": "USD"},
        **overrides,
    }


def make_response_page(run_id: int, offset: int, *items: dict, **overrides) -> dict:
    return {
        "run_id": run_id,
        "category_id": "20",
        "page_offset": offset,
        "fetched_at": make_timestamp(1),
        "http_status": 200,
        "response_body": json.dumps({"offset": offset, "itemSummaries": items}),
        **overrides,
    }


def create_response_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.RESPONSE_PAGES, list(rows))


def create_categories_df(spark: SparkSession) -> DataFrame:
    return create_df(spark, schemas.CATEGORIES, CATEGORIES)
