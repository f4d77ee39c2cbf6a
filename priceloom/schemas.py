"""Schemas for all inputs and stored tables.

Timestamps are UTC values stored without a time zone, so results are independent of the session
time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(24, 2)

PULL_KEY = ("run_id", "category_id")
PAGE_KEY = (*PULL_KEY, "page_offset")
LISTING_KEY = ("item_id", "snapshot_date")


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `bases`, followed by the keyword fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


CATEGORIES = struct_of(category_id=TEXT, category=TEXT, pull_order=INT)

RESPONSE_PAGES = struct_of(
    run_id=LONG,
    category_id=TEXT,
    page_offset=INT,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    response_body=TEXT,
)

# Fields extracted from a search result, named as in the search API.
SEARCH_ITEM = struct_of(
    itemId=TEXT,
    title=TEXT,
    price=struct_of(value=TEXT, currency=TEXT),
    condition=TEXT,
    shippingOptions=ArrayType(struct_of(shippingCost=struct_of(value=TEXT))),
    itemLocation=struct_of(country=TEXT),
    itemCreationDate=TEXT,
)

# Fields of a flat record. All are read as strings because feeds mix numbers and strings.
RECORD = struct_of(
    item_id=TEXT,
    listing_title=TEXT,
    category=TEXT,
    price=TEXT,
    currency=TEXT,
    shipping_cost=TEXT,
    condition=TEXT,
    seller_location=TEXT,
    item_creation_date=TEXT,
    snapshot_date=TEXT,
    scraped_at=TEXT,
)

EXTRACT_TABLE = struct_of(
    RECORD, record_no=LONG, run_record_no=LONG, run_id=LONG, extraction=LONG
)

PULL_REPORT_TABLE = struct_of(
    run_id=LONG,
    category=TEXT,
    saved_pages=LONG,
    used_pages=LONG,
    records=LONG,
    stopped_at_offset=INT,
    stop_reason=TEXT,
    extraction=LONG,
)

PAGE_LOG_TABLE = struct_of(
    run_id=LONG,
    category_id=TEXT,
    page_offset=INT,
    fetched_at=TIMESTAMP_NTZ,
    outcome=TEXT,
    item_count=LONG,
    fetch_date=DATE,
)

PAGE_MONITOR_TABLE = struct_of(
    hour_start=TIMESTAMP_NTZ,
    category_id=TEXT,
    category=TEXT,
    total_pages=LONG,
    failed_pages=LONG,
    total_items=LONG,
)

EXTRACT_FILES = struct_of(file_id=LONG, loaded_at=TIMESTAMP_NTZ, file_text=TEXT)

DELIVERY_TABLE = struct_of(
    delivery=TEXT,
    file_id=LONG,
    file_path=TEXT,
    loaded_at=TIMESTAMP_NTZ,
    outcome=TEXT,
    record_count=LONG,
    first_raw_id=LONG,
)

RAW_LISTINGS = struct_of(
    raw_id=LONG, item_id=TEXT, raw_json=TEXT, scraped_at=TIMESTAMP_NTZ
)

RAW_TABLE = struct_of(RAW_LISTINGS, file_id=LONG, record_no=LONG, load_date=DATE)

QUARANTINE_TABLE = struct_of(raw_id=LONG, reason=TEXT, raw_json=TEXT, load_date=DATE)

LISTING = struct_of(
    item_id=TEXT,
    snapshot_date=DATE,
    listing_title=TEXT,
    category=TEXT,
    price=MONEY,
    shipping_cost=MONEY,
    total_price=MONEY,
    item_condition=TEXT,
    seller_location=TEXT,
    item_creation_date=DATE,
    price_bucket=TEXT,
)

LISTINGS = struct_of(LISTING, scraped_at=TIMESTAMP_NTZ)

NUMBERED_LISTINGS = struct_of(LISTINGS, listing_id=LONG)

# `raw_id` and `load_date` reference the source raw row; they are null for imported history.
CLEAN_TABLE = struct_of(NUMBERED_LISTINGS, raw_id=LONG, load_date=DATE)

LISTING_ID_TABLE = struct_of(last_id=LONG)

SIGHTING_TABLE = struct_of(LISTINGS, raw_id=LONG, load_date=DATE)

ITEM_ENDINGS = struct_of(
    ending_id=LONG, item_id=TEXT, ended_date=DATE, outcome=TEXT, sold_price=MONEY
)

LOAD_COUNTER_TABLE = struct_of(
    load_date=DATE,
    raw_rows=LONG,
    skipped_rows=LONG,
    inserted_rows=LONG,
    conflict_rows=LONG,
)

DAILY_SUMMARY_TABLE = struct_of(
    category=TEXT,
    snapshot_date=DATE,
    total_listings=LONG,
    added_listings=LONG,
    avg_price=MONEY,
    previous_avg_price=MONEY,
    pct_change=PERCENT,
)

CURRENT_LISTING_TABLE = struct_of(
    item_id=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    listing_title=TEXT,
    category=TEXT,
    price=MONEY,
    shipping_cost=MONEY,
    item_condition=TEXT,
    min_price=MONEY,
    max_price=MONEY,
)

PRICE_DROP_TABLE = struct_of(
    item_id=TEXT,
    snapshot_date=DATE,
    price=MONEY,
    previous_date=DATE,
    previous_price=MONEY,
    drop_share=DOUBLE,
)
