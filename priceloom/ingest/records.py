"""Transform raw rows into clean listings: parse, clean, validate and deduplicate by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.functions import cleaning
from priceloom.functions.documents import parse_envelope, unwrap_object
from priceloom.operators.relational import first_per_key, with_column_evaluated_once
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING, LISTING_KEY, MONEY, QUARANTINE_TABLE, RECORD


def with_record(raw: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields of `raw_json` (all by default) into a `record` struct of strings.

    A field is null if it is null or missing in the source, or if `raw_json` is not one JSON object.
    """
    schema = StructType([RECORD[name] for name in fields]) if fields else RECORD
    parsed = with_column_evaluated_once(
        raw, "record", parse_envelope(F.col("raw_json"), schema)
    )
    return parsed.withColumn("record", unwrap_object(F.col("record")))


def with_amounts(records: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Add the `price`, `shipping_cost`, `total_price` and `price_bucket` of each `record`."""
    with_price = with_column_evaluated_once(
        records, "price", cleaning.amount(F.col("record.price"))
    )
    with_shipping = with_price.withColumn(
        "shipping_cost", cleaning.amount(F.col("record.shipping_cost"))
    )
    return with_shipping.withColumns(derived_amounts(rules))


def derived_amounts(rules: CleaningRules = CURRENT_RULES) -> dict[str, Column]:
    """Return the columns derived from `price` and a nullable `shipping_cost`."""
    price = F.col("price")
    shipping_cost = cleaning.shipping_cost_or_zero(F.col("shipping_cost"))
    return {
        "shipping_cost": shipping_cost,
        "total_price": (price + shipping_cost).try_cast(MONEY),
        "price_bucket": cleaning.price_bucket(price, rules),
    }


def with_dates(records: DataFrame) -> DataFrame:
    """Add the `item_creation_date` and `snapshot_date` of each `record`."""
    snapshot_date = cleaning.iso_date(F.col("record.snapshot_date"))
    creation_date = cleaning.iso_date(F.col("record.item_creation_date"))
    with_snapshot_date = with_column_evaluated_once(
        records, "snapshot_date", snapshot_date
    )
    return with_snapshot_date.withColumn("item_creation_date", creation_date)


def clean_records(raw: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Add `record` and the listing columns to every raw row, plus a `reason` if it is invalid."""
    passthrough_cols = ("item_id", "listing_title", "category", "seller_location")
    return with_dates(with_amounts(with_record(raw), rules)).withColumns(
        {
            **{name: F.col("record")[name] for name in passthrough_cols},
            "item_condition": cleaning.standard_condition(
                F.col("record.condition"), rules
            ),
            "reason": _rejection_reason(),
        }
    )


def get_valid_records(cleaned: DataFrame) -> DataFrame:
    """Return the `clean_records` rows that passed validation."""
    return cleaned.filter(F.col("reason").isNull())


def get_rejected_records(cleaned: DataFrame) -> DataFrame:
    """Return the `clean_records` rows that failed validation, in the quarantine table schema."""
    return cleaned.filter(F.col("reason").isNotNull()).select(*QUARANTINE_TABLE.names)


def deduplicate_valid_records(
    cleaned: DataFrame,
    value_cols: Sequence[Column | str] = tuple(LISTING.names[len(LISTING_KEY) :]),
    order: Sequence[str] = ("raw_id",),
) -> DataFrame:
    """Return the key, `value_cols` and `order` columns of the first valid row per item and day.

    Invalid `clean_records` rows are dropped first, so they never displace a valid duplicate.
    """
    candidates = get_valid_records(cleaned).select(*LISTING_KEY, *value_cols, *order)
    return first_per_key(candidates, LISTING_KEY, order)


def _rejection_reason() -> Column:
    return (
        F.when(cleaning.is_missing(F.col("record.item_id")), "missing_item_id")
        .when(F.col("record.price").isNull(), "missing_price")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("snapshot_date").isNull(), "bad_snapshot_date")
    )
