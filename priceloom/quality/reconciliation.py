"""Reconciliation of the raw table with the clean table.

A promoted item can heavily skew the raw table. Counts are partially aggregated before any shuffle,
and the row-level audits use a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.cleaning import is_missing, iso_date
from priceloom.ingest.records import (
    clean_records,
    deduplicate_valid_records,
    with_record,
)
from priceloom.operators.salting import salted_join, hot_key_salt_count
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING, LISTING_KEY, MONEY, TEXT


def match_with_clean(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join raw to clean on item and snapshot date, returning ids and prices from both."""
    joined = _join_on_key_text(raw, listings, "left")
    return joined.select(
        "raw_id", "raw_item_id", "raw_price", "clean_item_id", "clean_price"
    )


def find_missing_in_clean(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the unmatched rows of `match_with_clean`.

    Only keys are compared: an invalid row is not listed if another row loaded the same key.
    """
    return _join_on_key_text(raw, listings, "left_anti").select(
        "raw_id",
        "raw_item_id",
        "raw_price",
        F.lit(None).cast(TEXT).alias("clean_item_id"),
        F.lit(None).cast(MONEY).alias("clean_price"),
    )


def reconcile_daily_counts(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare row and key counts per snapshot date, including keys found in only one table."""
    raw_side = with_record(raw, "snapshot_date").select(
        iso_date(F.col("record.snapshot_date")).alias("snapshot_date"),
        F.when(~is_missing(F.col("item_id")), F.col("item_id")).alias("item_id"),
        F.lit(True).alias("is_raw"),
    )
    clean_side = listings.select(*LISTING_KEY, F.lit(False).alias("is_raw"))
    key_counts = (
        raw_side.unionByName(clean_side)
        .groupBy(*LISTING_KEY)
        .agg(
            F.count_if("is_raw").alias("raw"),
            F.count_if(~F.col("is_raw")).alias("clean"),
        )
    )
    is_raw_key = (F.col("raw") > 0) & F.col("item_id").isNotNull()
    return key_counts.groupBy("snapshot_date").agg(
        F.sum("raw").alias("raw_rows"),
        F.count_if(is_raw_key).alias("raw_keys"),
        F.sum("clean").alias("clean_rows"),
        F.count_if(is_raw_key & (F.col("clean") == 0)).alias("raw_only_keys"),
        F.sum(F.when(is_raw_key, 0).otherwise(F.col("clean"))).alias("clean_only_keys"),
    )


def find_value_differences(
    raw: DataFrame, listings: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Return one row per stored value that would change if raw were reprocessed."""
    fields = [name for name in LISTING.names if name not in LISTING_KEY]
    stored = listings.select(*LISTING_KEY, F.struct(*fields).alias("stored"))
    rebuilt = deduplicate_valid_records(
        clean_records(raw, rules), [F.struct(*fields).alias("rebuilt")]
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("stored")[name].cast(TEXT).alias("stored_value"),
            F.col("rebuilt")[name].cast(TEXT).alias("rebuilt_value"),
        )
        for name in fields
    )
    return (
        stored.join(rebuilt, list(LISTING_KEY))
        .filter(F.col("stored") != F.col("rebuilt"))
        .select(*LISTING_KEY, F.inline(F.array(*comparisons)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("rebuilt_value")))
    )


def _join_on_key_text(raw: DataFrame, listings: DataFrame, how: str) -> DataFrame:
    """Join on the item id and the raw record's unparsed snapshot date string.

    Clean table keys are never null, so a raw row with a null in its join key matches nothing.
    """
    raw_side = with_record(raw, "price", "snapshot_date").select(
        "raw_id",
        "item_id",
        "record.snapshot_date",
        F.col("record.price").alias("raw_price"),
    )
    clean_side = listings.select(
        "item_id",
        F.col("snapshot_date").cast(TEXT),
        F.col("item_id").alias("clean_item_id"),
        F.col("price").alias("clean_price"),
    )
    joined = salted_join(
        raw_side,
        clean_side,
        LISTING_KEY,
        hot_key_salt_count(raw, ["item_id"]),
        "raw_id",
        how,
    )
    return joined.withColumnRenamed("item_id", "raw_item_id")
