"""Data quality audits for the raw table: profiling and the impact of cleaning."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.functions import cleaning, measures
from priceloom.ingest.records import (
    clean_records,
    deduplicate_valid_records,
    get_valid_records,
    with_record,
)
from priceloom.operators.salting import hot_key_salt_count
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING_KEY, RECORD
from priceloom.sources.scratch import materialize

OBSERVATIONS_PER_TASK = 250_000


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per load date and field."""
    fields = with_record(raw).select("load_date", "record.*")
    value_counts = (
        fields.unpivot("load_date", RECORD.names, "field_name", "value")
        .groupBy("load_date", "field_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    value, row_count = F.col("value"), F.col("rows")
    return value_counts.groupBy("load_date", "field_name").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).cast("long").alias("max_length"),
    )


def profile_conditions(
    raw: DataFrame, rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Map each distinct raw condition to its standardized value, flagging those no rule matches."""
    raw_condition = F.col("raw_condition")
    return (
        with_record(raw, "condition")
        .groupBy(F.col("record.condition").alias("raw_condition"))
        .agg(F.count("*").alias("raw_rows"))
        .select(
            raw_condition,
            cleaning.standard_condition(raw_condition, rules).alias("item_condition"),
            cleaning.normalize_condition(raw_condition, rules)
            .isNull()
            .alias("passed_through"),
            "raw_rows",
        )
    )


def rule_change_impact(
    raw: DataFrame, new_rules: CleaningRules, old_rules: CleaningRules = CURRENT_RULES
) -> DataFrame:
    """Count clean rows per combination of old and new labels for a rebuild under `new_rules`."""
    deduplicated = deduplicate_valid_records(
        clean_records(raw), ["price", "record.condition"]
    )
    price = F.col("price")
    condition = F.col("condition")
    label_counts = deduplicated.groupBy(
        cleaning.price_bucket(price, old_rules).alias("old_bucket"),
        cleaning.price_bucket(price, new_rules).alias("new_bucket"),
        cleaning.standard_condition(condition, old_rules).alias("old_condition"),
        cleaning.standard_condition(condition, new_rules).alias("new_condition"),
    ).agg(measures.total_listings())
    bucket_changed = F.col("old_bucket") != F.col("new_bucket")
    condition_changed = F.col("old_condition") != F.col("new_condition")
    return label_counts.withColumn("changed", bucket_changed | condition_changed)


def duplicate_conflicts(
    raw: DataFrame, rows_per_task: int = OBSERVATIONS_PER_TASK
) -> DataFrame:
    """Summarize the retained row and the conflicting values for each duplicated item and date.

    Three distinct counts in one aggregation make Spark expand each row into four. That plan is
    used only for hot keys, because it spreads their values across tasks. Other keys are shuffled
    once, into a number of partitions based on the row count, and counted with `collect_set`.
    """
    value_cols = ("raw_id", "price", "category", "scraped_at")
    valid_records = materialize(
        get_valid_records(clean_records(raw)).select(*LISTING_KEY, *value_cols)
    )
    is_hot_key = hot_key_salt_count(valid_records, LISTING_KEY).isNotNull()
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(valid_records.count() / rows_per_task))

    def aggregate_by_key(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        has_null_category = (F.count("category") < F.count("*")).cast("long")
        return df.groupBy(*LISTING_KEY).agg(
            F.count("*").alias("raw_rows"),
            F.min("raw_id").alias("kept_raw_id"),
            F.min_by("price", "raw_id").alias("kept_price"),
            *measures.price_range(),
            count_distinct("price").alias("distinct_prices"),
            (count_distinct("category") + has_null_category).alias(
                "distinct_categories"
            ),
            count_distinct("scraped_at").alias("loads"),
        )

    repartitioned = valid_records.filter(~is_hot_key).repartition(
        num_partitions, *LISTING_KEY
    )
    regular_key_stats = aggregate_by_key(
        repartitioned, lambda name: F.size(F.collect_set(name)).cast("long")
    )
    hot_key_stats = aggregate_by_key(valid_records.filter(is_hot_key), F.count_distinct)
    return regular_key_stats.unionByName(hot_key_stats).filter(F.col("raw_rows") > 1)


def late_loads(raw: DataFrame) -> DataFrame:
    """Compute the load delay and cumulative completeness per snapshot date and load date."""
    snapshot_date = cleaning.iso_date(F.col("record.snapshot_date")).alias(
        "snapshot_date"
    )
    load_counts = (
        with_record(raw, "snapshot_date")
        .groupBy(snapshot_date, "load_date")
        .agg(F.count("*").alias("raw_rows"))
        .filter(F.col("snapshot_date").isNotNull())
    )
    snapshot_window = Window.partitionBy("snapshot_date")
    cumulative_rows = F.sum("raw_rows").over(snapshot_window.orderBy("load_date"))
    return load_counts.select(
        "snapshot_date",
        "load_date",
        F.datediff("load_date", "snapshot_date").cast("long").alias("delay_days"),
        "raw_rows",
        (cumulative_rows / F.sum("raw_rows").over(snapshot_window)).alias(
            "arrived_share"
        ),
    )


def currency_mix(raw: DataFrame) -> DataFrame:
    """Break down each category's prices by currency, which clean table averages ignore."""
    currency = cleaning.normalize_currency(F.col("record.currency")).alias("currency")
    currency_stats = (
        deduplicate_valid_records(clean_records(raw), ["category", "price", currency])
        .groupBy("category", "currency")
        .agg(measures.total_listings(), measures.avg_price())
    )
    share = F.col("total_listings") / F.sum("total_listings").over(
        Window.partitionBy("category")
    )
    return currency_stats.select(
        "category",
        "currency",
        "total_listings",
        share.alias("listing_share"),
        "avg_price",
    )
