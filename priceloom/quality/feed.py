"""Data quality audits for the source data: saved search pages and delivered extract files.

Each page is reduced to a few metrics on the map side. Duplicate pages produce identical metrics
and are deduplicated afterwards, so page bodies and file contents are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from priceloom.functions.cleaning import amount, is_missing
from priceloom.ingest import pages as search
from priceloom.ingest.files import with_file_outcome
from priceloom.operators.relational import scalar_aggregate, with_column_evaluated_once
from priceloom.schemas import PAGE_KEY, PULL_KEY, SEARCH_ITEM, TEXT
from priceloom.sources.scratch import materialize_lookup, materialize


def page_coverage(
    pages: DataFrame,
    categories: DataFrame,
    records_per_category: int = search.RECORDS_PER_CATEGORY,
    page_size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return every page that each run was expected to fetch, with its outcome.

    An empty page ends pagination, so absent pages after it are `not_needed`. Any other absent
    page is `missing`.
    """
    offsets = list(range(0, records_per_category, page_size))
    tracked_categories = scalar_aggregate(
        categories, F.collect_list(F.struct("category_id", "category"))
    )
    expected_pages = (
        pages.select("run_id")
        .distinct()
        .withColumn("tracked", tracked_categories)
        .select("run_id", F.inline("tracked"))
        .withColumn("page_offset", F.explode(F.lit(offsets)))
    )
    fetched_pages = search.page_outcomes(
        pages.filter(F.col("page_offset").isin(offsets))
    )
    pull_window = Window.partitionBy(*PULL_KEY).orderBy("page_offset")
    is_exhausted = F.bool_or(F.col("outcome") == "empty").over(pull_window)
    fallback_outcome = F.when(is_exhausted, "not_needed").otherwise("missing")
    return expected_pages.join(fetched_pages, list(PAGE_KEY), "left").select(
        "run_id",
        "category",
        "page_offset",
        F.coalesce("outcome", fallback_outcome).alias("outcome"),
        F.zeroifnull("item_count").alias("item_count"),
    )


def pull_progress(pages: DataFrame) -> DataFrame:
    """Return each page's item count, running total and number of ids new to the pull."""
    parsed = search.with_items(pages, _item_subschema("itemId"))
    ids = F.filter("items.itemId", lambda item_id: ~is_missing(item_id))
    page_items = materialize(
        parsed.select(*PAGE_KEY, search.item_count(), ids.alias("ids"))
    )
    new_item_counts = (
        page_items.withColumn("item_id", F.explode("ids"))
        .groupBy(*PULL_KEY, "item_id")
        .agg(F.min("page_offset").alias("page_offset"))
        .groupBy(*PAGE_KEY)
        .agg(F.count("*").alias("new_items"))
    )
    running_totals = search.with_pull_running_totals(
        page_items.drop("ids").distinct(), "item_count"
    )
    return running_totals.join(new_item_counts, list(PAGE_KEY), "left").select(
        *PAGE_KEY,
        "item_count",
        (F.col("item_count_before") + F.col("item_count")).alias("running_count"),
        F.zeroifnull("new_items").alias("new_items"),
    )


def request_usage(pages: DataFrame, daily_quota: int = search.DAILY_QUOTA) -> DataFrame:
    """Summarize request counts, API quota usage, items returned and request times per day.

    `missed_days` counts the days without any request since the previous row.
    """
    fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
    daily_usage = (
        search.page_outcomes(pages)
        .groupBy(fetch_date)
        .agg(
            F.min("fetched_at").alias("first_request"),
            F.max("fetched_at").alias("last_request"),
            F.count("*").alias("requests"),
            F.count_if(F.col("outcome") != "ok").alias("fruitless_requests"),
            F.sum("item_count").alias("total_items"),
            (F.count("*") / daily_quota).alias("quota_share"),
        )
    )
    days_elapsed = F.datediff(
        "fetch_date", F.lag("fetch_date").over(Window.orderBy("fetch_date"))
    )
    return daily_usage.withColumn(
        "missed_days", F.zeroifnull(days_elapsed - 1).cast("long")
    )


def shipping_option_audit(pages: DataFrame) -> DataFrame:
    """Count items per category by first shipping option, and those with a cheaper later option.

    Extraction keeps only the first option, and cleaning treats an unknown cost as free shipping.
    """

    def get_shipping_costs(item: Column) -> Column:
        return F.transform(
            item["shippingOptions"], lambda o: amount(o["shippingCost"]["value"])
        )

    predicates = {
        "no_options": lambda costs: F.zeroifnull(F.array_size(costs)) == 0,
        "first_unknown": lambda costs: (F.array_size(costs) > 0)
        & F.get(costs, 0).isNull(),
        "first_free": lambda costs: F.get(costs, 0) == 0,
        "first_paid": lambda costs: F.get(costs, 0) != 0,
        "cheaper_later": lambda costs: F.get(costs, 0) > F.array_min(costs),
    }
    parsed = search.with_items(pages, _item_subschema("shippingOptions"))
    with_costs = with_column_evaluated_once(
        parsed.filter(F.size("items") > 0),
        "costs",
        F.transform("items", get_shipping_costs),
    )
    page_counts = with_costs.select(
        *PAGE_KEY,
        F.size("costs").alias("total_items"),
        *(
            F.size(F.filter("costs", predicate)).alias(name)
            for name, predicate in predicates.items()
        ),
    )
    totals = (F.sum(name).alias(name) for name in ("total_items", *predicates))
    return page_counts.distinct().groupBy("category_id").agg(*totals)


def response_field_drift(pages: DataFrame) -> DataFrame:
    """Report schema drift: each item field in the responses, with its counts and date range."""

    def get_field_names(predicate) -> Column:
        names = F.transform(
            "items", lambda item: F.map_keys(F.map_filter(item, predicate))
        )
        return F.flatten(F.array_compact(names))

    def count_occurrences(array_col: str, name: Column) -> Column:
        return F.size(array_col) - F.size(F.array_remove(array_col, name))

    def build_field_stats(name: Column) -> Column:
        return F.struct(
            name.alias("member_name"),
            count_occurrences("present", name).alias("present_items"),
            count_occurrences("nulls", name).alias("null_items"),
        )

    page_fields = search.with_items(pages, MapType(TEXT, TEXT)).withColumns(
        {
            "present": get_field_names(lambda name, value: F.lit(True)),
            "nulls": get_field_names(lambda name, value: value.isNull()),
        }
    )
    page_counts = page_fields.select(
        *PAGE_KEY,
        F.col("fetched_at").cast("date").alias("day"),
        F.inline(F.transform(F.array_distinct("present"), build_field_stats)),
    )
    return (
        page_counts.distinct()
        .groupBy("member_name")
        .agg(
            F.sum("present_items").alias("present_items"),
            F.sum("null_items").alias("null_items"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .withColumn("is_extracted", F.col("member_name").isin(SEARCH_ITEM.names))
    )


def extract_file_audit(files: DataFrame) -> DataFrame:
    """Return each file's outcome, record count and the earlier delivery it duplicates, if any.

    File contents are compared by SHA-256 digest.
    """
    digest = F.when(F.col("outcome") == "ok", F.sha2("file_text", 256)).alias("digest")
    audit_cols = ("file_id", "outcome", "record_count")
    file_stats = materialize(
        with_file_outcome(files).select(*audit_cols, "loaded_at", digest)
    )
    originals = (
        file_stats.groupBy("digest")
        .agg(
            F.min(F.struct("loaded_at", "file_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("digest", F.col("first.file_id").alias("original"))
    )
    duplicate_of = F.nullif("original", "file_id").alias("repeat_of")
    return file_stats.join(materialize_lookup(originals), "digest", "left").select(
        *audit_cols, duplicate_of
    )


def _item_subschema(*field_names: str) -> StructType:
    return StructType([SEARCH_ITEM[name] for name in field_names])
