"""Flatten saved search pages into listing records.

A *pull* is the pages one run fetched for one category. Page selection and record offsets are
computed on one narrow row per page, to avoid shuffling a pull's response bodies into one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from priceloom.functions.clock import format_iso_timestamp
from priceloom.functions.documents import (
    parse_json_strict,
    to_json_object,
    mark_literals,
    marked_literal,
    restore_literals,
)
from priceloom.operators.relational import scalar_aggregate, with_column_evaluated_once
from priceloom.operators.running import with_running_totals
from priceloom.schemas import PAGE_KEY, PULL_KEY, RECORD, SEARCH_ITEM, TEXT, struct_of
from priceloom.sources.scratch import materialize

# The search API's page size and daily request quota, and the record limit per pull.
PAGE_SIZE = 200
DAILY_QUOTA = 5000
RECORDS_PER_CATEGORY = 2000

ANY_OBJECT_SCHEMA = struct_of()

_OFFSETS_PER_BLOCK = 1_000_000


def with_items(pages: DataFrame, item_schema: DataType) -> DataFrame:
    """Replace each page's response body with its `items`, parsed with `item_schema`.

    `items` is null for a failed request or a body that is not a JSON object, and empty for a
    response with no results. An item that does not match the schema does not affect the others.
    """
    body = F.col("response_body")
    empty_items = F.array().cast(ArrayType(item_schema))

    def parse_results(element_type: DataType, select_fn) -> Column:
        schema = struct_of(itemSummaries=ArrayType(element_type))
        return parse_json_strict(
            body, schema, lambda response: select_fn(response["itemSummaries"])
        )

    def parse_each_item(json_items: Column) -> Column:
        return F.transform(json_items, lambda text: F.from_json(text, item_schema))

    # Well-formed pages are parsed once; only the rest fall back to more permissive parsing.
    items = F.coalesce(
        parse_results(item_schema, lambda parsed: F.coalesce(parsed, empty_items)),
        parse_results(TEXT, parse_each_item),
        parse_json_strict(body, ANY_OBJECT_SCHEMA, lambda _: empty_items),
    )
    items_on_success = F.when(F.col("http_status") == 200, items)
    return with_column_evaluated_once(pages, "items", items_on_success).drop(
        "response_body"
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return distinct pages with `item_count` and `outcome`: failed, unreadable, empty or ok."""
    return _classify_pages(pages, ANY_OBJECT_SCHEMA).drop("items").distinct()


def parse_pages(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Parse the pages of tracked categories into the `page_outcomes` columns plus `items`.

    The result is materialized, so each body is parsed once during the scan and never shuffled.
    """
    tracked_ids = scalar_aggregate(categories, F.collect_set("category_id"))
    tracked_pages = pages.filter(F.array_contains(tracked_ids, F.col("category_id")))
    return materialize(_classify_pages(tracked_pages, SEARCH_ITEM))


def with_marked_literals(pages: DataFrame) -> DataFrame:
    """Mark JSON literals before parsing, so `serialize_records` can tell numbers from strings."""
    return pages.withColumn("response_body", mark_literals(F.col("response_body")))


def item_count() -> Column:
    """Return the number of `items` on a page; 0 if it has none or could not be parsed."""
    return F.zeroifnull(F.array_size("items")).cast("long").alias("item_count")


def with_pull_running_totals(pages: DataFrame, *sum_cols: str) -> DataFrame:
    """Add running totals of `sum_cols` within each pull, ordered by page offset."""
    block = F.floor(F.col("page_offset") / _OFFSETS_PER_BLOCK)
    return with_running_totals(pages, PULL_KEY, ["page_offset"], block, sum_cols)


def select_pages(
    parsed_pages: DataFrame,
    categories: DataFrame,
    records_per_category: int = RECORDS_PER_CATEGORY,
) -> DataFrame:
    """Compute the number of items to keep (`kept`) for each page of a tracked category.

    `parsed_pages` comes from `parse_pages` or `page_outcomes`. A pull ends before its first page
    that is not ok, or once it reaches `records_per_category` records. `ends_pull` flags the page
    that stopped a pull before that limit.
    """
    if records_per_category < 1:
        raise ValueError("records per category must be at least 1")
    fault_flag = (F.col("outcome") != "ok").cast("long")
    outcomes = parsed_pages.drop("items").distinct().withColumn("faults", fault_flag)
    remaining = F.lit(records_per_category) - F.col("item_count_before")
    is_pull_active = (F.col("faults_before") == 0) & (remaining > 0)
    return (
        with_pull_running_totals(outcomes, "item_count", "faults")
        .join(categories, "category_id")
        .select(
            *PAGE_KEY,
            "category",
            "pull_order",
            "outcome",
            F.col("item_count_before").alias("records_before"),
            F.when(is_pull_active, F.least("item_count", remaining))
            .otherwise(0)
            .alias("kept"),
            (is_pull_active & (F.col("faults") > 0)).alias("ends_pull"),
        )
    )


def summarize_pulls(selected_pages: DataFrame) -> DataFrame:
    """Aggregate `select_pages` output per pull: counts, and any early-stop offset and reason."""
    return selected_pages.groupBy("run_id", "category").agg(
        F.count("*").alias("saved_pages"),
        F.count_if(F.col("kept") > 0).alias("used_pages"),
        F.sum("kept").alias("records"),
        F.max(F.when(F.col("ends_pull"), F.col("page_offset"))).alias(
            "stopped_at_offset"
        ),
        F.max(F.when(F.col("ends_pull"), F.col("outcome"))).alias("stop_reason"),
    )


def flatten_pages(parsed_pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Return one uncleaned flat record per `parse_pages` item that `select_pages` kept.

    `record_no` is 1-based within the pull, and `run_record_no` within the run, with pulls ordered
    by `pull_order`. All record fields are strings, and numbers keep their original digits.
    """
    return _flatten_items(parsed_pages, selected_pages, no_options=F.lit("0"))


def serialize_records(marked_pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Flatten pages parsed after `with_marked_literals` to `raw_json`, leaving numbers unquoted."""
    raw_json = restore_literals(to_json_object(*RECORD.names)).alias("raw_json")
    records = _flatten_items(
        marked_pages, selected_pages, no_options=marked_literal("0")
    )
    return records.select("run_id", "run_record_no", raw_json)


def _classify_pages(pages: DataFrame, item_schema: DataType) -> DataFrame:
    outcome = (
        F.when(~F.col("http_status").eqNullSafe(200), "failed")
        .when(F.col("items").isNull(), "unreadable")
        .when(F.size("items") == 0, "empty")
        .otherwise("ok")
    )
    return with_items(pages, item_schema).select(
        *PAGE_KEY, "fetched_at", outcome.alias("outcome"), item_count(), "items"
    )


def _flatten_items(
    parsed_pages: DataFrame, selected_pages: DataFrame, no_options: Column
) -> DataFrame:
    used_pages = selected_pages.filter(F.col("kept") > 0)
    # Items are shuffled once to deduplicate pages, and the join reuses that partitioning.
    record_offsets = used_pages.join(
        _compute_pull_offsets(used_pages), list(PULL_KEY)
    ).hint("shuffle_hash")
    ok_pages = parsed_pages.filter(F.col("outcome") == "ok").select(
        *PAGE_KEY, "fetched_at", "items"
    )
    joined_pages = ok_pages.dropDuplicates(list(PAGE_KEY)).join(
        record_offsets, list(PAGE_KEY)
    )
    items = joined_pages.select(
        "*",
        F.posexplode(F.slice("items", 1, F.col("kept").cast("int"))).alias(
            "place", "item"
        ),
    )
    item = F.col("item")
    shipping_options = F.col("item.shippingOptions")
    record_no = F.col("records_before") + F.col("place") + 1
    first_cost = F.get(shipping_options, 0)["shippingCost"]["value"]
    shipping_cost = F.when(F.array_size(shipping_options) > 0, first_cost).otherwise(
        no_options
    )
    return items.select(
        item["itemId"].alias("item_id"),
        item["title"].alias("listing_title"),
        "category",
        item["price"]["value"].alias("price"),
        item["price"]["currency"].alias("currency"),
        shipping_cost.alias("shipping_cost"),
        item["condition"].alias("condition"),
        item["itemLocation"]["country"].alias("seller_location"),
        item["itemCreationDate"].alias("item_creation_date"),
        F.col("fetched_at").cast("date").cast(TEXT).alias("snapshot_date"),
        format_iso_timestamp(F.col("fetched_at")).alias("scraped_at"),
        record_no.alias("record_no"),
        (F.col("pull_start") + record_no).alias("run_record_no"),
        "run_id",
    )


def _compute_pull_offsets(used_pages: DataFrame) -> DataFrame:
    """Count the records that precede each pull in its run; a run has one pull per category."""
    pulls = used_pages.groupBy(*PULL_KEY, "pull_order").agg(
        F.sum("kept").alias("records")
    )
    run_window = Window.partitionBy("run_id").orderBy("pull_order", "category_id")
    running_total = F.sum("records").over(run_window)
    return pulls.select(
        *PULL_KEY, (running_total - F.col("records")).alias("pull_start")
    )
