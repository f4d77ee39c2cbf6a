"""Streaming jobs that maintain monitoring metrics and price drop alerts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from priceloom.functions import measures
from priceloom.functions.clock import truncate_to_hour
from priceloom.ingest.pages import page_outcomes
from priceloom.operators.relational import collect_distinct_dates
from priceloom.schemas import DOUBLE, LISTING_KEY, LONG, MONEY, PAGE_KEY
from priceloom.sources.scratch import job_scratch, materialize
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import AVAILABLE_NOW, StreamSettings

DAILY_PRICES = "daily_prices"


def daily_prices(
    listings: DataFrame, warehouse: Warehouse, settings: StreamSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of daily row count, average price and price range per category.

    The state holds one row per category and day. There is no watermark, so late rows always count
    toward their snapshot date, and results for the latest date are emitted immediately.
    """
    daily_stats = listings.groupBy("category", "snapshot_date").agg(
        measures.total_listings(), measures.rounded_avg_price(), *measures.price_range()
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(DAILY_PRICES).replace(batch_df)

    writer = daily_stats.writeStream.outputMode("complete").foreachBatch(write_batch)
    return settings.start(writer, warehouse, DAILY_PRICES)


def page_monitor(
    pages: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of page, failure and item counts per hour and category."""
    writer = pages.writeStream.foreachBatch(
        lambda batch_df, _: record_pages(batch_df, categories, warehouse)
    )
    return settings.start(writer, warehouse, "page_monitor")


def record_pages(pages: DataFrame, categories: DataFrame, warehouse: Warehouse) -> None:
    """Add a micro-batch to the page log and recompute hourly counts for the affected dates.

    Duplicates can arrive arbitrarily late, so deduplicating in the stream would need unbounded
    state. Pages are logged to a table instead, and each batch reads only the dates it affects.
    """
    hour_start = truncate_to_hour(F.col("fetched_at")).alias("hour_start")
    dated_outcomes = page_outcomes(pages).withColumn(
        "fetch_date", F.col("fetched_at").cast("date")
    )
    with job_scratch():
        outcomes = materialize(dated_outcomes)
        dates = collect_distinct_dates(outcomes, "fetch_date")
        warehouse.page_log.insert_absent(outcomes, PAGE_KEY, dates)

    hourly_stats = (
        warehouse.page_log.read(dates)
        .groupBy(hour_start, "category_id")
        .agg(
            F.count("*").alias("total_pages"),
            F.count_if(F.col("outcome").isin("failed", "unreadable")).alias(
                "failed_pages"
            ),
            F.sum("item_count").alias("total_items"),
        )
        .join(categories.select("category_id", "category"), "category_id", "left")
    )
    unaffected_stats = warehouse.page_monitor.read().where(
        ~F.col("hour_start").cast("date").isin(dates)
    )
    warehouse.page_monitor.replace(hourly_stats.unionByName(unaffected_stats))


def price_drops(
    listings: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
    min_percent: int = 10,
) -> StreamingQuery:
    """Append an alert whenever an item's price drops by `min_percent` or more.

    Batches must arrive in ascending snapshot date order; rows within a batch may be in any order.
    Each item's latest price is stored in keyed state, so a batch touches only its own items.
    Alerts are inserted by key, so replaying a batch is idempotent.
    """
    price = F.col("price")
    prev_price = F.col("previous_price")
    has_dropped = (prev_price > 0) & (price * 100 <= prev_price * (100 - min_percent))
    drop_share = (prev_price - price).cast(DOUBLE) / prev_price.cast(DOUBLE)
    alerts = (
        _detect_price_drops(listings)
        .where(has_dropped)
        .withColumn("drop_share", drop_share)
    )

    @job_scratch()
    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_alerts = materialize(batch_df)
        dates = collect_distinct_dates(batch_alerts, "snapshot_date")
        warehouse.price_drops.insert_absent(batch_alerts, LISTING_KEY, dates)

    return settings.start(
        alerts.writeStream.foreachBatch(write_batch), warehouse, "price_drops"
    )


def _detect_price_drops(listings: DataFrame) -> DataFrame:
    """Return rows priced below the item's previous snapshot, with the previous date and price."""
    columns = pd.Index(["item_id", "day", "cents", "previous_day", "previous_cents"])
    # A worker flushes state updates only with a full batch of output rows. Emit a null placeholder
    # row for items without a price drop, or their states would accumulate in the worker.
    null_row = pd.DataFrame(
        np.full((1, len(columns)), None), columns=columns, dtype=object
    )

    def update_price_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        prices = [pair for pdf in pdf_iter for pair in zip(pdf["day"], pdf["cents"])]
        prices = sorted([*prices, state.get] if state.exists else prices)
        state.update(prices[-1])
        drops = [
            (*key, *curr, *prev) for prev, curr in pairwise(prices) if curr[1] < prev[1]
        ]
        yield (
            pd.DataFrame(np.array(drops, object), columns=columns)
            if drops
            else null_row
        )

    day = F.unix_date("snapshot_date")
    cents = (F.col("price") * 100).cast(LONG)
    item_prices = listings.select(
        "item_id", day.alias("day"), cents.alias("cents")
    ).dropna()
    drops = item_prices.groupBy("item_id").applyInPandasWithState(
        update_price_state,
        "item_id string, day int, cents long, previous_day int, previous_cents long",
        "day int, cents long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return drops.where(F.col("cents").isNotNull()).select(
        "item_id",
        F.date_from_unix_date("day").alias("snapshot_date"),
        (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY).alias("price"),
        F.date_from_unix_date("previous_day").alias("previous_date"),
        (F.col("previous_cents").cast("decimal(18,0)") / 100)
        .cast(MONEY)
        .alias("previous_price"),
    )
