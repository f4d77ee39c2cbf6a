"""Streaming loads. They reuse the idempotent batch jobs, so replaying a micro-batch is a no-op."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from priceloom.ingest.records import clean_records, deduplicate_valid_records
from priceloom.operators.relational import collect_distinct_dates
from priceloom.plans.clean_load import insert_new
from priceloom.plans.raw_load import load_files
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING_KEY
from priceloom.sources.datasets import with_load_date
from priceloom.sources.inbox import read_empty_files, read_inbox_stream
from priceloom.sources.scratch import job_scratch, materialize
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import AVAILABLE_NOW, StreamSettings


def load_raw(
    inbox: str,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append records from the extract files arriving in `inbox` to the raw table, exactly once.

    Every file is recorded in the deliveries table, including unreadable and zero-byte files.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        empty_files = read_empty_files(warehouse.spark, inbox)
        unrecorded_files = empty_files.join(
            warehouse.deliveries.read(), "file_path", "left_anti"
        )
        load_files(batch_df.unionByName(unrecorded_files), warehouse)

    files = read_inbox_stream(warehouse.spark, inbox, files_per_batch)
    return settings.start(
        files.writeStream.foreachBatch(process_batch), warehouse, "load_raw"
    )


def load_clean(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
    rules: CleaningRules = CURRENT_RULES,
) -> StreamingQuery:
    """Incrementally load incoming raw rows into the clean table.

    Keys are deduplicated against the table itself, so rows are never dropped for arriving late.
    """
    writer = with_load_date(raw).writeStream.foreachBatch(
        lambda batch_df, _: insert_new(batch_df, warehouse, rules)
    )
    return settings.start(writer, warehouse, "load_clean")


def drop_repeats(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
    rules: CleaningRules = CURRENT_RULES,
    memory_days: int = 2,
) -> StreamingQuery:
    """Append valid raw rows to `fresh_sightings`, dropping recent duplicates by item and day.

    The output table serves as the deduplication state. Each micro-batch scans only the load dates
    within `memory_days` of its own, so its cost does not grow with the history. Unlike a
    watermark, this never drops rows for arriving late: they are compared with rows from around
    their own load date.
    """
    day_offsets = [timedelta(days) for days in range(-memory_days, memory_days + 1)]

    @job_scratch()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = deduplicate_valid_records(
            clean_records(batch_df, rules), order=("scraped_at", "raw_id")
        )
        deduped_df = materialize(with_load_date(deduped_df))
        lookup_dates = {
            day + offset
            for day in collect_distinct_dates(deduped_df, "load_date")
            for offset in day_offsets
        }
        warehouse.fresh_sightings.insert_absent(deduped_df, LISTING_KEY, lookup_dates)

    return settings.start(
        raw.writeStream.foreachBatch(process_batch), warehouse, "drop_repeats"
    )
