"""Orchestration of the extract, raw load and clean load stages."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.ingest.files import split_records
from priceloom.ingest.pages import RECORDS_PER_CATEGORY
from priceloom.operators.relational import collect_distinct_dates
from priceloom.plans import raw_load
from priceloom.plans.clean_load import CleanLoadResult, catch_up
from priceloom.plans.extract import ExtractionResult, extract
from priceloom.plans.raw_load import RawLoadResult
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.sources.scratch import cached, job_scratch, create_scratch_folder
from priceloom.sources.table import Table
from priceloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """Counts from each stage of a daily run."""

    extraction: ExtractionResult
    raw_load: RawLoadResult
    clean_load: CleanLoadResult


def run_daily(
    pages: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    records_per_category: int = RECORDS_PER_CATEGORY,
    rules: CleaningRules = CURRENT_RULES,
) -> DailyRunResult:
    """Extract search pages to files, then load them into the raw and clean tables.

    The clean load processes all pending raw rows, not just today's, so no data is lost when a run
    crosses midnight or the previous run failed.
    """
    extraction = extract(pages, categories, warehouse, records_per_category)
    raw_result = raw_load.load_extracts(extraction.extracts, warehouse)
    return DailyRunResult(extraction, raw_result, catch_up(warehouse, rules))


def load_backlog_in_batches(
    files: DataFrame,
    warehouse: Warehouse,
    days_per_step: int = 7,
    rules: CleaningRules = CURRENT_RULES,
) -> Iterator[RawLoadResult | CleanLoadResult]:
    """Load a backlog of extract files into the raw and clean tables, in batches of load dates.

    Each batch is committed before its counts are yielded, so an interruption loses at most one
    batch of work. A restart derives the remaining work from the stored tables alone and produces
    the same tables as an uninterrupted run.
    """
    if days_per_step < 1:
        raise ValueError("a step must take at least one day")
    folder = create_scratch_folder(warehouse.spark, "backlog")
    try:
        # Stage the pending files once, partitioned by load date, so each batch reads only its own.
        with job_scratch(), cached(raw_load.to_deliveries(files)) as deliveries:
            intake = raw_load.register_deliveries(deliveries, warehouse)
            dates = collect_distinct_dates(intake.waiting, "load_date")
            pending = intake.awaited(deliveries)
            backlog = Table(folder, pending.schema, partition_by="load_date")
            backlog.append(pending)
        if not dates:
            yield catch_up(warehouse, rules)
        for start in range(0, len(dates), days_per_step):
            batch = backlog.read(dates[start : start + days_per_step])
            yield intake.append(split_records(batch), warehouse)
            yield catch_up(warehouse, rules)
    finally:
        folder.remove()


def count_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Count each delivered file's rows in the raw, quarantine and clean tables."""
    outcomes = (
        warehouse.quarantine.read()
        .select("raw_id", F.lit("rejected").alias("fate"))
        .union(warehouse.clean.read().select("raw_id", F.lit("clean")))
    )
    counts = (
        warehouse.raw.read()
        .join(outcomes, "raw_id", "left")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("fate") == "rejected").alias("rejected_rows"),
            F.count_if(F.col("fate") == "clean").alias("clean_rows"),
        )
    )
    files = warehouse.deliveries.read().select("file_id").distinct()
    return files.join(counts, "file_id", "left").fillna(0)
