"""Stage 3: load raw rows into the clean table, which has one row per item and day.

Every job here quarantines invalid rows instead of failing, reads only the affected snapshot date
partitions, and can be rerun or restarted without creating duplicates. `raw` is any DataFrame with
`raw_id`, `raw_json` and `load_date`.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.clock import utc_now
from priceloom.ingest.records import (
    clean_records,
    deduplicate_valid_records,
    get_rejected_records,
)
from priceloom.operators.relational import collect_distinct_dates, first_per_key
from priceloom.plans.listing_ids import reserve_ids_through, with_listing_ids
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.schemas import LISTING, LISTING_KEY, NUMBERED_LISTINGS
from priceloom.sources.scratch import cached, job_scratch, materialize
from priceloom.sources.table import WriteResult
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanLoadResult:
    """Row counts for a clean load. Conflicts are valid rows dropped for having a duplicate key."""

    raw_rows: int = 0
    skipped_rows: int = 0
    inserted_rows: int = 0
    conflict_rows: int = 0


@dataclass(frozen=True)
class _CleanedBatch:
    """A batch of raw rows, parsed and cleaned once, with its row counts and affected dates."""

    warehouse: Warehouse
    records: DataFrame
    raw_rows: int
    skipped_rows: int
    snapshot_dates: list[date]
    raw_ids: dict[date, range]

    @property
    def load_dates(self) -> list[date]:
        return list(self.raw_ids)

    def listings(self, order: Sequence[str] = ("raw_id",)) -> DataFrame:
        """Return the first valid row per key, with a new listing id and the load timestamp."""
        columns = [*LISTING.names, "raw_id", "load_date"]
        value_cols = [name for name in columns if name not in (*LISTING_KEY, *order)]
        deduped = deduplicate_valid_records(self.records, value_cols, order).withColumn(
            "scraped_at", utc_now()
        )
        return with_listing_ids(deduped, self.raw_ids, self.raw_rows, self.warehouse)

    def report(self, inserted_rows: int) -> CleanLoadResult:
        """Log and return the load counters."""
        conflicts = self.raw_rows - self.skipped_rows - inserted_rows
        result = CleanLoadResult(
            self.raw_rows, self.skipped_rows, inserted_rows, conflicts
        )
        log.info("%s", result)
        return result


def import_history(listings: DataFrame, warehouse: Warehouse) -> int:
    """Seed an empty clean table from an export and return the number of rows written.

    All values are preserved, including `listing_id` if present, and later loads continue from the
    highest id. Duplicate keys keep the row with the lowest id. Repeating an import is a no-op, but
    importing additional history is rejected because its ids may already be assigned.
    """
    if "listing_id" not in listings.columns:
        listings = listings.withColumn("listing_id", F.lit(None).cast("long"))
    if warehouse.clean.commits():
        if listings.join(
            warehouse.clean.read(), list(LISTING_KEY), "left_anti"
        ).isEmpty():
            return 0
        raise FileExistsError(
            f"{warehouse.clean.folder.path} already holds a clean table"
        )

    # Distinct hashes prove the keys are unique, which avoids a shuffle and two sorts of full rows.
    key_stats = listings.groupBy(F.xxhash64(*LISTING_KEY)).agg(
        F.max("listing_id").alias("last_id"), F.count("*").alias("rows")
    )
    last_id, has_duplicates = key_stats.agg(
        F.zeroifnull(F.max("last_id")), F.max("rows") > 1
    ).first()
    reserve_ids_through(last_id, warehouse)
    history = listings.select(*NUMBERED_LISTINGS.names)
    if has_duplicates:
        history = first_per_key(history, LISTING_KEY, ["listing_id"])
    null_lineage = {"raw_id": F.lit(None), "load_date": F.lit(None)}
    return warehouse.clean.append(history.withColumns(null_lineage)).count()


def load_day(
    raw: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    rules: CleaningRules = CURRENT_RULES,
) -> CleanLoadResult:
    """Run the daily transform: `insert_new` for the raw rows loaded on `run_date`."""
    return insert_new(
        raw.filter(F.col("load_date") == F.lit(run_date)), warehouse, rules
    )


def insert_new(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules = CURRENT_RULES
) -> CleanLoadResult:
    """Insert the first valid row for each new key. Existing rows are never updated."""
    with _clean_and_quarantine(raw, warehouse, rules) as batch:
        return _insert(batch, batch.listings(), warehouse)


def catch_up(
    warehouse: Warehouse, rules: CleaningRules = CURRENT_RULES
) -> CleanLoadResult:
    """Load all pending dates of the raw table in one pass, equivalent to sequential daily loads.

    A date is pending if it has received rows since the load counters were last written. The next
    run therefore picks up both missed days and late files, without listing processed partitions.
    """
    version = warehouse.raw.latest().version
    pending_dates = warehouse.raw.changed_since(warehouse.load_counters.latest().basis)
    if not pending_dates:
        return CleanLoadResult()
    return _load_and_record_counters(
        warehouse.raw.read(pending_dates), warehouse, rules, version
    )


def catch_up_from(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules = CURRENT_RULES
) -> CleanLoadResult:
    """Like `catch_up`, for an external raw table: load dates whose row count differs from the counters."""
    checkpoint = warehouse.load_counters.latest()
    if checkpoint.version:
        raw_counts = raw.groupBy("load_date").agg(F.count("*").alias("raw_rows"))
        mismatched = raw_counts.join(
            warehouse.load_counters.read(), raw_counts.columns, "left_anti"
        )
        pending_dates = collect_distinct_dates(mismatched, "load_date")
        if not pending_dates:
            return CleanLoadResult()
        raw = raw.filter(F.col("load_date").isin(pending_dates))
    return _load_and_record_counters(raw, warehouse, rules, checkpoint.basis)


def rebuild(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = CURRENT_RULES,
    discard_history: bool = False,
) -> CleanLoadResult:
    """Rebuild the clean table from the full raw history using the given rules.

    Existing keys keep their ids. Imported rows have no raw source and would be lost, so the
    rebuild fails if the table contains any, unless `discard_history` is set.
    """
    existing = warehouse.clean.read()
    if not (discard_history or existing.filter(F.col("raw_id").isNull()).isEmpty()):
        raise FileExistsError(
            f"{warehouse.clean.folder.path} holds imported rows that a rebuild would lose"
        )
    with _clean_and_quarantine(raw, warehouse, rules, is_large=True) as batch:
        old_ids = existing.select(*LISTING_KEY, F.col("listing_id").alias("old_id"))
        listings = batch.listings().join(old_ids, list(LISTING_KEY), "left")
        listings = listings.withColumn("listing_id", F.coalesce("old_id", "listing_id"))
        return batch.report(warehouse.clean.replace(listings).count())


def backfill(
    raw: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    rules: CleaningRules = CURRENT_RULES,
) -> CleanLoadResult:
    """Reprocess an inclusive range of load dates and upsert the results into the clean table.

    Only the affected snapshot date partitions are rewritten, in a single commit. An updated row
    keeps its original `listing_id` and `scraped_at`, and counts as inserted.
    """
    if start_date > end_date:
        raise ValueError("the first load date is after the last")
    in_range = F.col("load_date").between(start_date, end_date)
    key = list(LISTING_KEY)
    with _clean_and_quarantine(raw.filter(in_range), warehouse, rules) as batch:
        reprocessed = batch.listings()
        values = F.struct(*(name for name in reprocessed.columns if name not in key))
        existing = warehouse.clean.read(batch.snapshot_dates).select(
            *key, values.alias("old")
        )
        updates = reprocessed.select(*key, values.alias("new"))
        latest = F.coalesce("new", "old")
        for name in ("listing_id", "scraped_at"):
            latest = latest.withField(name, F.coalesce(f"old.{name}", f"new.{name}"))
        merged = existing.join(updates, key, "full").select(
            *key, latest.alias("latest")
        )
        write_result = warehouse.clean.replace_partitions(
            merged.select(*key, "latest.*")
        )
        return batch.report(write_result.read().filter(in_range).count())


def quarantine(raw: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine invalid rows without loading valid ones; return the number newly quarantined."""
    load_dates = (
        collect_distinct_dates(raw, "load_date")
        if warehouse.quarantine.commits()
        else []
    )
    return _quarantine(clean_records(raw), load_dates, warehouse).count()


@contextmanager
def _clean_and_quarantine(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules, is_large: bool = False
) -> Iterator[_CleanedBatch]:
    """Clean the rows, persist them for the duration of the job, and quarantine the invalid ones.

    The batch is cached on the executors, or materialized to shared scratch storage if `is_large`.
    """
    is_valid = F.col("reason").isNull()
    rejected_json = F.when(~is_valid, F.col("raw_json")).alias("raw_json")
    columns = (*LISTING.names, "raw_id", "load_date", "reason", rejected_json)
    cleaned = clean_records(raw, rules).select(*columns)
    with job_scratch(), (
        nullcontext(materialize(cleaned)) if is_large else cached(cleaned)
    ) as records:
        daily_stats = (
            records.groupBy("load_date")
            .agg(
                F.count("*").alias("rows"),
                F.count("reason").alias("skipped"),
                F.collect_set(F.when(is_valid, F.col("snapshot_date"))).alias(
                    "snapshot_dates"
                ),
                F.min("raw_id").alias("first_id"),
                F.max("raw_id").alias("last_id"),
            )
            .collect()
        )
        batch = _CleanedBatch(
            warehouse,
            records,
            raw_rows=sum(day.rows for day in daily_stats),
            skipped_rows=sum(day.skipped for day in daily_stats),
            snapshot_dates=sorted(
                {d for day in daily_stats for d in day.snapshot_dates}
            ),
            raw_ids={
                day.load_date: range(day.first_id, day.last_id + 1)
                for day in daily_stats
            },
        )
        if batch.skipped_rows:
            _quarantine(records, batch.load_dates, warehouse)
        yield batch


def _quarantine(
    cleaned: DataFrame, load_dates: list[date], warehouse: Warehouse
) -> WriteResult:
    return warehouse.quarantine.insert_absent(
        get_rejected_records(cleaned), ["raw_id"], load_dates
    )


def _insert(
    batch: _CleanedBatch, listings: DataFrame, warehouse: Warehouse
) -> CleanLoadResult:
    if not batch.snapshot_dates:
        return batch.report(0)
    write_result = warehouse.clean.insert_absent(
        listings, LISTING_KEY, batch.snapshot_dates
    )
    return batch.report(write_result.count())


def _load_and_record_counters(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules, raw_version: int
) -> CleanLoadResult:
    """Load complete load dates, then write their counters."""
    counters = warehouse.load_counters
    with _clean_and_quarantine(raw, warehouse, rules) as batch:
        result = _insert(
            batch, batch.listings(order=("load_date", "raw_id")), warehouse
        )
        unchanged = counters.read().filter(~F.col("load_date").isin(batch.load_dates))
        counters.replace(
            _compute_load_counters(batch, warehouse).unionByName(unchanged), raw_version
        )
    return result


def _compute_load_counters(batch: _CleanedBatch, warehouse: Warehouse) -> DataFrame:
    """Compute counters per load date. Inserts are counted from the table to include earlier runs."""
    existing = warehouse.clean.read(batch.snapshot_dates)
    inserted = existing.filter(F.col("load_date").isin(batch.load_dates))
    combined = batch.records.select(
        "load_date", "reason", F.lit(False).alias("is_insert")
    ).union(inserted.select("load_date", F.lit(None), F.lit(True)))
    raw_count = F.count_if(~F.col("is_insert"))
    skipped_count = F.count("reason")
    inserted_count = F.count_if("is_insert")
    return combined.groupBy("load_date").agg(
        raw_count.alias("raw_rows"),
        skipped_count.alias("skipped_rows"),
        inserted_count.alias("inserted_rows"),
        (raw_count - skipped_count - inserted_count).alias("conflict_rows"),
    )
