"""Stage two: load extract files into the append-only raw table.

A *delivery* is identified by file id and content, so a corrected file counts as a new delivery.
Each one is first registered in the `deliveries` ledger, which records its load time and reserves
its range of raw ids, and is then appended unless raw already contains that range. This makes loads
idempotent and safe to retry after a failure at any point. The ledger also records unreadable files.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.clock import utc_now
from priceloom.functions.documents import to_json_object
from priceloom.ingest.files import split_records, with_file_outcome
from priceloom.operators.relational import (
    first_per_key,
    null_safe_join,
    scalar_aggregate,
)
from priceloom.operators.running import with_running_total_by_range
from priceloom.schemas import RECORD
from priceloom.sources.datasets import with_load_date
from priceloom.sources.scratch import (
    cached,
    job_scratch,
    materialize_lookup,
    materialize,
)
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Identifies a file within a batch, which may contain several deliveries of the same file id.
_FILE_KEY = ("file_id", "file_path")
_LOAD_ORDER = ("loaded_at", "arrival", "file_id", "file_path")


@dataclass(frozen=True)
class RawLoadResult:
    """Counts of input files, unreadable files and appended rows."""

    files: int
    unreadable_files: int
    loaded_rows: int


@dataclass(frozen=True)
class RegistrationResult:
    """Registered deliveries. `waiting` holds the ledger entries not yet loaded into raw."""

    files: int
    unreadable_files: int
    waiting: DataFrame

    def awaited(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to pending files, joined to their ledger entries."""
        return null_safe_join(df, self.waiting, _FILE_KEY)

    def append(self, records: DataFrame, warehouse: Warehouse) -> RawLoadResult:
        """Append the records from `awaited` to the raw table in a single commit."""
        raw_id = F.col("first_raw_id") + F.col("record_no") - 1
        written = warehouse.raw.append(records.withColumn("raw_id", raw_id))
        result = RawLoadResult(self.files, self.unreadable_files, written.count())
        log.info("%s", result)
        return result


def load_files(files: DataFrame, warehouse: Warehouse) -> RawLoadResult:
    """Append every record of every readable file that has not been loaded before.

    `files` has `file_id`, `file_text`, `loaded_at` (null means the current time), and optionally
    `file_path` and `written_at`, which breaks ties on load time. Files that share an id must have
    different paths. Records are neither validated nor deduplicated.
    """
    with job_scratch(), cached(to_deliveries(files)) as deliveries:
        registration = register_deliveries(deliveries, warehouse)
        return registration.append(
            split_records(registration.awaited(deliveries)), warehouse
        )


def load_extracts(extracts: DataFrame, warehouse: Warehouse) -> RawLoadResult:
    """Append the records written by `extract`, treating each run as one file keyed by run id."""
    serialized = extracts.select(
        F.col("run_id").alias("file_id"),
        F.concat(F.lit(f"{warehouse.extracts.folder.path}#"), "extraction").alias(
            "file_path"
        ),
        F.col("run_record_no").alias("record_no"),
        "item_id",
        to_json_object(*RECORD.names).alias("raw_json"),
    )
    digest = F.bit_xor(F.xxhash64("record_no", "raw_json"))
    with job_scratch(), cached(serialized) as records:
        deliveries = records.groupBy(*_FILE_KEY).agg(
            _delivery_key("run", digest).alias("delivery"),
            F.lit(0).alias("arrival"),
            utc_now().alias("loaded_at"),
            F.lit("ok").alias("outcome"),
            F.count("*").alias("record_count"),
        )
        registration = register_deliveries(materialize(deliveries), warehouse)
        return registration.append(registration.awaited(records), warehouse)


def to_deliveries(files: DataFrame) -> DataFrame:
    """Validate the files and add the columns `register_deliveries` needs, keeping the file text."""
    optional_types = {"file_path": "string", "written_at": "timestamp"}
    missing_cols = {
        n: F.lit(None).cast(dtype)
        for n, dtype in optional_types.items()
        if n not in files.columns
    }
    return with_file_outcome(files.withColumns(missing_cols)).withColumns(
        {
            "delivery": _delivery_key("file", F.xxhash64("file_text")),
            "arrival": F.when(
                F.isnotnull("written_at"), F.struct("written_at", "file_path")
            ),
            "loaded_at": F.coalesce("loaded_at", utc_now()),
        }
    )


def register_deliveries(
    deliveries: DataFrame, warehouse: Warehouse
) -> RegistrationResult:
    """Register new deliveries in the ledger without loading their records.

    Files with the same delivery key are deduplicated, keeping the first in load order.
    """
    ledger = warehouse.deliveries.read()
    deliveries = materialize(
        first_per_key(deliveries.drop("file_text"), ["delivery"], _LOAD_ORDER)
    )
    existing = ledger.select(
        "delivery", F.col("loaded_at").cast("date").alias("entered_on")
    )
    joined = deliveries.join(existing, "delivery", "left")
    is_new = F.col("entered_on").isNull()
    file_count, new_count, unreadable_count, existing_dates = joined.agg(
        F.count("*"),
        F.count_if(is_new),
        F.count_if(F.col("outcome") == "broken"),
        F.collect_set(F.when(F.col("outcome") == "ok", F.col("entered_on"))),
    ).first()
    if unreadable_count:
        log.warning(
            "%d unreadable files, see %s",
            unreadable_count,
            warehouse.deliveries.folder.path,
        )

    pending = _find_pending_entries(
        ledger.join(deliveries, "delivery", "left_semi"), existing_dates, warehouse
    )
    if new_count:
        appended = warehouse.deliveries.append(
            _with_raw_ids(joined.filter(is_new), new_count, ledger)
        )
        pending = pending.unionByName(appended.read())
    metadata = pending.filter(F.col("outcome") == "ok").select(
        "delivery", "first_raw_id", F.col("loaded_at").alias("scraped_at")
    )
    metadata = metadata.join(
        deliveries.select("delivery", *_FILE_KEY), "delivery"
    ).drop("delivery")
    return RegistrationResult(
        file_count, unreadable_count, materialize_lookup(with_load_date(metadata))
    )


def _delivery_key(source_type: str, digest: Column) -> Column:
    return F.concat_ws("-", F.lit(source_type), "file_id", F.hex(digest))


def _find_pending_entries(
    entries: DataFrame, load_dates: list[date], warehouse: Warehouse
) -> DataFrame:
    """Return the ledger entries for `load_dates` whose id range is missing from the raw table."""
    first_rows = warehouse.raw.read(load_dates).filter(F.col("record_no") == 1)
    candidates = entries.filter(F.col("loaded_at").cast("date").isin(load_dates))
    return candidates.join(
        first_rows, F.col("first_raw_id") == F.col("raw_id"), "left_anti"
    )


def _with_raw_ids(deliveries: DataFrame, count: int, ledger: DataFrame) -> DataFrame:
    """Reserve raw ids for `count` new deliveries in load order, after the last reserved id."""
    with_offsets = with_running_total_by_range(
        deliveries, [], _LOAD_ORDER, "record_count", count
    )
    next_id = scalar_aggregate(
        ledger, F.max(F.col("first_raw_id") + F.col("record_count"))
    )
    first_raw_id = F.coalesce(next_id, F.lit(1)) + F.col("record_count_before")
    return with_offsets.withColumn("first_raw_id", first_raw_id)
