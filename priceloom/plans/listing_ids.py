"""Surrogate key generation for the clean table.

Before writing, a load reserves its ids in a single-row high-water mark table, so ids are never
reused and no load has to scan the history for the maximum. Unused ids leave gaps.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.operators.running import with_running_total_by_range
from priceloom.sources.warehouse import Warehouse

# Maximum number of ids a load may reserve per row in order to avoid a sort.
_IDS_PER_ROW = 1024


def with_listing_ids(
    listings: DataFrame,
    raw_ids: Mapping[date, range],
    max_rows: int,
    warehouse: Warehouse,
) -> DataFrame:
    """Add a new `listing_id` that increases in (`load_date`, `raw_id`) order.

    `raw_ids` maps each load date to its raw id range, and `max_rows` is an upper bound on the row
    count. Dense raw ids are simply offset; sparse ones are ranked.
    """
    first_id = 1 + get_last_listing_id(warehouse)
    dates = sorted(raw_ids)
    *date_offsets, id_count = accumulate(
        (raw_ids[d].stop - raw_ids[d].start for d in dates), initial=0
    )
    if id_count <= _IDS_PER_ROW * max_rows:
        date_idx = (
            F.array_position(F.lit(dates).cast("array<date>"), F.col("load_date")).cast(
                "int"
            )
            - 1
        )
        min_ids = F.lit([raw_ids[d].start for d in dates]).cast("array<long>")
        offset = (
            F.col("raw_id")
            - F.get(min_ids, date_idx)
            + F.get(F.lit(date_offsets).cast("array<long>"), date_idx)
        )
    else:
        counted = listings.withColumn("rows", F.lit(1))
        listings = with_running_total_by_range(
            counted, [], ["load_date", "raw_id"], "rows", max_rows
        )
        offset, id_count = F.col("rows_before"), max_rows
    reserve_ids_through(first_id + id_count - 1, warehouse)
    return listings.withColumn("listing_id", offset + first_id).drop(
        "rows", "rows_before"
    )


def get_last_listing_id(warehouse: Warehouse) -> int:
    """Return the highest reserved id, or 0 if none has been reserved."""
    reserved = warehouse.listing_ids.read().first()
    return reserved.last_id if reserved else 0


def reserve_ids_through(last_id: int, warehouse: Warehouse) -> None:
    """Reserve all ids up to and including `last_id`."""
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.listing_ids.replace(one_row.select(F.lit(last_id).alias("last_id")))
