"""Reapply the cleaning rules to stored rows when there are no raw rows to reprocess."""

import logging
from datetime import date

from pyspark.sql import functions as F

from priceloom.functions.cleaning import standard_condition
from priceloom.ingest.records import derived_amounts
from priceloom.operators.relational import collect_distinct_dates
from priceloom.rules import CURRENT_RULES, CleaningRules
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def repair(warehouse: Warehouse, rules: CleaningRules = CURRENT_RULES) -> list[date]:
    """Recompute shipping cost, total price, price bucket and condition from the stored values.

    Overwrites only the snapshot date partitions that contain outdated rows, in a single commit,
    and returns their dates. A condition already standardized by older rules is indistinguishable
    from the seller's original text, so relabelling it requires a backfill from raw.
    """
    derived_cols = derived_amounts(rules)
    derived_cols["item_condition"] = standard_condition(F.col("item_condition"), rules)
    expected = F.struct(*(expr.alias(name) for name, expr in derived_cols.items()))
    outdated = warehouse.clean.read().filter(F.struct(*derived_cols) != expected)
    dates = collect_distinct_dates(outdated, "snapshot_date")
    if dates:
        warehouse.clean.replace_partitions(
            warehouse.clean.read(dates).withColumns(derived_cols)
        )
    log.info("%d snapshot dates repaired", len(dates))
    return dates
