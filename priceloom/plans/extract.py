"""Stage 1: convert saved search pages to extract files.

All runs in an extraction share the same files: with many small runs, creating and listing a folder
per run would cost more than writing the data. The pull report is written last and records which
extraction holds each run's current records, so a rerun replaces its extract atomically.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.ingest.pages import (
    RECORDS_PER_CATEGORY,
    flatten_pages,
    parse_pages,
    select_pages,
    summarize_pulls,
)
from priceloom.sources.scratch import job_scratch, materialize
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """Counts for an extraction, plus its records as read back from the files.

    `stopped_early` counts pulls that ended on a failed or unreadable page; `ran_dry`, on an empty one.
    """

    records: int
    pulls: int
    stopped_early: int
    ran_dry: int
    extracts: DataFrame = field(repr=False, compare=False)


@job_scratch()
def extract(
    pages: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    records_per_category: int = RECORDS_PER_CATEGORY,
) -> ExtractionResult:
    """Write each run's flattened records as JSON Lines, replacing any earlier extract of the run.

    A failed pull loses only its own remaining pages; the pull report records where and why.
    """
    extraction_version = F.lit(warehouse.extracts.next_version())
    parsed = parse_pages(pages, categories)
    selected = materialize(select_pages(parsed, categories, records_per_category))
    records = flatten_pages(parsed, selected).withColumn(
        "extraction", extraction_version
    )
    write_result = warehouse.extracts.append(records)

    pulls = summarize_pulls(selected).withColumn("extraction", extraction_version)
    is_exhausted = F.col("stop_reason") == "empty"
    counts = (
        warehouse.pull_report.append(pulls)
        .read()
        .agg(
            F.zeroifnull(F.sum("records")),
            F.count("*"),
            F.count_if(~is_exhausted),
            F.count_if(is_exhausted),
        )
    )
    result = ExtractionResult(*counts.first(), write_result.read())
    log.info("%s", result)
    return result
