"""Export extract files for an external raw loader: one JSON array per run, no pull report needed."""

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.ingest.pages import (
    RECORDS_PER_CATEGORY,
    parse_pages,
    serialize_records,
    select_pages,
    with_marked_literals,
)
from priceloom.sources.fixed_files import staging_beside
from priceloom.sources.folders import Folder
from priceloom.sources.scratch import job_scratch, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The number of files and records written."""

    files: int
    records: int


@job_scratch()
def write_run_files(
    pages: DataFrame,
    categories: DataFrame,
    outbox: Folder,
    records_per_category: int = RECORDS_PER_CATEGORY,
) -> ExportResult:
    """Write each run's records, in pull order, to `run-<run_id>.json`, overwriting any existing file.

    A run without records gets an empty array. Files are streamed line by line, never fully buffered.
    """
    parsed = parse_pages(with_marked_literals(pages), categories)
    selected = materialize(select_pages(parsed, categories, records_per_category))
    comma = F.when(F.col("run_record_no") > 1, ",")
    records = serialize_records(parsed, selected).select(
        "run_id",
        F.col("run_record_no").alias("line_no"),
        F.concat_ws("", comma, "raw_json"),
    )
    runs = pages.select("run_id").distinct()
    lines = (
        records.union(runs.select("run_id", F.lit(0), F.lit("[")))
        .union(runs.select("run_id", F.lit(None), F.lit("]")))
        .repartition("run_id")
        .sortWithinPartitions("run_id", F.asc_nulls_last("line_no"))
        .drop("line_no")
        .toDF("run_id", "line")
    )
    with staging_beside(outbox) as staging:
        published_count = 0
        if mounted_outbox := outbox.mounted_path():
            published_count = _write_files_from_tasks(
                lines, staging.mounted_path(), mounted_outbox
            )
            if (staging / "left").exists():
                (staging / "left").copy_to(staging / "runs")
        else:
            lines.write.partitionBy("run_id").text((staging / "runs").path)
        files = (staging / "runs").entries("run_id=*/part-*")
        for run_dir, file in files:
            (staging / "runs" / run_dir / file).move_onto(
                outbox / f"run-{run_dir.partition('=')[2]}.json"
            )
    result = ExportResult(
        published_count + len(files),
        selected.agg(F.zeroifnull(F.sum("kept"))).first()[0],
    )
    log.info("%s", result)
    return result


def _write_files_from_tasks(lines: DataFrame, staging: Path, outbox: Path) -> int:
    """Write run files on the executors and rename them into the outbox; return the number published.

    This avoids a folder, a commit and a rename per run, the last two of which run sequentially.
    If the target has a Hadoop checksum file, the new file stays in `staging/left`: it must be
    copied and renamed through Hadoop, or the stale checksum would make it unreadable.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        published_count = 0
        for run_id, run_rows in groupby(rows, itemgetter(0)):
            temp_path = staging / uuid.uuid4().hex
            target = outbox / f"run-{run_id}.json"
            with temp_path.open("wb") as file:
                file.writelines(line + b"\n" for _, line in run_rows)
            if target.with_name(f".{target.name}.crc").exists():
                target = staging / "left" / f"run_id={run_id}" / "part-0"
                target.parent.mkdir(parents=True, exist_ok=True)
            else:
                published_count += 1
            temp_path.replace(target)
        yield pa.record_batch({"placed": [published_count]})

    encoded = lines.withColumn("line", F.col("line").cast("binary"))
    return (
        encoded.mapInArrow(write_partition, "placed long")
        .agg(F.zeroifnull(F.sum("placed")))
        .first()[0]
    )
