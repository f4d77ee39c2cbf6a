"""Publish files at fixed paths for tools that do not support the commit layout.

Spark writes to a staging folder next to the target, then each finished file atomically replaces
the target file of the same name. Target files are never deleted: stale Parquet files are
overwritten with empty ones. Readers may see a mix of old and new files during a refresh.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.sources.folders import Folder, TemporaryFolder

_WHOLE_TABLE_SLICE = "all"


@contextmanager
def staging_beside(target: Folder) -> Iterator[Folder]:
    """Yield a staging folder next to `target`, on the same file system, and remove it on exit."""
    target.create()
    staging = TemporaryFolder(target.parent(), "staging")
    try:
        yield staging
    finally:
        staging.remove()


def publish_table(df: DataFrame, target: Folder) -> None:
    """Replace the data in `target` with `df`, written as plain Parquet files."""
    _publish(df.withColumn("_slice", F.lit(_WHOLE_TABLE_SLICE)), target, unchanged=())


def publish_slices(
    df: DataFrame, target: Folder, date_col: str, unchanged: Collection[str]
) -> None:
    """Replace the rows in `target`, except those whose `date_col` value is in `unchanged`.

    Each file contains all columns for a single date, which is part of the file name.
    """
    _publish(df.withColumn("_slice", F.col(date_col)), target, unchanged)


def _publish(df: DataFrame, target: Folder, unchanged: Collection[str]) -> None:
    with staging_beside(target) as staging:
        df.hint("rebalance", "_slice").write.partitionBy("_slice").parquet(
            (staging / "new").path
        )
        existing_files = target.names("slice_*_*.parquet")
        stale_files = {
            name for name in existing_files if name.split("_")[1] not in unchanged
        }
        for slice_dir, files in groupby(
            (staging / "new").entries("*/*.parquet"), itemgetter(0)
        ):
            for index, (_, file) in enumerate(files):
                name = f"slice_{slice_dir.partition('=')[2]}_{index:05d}.parquet"
                (staging / "new" / slice_dir / file).move_onto(target / name)
                stale_files.discard(name)

        if stale_files or not target.names("slice_*_*.parquet"):
            df.drop("_slice").limit(0).write.parquet((staging / "empty").path)
            (empty_file,) = (staging / "empty").names("*.parquet")
            for name in stale_files or [f"slice_{_WHOLE_TABLE_SLICE}_00000.parquet"]:
                (staging / "empty" / empty_file).copy_to(staging / name)
                (staging / name).move_onto(target / name)
