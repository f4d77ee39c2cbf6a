"""Materialization and caching of intermediate results.

Results that truncate lineage are written to the shared folder set by `spark.checkpoint.dir`, so
they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.sources.folders import Folder, TemporaryFolder

BROADCAST_BYTES = 8 * 1024 * 1024

_job_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("folders_of_job")


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder in shared scratch storage that is deleted when the application exits."""
    return TemporaryFolder(Folder(spark, _get_scratch_root(spark)), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage by writing them to scratch storage."""
    return _write_to_scratch(rows)[0]


def materialize_lookup(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize the lookup side of a many-to-one join and broadcast it if it is small enough.

    Spark cannot estimate the size of an aggregate, and would shuffle the large side before that
    size is known. Above `broadcast_bytes`, the join shuffles two plain inputs, a plan shape in
    which adaptive query execution can split skewed partitions.
    """
    materialized, is_small = materialize_and_check_size(rows, broadcast_bytes)
    return F.broadcast(materialized) if is_small else materialized


def materialize_and_check_size(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether their size on disk is at most `broadcast_bytes`."""
    materialized, folder = _write_to_scratch(rows)
    return materialized, folder.size() <= broadcast_bytes


@contextmanager
def job_scratch() -> Iterator[None]:
    """Delete all data materialized within this context on exit.

    Use this for jobs that write their results to tables, so that long-running streams that call
    them do not accumulate scratch data.
    """
    folders: list[TemporaryFolder] = []
    token = _job_scratch_folders.set(folders)
    try:
        yield
    finally:
        _job_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows within this context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_to_scratch(rows: DataFrame) -> tuple[DataFrame, Folder]:
    folder = create_scratch_folder(rows.sparkSession, "step")
    _job_scratch_folders.get([]).append(folder)
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="priceloom-"))
    return sc.getCheckpointDir()
