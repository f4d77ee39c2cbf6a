"""Fault injection helpers that simulate node loss by aborting a job or failing its tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter

from priceloom.sources.table import Table


class InjectedFailure(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stop_while_writing(table: Table, finished: bool = False) -> Iterator[None]:
    """Inject a failure after the first write to `table` and assert that the block raises it.

    The data files stay in place. The `_SUCCESS` marker is removed unless `finished` is true.
    """
    original_save = DataFrameWriter.save

    def save_and_fail(writer: DataFrameWriter, path: str) -> None:
        original_save(writer, path)
        if Path(path).parent == Path(table.folder.path):
            if not finished:
                (Path(path) / "_SUCCESS").unlink()
            raise InjectedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(DataFrameWriter, "save", save_and_fail)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
