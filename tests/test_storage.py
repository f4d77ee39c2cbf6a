"""Test table storage and materialization of intermediate results."""

import shutil
from pathlib import Path

import pytest

from priceloom.schemas import DATE, TEXT, struct_of
from priceloom.sources.folders import Folder
from priceloom.sources.scratch import (
    cached,
    job_scratch,
    materialize_lookup,
    materialize,
    create_scratch_folder,
)
from priceloom.sources.table import Table
from tests.builders import make_date, collect_sorted_rows, create_df_from_tuples
from tests.faults import fail_first_task_attempt, stop_while_writing


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        Folder(spark, tmp_path / "a table"), struct_of(name=TEXT, on=DATE), "on"
    )


@pytest.fixture
def rows(spark):
    def build_df(**day_by_name):
        return create_df_from_tuples(
            spark,
            "name string, on date",
            [(name, make_date(day_by_name[name])) for name in day_by_name],
        )

    return build_df


def names(df):
    return "".join(name for (name,) in collect_sorted_rows(df, "name"))


def test_table_is_empty_before_first_write(spark, table):
    assert table.read().dtypes == [("name", "string"), ("on", "date")]
    assert table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(table.folder).read()


def test_append_insert_if_absent_and_overwrite(table, rows):
    table.append(rows(a=1, b=2))
    inserted = table.insert_absent(rows(b=2, c=2), ["name"], [make_date(2)])
    assert (inserted.count(), names(inserted.read()), names(table.read())) == (
        1,
        "c",
        "abc",
    )

    table.replace_partitions(rows(d=2, e=3))
    assert names(table.read()) == "ade"
    assert table.changed_since(2) == ["2026-01-02", "2026-01-03"]

    table.replace(table.read().filter("name > 'a'"))
    assert names(table.read()) == "de"


def test_read_lists_only_requested_partitions(table, rows):
    table.append(rows(a=1, b=2))
    (path,) = table.read([make_date(2), make_date(9)]).inputFiles()
    assert "on=2026-01-02" in path


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_uncommitted_write_is_not_visible(table, rows, write):
    table.append(rows(a=1))
    with stop_while_writing(table):
        write(table, rows(b=1))
    table.append(rows(c=1))
    assert names(table.read()) == "ac"


def test_failed_task_output_is_not_visible(table, rows):
    unpartitioned_table = Table(table.folder, table.schema)
    unpartitioned_table.append(fail_first_task_attempt(rows(a=1, b=2)))
    assert names(unpartitioned_table.read()) == "ab"


def test_reader_snapshot_is_isolated_from_overwrite(table, rows):
    table.replace(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(b=1))
    assert (names(snapshot_df), names(table.read())) == ("a", "b")


def test_compaction_preserves_rows_and_supersedes_old_folders(table, rows):
    table.append(rows(a=1, b=2))
    table.append(rows(c=2))
    assert table.superseded() == []
    assert (table.compact(), table.compact()) == (2, 0)
    for folder in table.superseded():
        shutil.rmtree(folder.path)
    assert names(table.read()) == "abc"
    assert len(list(Path(table.folder.path).rglob("*.parquet"))) == 2
    assert [commit.version for commit in table.commits()] == [1, 3]


def test_read_skips_compacted_commits(table, rows, monkeypatch):
    for day, name in enumerate("abcdefghi", 1):
        table.append(rows(**{name: day}))
        if day % 2:
            table.compact()
    table.append(rows(j=9))
    with stop_while_writing(table):
        table.compact()

    patterns, original_entries = [], Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda f, glob: patterns.append(glob) or original_entries(f, glob),
    )
    assert names(table.read()) == "abcdefghij"
    assert [commit.kind for commit in table.commits()] == ["append", "merge", "append"]
    assert max(pattern.count("commit=") for pattern in patterns) == 4
    for folder in table.superseded():
        shutil.rmtree(folder.path)
    assert names(table.read()) == "abcdefghij"


def test_job_cleans_up_its_own_scratch_files_and_cache(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(rows(a=1))
    paths_before = set(checkpoint_dir.iterdir())
    with job_scratch(), cached(rows(b=1)) as cached_df:
        assert str(checkpoint_dir) in materialize(cached_df).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert not cached_df.is_cached
    assert names(existing_df) == "a"


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "step")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (1, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    rows, set_option, capsys, limit, is_broadcast
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = rows(a=1, b=2).join(materialize_lookup(rows(a=1), limit), "name")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert names(joined_df) == "a"
