"""Integration tests for the daily pipeline, including reruns and resuming after interruption."""

from itertools import islice
from pathlib import Path

import pytest

from priceloom.plans import daily
from priceloom.plans.clean_load import CleanLoadResult
from priceloom.plans.daily import (
    load_backlog_in_batches,
    count_rows_per_file,
    run_daily,
)
from priceloom.sources.warehouse import Warehouse
from tests.builders import (
    make_date,
    make_extract_file,
    create_extract_files_df,
    make_item,
    make_timestamp,
    make_response_page,
    create_response_pages_df,
    record,
    collect_sorted_rows,
    create_categories_df,
)


def test_run_spanning_midnight_with_failed_category_is_idempotent(spark, warehouse):
    pages_df = create_response_pages_df(
        spark,
        make_response_page(
            1,
            0,
            make_item("a", "5"),
            make_item("b", "free"),
            fetched_at=make_timestamp(1, 23, 59),
        ),
        make_response_page(
            1, 200, make_item("a", "6"), fetched_at=make_timestamp(2, 0, 1)
        ),
        make_response_page(
            1, 0, make_item("a", "7"), make_item("c", "8"), category_id="10"
        ),
        make_response_page(1, 0, category_id="30", http_status=503),
    )
    first_run = run_daily(pages_df, create_categories_df(spark), warehouse)
    second_run = run_daily(pages_df, create_categories_df(spark), warehouse)

    assert (first_run.extraction.stopped_early, first_run.raw_load.loaded_rows) == (
        1,
        5,
    )
    assert first_run.clean_load == CleanLoadResult(5, 1, 3, 1)
    assert (second_run.raw_load.loaded_rows, second_run.clean_load) == (
        0,
        CleanLoadResult(),
    )
    assert collect_sorted_rows(
        warehouse.clean.read(), "item_id", "snapshot_date", "category", "price"
    ) == [
        ("a", make_date(1), "Gadgets", 5),
        ("a", make_date(2), "Gadgets", 6),
        ("c", make_date(1), "House & Yard", 8),
    ]


@pytest.mark.parametrize("steps_before_stop", [1, 2, 3])
def test_backlog_load_resumes_from_stored_tables(spark, warehouse, steps_before_stop):
    files_df = create_extract_files_df(
        spark,
        make_extract_file(2, 1, record("a"), record("a"), record("")),
        make_extract_file(1, 2, record("a"), record("b")),
        make_extract_file(3, 2, file_text=None),
    )
    list(
        islice(
            load_backlog_in_batches(files_df, warehouse, days_per_step=1),
            steps_before_stop,
        )
    )
    files_before_restart = set(warehouse.raw.read().inputFiles())

    restarted_warehouse = Warehouse(spark, warehouse.root.path)
    list(load_backlog_in_batches(files_df, restarted_warehouse, days_per_step=1))

    assert collect_sorted_rows(count_rows_per_file(restarted_warehouse)) == [
        (1, 2, 0, 1),
        (2, 3, 1, 1),
        (3, 0, 0, 0),
    ]
    assert files_before_restart and files_before_restart <= set(
        restarted_warehouse.raw.read().inputFiles()
    )
    assert list(load_backlog_in_batches(files_df, restarted_warehouse)) == [
        CleanLoadResult()
    ]


def test_backlog_load_prunes_partitions_per_batch_and_deletes_staging_copy(
    spark, warehouse, monkeypatch
):
    partitions_read = []
    original_split_records = daily.split_records

    def spy_split_records(batch_df):
        partitions_read.append(
            {Path(path).parent.name for path in batch_df.inputFiles()}
        )
        return original_split_records(batch_df)

    monkeypatch.setattr(daily, "split_records", spy_split_records)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    files_df = create_extract_files_df(
        spark, *(make_extract_file(day, day, record("a", day)) for day in (1, 2))
    )
    list(load_backlog_in_batches(files_df, warehouse, days_per_step=1))
    assert partitions_read == [{"load_date=2026-01-01"}, {"load_date=2026-01-02"}]
    assert set(checkpoint_dir.iterdir()) == entries_before
