"""Test loading extract files into the raw table. The corrupt files are synthetic."""

import json
import os
from datetime import datetime

import pytest

from priceloom.plans.raw_load import RawLoadResult, load_files
from priceloom.sources.inbox import read_inbox
from tests.builders import (
    make_date,
    make_extract_file,
    create_extract_files_df,
    record,
    collect_sorted_rows,
)
from tests.faults import stop_while_writing


def test_reports_corrupt_files_and_loads_valid_files(spark, warehouse, tmp_path):
    payload = {
        "item_id": 7,
        "unknown": {"deep": [1.5, None]},
        "price": None,
        "title": "限定",
    }
    file_contents = {
        "12_20260308T023000.000001.json": json.dumps(
            [payload], ensure_ascii=False
        ).encode(),
        "no records.json": b"[]",
        "cut off.json": b'[{"item_id": "a"}, {"item',
        "zero bytes.json": b"",
        "latin.json": '[{"item_id": "é"}]'.encode("latin-1"),
    }
    inbox = tmp_path / "in box"
    inbox.mkdir()
    for file_name, data in file_contents.items():
        (inbox / file_name).write_bytes(data)

    assert load_files(read_inbox(spark, str(inbox)), warehouse) == RawLoadResult(
        5, 3, 1
    )

    (row,) = warehouse.raw.read().collect()
    assert (row.file_id, row.item_id, json.loads(row.raw_json)) == (12, "7", payload)
    assert row.scraped_at == datetime(2026, 3, 8, 2, 30, 0, 1)
    corrupt_files_df = warehouse.deliveries.read().filter("outcome = 'broken'")
    file_names = [
        os.path.basename(path)
        for (path,) in collect_sorted_rows(corrupt_files_df, "file_path")
    ]
    assert sorted(file_names) == ["cut%20off.json", "latin.json", "zero%20bytes.json"]


def test_modified_file_is_loaded_as_new_delivery(spark, warehouse, tmp_path):
    path = tmp_path / "latest.json"
    path.write_text(json.dumps([record("a")]))
    loaded_counts = []
    for mtime in (1_000, 1_000, 2_000):
        os.utime(path, (mtime, mtime))
        loaded_counts.append(
            load_files(read_inbox(spark, str(path)), warehouse).loaded_rows
        )
    assert loaded_counts == [1, 0, 1]


def test_truncated_file_is_loaded_when_redelivered_complete(spark, warehouse):
    complete_file = make_extract_file(1, 1, record("a"))
    truncated_file = complete_file | {"file_text": complete_file["file_text"][:-5]}
    results = [
        load_files(create_extract_files_df(spark, file), warehouse)
        for file in (truncated_file, complete_file)
    ]
    assert results == [RawLoadResult(1, 1, 0), RawLoadResult(1, 0, 1)]


def test_ids_increase_in_load_order_and_existing_rows_are_preserved(spark, warehouse):
    first_batch = [
        make_extract_file(9, 1, record("a"), record("b")),
        make_extract_file(3, 2, record("c")),
    ]
    load_files(create_extract_files_df(spark, *first_batch), warehouse)
    second_batch = [
        make_extract_file(5, 2, record("e")),
        make_extract_file(4, 2, record("d")),
    ]
    assert load_files(
        create_extract_files_df(spark, *first_batch, *second_batch), warehouse
    ) == RawLoadResult(4, 0, 2)
    assert collect_sorted_rows(warehouse.raw.read(), "raw_id", "item_id") == list(
        enumerate("abcde", 1)
    )


@pytest.mark.parametrize("table", ["deliveries", "raw_listings"])
def test_interrupted_load_can_be_retried_after_other_loads(spark, warehouse, table):
    interrupted_df = create_extract_files_df(
        spark, make_extract_file(1, 1, record("a"), record("b"))
    )
    with stop_while_writing(warehouse.table(table)):
        load_files(interrupted_df, warehouse)
    load_files(
        create_extract_files_df(spark, make_extract_file(2, 1, record("c"))), warehouse
    )
    load_files(interrupted_df, warehouse)

    raw_ids, item_ids = zip(
        *collect_sorted_rows(warehouse.raw.read(), "raw_id", "item_id")
    )
    assert (raw_ids, sorted(item_ids)) == ((1, 2, 3), ["a", "b", "c"])


@pytest.mark.parametrize("in_turn", [True, False])
def test_corrected_file_alongside_original_creates_no_duplicates(
    spark, warehouse, tmp_path, in_turn
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for day, item_ids in enumerate([["old1", "old2"], ["new1"], ["new1"]], 1):
        path = inbox / f"5_2026010{day}T080000.000000.json"
        path.write_text(json.dumps([record(item_id) for item_id in item_ids]))
        if in_turn or day == 3:
            load_files(read_inbox(spark, str(inbox)), warehouse)
    raw_rows = collect_sorted_rows(
        warehouse.raw.read(), "raw_id", "item_id", "load_date"
    )
    assert raw_rows == [
        (1, "old1", make_date(1)),
        (2, "old2", make_date(1)),
        (3, "new1", make_date(2)),
    ]


def test_files_with_plain_names_load_oldest_first(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, mtime in zip("fedabc", (1000, 2000, 3000, 4000, 4000, 4000)):
        (inbox / f"{name}.json").write_text(json.dumps([record(name)]))
        os.utime(inbox / f"{name}.json", (mtime, mtime))
    load_files(read_inbox(spark, str(inbox)), warehouse)
    assert collect_sorted_rows(warehouse.raw.read(), "raw_id", "item_id") == list(
        enumerate("fedabc", 1)
    )
