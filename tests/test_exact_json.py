"""Tests for JSON numeric precision and malformed JSON detection. Malformed inputs are synthetic."""

import json
from decimal import Decimal
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from priceloom.ingest.files import with_file_outcome
from priceloom.ingest.records import with_amounts, with_record
from priceloom.plain_sql import prepend_ctes
from priceloom.plans.extract import extract
from priceloom.plans.hand_over import ExportResult, write_run_files
from priceloom.plans.raw_load import RawLoadResult, load_files
from priceloom.reports import REPORTS
from priceloom.schemas import RECORD
from priceloom.sources.folders import Folder
from priceloom.sources.inbox import read_inbox
from tests.builders import (
    make_extract_file,
    create_extract_files_df,
    make_item,
    make_timestamp,
    make_response_page,
    create_response_pages_df,
    collect_sorted_rows,
    create_df_from_tuples,
    create_categories_df,
)
from tests.comparison import run_sql

AMOUNTS = {
    "19.994999999999999999": Decimal("19.99"),
    "99999999999999.99": Decimal("99999999999999.99"),
    "999999999999999.99": Decimal("999999999999999.99"),
    "1e400": None,
    "-1.10E+1": Decimal(-11),
    "123456789012345678901234567890": None,
}

parse_exact_json = partial(json.loads, parse_float=Decimal)


def make_page_with_prices(run_id):
    items = ", ".join(f'{{"price": {{"value": {number}}}}}' for number in AMOUNTS)
    return make_response_page(
        run_id, 0, response_body=f'{{"itemSummaries": [{items}]}}'
    )


def test_amounts_are_rounded_without_floating_point_error(spark):
    rows = [
        (number, f'{{"note": "1.5, \\" 2.5]", "price": {number}\n}}')
        for number in AMOUNTS
    ]
    raw_df = create_df_from_tuples(spark, "number string, raw_json string", rows)
    assert (
        dict(collect_sorted_rows(with_amounts(with_record(raw_df)), "number", "price"))
        == AMOUNTS
    )


def test_raw_rows_match_source_array_elements(spark, warehouse):
    text = f'[{{"item_id": 1.50, "all": [{", ".join(AMOUNTS)}, true], "text": "2.50, \\\\"}}]'
    load_files(
        create_extract_files_df(spark, make_extract_file(1, 1, file_text=text)),
        warehouse,
    )
    ((item_id, raw_json),) = collect_sorted_rows(
        warehouse.raw.read(), "item_id", "raw_json"
    )
    assert (item_id, [parse_exact_json(raw_json)]) == ("1.50", parse_exact_json(text))


def test_extract_preserves_numeric_literals(spark, warehouse):
    extraction = extract(
        create_response_pages_df(spark, make_page_with_prices(1)),
        create_categories_df(spark),
        warehouse,
    )
    assert collect_sorted_rows(extraction.extracts, "record_no", "price") == list(
        enumerate(AMOUNTS, 1)
    )


@pytest.mark.parametrize(
    "ending",
    [
        '],"x":[',
        '],"closed":true} junk',
        ',{}],"x":[1',
        ',[{}]],"x":[1',
        ",null]}",
        ",{}",
    ],
)
def test_trailing_content_cannot_escape_json_envelope(spark, ending):
    files_df = create_extract_files_df(
        spark, make_extract_file(1, 1, file_text='[{"item_id":"z"}]' + ending)
    )
    assert with_file_outcome(files_df).first().outcome == "broken"
    raw_df = create_df_from_tuples(
        spark, "raw_json string", [('{"price":"1"}' + ending,)]
    )
    assert with_record(raw_df).first().record is None


def test_export_writes_one_file_per_run_and_overwrites_on_rerun(spark, warehouse):
    outbox = warehouse.folder("out box")
    categories_df = create_categories_df(spark)
    write_run_files(
        create_response_pages_df(
            spark, make_response_page(1, 0, make_item("old")), make_page_with_prices(2)
        ),
        categories_df,
        outbox,
    )
    rerun_page = make_response_page(
        1,
        0,
        make_item("é 限定", "1.50"),
        fetched_at=make_timestamp(67, 2).replace(microsecond=500_000),
    )
    rerun_df = create_response_pages_df(
        spark,
        rerun_page,
        make_response_page(-3, 0, make_item("untracked"), category_id="99"),
    )
    assert write_run_files(rerun_df, categories_df, outbox) == ExportResult(2, 1)

    files = {
        path.name: parse_exact_json(path.read_bytes())
        for path in Path(outbox.path).glob("*.json")
    }
    assert [record["price"] for record in files["run-2.json"]] == list(
        map(parse_exact_json, AMOUNTS)
    )
    assert files["run--3.json"] == []
    assert files["run-1.json"] == [
        dict.fromkeys(RECORD.names)
        | {
            "item_id": "é 限定",
            "category": "Gadgets",
            "price": "1.50",
            "currency": "USD",
        }
        | {"shipping_cost": 0, "snapshot_date": "2026-03-08"}
        | {"scraped_at": "2026-03-08T02:00:00.500000"}
    ]
    assert load_files(read_inbox(spark, outbox.path), warehouse) == RawLoadResult(
        3, 0, 7
    )
    assert collect_sorted_rows(warehouse.raw.read().select("file_id").distinct()) == [
        (1,),
        (2,),
    ]


def test_exported_records_match_extracted_records(spark, data_dir):
    flat_records_sql = prepend_ctes("-- uses: flat_records\nFROM flat_records")
    extracted = run_sql(flat_records_sql, data_dir).to_pylist()
    extracted.sort(key=itemgetter("run_id", "pull_order", "category_id", "record_no"))
    expected = [
        (run_id, record_no, row["item_id"], row["category"], row["snapshot_date"])
        for run_id, rows in groupby(extracted, itemgetter("run_id"))
        for record_no, row in enumerate(rows, 1)
    ]
    actual = collect_sorted_rows(REPORTS["hand_over_extracts"](spark, data_dir))
    assert [row[:-1] for row in actual] == expected
    assert all(list(parse_exact_json(row[-1])) == RECORD.names for row in actual)


def test_run_files_are_not_renamed_serially_on_driver(
    spark, warehouse, monkeypatch, set_option
):
    monkeypatch.setattr(
        Folder, "move_onto", lambda *_: pytest.fail("renamed outside the tasks")
    )
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    outbox = warehouse.folder("100% é #1")
    pages_df = create_response_pages_df(
        spark,
        *(
            make_response_page(
                run_id, 0, make_item(f"a{run_id}"), make_item(f"b{run_id}")
            )
            for run_id in range(40)
        ),
    )
    assert write_run_files(
        pages_df, create_categories_df(spark), outbox
    ) == ExportResult(40, 80)

    files = {
        path.name: parse_exact_json(path.read_bytes())
        for path in Path(outbox.path).iterdir()
    }
    actual = {
        name: [record["item_id"] for record in records]
        for name, records in files.items()
    }
    assert actual == {
        f"run-{run_id}.json": [f"a{run_id}", f"b{run_id}"] for run_id in range(40)
    }


def test_mounted_path_export_matches_and_overwrites_hadoop_export(
    spark, warehouse, monkeypatch
):
    outbox = warehouse.folder("outbox")
    categories_df = create_categories_df(spark)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mounted_path", lambda _: None)
        initial_df = create_response_pages_df(
            spark, make_response_page(1, 0, make_item("old")), make_page_with_prices(2)
        )
        assert write_run_files(initial_df, categories_df, outbox).files == 2
    hadoop_bytes = Path(outbox.path, "run-2.json").read_bytes()

    rerun_df = create_response_pages_df(
        spark,
        make_response_page(1, 0, make_item("new")),
        make_page_with_prices(2),
        make_response_page(3, 0),
    )
    assert write_run_files(rerun_df, categories_df, outbox).files == 3
    assert Path(outbox.path, "run-2.json").read_bytes() == hadoop_bytes
    assert load_files(read_inbox(spark, outbox.path), warehouse) == RawLoadResult(
        3, 0, 7
    )
    assert collect_sorted_rows(
        warehouse.raw.read().filter("file_id = 1"), "item_id"
    ) == [("new",)]
