"""End-to-end CLI tests, from saved API response pages to published tables."""

import csv
import json

import pytest

from priceloom import schemas
from priceloom.cli import main
from priceloom.sources.warehouse import Warehouse
from tests.builders import (
    create_df,
    make_item,
    make_listing,
    create_listings_df,
    make_response_page,
    create_response_pages_df,
    make_raw_listing,
    record,
    collect_sorted_rows,
    create_categories_df,
)


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(*arguments):
        main([*map(str, arguments), "--warehouse", warehouse.root.path])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["load-raw", "--warehouse", "w"],
        ["transform", "--warehouse", "w", "--run-date", "yesterday"],
        ["rebuild", "--warehouse", "w", "--mid-from", "cheap"],
        ["rebuild", "--warehouse", "w", "--condition", "new"],
        ["report", "unheard_of", "w"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: priceloom" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", [["rebuild"], ["publish", "overview"], ["load-raw", "/none"]]
)
def test_missing_input_exits_without_writing(warehouse, run, arguments):
    with pytest.raises(SystemExit, match="no table|does not exist"):
        run(*arguments)
    assert not warehouse.root.exists()


def test_daily_pipeline_end_to_end(spark, warehouse, run, tmp_path, capsys):
    pages_path, categories_path, output_path = (
        str(tmp_path / name) for name in ("pages", "categories", "out")
    )
    create_response_pages_df(
        spark,
        make_response_page(
            1, 0, make_item("a", "10"), make_item("b", "30"), make_item("c")
        ),
    ).write.parquet(pages_path)
    create_categories_df(spark).write.parquet(categories_path)

    assert "records=1" in run(
        "extract", pages_path, categories_path, "--records-per-category", 1
    )
    assert "loaded_rows=1" in run("load-extracts", 1)
    assert "inserted_rows=2" in run(
        "daily", pages_path, categories_path, "--records-per-category", 2
    )
    assert "market_trend: 1 rows" in run("publish", "overview", "daily-summary")
    date_args = ("--first-date", "2026-01-01", "--last-date", "2026-01-31")
    assert "current_listings: 2 rows" in run("merge-current", *date_args)
    assert "20.0" in run("select", "Gadgets", *date_args)
    join_query = "SELECT sum(price) FROM raw_listings JOIN listings USING (item_id)"
    assert "50.00" in run("sql", join_query)

    main(
        [
            "report",
            "rank_categories",
            warehouse.root.path,
            "--output",
            output_path,
            "--format",
            "csv",
        ]
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    (row,) = csv.DictReader(part_file.read_text().splitlines())
    assert row == {"category": "Gadgets", "avg_price": "20.00", "price_rank": "1"}

    main(["report", "rank_categories", warehouse.root.path, "--price-bucket", "Mid"])
    assert "30.00" in capsys.readouterr().out
    main(["report", "rule_change_impact", warehouse.root.path, "--high-from", "25"])
    assert "High" in capsys.readouterr().out
    assert "[NULL]" in run(
        "cards", "--seller-location", "NULL", "--price-bucket", "Low"
    )
    assert "1 snapshot dates copied" in run("export", tmp_path / "for tools")
    main(["hand-over", pages_path, categories_path, str(tmp_path / "outbox")])
    assert "loaded_rows=3" in run("load-raw", tmp_path / "outbox")


def test_load_transform_and_rebuild_to_custom_location(spark, warehouse, run, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_id in (1, 2):
        path = inbox / f"{file_id}_2026010{file_id}T080000.000000.json"
        path.write_text(json.dumps([record(f"item{file_id}", price="22")]))

    assert "loaded_rows=1" in run("load-raw", inbox / "1_*")
    assert "inserted_rows=1" in run("transform", "--run-date", "2026-01-01")
    run("stream", "load-raw", inbox)
    assert "inserted_rows=1" in run("catch-up")
    assert "raw_rows=0" in run("load-backlog", inbox)
    assert "listings: 2 rows rewritten" in run("compact")

    location_overrides = {"listings": str(tmp_path / "trial")}
    run(
        "rebuild",
        "--mid-from",
        25,
        "--location",
        f"listings={location_overrides['listings']}",
    )
    rebuilt_table = Warehouse(spark, warehouse.root.path, location_overrides).clean
    assert collect_sorted_rows(rebuilt_table.read(), "price_bucket") == [
        ("Low",),
        ("Low",),
    ]
    assert collect_sorted_rows(warehouse.clean.read(), "price_bucket") == [
        ("Mid",),
        ("Mid",),
    ]


def test_imported_history_is_backfilled_and_scored(spark, warehouse, run, tmp_path):
    history_path, raw_path, model_path = (
        str(tmp_path / name) for name in ("history", "raw", "model")
    )
    create_listings_df(spark, make_listing("a", 1, 10)).write.parquet(history_path)
    create_df(
        spark, schemas.RAW_LISTINGS, [make_raw_listing(1, 1, record("a", price="8"))]
    ).write.parquet(raw_path)
    date_args = ("--first-date", "2026-01-01", "--last-date", "2026-01-01")

    run("import-history", history_path)
    assert "1 snapshot dates repaired" in run("repair")
    run("backfill", "--raw", raw_path, *date_args, "--condition", "new=Mint")
    assert collect_sorted_rows(warehouse.clean.read(), "price", "item_condition") == [
        (8, "Mint")
    ]

    run("train-prices", model_path)
    run("score-prices", model_path, *date_args, "--output", tmp_path / "scores")
    assert spark.read.parquet(
        str(tmp_path / "scores")
    ).first().fair_price == pytest.approx(8)


@pytest.mark.parametrize(
    ("job", "schema", "rows", "output"),
    [
        (
            "load-clean",
            schemas.RAW_LISTINGS,
            [make_raw_listing(1, 1, record("a"))],
            "listings",
        ),
        (
            "drop-repeats",
            schemas.RAW_LISTINGS,
            [make_raw_listing(1, 1, record("a"))],
            "fresh_sightings",
        ),
        ("daily-prices", schemas.LISTINGS, [make_listing("a", 1, 9)], "daily_prices"),
        (
            "price-drops",
            schemas.LISTINGS,
            [make_listing("a", 1, 9), make_listing("a", 2, 1)],
            "price_drops",
        ),
        (
            "page-monitor",
            schemas.RESPONSE_PAGES,
            [make_response_page(1, 0)],
            "page_monitor",
        ),
    ],
)
def test_each_streaming_job_writes_output(
    spark, warehouse, run, tmp_path, job, schema, rows, output
):
    inbox_path = str(tmp_path / "inbox")
    categories_path = str(tmp_path / "categories")
    create_df(spark, schema, rows).write.parquet(inbox_path)
    create_categories_df(spark).write.parquet(categories_path)
    run(
        "stream",
        job,
        inbox_path,
        "--categories",
        categories_path,
        "--state-partitions",
        1,
    )
    assert spark.read.parquet(warehouse.folder(output).path).count() == 1
