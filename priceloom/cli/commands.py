"""CLI subcommand handlers. Each function's name and docstring are the command's name and help."""

import inspect
from argparse import Namespace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom import schemas
from priceloom.analysis import slices
from priceloom.analysis.selection import Selection, compute_selection_cards
from priceloom.functions.clock import utc_today
from priceloom.models import fair_price
from priceloom.plans import clean_load, raw_load
from priceloom.plans import publish as publishing
from priceloom.plans.daily import load_backlog_in_batches, run_daily
from priceloom.plans.extract import extract as run_extract
from priceloom.plans.hand_over import write_run_files
from priceloom.plans.repair import repair as run_repair
from priceloom.reports import REPORTS
from priceloom.rules import CleaningRules
from priceloom.sources.datasets import only_listings, with_load_date
from priceloom.sources.folders import Folder
from priceloom.sources.inbox import read_inbox, read_parquet_stream
from priceloom.sources.table import Table
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming import loads, monitors
from priceloom.streaming.runner import StreamSettings

_PAGE_PUBLISHERS = {
    "overview": publishing.publish_overview,
    "categories": publishing.publish_categories,
    "price-history": publishing.publish_price_history,
}
PRODUCTS = (*_PAGE_PUBLISHERS, "daily-summary")
STREAMS = (
    "load-raw",
    "load-clean",
    "drop-repeats",
    "daily-prices",
    "price-drops",
    "page-monitor",
)

_PREVIEW_ROWS = 40


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: extract pages, load the raw table, then load the clean table."""
    pages, categories = _read_search_results(spark, args)
    warehouse = _open_warehouse(spark, args)
    print(
        run_daily(
            pages,
            categories,
            warehouse,
            args.records_per_category,
            _build_cleaning_rules(args),
        )
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Flatten saved search pages into extract files, and report each pull."""
    pages, categories = _read_search_results(spark, args)
    print(
        run_extract(
            pages, categories, _open_warehouse(spark, args), args.records_per_category
        )
    )


def hand_over(spark: SparkSession, args: Namespace) -> None:
    """Write each run of saved search pages as one JSON array file that load-raw accepts."""
    outbox = Folder(spark, args.outbox)
    print(
        write_run_files(
            *_read_search_results(spark, args), outbox, args.records_per_category
        )
    )


def load_extracts(spark: SparkSession, args: Namespace) -> None:
    """Append extracted records to the raw table, skipping runs that are already loaded."""
    warehouse = _open_warehouse(spark, args)
    records = warehouse.extracts.read()
    selected = records.filter(F.col("run_id").isin(args.runs)) if args.runs else records
    print(raw_load.load_extracts(selected, warehouse))


def load_raw(spark: SparkSession, args: Namespace) -> None:
    """Append JSON extract files to the raw table, skipping files that are already loaded."""
    print(
        raw_load.load_files(read_inbox(spark, args.path), _open_warehouse(spark, args))
    )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw rows of one load date, and insert those with new keys into the clean table."""
    run_date = args.run_date or utc_today()
    warehouse = _open_warehouse(spark, args)
    raw = (
        _read_raw(warehouse, args)
        if args.raw
        else _require_table(warehouse.raw).read([run_date])
    )
    print(clean_load.load_day(raw, warehouse, run_date, _build_cleaning_rules(args)))


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Transform all pending load dates."""
    warehouse = _open_warehouse(spark, args)
    if args.raw:
        print(
            clean_load.catch_up_from(
                _read_raw(warehouse, args), warehouse, _build_cleaning_rules(args)
            )
        )
    else:
        print(clean_load.catch_up(warehouse, _build_cleaning_rules(args)))


def load_backlog(spark: SparkSession, args: Namespace) -> None:
    """Load extract files into the raw and clean tables in batches; rerun to resume."""
    files = read_inbox(spark, args.path)
    warehouse = _open_warehouse(spark, args)
    for counts in load_backlog_in_batches(
        files, warehouse, args.days_per_step, _build_cleaning_rules(args)
    ):
        print(counts)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a range of load dates, and upsert the result into the clean table."""
    warehouse = _open_warehouse(spark, args)
    raw = _read_raw(warehouse, args)
    print(
        clean_load.backfill(
            raw, warehouse, args.first_date, args.last_date, _build_cleaning_rules(args)
        )
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the clean table from the full raw history.

    Fails if the table contains imported history, which has no raw rows and would be lost.
    To build alongside the live table, add --location listings=FOLDER.
    """
    warehouse = _open_warehouse(spark, args)
    print(
        clean_load.rebuild(
            _read_raw(warehouse, args),
            warehouse,
            _build_cleaning_rules(args),
            args.discard_history,
        )
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reapply the cleaning rules to stored rows without reading the raw table."""
    print(
        f"{len(run_repair(_open_warehouse(spark, args), _build_cleaning_rules(args)))} snapshot dates repaired"
    )


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize the clean table from an export of an existing one, preserving its IDs."""
    listings = spark.read.schema(schemas.NUMBERED_LISTINGS).parquet(args.listings)
    print(
        f"{clean_load.import_history(listings, _open_warehouse(spark, args))} rows imported"
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh tables that dashboards read."""
    warehouse = _open_warehouse(spark, args)
    clean_table = _require_table(warehouse.clean)
    for product in args.products:
        if product in _PAGE_PUBLISHERS:
            for name, table in _PAGE_PUBLISHERS[product](
                clean_table.read(), warehouse
            ).items():
                print(f"{name}: {table.count()} rows in {table.folder.path}")
        else:
            print(
                f"daily_summary: {len(publishing.refresh_daily_summary(warehouse))} dates redone"
            )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the clean table and the dashboard tables as plain Parquet to fixed paths."""
    warehouse = _open_warehouse(spark, args)
    _require_table(warehouse.clean)
    print(
        f"{len(publishing.export(warehouse, Folder(spark, args.target)))} snapshot dates copied"
    )


def merge_current(spark: SparkSession, args: Namespace) -> None:
    """Merge a range of snapshot dates into the table of each item's latest state."""
    warehouse = _open_warehouse(spark, args)
    table = publishing.merge_current_listings(
        _read_snapshots(warehouse, args), warehouse
    )
    print(f"current_listings: {table.count()} rows in {table.folder.path}")


def select(spark: SparkSession, args: Namespace) -> None:
    """Compute dashboard metrics for the given categories and snapshot date range."""
    listings = _require_table(_open_warehouse(spark, args).clean).read()
    date_range = (args.first_date, args.last_date)
    _write_or_show(
        slices.compute_selection_metrics(listings, args.categories, *date_range), args
    )


def cards(spark: SparkSession, args: Namespace) -> None:
    """Compute all KPI cards on both dashboard pages for the given filters."""
    listings = _require_table(_open_warehouse(spark, args).clean).read()
    _write_or_show(
        compute_selection_cards(listings, {"": _build_selection(args)}).drop(
            "selection"
        ),
        args,
    )


def train_prices(spark: SparkSession, args: Namespace) -> None:
    """Train the fair price model on the clean table, and save it to a new folder."""
    model = fair_price.train(
        fair_price.get_first_snapshots(_open_warehouse(spark, args).clean.read())
    )
    if model is None:
        raise SystemExit("the clean table has no prices to learn from")
    model.save(args.model)
    print(f"model stored in {args.model}")


def score_prices(spark: SparkSession, args: Namespace) -> None:
    """Estimate fair prices for a range of snapshot dates with a saved model."""
    listings = _read_snapshots(_open_warehouse(spark, args), args)
    scored = fair_price.with_fair_price(listings, PipelineModel.load(args.model))
    _write_or_show(scored.select(*schemas.LISTING_KEY, "price", "fair_price"), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in a folder, resuming from its last checkpoint.

    load-raw reads JSON extract files. The others read Parquet: raw rows for load-clean and
    drop-repeats, clean rows for daily-prices and price-drops, and saved pages for page-monitor.
    """
    job_args = (
        _open_warehouse(spark, args),
        StreamSettings(args.interval, args.state_partitions),
    )

    def read_stream(schema) -> DataFrame:
        return read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)

    match args.job:
        case "load-raw":
            query = loads.load_raw(args.inbox, *job_args, args.files_per_batch)
        case "load-clean":
            query = loads.load_clean(
                read_stream(schemas.RAW_LISTINGS),
                *job_args,
                _build_cleaning_rules(args),
            )
        case "drop-repeats":
            query = loads.drop_repeats(
                read_stream(schemas.RAW_LISTINGS),
                *job_args,
                _build_cleaning_rules(args),
            )
        case "daily-prices":
            query = monitors.daily_prices(read_stream(schemas.LISTINGS), *job_args)
        case "price-drops":
            query = monitors.price_drops(read_stream(schemas.LISTINGS), *job_args)
        case "page-monitor":
            if not args.categories:
                raise SystemExit("page-monitor needs --categories")
            pages = read_stream(schemas.RESPONSE_PAGES)
            query = monitors.page_monitor(
                pages, _read_categories(spark, args), *job_args
            )
    query.awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis, audit, model or dry run.

    The filters restrict which rows of the clean table the report reads. The cleaning rule
    options set the rules that rule_change_impact evaluates.
    """
    report_fn, options = REPORTS[args.name], {}
    if (args.mid_from, args.high_from, args.condition) != (None, None, None):
        if "rules" not in inspect.signature(report_fn).parameters:
            raise SystemExit(f"{args.name} takes no cleaning rules")
        options["rules"] = _build_cleaning_rules(args)
    with only_listings(_build_selection(args).condition()):
        _write_or_show(report_fn(spark, args.data, **options), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc Spark SQL query, with the stored tables registered as views."""
    _open_warehouse(spark, args).create_views()
    _write_or_show(spark.sql(args.query), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of every table, and list the superseded folders.

    Nothing is deleted. Run it only while no other job is writing to the warehouse.
    """
    for name, table in _open_warehouse(spark, args).stored_tables().items():
        print(f"{name}: {table.compact()} rows rewritten")
        for folder in table.superseded():
            print(f"superseded: {folder.path}")


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.location))


def _require_table(table: Table) -> Table:
    """Raise if the table has no commits, so a mistyped path is not read as an empty table."""
    if not table.commits():
        raise FileNotFoundError(f"there is no table in {table.folder.path}")
    return table


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    overrides = {
        "mid_from": args.mid_from,
        "high_from": args.high_from,
        "conditions": args.condition and tuple(args.condition),
    }
    return CleaningRules(
        **{name: rule for name, rule in overrides.items() if rule is not None}
    )


def _build_selection(args: Namespace) -> Selection:
    filters = (
        args.category,
        args.item_condition,
        args.seller_location,
        args.price_bucket,
    )
    return Selection(*filters, args.first_date, args.last_date)


def _read_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.CATEGORIES).parquet(args.categories)


def _read_search_results(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return spark.read.schema(schemas.RESPONSE_PAGES).parquet(
        args.pages
    ), _read_categories(spark, args)


def _read_raw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if not args.raw:
        return _require_table(warehouse.raw).read()
    return with_load_date(
        warehouse.spark.read.schema(schemas.RAW_LISTINGS).parquet(args.raw)
    )


def _read_snapshots(warehouse: Warehouse, args: Namespace) -> DataFrame:
    in_range = F.col("snapshot_date").between(args.first_date, args.last_date)
    return _require_table(warehouse.clean).read().filter(in_range)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.format == "csv":
        array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
        df = df.withColumns({name: F.to_json(name) for name in array_cols})
    if args.output:
        options = {"header": "true", "escape": '"', "ignoreNullFields": "false"}
        df.write.format(args.format).options(**options).save(args.output)
    else:
        df.show(_PREVIEW_ROWS, truncate=60)
