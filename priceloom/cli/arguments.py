"""The subcommands and their arguments."""

import argparse
import inspect
from collections.abc import Callable
from datetime import date
from decimal import Decimal, InvalidOperation

from priceloom.analysis.slices import SLICERS
from priceloom.cli import commands
from priceloom.ingest.pages import RECORDS_PER_CATEGORY
from priceloom.reports import REPORTS, get_report_description

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

ArgumentAdder = Callable[[argparse.ArgumentParser], None]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. The parsed arguments carry their function as `run`."""
    parser = argparse.ArgumentParser(
        prog="priceloom",
        description="Price analytics for daily snapshots of marketplace listings.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *options: ArgumentAdder) -> argparse.ArgumentParser:
        text = inspect.getdoc(run)
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=text.splitlines()[0],
            description=text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for add_to in options:
            add_to(subparser)
        return subparser

    command(commands.daily, _pages, _warehouse, _rules)
    command(commands.extract, _pages, _warehouse)
    command(commands.hand_over, _pages).add_argument(
        "outbox", help="folder for the files"
    )
    command(commands.load_extracts, _warehouse).add_argument(
        "runs", nargs="*", type=int, help="run ids (default: all)"
    )
    command(commands.load_raw, _files, _warehouse)
    command(commands.transform, _warehouse, _raw, _rules).add_argument(
        "--run-date",
        help="the load date to transform (default: today in UTC)",
        **_DATE_ARG_KWARGS,
    )
    command(commands.catch_up, _warehouse, _raw, _rules)
    command(commands.load_backlog, _files, _warehouse, _rules).add_argument(
        "--days-per-step", type=int, default=7, metavar="N"
    )
    command(commands.backfill, _dates, _warehouse, _raw, _rules)
    command(commands.rebuild, _warehouse, _raw, _rules).add_argument(
        "--discard-history",
        action="store_true",
        help="rebuild even if imported rows are lost",
    )
    command(commands.repair, _warehouse, _rules)
    command(commands.import_history, _warehouse).add_argument(
        "listings", help="Parquet export of an existing clean table"
    )
    command(commands.publish, _warehouse).add_argument(
        "products", nargs="+", choices=commands.PRODUCTS
    )
    command(commands.export, _warehouse).add_argument(
        "target", help="the folder that tools read"
    )
    command(commands.merge_current, _dates, _warehouse)
    command(commands.select, _dates, _warehouse, _output).add_argument(
        "categories", nargs="+"
    )
    command(commands.cards, _warehouse, _filters, _output)
    command(commands.train_prices, _model, _warehouse)
    command(commands.score_prices, _model, _dates, _warehouse, _output)
    command(commands.stream, _stream, _warehouse, _rules)
    command(commands.report, _report, _filters, _rules, _output)
    command(commands.sql, _warehouse, _output).add_argument("query")
    command(commands.compact, _warehouse)
    return parser


def _warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="root of the tables"
    )
    parser.add_argument(
        "--location",
        action="append",
        default=[],
        type=_pair,
        metavar="TABLE=FOLDER",
        help="keep one table, such as extracts or listings, elsewhere; may be repeated",
    )


def _pages(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("pages", help="Parquet files of saved search pages")
    parser.add_argument("categories", help="Parquet file of the tracked categories")
    parser.add_argument(
        "--records-per-category", type=int, default=RECORDS_PER_CATEGORY, metavar="N"
    )


def _files(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("path", help="an extract file, a folder of them, or a glob")


def _raw(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--raw",
        metavar="PATH",
        help="Parquet raw table to read instead of the warehouse's",
    )


def _rules(parser: argparse.ArgumentParser) -> None:
    rules = parser.add_argument_group("cleaning rules")
    rules.add_argument("--mid-from", type=_amount, metavar="PRICE")
    rules.add_argument("--high-from", type=_amount, metavar="PRICE")
    rules.add_argument(
        "--condition",
        action="append",
        type=_pair,
        metavar="KEYWORD=LABEL",
        help="replaces the condition rules; repeat in the order in which to try them",
    )


def _filters(parser: argparse.ArgumentParser) -> None:
    filters = parser.add_argument_group(
        "filters", "Repeat for several values; NULL means null."
    )
    for name in SLICERS:
        option = f"--{name.replace('_', '-')}"
        filters.add_argument(
            option, action="append", type=_text_or_null, metavar="VALUE"
        )
    filters.add_argument("--first-date", **_DATE_ARG_KWARGS)
    filters.add_argument("--last-date", **_DATE_ARG_KWARGS)


def _dates(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first-date", required=True, **_DATE_ARG_KWARGS)
    parser.add_argument("--last-date", required=True, **_DATE_ARG_KWARGS)


def _model(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", help="folder of the fair price model")


def _stream(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAMS)
    parser.add_argument("inbox", help="the folder in which the job's input arrives")
    parser.add_argument(
        "--interval",
        help='keep running, with a batch every "1 minute" or so, instead of stopping',
    )
    parser.add_argument("--files-per-batch", type=int, metavar="N")
    parser.add_argument("--state-partitions", type=int, metavar="N")
    parser.add_argument(
        "--categories", metavar="PATH", help="category names for page-monitor"
    )


def _report(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    parser.add_argument(
        "data", help="a warehouse, or a folder of <table>.parquet inputs"
    )
    parser.epilog = "reports:\n" + "\n".join(
        f"  {name:27}{get_report_description(report)}"
        for name, report in REPORTS.items()
    )


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder instead of a preview",
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _text_or_null(text: str) -> str | None:
    return None if text == "NULL" else text


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None
