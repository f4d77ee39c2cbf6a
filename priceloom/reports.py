"""Report registry. A report takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from priceloom.analysis import queries as analysis
from priceloom.ingest import queries as ingest
from priceloom.models import queries as models
from priceloom.plans import queries as trial_runs
from priceloom.quality import queries as quality

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_report_description(report: Report) -> str:
    """Return the first line of the report's docstring."""
    return inspect.getdoc(report).splitlines()[0]


REPORTS = discover_reports(ingest, trial_runs, analysis, models, quality)
