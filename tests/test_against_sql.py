"""Tests that each report with a reference SQL query returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from priceloom.plain_sql import get_query_sql
from priceloom.reports import REPORTS
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name, report in REPORTS.items() if get_query_sql(report)]
)
def test_report_matches_reference_sql(spark, data_dirs, subtests, name):
    report = REPORTS[name]
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda data_dir: report(spark, data_dir).toArrow(), data_dirs.values()
        )
    for (dataset_name, data_dir), result in zip(data_dirs.items(), results):
        with subtests.test(dataset_name):
            assert_same_rows(result, run_sql(get_query_sql(report), data_dir))
