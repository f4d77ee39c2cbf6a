"""Check corpus reports that have a SQL equivalent against the results from DuckDB."""

import pytest

from priceloom.llm import queries
from priceloom.plain_sql import get_query_sql
from priceloom.reports import discover_reports
from tests.comparison import assert_same_rows, run_sql

REPORTS_WITH_SQL = [
    report for report in discover_reports(queries).values() if get_query_sql(report)
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_same_rows(
        report(spark, sample_dir).toArrow(), run_sql(get_query_sql(report), sample_dir)
    )
