"""The standing reports against DuckDB statements of the same results, on the sample and odd tables."""

from __future__ import annotations

import pytest

from skyledger.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    (reports.failure_rate_by_year, reports.FAILURE_RATE_BY_YEAR_SQL, True),
    (reports.overall_failure_rate, reports.OVERALL_FAILURE_RATE_SQL, False),
    (reports.avg_days_between_core_reuses, reports.AVG_DAYS_BETWEEN_CORE_REUSES_SQL, False),
    (reports.avg_days_between_known_core_reuses, reports.AVG_DAYS_BETWEEN_KNOWN_CORE_REUSES_SQL, False),
    (reports.top_manufacturers, reports.TOP_MANUFACTURERS_SQL, False),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_duckdb_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql), ordered=ordered)
