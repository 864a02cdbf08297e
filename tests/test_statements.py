"""Tests that job output matches the reference SQL, for every job that has one."""

import pytest

from quaybook.catalog import table_jobs
from quaybook.statements import has_statement
from tests.support.compare import assert_same_rows, run_reference_sql, collect_tuples

JOBS_WITH_SQL = {name: job for name, job in table_jobs().items() if has_statement(job)}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_reference_sql(job, data_dir))


def test_ordered_months_are_sorted_chronologically(spark, data_dir):
    months = [
        row[:2]
        for row in collect_tuples(JOBS_WITH_SQL["ordered_months"](spark, data_dir))
    ]
    assert len(months) > 12 and months == sorted(months)
