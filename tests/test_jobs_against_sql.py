"""Check that each job with a SQL definition returns exactly the same rows as that query."""

import pytest

from tests.support.compare import assert_same_rows
from tripstats.definitions import DEFINED_JOBS, get_job_sql


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition(job, result, sql):
    assert_same_rows(result, sql(get_job_sql(job)))
