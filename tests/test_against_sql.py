"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from careerlake import catalog
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name in catalog.jobs() if name in catalog.find_sql_files()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, dataset, name):
    assert_matches_sql(catalog.jobs()[name](spark, dataset), name, dataset)
