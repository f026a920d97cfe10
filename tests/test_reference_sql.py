"""Every job with reference SQL returns the same rows as DuckDB on the small and the odd tables."""

import pytest

from gemfin import jobs
from gemfin.reference import REFERENCE_SQL
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duckdb_frame(path, REFERENCE_SQL[name]))
