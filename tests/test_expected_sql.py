"""Each job against SQL stating its expected result, run by DuckDB over the same tables."""

import pytest
from rowcompare import diff_rows, duckdb_rows

from claimstar import jobs
from claimstar.plans.expected_sql import expected_queries

SQL = expected_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    cols, want = duckdb_rows(sample_dir, SQL[name])
    assert list(df.columns) == cols
    assert diff_rows([tuple(r) for r in df.collect()], want) == []
