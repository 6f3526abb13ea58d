"""Every analysis against its independently written SQL, run in DuckDB on the same tables."""

import pytest

from comparison import diff, duckdb_rows, spark_rows
from conftest import data_dir
from shelflife.operators import reference_sql
from shelflife.plans import jobs

BATCH_QUERIES = [n for n in reference_sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duckdb_rows(folder, reference_sql.statement(name), df.columns)
    assert got == want, diff(got, want)
