"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import os

import duckdb
import pytest

from cartwise.plans import catalog
from cartwise.plans.reference_sql import reference_queries
from cartwise.testing import diff_frames

SQL = reference_queries()


@pytest.fixture(scope="module")
def duck(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("purchases", "purchase_files", "purchase_events"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con, root


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, duck, name):
    con, root = duck
    got = getattr(catalog, name)(spark, root).toPandas()
    want = con.sql(SQL[name]).df()
    assert diff_frames(got, want, rel=1e-6, abs_=1e-9) == []
