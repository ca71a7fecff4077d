"""Each query with expected-result SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from revlens.plans import jobs, landed_queries, store_queries, streams
from revlens.plans.oracles import ORACLE_SQL
from tests.helpers import duck_rows, spark_rows

TABLES = ["stored_reviews", "model_outputs", "apps", "play_records", "appstore_pages"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, dataset, name):
    path, con = dataset
    modules = (store_queries, landed_queries, jobs, streams)
    query = next(getattr(m, name) for m in modules if hasattr(m, name))
    cols, got = spark_rows(query(spark, path))
    want = duck_rows(con, ORACLE_SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
