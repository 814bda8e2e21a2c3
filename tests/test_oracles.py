"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from helpers import assert_same_bag

from chaintables import catalog
from chaintables.oracles import oracle_queries
from chaintables.sources import TABLES

ORACLES = oracle_queries()


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = getattr(catalog, name)(spark, base).collect()
    assert_same_bag(got, duck(base, ORACLES[name]), f"{name}@{folder}")
