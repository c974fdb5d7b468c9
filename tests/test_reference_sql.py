"""Every query with reference SQL returns what DuckDB computes from that SQL
over the same staged tables (sf0.01 and the table copy with odd rows)."""

from __future__ import annotations

import os

import duckdb
import pytest

from decanter.plans import queries as Q
from decanter.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows

TABLES = ["liquor_lines", "liquor_batch", "holiday_calendar", "county_weather"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


LARGE = 200_000


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, tables, name, tmp_path):
    root, con = tables
    df = getattr(Q, name)(spark, root)
    sql = REFERENCE_SQL[name]
    expected_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == expected_cols
    n = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    if n <= LARGE:
        assert_same_rows(df.collect(), con.execute(sql).fetchall(), label=name)
        return
    # Large results: exact multiset comparison inside DuckDB.
    out = str(tmp_path / "result")
    df.write.parquet(out)
    con.execute(f"CREATE OR REPLACE TEMP VIEW result AS SELECT * FROM read_parquet('{out}/*.parquet')")
    assert con.execute("SELECT count(*) FROM result").fetchone()[0] == n
    missing = con.execute(f"SELECT count(*) FROM (({sql}) EXCEPT ALL (SELECT * FROM result))").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM ((SELECT * FROM result) EXCEPT ALL ({sql}))").fetchone()[0]
    assert (missing, extra) == (0, 0)
