"""Each query that has reference SQL beside its code gives the same rows as DuckDB."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from meterline import entrypoints

SQL_FILES = sorted(Path(entrypoints.__file__).parent.rglob("*.sql"), key=lambda p: p.stem)
TABLES = ["raw_readings", "legacy_readings", "meter_points", "api_responses", "repair_list"]


def _query(name):
    return getattr(entrypoints, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, request, which, sql_file):
    data_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected_rel = con.execute(sql_file.read_text())
    columns = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in row) for row in expected_rel.fetchall()]
    got_df = _query(sql_file.stem)(spark, data_dir)
    assert got_df.columns == columns
    got = [tuple(_norm(v) for v in row) for row in got_df.collect()]
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
