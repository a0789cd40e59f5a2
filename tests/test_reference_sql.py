"""Every report job against its reference SQL run in DuckDB.

Run on the 0.01 scale tables and on the small "odd" copy full of NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from hazardlens.plans import documents, edits, reference_sql, reports, upkeep
from tests.conftest import _norm, assert_same_rows, data_dir, rows_of

JOBS = {name: getattr(reports, name, None) or getattr(edits, name, None) or getattr(documents, name, None) or getattr(upkeep, name)
        for name in reference_sql.BY_JOB}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(scale):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir(scale), "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _duck_rows(con, sql):
    cur = con.execute(sql)
    out = []
    for r in cur.fetchall():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out), [d[0] for d in cur.description]


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql(spark, duck, scale, name):
    df = JOBS[name](spark, data_dir(scale))
    expected, columns = _duck_rows(duck, reference_sql.BY_JOB[name])
    assert df.columns == columns
    assert_same_rows(rows_of(df), expected)
