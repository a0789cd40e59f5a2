"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from hazardlens.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="hazardlens-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="hazardlens-test-tables-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazardlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hazardlens-test-")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.6f}")
    if isinstance(v, (list, tuple)):
        return (2, repr([_norm(x) for x in v]))
    if isinstance(v, dict):
        return (3, repr(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def rows_of(df) -> list:
    """Rows of a Spark DataFrame as sortable, comparable tuples."""
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"
