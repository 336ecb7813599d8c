"""Shared fixtures: a local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from vireo.plans.sql import load_sql
from vireo.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="vireo-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _coarse(v):
    """Sort key: floats to 4 significant digits, so rows line up despite last-digit noise."""
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (0, 0.0 if abs(v) < 1e-6 else float(f"{v:.4g}"))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_coarse(x) for x in v))
    if isinstance(v, dict):
        return (3, tuple(sorted((k, _coarse(x)) for k, x in v.items())))
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return (4, "" if v is None else str(type(v)), v if v is not None else "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def assert_matches_sql(df, name: str, tables_dir: str) -> None:
    """The job's rows equal its reference SQL's rows as multisets (floats to a 1e-6 tolerance)."""
    rel = duck(tables_dir).execute(load_sql(name))
    cols = [c[0] for c in rel.description]
    assert df.columns == cols
    expected = sorted((tuple(r) for r in rel.fetchall()), key=lambda r: tuple(_coarse(x) for x in r))
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(_coarse(x) for x in r))
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(list(g), list(e))]
    assert not bad, bad[:3]
