"""Shared fixtures: a local Spark session, test-data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from adlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adlens-test-")
    s = build_session("local[4]", "adlens-tests", 4,
                      extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def norm(v, places: int = 9):
    """Engine-neutral value: decimals and floats rounded, timestamps as UTC epoch micros."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}") if v else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of(records, columns, places: int = 9):
    return sorted((tuple(norm(r[c], places) for c in columns) for r in records), key=repr)


def _sort_key(row):
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def same_rows(got, want, columns, rel: float = 1e-9) -> bool:
    """Multiset equality; floats compare with a relative tolerance, everything else exactly."""
    a = sorted((tuple(norm(r[c], 15) for c in columns) for r in got), key=_sort_key)
    b = sorted((tuple(norm(r[c], 15) for c in columns) for r in want), key=_sort_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


def duck_rows(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("fetch_runs", "ad_reports", "account_reports", "ad_report_pages", "creator_roster"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]
