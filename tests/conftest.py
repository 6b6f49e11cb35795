"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from comove.session import build_session

TABLES = ["price_snaps", "markets", "listings", "regime_windows", "stress_scores", "intraday_prices"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="comove-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8, extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(bool)
        elif pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_float_dtype(col):
            out[c] = col.astype("Int64")
        elif pd.api.types.is_float_dtype(col):
            out[c] = col.astype(float)
        elif col.dtype == object and len(col.dropna()) and hasattr(col.dropna().iloc[0], "year"):
            out[c] = pd.to_datetime(col).astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, atol: float = 1e-6) -> None:
    """Same rows regardless of order; doubles equal within ``atol`` (relative for large values)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalise(actual), _normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    for c in keys:
        left, right = a[c].astype(object).where(a[c].notna(), None), e[c].astype(object).where(e[c].notna(), None)
        bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
        assert not bad, f"column {c} differs at rows {bad[:5]}: {left[bad[0]]!r} vs {right[bad[0]]!r}"
    for c in floats:
        x, y = a[c].to_numpy(float), e[c].to_numpy(float)
        same_null = np.isnan(x) == np.isnan(y)
        assert same_null.all(), f"column {c}: null pattern differs at {np.nonzero(~same_null)[0][:5]}"
        ok = np.isclose(x, y, rtol=atol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c} differs at {np.nonzero(~ok)[0][:5]}: {x[~ok][:3]} vs {y[~ok][:3]}"
