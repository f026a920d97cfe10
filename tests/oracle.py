"""Compare a Spark result with reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "iv3_lines",
    "municipality_classes",
    "yearly_classes",
    "boundary_changes",
    "task_groups",
    "document_types",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v) is datetime.date:
        return pd.Timestamp(v)  # as DuckDB's frames hold dates
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    return sorted(
        (tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, float_columns: set[str] | None = None) -> None:
    """The Spark result holds the same rows as ``expected`` (order ignored, floats approximately)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    floats = float_columns or {c for c in columns if got[c].dtype.kind == "f"}
    key_cols = [c for c in columns if c not in floats]
    ordered = key_cols + [c for c in columns if c in floats]
    g = _rows(got, ordered)
    e = _rows(expected, ordered)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(ordered, rg, re_):
            assert _close(a, b), f"row {i} column {c}: {a!r} != {b!r}\n got {rg}\n exp {re_}"
