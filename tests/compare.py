"""Compare a Spark result with a DuckDB statement of the same rules."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "billing_lines",
    "connector_catalog",
    "owner_teams",
    "export_batches",
    "anomaly_feedback",
    "lineitem",
    "supplier",
    "nation",
)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)) and pd.isna(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    return v


def _rows(frame: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in frame[list(columns)].itertuples(index=False)]

    def key(row):
        return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.1f}") for x in row)

    return sorted(rows, key=key)


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 0.011, ordered: bool = False,
                within_a_cent: tuple[str, ...] = ()) -> int:
    """Rows of ``spark_df`` equal the SQL's rows, floats within ``tol`` (columns ``within_a_cent``: 0.01)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    if ordered:
        lrows = [tuple(_norm(v) for v in r) for r in left.itertuples(index=False)]
        rrows = [tuple(_norm(v) for v in r) for r in right.itertuples(index=False)]
    else:
        lrows, rrows = _rows(left, cols), _rows(right, cols)
    bad = 0
    first = None
    for a, b in zip(lrows, rrows):
        for column, x, y in zip(cols, a, b):
            allowed = max(tol, 0.0101) if column in within_a_cent else tol
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = abs(float(x) - float(y)) <= allowed
            else:
                ok = x == y
            if not ok:
                bad += 1
                first = first or (a, b)
                break
    assert not bad, f"{bad} rows differ; first: {first}"
    return len(lrows)
