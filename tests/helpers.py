"""Comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "listing_snapshots",
    "calendar_counts",
    "area_boundaries",
    "amenity_taxonomy",
    "city_centres",
    "search_requests",
    "map_requests",
    "earnings_requests",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: repr(_coarse(r)))


def assert_same_rows(spark_df, sql_pdf: pd.DataFrame) -> None:
    cols = spark_df.columns
    got = rows_of(pd.DataFrame([r.asDict(recursive=True) for r in spark_df.collect()], columns=cols), cols)
    want = rows_of(sql_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not diffs, diffs[:5]
