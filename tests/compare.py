"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("teams", "players", "games", "gamelogs", "plays", "symbols", "companies", "bars", "news",
          "trend_points", "titles", "question_defs", "season_feeds", "index_lists")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else f"{v:.6g}"
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    return str(v)


def normalised_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in r)
            for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows)


def _close(a: tuple, b: tuple, tolerance: float) -> bool:
    if a == b:
        return True
    for x, y in zip(a, b):
        if x == y:
            continue
        try:
            if abs(float(x) - float(y)) > tolerance:
                return False
        except ValueError:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str, tolerance: float = 0.0) -> None:
    """Same rows (any order); floats equal to 6 digits, or within ``tolerance``."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = normalised_rows(got, cols), normalised_rows(want, cols)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} reference rows"
    diff = [(a, b) for a, b in zip(g, w) if not _close(a, b, tolerance)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
