"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEEDS = ("listens", "songs", "members", "rec_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df_pandas: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df_pandas[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 6)))
        elif isinstance(v, str):
            out.append((3, v))
        else:
            out.append((4, str(v)))
    return tuple(out)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{c}: {ra} vs {re_}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), f"{c}: {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {ra} vs {re_}"


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    columns = spark_df.columns
    actual = rows_of(spark_df.toPandas(), columns)
    con = duck(data_dir)
    expected_df = con.execute(sql).df()
    assert list(expected_df.columns) == columns, f"columns {columns} != {list(expected_df.columns)}"
    expected = rows_of(expected_df, columns)
    assert_same_rows(actual, expected, columns, rel)
    return len(actual)
