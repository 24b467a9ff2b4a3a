"""Shared test helpers: DuckDB views over the input tables and tolerant frame comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("fund_docs", "holding_lines", "cap_quotes", "price_bars")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of(records, columns, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 9) -> Counter:
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 9) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns, digits)


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    missing = want - got
    extra = got - want
    if missing or extra:
        sample_m = list(missing.elements())[:3]
        sample_x = list(extra.elements())[:3]
        raise AssertionError(
            f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
            f"missing e.g. {sample_m}\nextra e.g. {sample_x}"
        )
