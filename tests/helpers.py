"""Comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["purchases", "products", "price_history", "promotions", "shopper_files", "cases", "interval_stats",
          "applications", "staff", "timesheets", "staff_surveys", "waste_records"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, rel: float = 1e-7, abs_tol: float = 1e-6, expected_ddl: str | None = None):
    if expected_ddl is not None:
        got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark_df.schema.fields)
        assert got == expected_ddl, f"schema\n got: {got}\nwant: {expected_ddl}"
    rel_ = con.sql(sql)
    assert list(spark_df.columns) == list(rel_.columns), (list(spark_df.columns), list(rel_.columns))
    a = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in rel_.fetchall()], key=_key)
    left = spark_df
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y, name in zip(ra, rb, left.columns):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, ra, rb)
            else:
                if hasattr(x, "__float__") and hasattr(y, "__float__") and not isinstance(x, (str, bool)) and not isinstance(y, (str, bool)) and type(x) is not type(y):
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, ra, rb)
                else:
                    assert x == y, (name, ra, rb)
