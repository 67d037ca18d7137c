"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("ticks", "chart_responses", "listings", "position_updates", "watchlists",
          "strategy_params", "late_ticks", "session_charts")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols) -> list:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:19] == str(b)[:19]
    return a == b


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key, rel: float = 1e-9, limit: int = 5):
    """Differences between two results, matched by ``key``; [] when equal."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = {r[:len(key)]: r for r in rows(spark_pdf, key + [c for c in cols if c not in key])}
    b = {r[:len(key)]: r for r in rows(ref_pdf, key + [c for c in cols if c not in key])}
    out = []
    if len(a) != len(spark_pdf):
        out.append(f"spark has duplicate keys: {len(spark_pdf) - len(a)}")
    only_a = [k for k in a if k not in b]
    only_b = [k for k in b if k not in a]
    if only_a:
        out.append(f"{len(only_a)} keys only in spark, e.g. {only_a[:limit]}")
    if only_b:
        out.append(f"{len(only_b)} keys only in reference, e.g. {only_b[:limit]}")
    names = key + [c for c in cols if c not in key]
    bad = 0
    for k, ra in a.items():
        rb = b.get(k)
        if rb is None:
            continue
        for name, x, y in zip(names, ra, rb):
            if not _close(x, y, rel):
                bad += 1
                if bad <= limit:
                    out.append(f"{k} {name}: spark={x!r} reference={y!r}")
    if bad > limit:
        out.append(f"... {bad} differing values")
    return out
