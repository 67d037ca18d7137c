"""Recursive indicators: EMA, MACD and Supertrend.

Each value depends on the previous one over the whole series, which no
window frame can express exactly, so these run as one ordered pass per
series inside ``applyInPandas``.  The pass is placed after the native
windows of a feature set: both need the data clustered by series, so the
plan has a single exchange.  One series of bars is bounded by its time span
(years of bars, not the size of the table), so a group always fits a task.

Jobs that continue a series from a stored state use the same functions, so
they get the same values bit for bit.  The recurrences:

* EMA(span s): ``a = 2/(s+1)``; ``e[1] = x[1]``; ``e[t] = (1-a)*e[t-1] + a*x[t]``,
  and exactly ``e[t-1]`` where ``x[t]`` equals it.
* MACD(12, 26, 9): line = EMA12 - EMA26, signal = EMA9 of the line,
  histogram = line - signal.
* Supertrend(n=14, m=3) over a Wilder-smoothed true range: rows 1..n are
  NULL; on row n+1 the average is the mean of tr over rows 2..n+1 and the
  direction is +1; later ``a = ((n-1)*a[t-1] + tr[t]) / n``.  Basic bands are
  ``(high+low)/2 +/- m*a``.  The direction turns +1 when close breaks above
  the previous upper band, -1 below the previous lower band; otherwise it
  is kept and the band on its side only tightens.  The line is the lower
  band in an up-trend and the upper band in a down-trend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candela import SERIES_KEYS
from candela.session import ship_package

# Every EMA span the feature sets use.
EMA_SPANS = (5, 12, 20, 26, 34, 50, 55, 60, 100, 200)


def ema_series(x: pd.Series, span: int, before: float | None = None) -> pd.Series:
    """The EMA of ``x``, continued from ``before``, the value just ahead of it, if there is one."""
    if before is None:
        return x.ewm(span=span, adjust=False).mean()
    return pd.concat([pd.Series([before]), x]).ewm(span=span, adjust=False).mean().iloc[1:]


def macd_series(close: pd.Series, fast: int = 12, slow: int = 26, signal: int = 9):
    line = ema_series(close, fast) - ema_series(close, slow)
    sig = ema_series(line, signal)
    return line, sig, line - sig


#: Supertrend before the first bar: bars seen, average true range (their sum while it warms
#: up), upper and lower band, direction.
SUPERTREND_START = (0, 0.0, None, None, None)


def supertrend_steps(bars, n: int = 14, mult: float = 3.0, state: tuple = SUPERTREND_START):
    """The state after each of ``bars`` (high, low, close, true range), continued from ``state``."""
    seen, a, up, lo, d = state
    for high, low, close, tr in bars:
        seen += 1
        if seen > n + 1:
            a = ((n - 1) * a + tr) / n
            hl = (high + low) / 2.0
            basic_up, basic_lo = hl + mult * a, hl - mult * a
            if close > up:
                d, up, lo = 1, basic_up, basic_lo
            elif close < lo:
                d, up, lo = -1, basic_up, basic_lo
            elif d == 1:
                up, lo = basic_up, max(basic_lo, lo)
            else:
                up, lo = min(basic_up, up), basic_lo
        elif seen > 1:
            a += tr
            if seen == n + 1:
                a = a / n
                hl = (high + low) / 2.0
                up, lo, d = hl + mult * a, hl - mult * a, 1
        yield seen, a, up, lo, d


def supertrend_series(high, low, close, tr, n: int = 14, mult: float = 3.0):
    """Line, direction, upper and lower band of a whole series; warm-up rows are None."""
    states = list(supertrend_steps(zip(high, low, close, tr), n, mult))
    upper, lower, direction = ([s[k] for s in states] for k in (2, 3, 4))
    return [lo if d == 1 else up for up, lo, d in zip(upper, lower, direction)], direction, upper, lower


@dataclass
class ScanSpec:
    """Which recursive indicators to compute in one pass."""

    ema_spans: tuple = ()
    macd: bool = False
    supertrend: bool = False
    supertrend_length: int = 14
    supertrend_multiplier: float = 3.0
    keys: tuple = SERIES_KEYS

    def output_fields(self) -> list:
        fields = [T.StructField(f"ema_{s}", T.DoubleType()) for s in self.ema_spans]
        if self.macd:
            fields += [T.StructField(c, T.DoubleType()) for c in ("macd", "macd_signal", "macd_hist")]
        if self.supertrend:
            fields += [T.StructField("supertrend", T.DoubleType()),
                       T.StructField("direction", T.IntegerType()),
                       T.StructField("st_upper", T.DoubleType()),
                       T.StructField("st_lower", T.DoubleType())]
        return fields


def _nullable(values: list, dtype) -> pd.Series:
    if dtype == "int":
        return pd.Series(values, dtype="Int32")
    return pd.Series([np.nan if v is None else v for v in values], dtype="float64")


def _compute(pdf: pd.DataFrame, spec: ScanSpec) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    for s in spec.ema_spans:
        pdf[f"ema_{s}"] = ema_series(close, s)
    if spec.macd:
        line, sig, hist = macd_series(close)
        pdf["macd"], pdf["macd_signal"], pdf["macd_hist"] = line, sig, hist
    if spec.supertrend:
        bars = [pdf[c].astype("float64").tolist() for c in ("high", "low", "close", "tr")]
        line, direction, upper, lower = supertrend_series(*bars, spec.supertrend_length, spec.supertrend_multiplier)
        pdf["supertrend"] = _nullable(line, "float")
        pdf["direction"] = _nullable(direction, "int")
        pdf["st_upper"] = _nullable(upper, "float")
        pdf["st_lower"] = _nullable(lower, "float")
    return pdf


def recursive_indicators(df: DataFrame, spec: ScanSpec, keep_only=None) -> DataFrame:
    """Add the recursive indicators of ``spec`` to every series of ``df``.

    Supertrend needs a ``tr`` column (see ``indicators.true_range``).  All
    input columns are passed through unchanged, or only those in
    ``keep_only``: fewer columns then go through Python.
    """
    new = spec.output_fields()
    new_names = {f.name for f in new}
    keep = [f for f in df.schema.fields if f.name not in new_names]
    if keep_only is not None:
        wanted = {*spec.keys, "ts", "bar_end", *keep_only}
        inputs = wanted | {"close", *(("high", "low", "tr") if spec.supertrend else ())}
        source = df.select(*[f.name for f in keep if f.name in inputs])
        keep = [f for f in keep if f.name in wanted]
    else:
        source = df.select(*[f.name for f in keep])
    schema = T.StructType(keep + new)
    out_cols = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute(pdf, spec)[out_cols]

    ship_package(df.sparkSession)
    return source.groupBy(*spec.keys).applyInPandas(run, schema)
