"""Resumable signal replay: live decisions that cost only the new bars.

The decision on a 15-minute bar depends on the whole history through its
recursive inputs (Supertrend and EMA of both timeframes) and the position.
After every decision the full recursive state is stored next to it, so a
later run can resume from the last state before the earliest bar that
changed instead of replaying the series from its start:

* appended bars resume from the newest state: work is proportional to the
  new bars;
* a late or revised bar resumes from the state just before it, so its
  decision and every later one are recomputed.

One state for each symbol and day is kept, the last of the day.

A decision waits for its hourly bar: one is expected for every hour in which
the symbol has 15-minute bars, unless a later hourly bar shows that it was skipped.

Events are taken in as-of order: by ``bar_end``, hourly bars before
15-minute bars on ties, which is exactly the backward as-of match on
``bar_end`` of the batch job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.prices import minutes
from candela.operators.bars import window_end, window_start
from candela.operators.scan import SUPERTREND_START, ema_series, supertrend_steps
from candela.session import ship_package

EMA_15 = (50,)
EMA_60 = (50, 100, 200)

#: The Supertrend state of a timeframe (see ``scan.supertrend_steps``) and its last close.
_SUPERTREND_FIELDS = ("n", "a", "up", "lo", "dir")
_SERIES_FIELDS = (*_SUPERTREND_FIELDS, "prev_close")

STATE_FIELDS = (
    [f"s15_{f}" for f in _SERIES_FIELDS] + [f"ema15_{s}" for s in EMA_15]
    + [f"s60_{f}" for f in _SERIES_FIELDS] + [f"ema60_{s}" for s in EMA_60]
    + ["match_ts", "long"])

_TYPES = {"n": T.LongType(), "dir": T.IntegerType(), "long": T.BooleanType(),
          "match_ts": T.TimestampNTZType()}


def _type(name: str):
    for suffix, t in _TYPES.items():
        if name == suffix or name.endswith("_" + suffix):
            return t
    return T.DoubleType()


STATE_SCHEMA = T.StructType([T.StructField(f, _type(f)) for f in STATE_FIELDS])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bar_end", T.TimestampNTZType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("status_before", T.StringType()),
    T.StructField("signal", T.StringType()),
    *STATE_SCHEMA.fields,
    T.StructField("last_of_day", T.BooleanType()),
])

#: What a resume point has besides the state: the bar it follows, the newest decided
#: bar, the end of that first bar's hour, and the end of the newest hourly bar before it.
POINT_FIELDS = ("resume_on", "decided_on", "hour_end", "hourly_upto")


def _none(v):
    return None if pd.isna(v) else v


def _states(bars: pd.DataFrame, prefix: str, ema_prefix: str, spans, point: dict) -> pd.DataFrame:
    """The recursive state of one timeframe: in row 0 that of ``point``, in row i that after the i-th bar."""
    first = {k: _none(point.get(f"{prefix}_{k}")) for k in _SERIES_FIELDS}
    start = tuple(first[k] for k in _SUPERTREND_FIELDS) if first["n"] else SUPERTREND_START
    high, low, close = (bars[c].astype("float64").reset_index(drop=True) for c in ("high", "low", "close"))
    before = close.shift(1)
    if len(bars) and first["prev_close"] is not None:
        before[0] = first["prev_close"]
    tr = np.fmax(high - low, np.fmax((high - before).abs(), (low - before).abs()))
    steps = supertrend_steps(zip(high.tolist(), low.tolist(), close.tolist(), tr.tolist()), state=start)
    out = pd.DataFrame([start, *steps], columns=[f"{prefix}_{k}" for k in _SUPERTREND_FIELDS])
    out = out.astype({f"{prefix}_n": "int64", f"{prefix}_dir": "Int32"})
    out[f"{prefix}_prev_close"] = [first["prev_close"], *close]
    for span in spans:
        name = f"{ema_prefix}_{span}"
        last = _none(point.get(name))
        out[name] = [last, *ema_series(close, span, last)]
    return out


def replay_symbol(symbol: str, events: pd.DataFrame, state: dict | None, ema_col: str | None) -> pd.DataFrame:
    """Decisions (with the state after each) for ``events`` of one symbol,
    resuming from ``state`` (None = the series start, FLAT)."""
    point = state or {}
    # As-of order: hourly bars come first on ties.
    events = events.sort_values(["bar_end", "timeframe"], ascending=[True, False], kind="stable")
    hourly = (events["timeframe"] == "60m").to_numpy()
    hours, bars = events[hourly], events[~hourly].reset_index(drop=True)
    seen = np.cumsum(hourly)[~hourly]  # hourly bars before each 15-minute bar
    s15 = _states(bars, "s15", "ema15", EMA_15, point).iloc[1:].reset_index(drop=True)
    s60 = _states(hours, "s60", "ema60", EMA_60, point).iloc[seen].reset_index(drop=True)
    match_ts = pd.Series([point.get("match_ts"), *hours["ts"]], dtype="datetime64[us]").iloc[seen].reset_index(drop=True)
    out = pd.concat([bars[["ts", "bar_end"]], bars["close"].astype("float64"), s15, s60], axis=1)
    up = (s15["s15_dir"] == 1).fillna(False) | (s60["s60_dir"] == 1).fillna(False)
    down = (s15["s15_dir"] == -1).fillna(False) | (s60["s60_dir"] == -1).fillna(False)
    if ema_col is not None:
        name = "ema15_50" if ema_col == "ema_50" else f"ema60_{ema_col.split('_')[1]}"
        up &= out["close"] > out[name].astype("float64")
    long, before, decided = bool(_none(point.get("long"))), [], []
    for buy, sell in zip(up, down):
        before.append(long)
        signal = "SELL" if long and sell else "BUY" if not long and buy else "HOLD"
        long = {"BUY": True, "SELL": False}.get(signal, long)
        decided.append(signal)
    days = bars["bar_end"].dt.date
    return out.assign(
        symbol=symbol, match_ts=match_ts, signal=decided, status_before=np.where(before, "LONG", "FLAT"),
        long=[*before[1:], long], last_of_day=days != days.shift(-1))


def hour_end(ts: Column) -> Column:
    """When the hourly bar that covers ``ts`` closes."""
    return window_end(window_start(ts, 60), 60)


def closed_events(events: pd.DataFrame, point: dict) -> pd.DataFrame:
    """The events before the first hour whose hourly bar is still to come.
    What has been decided before is not held back again."""
    hourly = events["timeframe"] == "60m"
    newest = max((t for t in (events["bar_end"][hourly].max(), point["hourly_upto"]) if not pd.isna(t)), default=None)
    if newest is None:  # nothing tells yet when the hourly bars begin
        return events[events["bar_end"] <= point["decided_on"]]
    hours = [*events["hour_end"][~hourly], point["hour_end"]]
    missing = min((t for t in hours if not pd.isna(t) and t > newest), default=None)
    if missing is None:
        return events
    return events[(events["bar_end"] < missing) | (events["bar_end"] <= point["decided_on"])]


def resume_replay(events: DataFrame, points: DataFrame, ema_col: str | None = None, wait: bool = True) -> DataFrame:
    """Replay every symbol of ``events`` from its row in ``points``.

    ``events``: bars (symbol, timeframe '15m'/'60m', ts, bar_end, high, low,
    close) after each symbol's resume point.  ``points``: one row per symbol,
    from ``resume_points``.  With ``wait``, decisions whose hourly bar is
    still to come are left out.  Grouped by symbol with ``cogroup``, so each
    task holds one symbol's new bars.
    """
    names = [f.name for f in OUTPUT_SCHEMA.fields]
    if ema_col is not None and ema_col not in ("ema_50", *[f"ema_{s}_60" for s in EMA_60]):
        raise ValueError(f"unknown EMA column {ema_col!r}")

    def run(ev: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        if ev.empty:
            return pd.DataFrame(columns=names)
        point = st.iloc[0].to_dict()
        state = None if pd.isna(point["resume_on"]) else point
        events = closed_events(ev, point) if wait else ev
        if not (events["timeframe"] == "15m").any():
            return pd.DataFrame(columns=names)
        return replay_symbol(ev["symbol"].iloc[0], events, state, ema_col)[names]

    ship_package(events.sparkSession)
    ev = events.select("symbol", "timeframe", "ts", "bar_end", "high", "low", "close", hour_end(F.col("ts")).alias("hour_end"))
    st = points.select("symbol", *POINT_FIELDS, *STATE_FIELDS)
    return ev.groupBy("symbol").cogroup(st.groupBy("symbol")).applyInPandas(run, OUTPUT_SCHEMA)


def resume_points(changed: DataFrame, state_log: DataFrame | None) -> DataFrame:
    """Per touched symbol, the stored state to resume from: the newest state
    whose bar ended before the earliest changed bar (none = start over).

    Columns: symbol, ``POINT_FIELDS`` (resume_on is NULL = from the start) and the state fields.
    """
    cut = changed.groupBy("symbol").agg(F.min("bar_end").alias("_cut"))
    if state_log is None:
        nothing = [T.StructField(f, T.TimestampNTZType()) for f in POINT_FIELDS] + STATE_SCHEMA.fields
        return cut.select("symbol", *[F.lit(None).cast(f.dataType).alias(f.name) for f in nothing])
    before = F.when(F.col("bar_end") < F.col("_cut"), F.col("bar_end"))
    newest = state_log.join(cut, "symbol").groupBy("symbol").agg(
        F.max_by(F.struct("bar_end", *STATE_FIELDS), before).alias("s"), F.max("bar_end").alias("decided_on"))
    resumed = F.col("s.bar_end")
    return (cut.join(newest, "symbol", "left")
            .select("symbol", resumed.alias("resume_on"), "decided_on",
                    hour_end(resumed - minutes(1)).alias("hour_end"),
                    window_end(F.col("s.match_ts"), 60).alias("hourly_upto"),
                    *[F.col(f"s.{f}").alias(f) for f in STATE_FIELDS]))
