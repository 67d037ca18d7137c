"""The first bar that reaches a price level, for many levels of a series at once.

A search skips whole blocks of bars whose highest and lowest close lie between its levels, large
blocks first, so it looks at about log n blocks of n bars and never pairs levels with bars.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.trades import END_OF_DATA, STOP_LOSS, TAKE_PROFIT
from candela.session import ship_package

#: Levels of one symbol that a task searches for.
LEVELS_PER_TASK = 100_000


def first_reached(close: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each search, the first place from ``start`` on where ``close`` is at most
    ``low`` or at least ``high``; the number of bars if there is none."""
    n, at = len(close), start.copy()
    highest, lowest = [close], [close]
    while 1 << len(highest) <= n:
        half = 1 << (len(highest) - 1)
        highest.append(np.maximum(highest[-1][:-half], highest[-1][half:]))
        lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))
    for k in reversed(range(len(highest))):
        fits = at + (1 << k) <= n
        block = np.where(fits, at, 0)
        at = at + ((fits & (highest[k][block] < high) & (lowest[k][block] > low)) << k)
    return at


def entry_outcomes(aligned: DataFrame, atr_multiples: list[float]) -> DataFrame:
    """What a long entry at every bar in an up-trend would have come to, for each ATR multiple.

    ``aligned`` has each symbol's bars with symbol, ts, close, atr_14, up15 and up60.  The exit is the first
    later close at the target or stop, one multiple of the entry's ATR away, or else the last bar.
    A group holds one symbol's bars, which its time span bounds.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        close, atr = pdf["close"].to_numpy("float64"), pdf["atr_14"].to_numpy("float64")
        entry = np.flatnonzero((pdf["up15"] | pdf["up60"]).to_numpy(bool) & (close > 0) & (atr > 0))
        out = []
        for k in atr_multiples:
            stop, target = close[entry] - k * atr[entry], close[entry] + k * atr[entry]
            exit_ = first_reached(close, entry + 1, stop, target)
            ended = exit_ == len(close)
            exit_ = np.where(ended, len(close) - 1, exit_)
            reason = np.where(ended, END_OF_DATA, np.where(close[exit_] >= target, TAKE_PROFIT, STOP_LOSS))
            out.append(pd.DataFrame({
                "symbol": pdf["symbol"].to_numpy()[entry], "ts": pdf["ts"].to_numpy()[entry], "atr_k": k,
                "both_up": (pdf["up15"] & pdf["up60"]).to_numpy(bool)[entry], "exit_time": pdf["ts"].to_numpy()[exit_],
                "exit_price": close[exit_], "exit_reason": reason, "bars_held": exit_ - entry,
                "ret": close[exit_] / close[entry] - 1}))
        return pd.concat(out)

    schema = ("symbol string, ts timestamp_ntz, atr_k double, both_up boolean, exit_time timestamp_ntz, exit_price double, "
              "exit_reason string, bars_held bigint, ret double")
    rows = aligned.select("symbol", "ts", "close", "atr_14", "up15", "up60")
    if not atr_multiples:
        return rows.sparkSession.createDataFrame([], schema)
    ship_package(aligned.sparkSession)
    return rows.groupBy("symbol").applyInPandas(run, schema)


def first_exits(watches: DataFrame, bars: DataFrame) -> DataFrame:
    """The first bar of each watch that closes at its stop or target.

    ``watches`` has update_id, account_id, symbol, updated_at, until, stop and target; a watch covers the
    bars that end after ``updated_at`` and not after ``until`` (null: no end).  A symbol with many watches is
    split over tasks, each with all of its bars.
    """
    columns = ["update_id", "account_id", "symbol", "ts", "bar_end", "close", "stop", "target", "reason"]

    def run(levels: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        if levels.empty or series.empty:
            return pd.DataFrame(columns=columns)
        series = series.sort_values("ts", kind="stable").reset_index(drop=True)
        close, ends = series["close"].to_numpy("float64"), series["bar_end"].to_numpy()
        start = np.searchsorted(ends, levels["updated_at"].to_numpy(), side="right")
        at = first_reached(close, start, levels["stop"].to_numpy("float64"), levels["target"].to_numpy("float64"))
        until = levels["until"].to_numpy()
        found = at < len(close)
        found[found] = pd.isna(until[found]) | (ends[at[found]] <= until[found])
        hits = series.iloc[at[found]][["ts", "bar_end", "close"]].reset_index(drop=True)
        out = pd.concat([levels[found].drop(columns="part").reset_index(drop=True), hits], axis=1)
        return out.assign(reason=np.where(out["close"] >= out["target"], TAKE_PROFIT, STOP_LOSS))[columns]

    ship_package(watches.sparkSession)
    parts = watches.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / LEVELS_PER_TASK).cast("int").alias("parts"))
    left = watches.join(parts, "symbol").withColumn("part", F.pmod(F.xxhash64("update_id"), "parts").cast("int"))
    right = bars.select("symbol", "ts", "bar_end", "close").join(parts, "symbol").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return left.drop("parts").groupBy("symbol", "part").cogroup(right.drop("parts").groupBy("symbol", "part")).applyInPandas(
        run, "update_id long, account_id long, symbol string, ts timestamp_ntz, bar_end timestamp_ntz, close double, "
             "stop double, target double, reason string")
