"""Trade logs: replaying a long-only strategy over the aligned bars.

Each symbol is its own account.  Fills are at the signal bar's close with
no fees, and a bar carries at most one action: no exit on the entry bar and
no entry on the exit bar.  An open position is closed at the last close
('End of data').

Three presets share one pass:

* ``compound``    enter on (up15 or up60) and the EMA filter with all cash;
                  exit on target, stop, or down15 or down60.
* ``fixed_stake`` enter on up15 and up60 with a fixed stake; exit on an EMA
                  breach, target, stop, or down15 and down60.
* ``scale_in``    enter on up15 or (up60 and the EMA filter) with all cash;
                  while up60 and the filter hold, buy more with the cash
                  left and skip exits; otherwise exit on target, stop, or
                  down15 and down60.

Stops and targets are ``close -/+ atr_k * atr_14`` at entry, off when
``atr_k`` or the ATR is 0 or NULL; a profit fraction ``p`` caps the target
at ``close * (1 + p)``.  They test the close, inclusively.

Cash depends on every earlier trade, so the pass is sequential per symbol:
``applyInPandas`` grouped by symbol and batch of parameter sets, looping over the
batch inside the group.  A group is one symbol's bars (bounded by its time span).
A bar with close 0 opens nothing and adds nothing.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.session import ship_package

STRATEGIES = ("compound", "fixed_stake", "scale_in")

# Defaults of each preset: capital (cash or stake), atr_k, ema_col, profit_pct.
DEFAULTS = {
    "compound": {"capital": 300000.0, "atr_k": 2.0, "ema_col": None, "profit_pct": None},
    "fixed_stake": {"capital": 100000.0, "atr_k": 1.5, "ema_col": None, "profit_pct": 0.10},
    "scale_in": {"capital": 100000.0, "atr_k": 1.5, "ema_col": None, "profit_pct": 0.10},
}

ALIGNED_INPUT = ("symbol", "ts", "close", "atr_14", "up15", "down15", "up60", "down60",
                 "ema_50", "ema_50_60", "ema_100_60", "ema_200_60")

TRADE_COLUMNS = ("symbol", "entry_time", "exit_time", "entry_price", "exit_price", "qty",
                 "invest", "final_value", "pnl", "pnl_pct", "exit_reason")

TRADE_SCHEMA = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("entry_time", T.TimestampNTZType()),
    T.StructField("exit_time", T.TimestampNTZType()),
    T.StructField("entry_price", T.DoubleType()),
    T.StructField("exit_price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("invest", T.DoubleType()),
    T.StructField("final_value", T.DoubleType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("pnl_pct", T.DoubleType()),
    T.StructField("exit_reason", T.StringType()),
])

TAKE_PROFIT = "Take-profit"
STOP_LOSS = "Stop-loss ATR"
TREND_DOWN = "Supertrend down"
END_OF_DATA = "End of data"

# Parameter sets that one task replays for a symbol; more go to other tasks.
PARAM_BATCH = 16


def _present(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def _levels(close: float, atr, atr_k, p):
    stop = target = None
    if _present(atr_k) and atr_k != 0 and _present(atr) and atr != 0:
        stop = close - atr_k * atr
        target = close + atr_k * atr
    if _present(p):
        cap = close * (1 + p)
        target = cap if target is None else min(target, cap)
    return stop, target


def _trade(symbol, pid, entry_time, exit_time, qty, invest, exit_price, reason):
    final_value = qty * exit_price
    pnl = final_value - invest
    return (pid, symbol, entry_time, exit_time, invest / qty, exit_price, int(qty), invest,
            final_value, pnl, pnl / invest, reason)


def _flag(v) -> bool:
    return bool(v) if v is not None and v is not pd.NA else False


def run_strategy(strategy: str, bars: dict, params: dict, symbol: str) -> list:
    """Trades of one symbol under one parameter set (``bars`` holds lists)."""
    ts, close, atr = bars["ts"], bars["close"], bars["atr_14"]
    up15, down15, up60, down60 = bars["up15"], bars["down15"], bars["up60"], bars["down60"]
    pid = params.get("param_id")
    capital = float(params["capital"])
    atr_k, p = params.get("atr_k"), params.get("profit_pct")
    ema_col = params.get("ema_col")
    ema = bars[ema_col] if ema_col else None

    def ok(i):
        if ema is None:
            return True
        v = ema[i]
        return _present(v) and close[i] > v

    trades = []
    cash = capital
    qty = 0
    invest = 0.0
    entry_time = None
    stop = target = None
    n = len(close)
    for i in range(n):
        c = close[i]
        if qty == 0:
            if strategy == "compound":
                enter = (up15[i] or up60[i]) and ok(i)
            elif strategy == "fixed_stake":
                enter = up15[i] and up60[i]
            else:
                enter = up15[i] or (up60[i] and ok(i))
            if not enter or not c > 0:
                continue
            budget = capital if strategy == "fixed_stake" else cash
            q = math.floor(budget / c)
            if q <= 0:
                continue
            qty, invest, entry_time = q, q * c, ts[i]
            cash -= q * c
            stop, target = _levels(c, atr[i], atr_k, p)
            continue
        if strategy == "scale_in" and up60[i] and ok(i):
            q = math.floor(cash / c) if c > 0 else 0
            if q > 0:
                qty += q
                invest += q * c
                cash -= q * c
                stop, target = _levels(c, atr[i], atr_k, p)
            continue
        reason = None
        if strategy == "fixed_stake" and ema is not None and _present(ema[i]) and c < ema[i]:
            reason = f"EMA({ema_col}) cross"
        elif target is not None and c >= target:
            reason = TAKE_PROFIT
        elif stop is not None and c <= stop:
            reason = STOP_LOSS
        elif strategy == "compound" and (down15[i] or down60[i]):
            reason = TREND_DOWN
        elif strategy != "compound" and down15[i] and down60[i]:
            reason = TREND_DOWN
        if reason is None:
            continue
        trades.append(_trade(symbol, pid, entry_time, ts[i], qty, invest, c, reason))
        cash += qty * c
        qty, invest, entry_time, stop, target = 0, 0.0, None, None, None
    if qty > 0:
        trades.append(_trade(symbol, pid, entry_time, ts[n - 1], qty, invest, close[n - 1],
                             END_OF_DATA))
    return trades


def _as_lists(pdf: pd.DataFrame) -> dict:
    out = {"ts": list(pdf["ts"]), "close": pdf["close"].astype("float64").tolist()}
    for c in ("atr_14", "ema_50", "ema_50_60", "ema_100_60", "ema_200_60"):
        if c in pdf.columns:
            out[c] = pdf[c].astype("float64").tolist()
    for c in ("up15", "down15", "up60", "down60"):
        out[c] = [_flag(v) for v in pdf[c].tolist()]
    return out


def parameter_sets(strategy: str, params=None) -> list:
    """Normalise a parameter batch: a dict, a list of dicts, or None for the
    preset's defaults.  Missing keys take the preset's defaults."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    if params is None:
        params = [{}]
    elif isinstance(params, dict):
        params = [params]
    out = []
    for i, p in enumerate(params):
        full = {**DEFAULTS[strategy], **{k: v for k, v in p.items() if k in DEFAULTS[strategy]}}
        full["param_id"] = p.get("param_id", i)
        out.append(full)
    return out


def trades(aligned: DataFrame, strategy: str, params=None) -> DataFrame:
    """Trade log of ``strategy`` for every symbol of ``aligned`` and every
    parameter set of ``params``.  Output columns: ``TRADE_SCHEMA``.

    A symbol's bars are copied once per PARAM_BATCH sets, so a large grid
    is spread over more tasks than there are symbols."""
    sets = parameter_sets(strategy, params)
    batches = [sets[i:i + PARAM_BATCH] for i in range(0, len(sets), PARAM_BATCH)]
    cols = [c for c in ALIGNED_INPUT if c in aligned.columns]
    source = aligned.select(*cols, F.explode(F.sequence(F.lit(0), F.lit(max(len(batches) - 1, 0)))).alias("_batch"))

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable")
        symbol = pdf["symbol"].iloc[0]
        bars = _as_lists(pdf)
        rows = []
        for p in batches[key[1]] if batches else ():
            rows.extend(run_strategy(strategy, bars, p, symbol))
        return pd.DataFrame(rows, columns=TRADE_SCHEMA.fieldNames())

    ship_package(aligned.sparkSession)
    return source.groupBy("symbol", "_batch").applyInPandas(run, TRADE_SCHEMA)


def grid_params(strategy_params: DataFrame, grid: str) -> list:
    """Parameter rows of one grid of the strategy table, as dicts.

    The table is configuration: what the user asks to replay, not data.
    """
    rows = (strategy_params.where(F.col("grid") == grid)
            .select("param_id", "ema_col", "atr_k", "profit_pct", "capital").collect())
    return [r.asDict() for r in sorted(rows, key=lambda r: r["param_id"])]
