"""As-of join, signal replay and trade rules on hand-built bars."""

import datetime as dt
import random

from pyspark.sql import functions as F

from candela.operators import reports, signals, trades
from candela.operators.joins import asof_join

T = dt.datetime
ALIGNED = ("symbol string, ts timestamp_ntz, close double, atr_14 double, up15 boolean, "
           "down15 boolean, up60 boolean, down60 boolean, ema_50 double, ema_50_60 double, "
           "ema_100_60 double, ema_200_60 double")


def test_asof_join_on_bar_end_and_on_ts(spark):
    h = spark.createDataFrame(
        [("000123", T(2024, 1, 2, 9), T(2024, 1, 2, 10), "A"),
         ("000123", T(2024, 1, 2, 10), T(2024, 1, 2, 11), "B")],
        "symbol string, ts timestamp_ntz, bar_end timestamp_ntz, tag string")
    q = spark.createDataFrame(
        [("000123", T(2024, 1, 2, 9, m), T(2024, 1, 2, 9, m) + dt.timedelta(minutes=15))
         for m in (0, 15, 30, 45)] + [("000123", T(2024, 1, 2, 10), T(2024, 1, 2, 10, 15))],
        "symbol string, ts timestamp_ntz, bar_end timestamp_ntz")
    on_end = asof_join(q, h, on="bar_end", right_cols=("tag",)).orderBy("ts")
    assert [r["tag_60"] for r in on_end.collect()] == [None, None, None, "A", "A"]
    on_ts = asof_join(q, h, on="ts", right_cols=("tag",)).orderBy("ts")
    assert [r["tag_60"] for r in on_ts.collect()] == ["A", "A", "A", "A", "B"]


# up15, up60 per bar of the worked example; "down" is the opposite flag.
WORKED = [(100, True, True), (110, True, True), (110, True, True), (105, False, True),
          (100, False, True), (96, False, False), (100, True, True)]


def worked_bars(spark):
    rows = [("000123", T(2024, 1, 2, 9) + dt.timedelta(minutes=15 * i), float(c), 5.0,
             u15, not u15, u60, not u60, None, None, None, None)
            for i, (c, u15, u60) in enumerate(WORKED)]
    return spark.createDataFrame(rows, ALIGNED)


def run(spark, strategy):
    params = {"capital": 1000.0, "atr_k": 2.0, "ema_col": None, "profit_pct": None}
    return trades.trades(worked_bars(spark), strategy, params).orderBy("entry_time").collect()


def test_signal_history_worked_example(spark):
    got = signals.signal_history(worked_bars(spark)).orderBy("ts").collect()
    assert [r["signal"] for r in got] == ["BUY", "HOLD", "HOLD", "SELL", "BUY", "SELL", "BUY"]
    assert got[0]["status_before"] == "FLAT" and got[1]["status_before"] == "LONG"


def test_compound_worked_example(spark):
    t = run(spark, "compound")
    assert [r["qty"] for r in t] == [10, 10, 10, 10]
    assert [r["pnl"] for r in t] == [100.0, -50.0, -40.0, 0.0]
    assert [r["exit_reason"] for r in t] == ["Take-profit", "Supertrend down", "Supertrend down",
                                             "End of data"]
    assert 1000 + sum(r["pnl"] for r in t) == 1010


def test_fixed_stake_worked_example(spark):
    t = run(spark, "fixed_stake")
    assert [(r["qty"], r["pnl"], r["exit_reason"]) for r in t] == [
        (10, 100.0, "Take-profit"), (9, -90.0, "Stop-loss ATR"), (10, 0.0, "End of data")]
    assert sum(r["pnl"] for r in t) / sum(r["invest"] for r in t) == 10 / 2990


def test_scale_in_worked_example(spark):
    t = run(spark, "scale_in")
    assert [(r["qty"], r["pnl"], r["exit_reason"]) for r in t] == [
        (10, -40.0, "Supertrend down"), (9, 0.0, "End of data")]
    assert 1000 + sum(r["pnl"] for r in t) == 960


def test_budget_below_price_gives_no_trades_but_keeps_symbol(spark):
    bars = worked_bars(spark)
    t = trades.trades(bars, "compound", {"capital": 50.0})
    bal = reports.symbol_balances(t, bars.select("symbol").distinct(), 50.0).collect()
    assert t.count() == 0
    assert [(r["final_cash"], r["trades"]) for r in bal] == [(50.0, 0)]


def step_by_step(b, s):
    long, out = False, []
    for bi, si in zip(b, s):
        if not long and bi:
            out.append("BUY")
            long = True
        elif long and si:
            out.append("SELL")
            long = False
        else:
            out.append("HOLD")
    return out


def test_signal_history_equals_step_by_step_rule(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for k in range(40):
        sym = f"{k:06d}"
        n = rng.randint(1, 30)
        flags = [(rng.random() < .5, rng.random() < .5, rng.random() < .5, rng.random() < .5)
                 for _ in range(n)]
        for i, (u15, d15, u60, d60) in enumerate(flags):
            rows.append((sym, T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 1.0, 1.0,
                         u15, d15, u60, d60, None, None, None, None))
        expected[sym] = step_by_step([f[0] or f[2] for f in flags], [f[1] or f[3] for f in flags])
    df = spark.createDataFrame(rows, ALIGNED)
    got = {}
    for r in signals.signal_history(df).orderBy("symbol", "ts").collect():
        got.setdefault(r["symbol"], []).append(r["signal"])
    assert got == expected


def test_trades_never_overlap(spark):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        u15, u60 = rng.random() < .5, rng.random() < .5
        rows.append(("000123", T(2024, 1, 2) + dt.timedelta(minutes=15 * i),
                     float(100 + rng.randint(-5, 5)), 2.0, u15, not u15, u60, not u60,
                     None, None, None, None))
    bars = spark.createDataFrame(rows, ALIGNED)
    for strategy in trades.STRATEGIES:
        t = trades.trades(bars, strategy, {"capital": 10000.0}).orderBy("entry_time").collect()
        for a, b in zip(t, t[1:]):
            assert a["exit_time"] < b["entry_time"]
        assert all(r["entry_time"] <= r["exit_time"] for r in t)


def test_parameter_batch_equals_single_runs(spark):
    bars = worked_bars(spark)
    batch = [{"param_id": 1, "atr_k": 1.0, "capital": 1000.0},
             {"param_id": 2, "atr_k": 2.0, "profit_pct": 0.05, "capital": 1000.0}]
    together = trades.trades(bars, "fixed_stake", batch)
    for p in batch:
        alone = trades.trades(bars, "fixed_stake", p).drop("param_id").orderBy("entry_time")
        part = together.where(F.col("param_id") == p["param_id"]).drop("param_id").orderBy("entry_time")
        assert alone.collect() == part.collect()


def test_asof_join_equals_merge_asof(spark, data_root):
    import os

    import pandas as pd

    from candela.plans import jobs
    root = os.path.join(data_root, "sf0.01")
    bars = jobs.minute_bars(spark, root)
    got = jobs.align(bars).toPandas()
    from candela.plans import features as fs
    f15 = fs.features_15min(jobs._tf(bars, "15m")).select("symbol", "ts", "bar_end").toPandas()
    f60 = fs.features_60min(jobs._tf(bars, "60m")).select(
        "symbol", "ts", "bar_end", "ema_100").toPandas()
    want = pd.merge_asof(f15.sort_values("bar_end"),
                         f60.rename(columns={"ts": "match_ts", "ema_100": "ema_100_60"})
                            .sort_values("bar_end"),
                         on="bar_end", by="symbol", direction="backward", allow_exact_matches=True)
    a = got.set_index(["symbol", "ts"]).sort_index()
    b = want.set_index(["symbol", "ts"]).sort_index()
    assert len(a) == len(b)
    assert (a["match_ts"].isna() == b["match_ts"].isna()).all()
    both = a["match_ts"].notna()
    assert (a.loc[both, "match_ts"] == b.loc[both, "match_ts"]).all()
    assert ((a["ema_100_60"] - b["ema_100_60"]).abs().fillna(0) < 1e-9).all()


def test_a_close_of_zero_opens_nothing():
    from candela.operators.trades import DEFAULTS, run_strategy
    yes, no = [True] * 4, [False] * 4
    bars = {"ts": [1, 2, 3, 4], "close": [0.0, 10.0, 0.0, 10.0], "atr_14": [1.0] * 4, "up15": yes, "up60": yes,
            "down15": no, "down60": no}
    for strategy, params in DEFAULTS.items():
        log = run_strategy(strategy, bars, {**params, "param_id": 0}, "A")
        assert log and log[0][2] == 2
