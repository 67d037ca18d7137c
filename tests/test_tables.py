"""Table-level laws: appending bars, merging positions, CSV round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from candela.operators import signals
from candela.plans import features as fs
from candela.plans import jobs
from candela.sources import exports, positions
from candela.sources.tables import read_table
from compare import diff


def test_appending_bars_never_changes_earlier_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    bars = jobs.minute_bars(spark, root)
    cut = bars.agg(F.max("ts")).first()[0] - dt.timedelta(days=3)
    early = bars.where(F.col("ts") <= F.lit(cut))
    full_f = fs.features_15min(jobs._tf(bars, "15m"), keep_bar_end=False)
    part_f = fs.features_15min(jobs._tf(early, "15m"), keep_bar_end=False)
    a = full_f.where(F.col("ts") <= F.lit(cut)).toPandas()
    b = part_f.toPandas()
    problems = diff(a, b, ["symbol", "timeframe", "ts"])
    assert not problems, "\n".join(problems)
    full_s = signals.signal_history(jobs.align(bars)).where(F.col("ts") <= F.lit(cut)).toPandas()
    part_s = signals.signal_history(jobs.align(early)).toPandas()
    problems = diff(full_s, part_s, ["symbol", "ts"])
    assert not problems, "\n".join(problems)


def test_position_merge_is_idempotent_and_order_free(spark, data_root):
    updates = read_table(spark, os.path.join(data_root, "odd"), "position_updates")
    once = positions.current_positions(updates)
    again = positions.current_positions(updates, current=once)
    older_first = updates.orderBy(F.col("update_id").desc())
    replayed = positions.current_positions(older_first, current=once)
    key = ["account_id", "symbol"]
    assert not diff(again.toPandas(), once.toPandas(), key)
    assert not diff(replayed.toPandas(), once.toPandas(), key)


def test_old_update_never_overrides_newer(spark):
    schema = ("update_id bigint, account_id bigint, symbol string, in_position boolean, qty bigint, "
              "avg_price double, updated_at timestamp_ntz, source string")
    t = dt.datetime(2025, 6, 2, 10)
    newer = spark.createDataFrame([(2, 7, "000123", False, 0, None, t, "live")], schema)
    older = spark.createDataFrame([(1, 7, " 000123", True, 5, 100.0, t - dt.timedelta(hours=1),
                                    "restore")], schema)
    cur = positions.current_positions(newer)
    merged = positions.current_positions(older, current=cur).collect()
    assert [(r["symbol"], r["in_position"], r["update_id"]) for r in merged] == [("000123", False, 2)]


def test_csv_round_trip_keeps_codes_and_nulls(spark, scratch):
    schema = "symbol string, ts timestamp_ntz, close double, direction int, up boolean"
    rows = [("000123", dt.datetime(2025, 6, 2, 9, 15), 70100.0, None, False),
            ("000123_NX", dt.datetime(2025, 6, 2, 9, 0), None, -1, True),
            ("000123", dt.datetime(2025, 6, 2, 9, 0), 70000.5, 1, True)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    exports.write_csv_by_symbol(df, path)
    assert sorted(os.listdir(path))[-2:] == ["symbol=000123", "symbol=000123_NX"]
    back = exports.read_csv_by_symbol(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    files = [f for f in os.listdir(os.path.join(path, "symbol=000123")) if f.endswith(".csv")]
    with open(os.path.join(path, "symbol=000123", files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("ts,") and "09:00" in lines[1] and "09:15" in lines[2]


def test_price_quantiles_within_rank_error(spark, data_root):
    from compare import duck
    root = os.path.join(data_root, "sf0.01")
    got = jobs.approx_price_quantiles(spark, root).toPandas()
    prints = duck(root, """
        SELECT symbol, CAST(ts AS DATE) AS trade_date, price FROM (
            SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at) AS rn
            FROM ticks WHERE price > 0 AND size > 0) WHERE rn = 1""")
    prints["trade_date"] = prints["trade_date"].dt.date
    groups = {k: g["price"].to_numpy() for k, g in prints.groupby(["symbol", "trade_date"])}
    assert len(groups) == len(got)
    for row in got.itertuples():
        values = groups[(row.symbol, row.trade_date)]
        n = len(values)
        assert row.prints == n
        for q, p in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values <= p).sum() >= q * n - 0.01 * n
            assert (values < p).sum() <= q * n + 0.01 * n
        assert row.p05 <= row.p50 <= row.p95


def test_walk_forward_equals_brute_force(spark, data_root):
    import pandas as pd

    from candela.operators import trades as T
    root = os.path.join(data_root, "sf0.01")
    got = jobs.walk_forward_grid(spark, root).toPandas()
    params = jobs._params(spark, root, "fixed_stake")
    aligned = jobs.aligned_frame(spark, root)
    tr = T.trades(aligned, "fixed_stake", params).toPandas()
    bars = aligned.select("symbol", "ts").toPandas()

    def week(ts):
        ts = pd.Timestamp(ts)
        return (ts - pd.Timedelta(days=ts.weekday())).date()

    tr["week"], tr["closed"] = tr["entry_time"].map(week), tr["exit_time"].map(week)
    expected = {}
    for symbol, weeks in bars.groupby("symbol")["ts"]:
        for w in sorted({week(t) for t in weeks}):
            best = None
            for p in params:
                past = tr[(tr.symbol == symbol) & (tr.param_id == p["param_id"]) & (tr.closed < w)]
                ret = past.pnl.sum() / past.invest.sum() if len(past) else 0.0
                cand = (-ret, p["param_id"], len(past))
                best = cand if best is None or cand < best else best
            any_history = any(len(tr[(tr.symbol == symbol) & (tr.param_id == p["param_id"])
                                     & (tr.closed < w)]) for p in params)
            if not any_history:
                continue
            pid = best[1]
            now = tr[(tr.symbol == symbol) & (tr.param_id == pid) & (tr.week == w)]
            expected[(symbol, w)] = (pid, len(now), round(now.pnl.sum(), 6))
    actual = {(r.symbol, r.week): (r.param_id, r.test_trades, round(r.test_pnl, 6))
              for r in got.itertuples()}
    assert actual == expected


def test_staged_rejects_equal_the_reject_report(spark, data_root):
    from candela.sources import charts
    root = os.path.join(data_root, "odd")
    responses = read_table(spark, root, "chart_responses")
    staged = charts.rejects_from_staged(charts.staged_responses(responses)) \
        .dropDuplicates(["response_id"]).toPandas()
    report = jobs.reject_bad_series(spark, root).toPandas()
    problems = diff(staged[report.columns], report, ["response_id"])
    assert not problems, "\n".join(problems)


def test_rebound_condition_counts_equal_brute_force(spark, data_root):
    from candela.operators import screens
    root = os.path.join(data_root, "sf0.01")
    minute = jobs.pullback_minute_features(spark, root)
    got = {r["symbol"]: (r["bars"], r["below_high"], r["below_mid"], r["above_ema5"],
                         r["heavy_volume"])
           for r in screens.rebound_condition_counts(minute).collect()}
    pdf = minute.where(F.col("timeframe") == "15m").toPandas()
    want = {}
    for symbol, g in pdf.groupby("symbol"):
        want[symbol] = (len(g), int((g.pullback < 0).sum()), int((g.close <= g.bb_mid).sum()),
                        int((g.close > g.ema_5).sum()), int((g.volume > 1.5 * g.vol_ma20).sum()))
    assert got == want


def test_equity_curve_ends_at_the_portfolio_total(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    days = jobs.daily_equity_curve(spark, root).orderBy("trade_date").collect()
    total = jobs.portfolio_totals(spark, root).first().asDict()
    assert all(d.drawdown <= 0 and d.peak >= d.equity for d in days) and any(d.open_trades for d in days)
    assert days[-1].open_trades == 0 and abs(days[-1].equity - total["final_total"]) < 1e-3


def test_equity_of_an_open_trade(spark):
    import datetime as dt

    from candela.operators import reports
    day = lambda d: dt.datetime(2025, 6, d, 10)
    bars = spark.createDataFrame([("A", day(2), 10.0), ("B", day(2), 5.0), ("B", day(3), 5.0), ("A", day(4), 12.0)],
                                 "symbol string, ts timestamp_ntz, close double")
    log = spark.createDataFrame([("A", day(2), day(4), 9.0, 3, 9.0)], "symbol string, entry_time timestamp_ntz, "
                                "exit_time timestamp_ntz, entry_price double, qty long, pnl double")
    got = [(d.equity, d.open_trades, d.peak) for d in reports.equity_curve(log, bars, 100.0).orderBy("trade_date").collect()]
    assert got == [(203.0, 1, 203.0), (203.0, 1, 203.0), (209.0, 0, 209.0)]


def test_five_minute_bars_combine_to_fifteen(spark, data_root):
    from candela.operators import bars as B
    root = os.path.join(data_root, "sf0.001")
    out = jobs.five_minute_pullback_run(spark, root)
    names = ["symbol", "ts", "open", "high", "low", "close", "volume"]
    combined = B.combine_bars(out.withColumn("timeframe", F.lit("5m")), 15, "15m").select(*names)
    want = jobs.bars_from_ticks(spark, root).where("timeframe = '15m'").select(*names)
    assert not diff(combined.toPandas(), want.toPandas(), ["symbol", "ts"])
    assert out.where("rebound").count() > 0


def test_feed_and_broker_bars_side_by_side(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = jobs.tick_bars_reconcile(spark, root).toPandas()
    feed = jobs.bars_from_ticks(spark, root).where("timeframe = '15m'").count()
    assert not out.duplicated(["symbol", "ts"]).any()
    assert (out.status != "broker_only").sum() == feed and {"equal", "volume"} <= set(out.status)


def test_positions_last_from_cycle_to_cycle(spark, data_root, scratch):
    import datetime as dt
    root, places = os.path.join(data_root, "sf0.01"), (f"{scratch}/positions", f"{scratch}/log")
    first = jobs.live_signal_batch(spark, root, *places, dt.datetime(2025, 6, 28, 9)).collect()
    second = jobs.live_signal_batch(spark, root, *places, dt.datetime(2025, 6, 28, 9, 15)).collect()
    before = {(r.watchlist_id, r.symbol): r.signal for r in first}
    assert "BUY" in before.values() and len(first) == len(second)
    assert all(r.status_before == "LONG" for r in second if before[r.watchlist_id, r.symbol] == "BUY")
    assert spark.read.parquet(places[1]).count() == 2 * len(first)
