"""Streams split into micro-batches and restarted equal a single run."""

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators.bars import bars_from_prints
from candela.streaming import jobs as S
from compare import diff


def split_by_arrival(spark, src, folder, order_col, parts=4):
    """Write the table as ``parts`` files in arrival order; returns the files."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def stage(files, upto, watched):
    os.makedirs(watched, exist_ok=True)
    for path in files[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(watched, f"{os.path.basename(path)}-{name}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(path, name), target)


def flat_then_rising(minutes, symbols=3, days=6):
    """Made-up bars of symbols whose prices stay the same for half of the time, then rise.
    At these prices ``(1 - a) * x + a * x`` is less than ``x`` for the 100-bar EMA."""
    import datetime as dt
    rows = []
    for n in range(symbols):
        for i in range(days * (390 // minutes)):
            day, slot = divmod(i, 390 // minutes)
            start = dt.datetime(2025, 6, 2 + day, 9) + dt.timedelta(minutes=minutes * slot)
            close = (39 + 7 * n) / 7 + max(day - days // 2, 0)
            rows.append((f"S{n}", f"{minutes}m", start, start + dt.timedelta(minutes=minutes), close, close, close, close, 1.0))
    return rows


def test_resumed_signals_on_flat_prices_equal_the_batch(spark):
    from candela.operators.signals import EMA_COLUMNS, signal_history
    from candela.plans.jobs import align
    from candela.sources.charts import BAR_SCHEMA
    from candela.streaming.resumable import replay_symbol
    bars = spark.createDataFrame(flat_then_rising(15) + flat_then_rising(60), BAR_SCHEMA)
    events, aligned = bars.toPandas(), align(bars).persist()
    for ema_col in (None, *EMA_COLUMNS):
        made = []
        for symbol, mine in events.groupby("symbol"):
            state = None
            for _, day in mine.groupby(mine["bar_end"].dt.date):  # each day goes on from the last one's state
                made.append(replay_symbol(symbol, day, state, ema_col))
                state = made[-1].iloc[-1].to_dict()
        want = signal_history(aligned, ema_col).toPandas()
        assert set(want["signal"]) == {"BUY", "HOLD"}
        assert not diff(pd.concat([m[list(want.columns)] for m in made]), want, ["symbol", "ts"])


def test_a_trade_date_opens_few_files_after_many_batches(spark, scratch, monkeypatch):
    import datetime as dt

    from candela.streaming import prints
    monkeypatch.setattr(prints, "MERGE_AFTER", 4)
    store, opened, date = prints.PrintStore(os.path.join(scratch, "prints")), [], dt.date(2025, 6, 9)
    at = dt.datetime(2025, 6, 9, 10)
    for n in range(20):  # every batch repeats a print of the one before, and the last batch is tried twice
        rows = [("A", seq, at, 1.0, 1.0, "B", at) for seq in (n, n + 1)]
        batch = spark.createDataFrame(rows, "symbol string, seq long, ts timestamp_ntz, price double, size double, "
                                            "side string, received_at timestamp_ntz").coalesce(1)
        for _ in range(2 if n == 19 else 1):
            assert sorted(r.seq for r in store.add(batch, n).collect()) == ([0, 1] if n == 0 else [n + 1])
        opened.append(len(store.read(spark, [date]).inputFiles()))
    assert sorted(r.seq for r in store.read(spark).collect()) == list(range(21))
    assert max(opened[10:]) <= max(opened[:10]) <= 6


def feed(spark, folder, batches):
    """Made-up prints, one file per micro-batch: (seq, trade time, price, arrival) of one symbol."""
    import datetime as dt
    at = lambda text: dt.datetime.fromisoformat(f"2025-06-{text}")
    files = []
    for k, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{k:03d}")
        spark.createDataFrame([("A", s, at(t), p, 1.0, "B", at(r)) for s, t, p, r in rows],
                              "symbol string, seq long, ts timestamp_ntz, price double, size double, side string, "
                              "received_at timestamp_ntz").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_bars_are_added_up_without_sorting_prints(spark):
    # Made-up prints: equal times told apart by seq, one too late for its quarter only, one too late for both.
    rows = [("A", 5, "09:01:00", 10.0, "09:01:00"), ("A", -3, "09:01:00", 11.0, "09:01:00"), ("A", 9, "09:14:59", 12.0, "09:15:30"),
            ("A", 10, "09:14:59", 13.0, "09:15:31"), ("A", 11, "09:20:00", 14.0, "10:00:31"), ("A", 12, "15:29:00", 15.0, "15:30:31")]
    prints = spark.createDataFrame(rows, "symbol string, seq long, t string, price double, r string").selectExpr(
        "symbol", "seq", "price", "1D AS size", "CAST('2025-06-02 ' || t AS timestamp_ntz) AS ts",
        "CAST('2025-06-02 ' || r AS timestamp_ntz) AS received_at")
    bars = S._on_time_bars(prints, F.expr("INTERVAL 30 SECOND"))
    assert "SortAggregate" not in bars._jdf.queryExecution().executedPlan().toString()
    assert sorted((b.timeframe, b.ts.hour, b.open, b.high, b.low, b.close, b.volume) for b in bars.collect()) == [
        ("15m", 9, 11.0, 12.0, 10.0, 12.0, 3.0), ("60m", 9, 11.0, 13.0, 10.0, 13.0, 4.0)]
    assert "SortAggregate" not in bars_from_prints(prints)._jdf.queryExecution().executedPlan().toString()
