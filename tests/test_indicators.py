"""Indicators on small hand-built series with worked answers."""

import datetime as dt

from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators.scan import ScanSpec, recursive_indicators, supertrend_series

SCHEMA = ("symbol string, timeframe string, ts timestamp_ntz, open double, high double, "
          "low double, close double, volume double")


def bars(spark, rows, symbol="000123"):
    data = [(symbol, "15m", ts, float(o), float(h), float(lo), float(c), float(v))
            for ts, o, h, lo, c, v in rows]
    return spark.createDataFrame(data, SCHEMA)


T = dt.datetime
WORKED = [
    (T(2024, 1, 2, 9, 0), 100, 103, 97, 100, 10),
    (T(2024, 1, 2, 9, 15), 100, 106, 99, 104, 30),
    (T(2024, 1, 2, 9, 30), 104, 105, 99, 102, 20),
    (T(2024, 1, 3, 9, 0), 110, 112, 108, 110, 0),
    (T(2024, 1, 3, 9, 15), 110, 111, 104, 106, 40),
]


def collect(df, col):
    return [r[col] for r in df.orderBy("ts").select(col).collect()]


def approx(values, digits=4):
    return [None if v is None else round(v, digits) for v in values]


def test_worked_example_with_length_three(spark):
    df = bars(spark, WORKED)
    df = ind.atr(df, 3)
    df = ind.sma(df, 3)
    df = ind.rsi(df, 2)
    df = ind.bollinger(df, 3, 2.0)
    df = ind.session_vwap(df)
    df = ind.pullback(df, 3, min_periods=1)
    df = recursive_indicators(df, ScanSpec(ema_spans=(3,)))
    assert collect(df, "tr") == [6, 7, 6, 10, 7]
    assert approx(collect(df, "atr_3")) == [None, None, 6.3333, 7.6667, 7.6667]
    assert approx(collect(df, "sma_3")) == [None, None, 102, 105.3333, 106]
    assert collect(df, "ema_3") == [100, 102, 102, 106, 106]
    sd = [None if m is None else round((u - m) / 2, 4)
          for m, u in zip(collect(df, "bb_mid"), collect(df, "bb_upper"))]
    assert sd == [None, None, 2, 4.1633, 4]
    assert approx(collect(df, "vwap")) == [100, 102.25, 102.1667, None, 107]
    assert approx(collect(df, "pullback")) == [0, 0, -0.0192, 0, -0.0364]


def test_rsi_with_length_three(spark):
    df = ind.rsi(bars(spark, WORKED), 3)
    assert approx(collect(df, "rsi_3")) == [None, None, None, 85.7143, 57.1429]


def test_flat_prices(spark):
    rows = [(T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 50, 50, 50, 50, 5) for i in range(45)]
    df = ind.bollinger_squeeze(ind.bollinger(ind.adx(ind.rsi(bars(spark, rows), 14), 14), 20))
    assert all(v is None for v in collect(df, "rsi_14"))
    assert all(v is None for v in collect(df, "adx_14"))
    atr = collect(df, "atr_14")
    assert atr[:13] == [None] * 13 and all(v == 0 for v in atr[13:])
    squeeze = collect(df, "bb_squeeze")
    assert squeeze[:38] == [False] * 38 and all(squeeze[38:])


def test_rising_closes_give_rsi_100(spark):
    rows = [(T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 10 + i, 11 + i, 9 + i, 10 + i, 1)
            for i in range(20)]
    rsi = collect(ind.rsi(bars(spark, rows), 14), "rsi_14")
    assert rsi[:14] == [None] * 14 and rsi[14:] == [100.0] * 6


def test_equal_moves_give_no_directional_movement(spark):
    rows = [(T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 10, 10 + i, 10 - i, 10, 1)
            for i in range(16)]
    df = ind.directional_indicators(bars(spark, rows), 14)
    assert set(collect(df, "plus_dm")) == {0.0}
    assert set(collect(df, "minus_dm")) == {0.0}


def test_short_series_has_no_supertrend(spark):
    rows = [(T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 10, 11, 9, 10, 1) for i in range(14)]
    df = ind.trend_flags(recursive_indicators(ind.true_range(bars(spark, rows)),
                                              ScanSpec(supertrend=True)))
    assert all(v is None for v in collect(df, "supertrend"))
    assert not any(collect(df, "up")) and not any(collect(df, "down"))


def test_supertrend_turns_on_breakouts():
    n = 40
    close = [100.0] * 20 + [130.0] * 10 + [70.0] * 10
    high = [c + 1 for c in close]
    low = [c - 1 for c in close]
    tr = [high[0] - low[0]] + [max(h - lo, abs(h - pc), abs(lo - pc))
                               for h, lo, pc in zip(high[1:], low[1:], close[:-1])]
    line, direction, upper, lower = supertrend_series(high, low, close, tr)
    assert direction[:14] == [None] * 14 and direction[14] == 1
    assert direction[30] == -1 and direction[n - 1] == -1
    assert line[30] == upper[30]


def test_results_do_not_depend_on_other_symbols(spark):
    rows = [(T(2024, 1, 2) + dt.timedelta(minutes=15 * i), 10 + i % 3, 12 + i % 5, 8, 10 + i % 4, 1)
            for i in range(30)]
    alone = bars(spark, rows)
    both = alone.unionByName(bars(spark, [(t, o + 5, h + 5, lo, c + 1, v) for t, o, h, lo, c, v in rows],
                                  symbol="000999"))
    spec = ScanSpec(ema_spans=(5,), supertrend=True)
    a = recursive_indicators(ind.true_range(ind.rsi(alone, 14)), spec)
    b = recursive_indicators(ind.true_range(ind.rsi(both, 14)), spec).where(F.col("symbol") == "000123")
    cols = ["rsi_14", "ema_5", "supertrend", "direction"]
    assert a.orderBy("ts").select(cols).collect() == b.orderBy("ts").select(cols).collect()


def test_features_do_not_depend_on_partition_count(spark, data_root):
    import os

    from candela.plans import jobs
    root = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.features_15min(spark, root).orderBy("symbol", "ts").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.features_15min(spark, root).orderBy("symbol", "ts").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
