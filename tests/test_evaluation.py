"""Searches, correlations and resampling against plain loops on small made-up data."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import accounts, chance, levels, similarity
from compare import diff


def test_first_reached_equals_a_step_by_step_search():
    rng = np.random.default_rng(0)
    for _ in range(1000):
        close, count = rng.integers(0, 20, rng.integers(1, 70)).astype(float), rng.integers(1, 20)
        start, low = rng.integers(0, len(close) + 1, count), rng.integers(-3, 12, count).astype(float)
        high = low + rng.integers(1, 15, count)
        want = [next((i for i in range(s, len(close)) if close[i] <= lo or close[i] >= hi), len(close))
                for s, lo, hi in zip(start, low, high)]
        assert levels.first_reached(close, start, low, high).tolist() == want


def test_exits_of_a_symbol_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(levels, "LEVELS_PER_TASK", 3)
    at = lambda i: dt.datetime(2025, 6, 9, 9) + dt.timedelta(minutes=15 * i)
    bars = spark.createDataFrame([("A", at(i), at(i + 1), 100.0 + i) for i in range(20)],
                                 "symbol string, ts timestamp_ntz, bar_end timestamp_ntz, close double")
    watches = spark.createDataFrame(
        [(i, 1, "A", at(i), at(i + 4) if i % 2 else None, 50.0, 105.0 + i) for i in range(16)] + [(99, 1, "B", at(0), None, 1.0, 2.0)],
        "update_id long, account_id long, symbol string, updated_at timestamp_ntz, until timestamp_ntz, stop double, target double")
    got = {r.update_id: (r.ts, r.close, r.reason) for r in levels.first_exits(watches, bars).collect()}
    # Watches that end after four bars don't see the fifth.
    assert got == {i: (at(i + 5), 105.0 + i, "Take-profit") for i in range(0, 15, 2)}


def test_peers_don_t_depend_on_the_blocks(spark, data_root, monkeypatch):
    from candela.plans import jobs
    daily = jobs.daily_bars(spark, os.path.join(data_root, "odd")).persist()
    whole = similarity.nearest_peers(daily).toPandas()
    monkeypatch.setattr(similarity, "BLOCK_SYMBOLS", 3)
    assert len(whole)
    assert not diff(similarity.nearest_peers(daily).toPandas(), whole, ["symbol", "rank"])


def test_equal_series_tie_and_venues_are_no_peers(spark):
    rng = np.random.default_rng(5)
    moves, other = np.cumprod(1 + rng.normal(0, 0.01, 60)), np.cumprod(1 + rng.normal(0, 0.01, 60))
    series = {"A": moves, "A_NX": moves, "C": 3 * moves, "D": 3 * moves, "B": 3 * moves, "E": other, "F": np.ones(60)}
    rows = [(s, "1d", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), float(v)) for s, x in series.items() for i, v in enumerate(x)]
    got = similarity.nearest_peers(spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp_ntz, close double"), 4)
    peers = {}
    for r in got.orderBy("symbol", "rank").collect():
        peers.setdefault(r.symbol, []).append(r.peer)
    assert peers["A"] == ["B", "C", "D", "E"]
    assert "F" not in peers and set(peers["E"]) <= {"A", "A_NX", "B", "C", "D"}


def test_lifts_equal_those_of_the_drawn_dates():
    rng = np.random.default_rng(1)
    for dates in (1, 3, 5, 12, 13):
        profits, starts = rng.integers(-9, 10, (dates, 3)).astype(float), rng.integers(0, dates, (40, -(-dates // 5)))
        drawn = [[(s + i) % dates for s in row for i in range(5)][:dates] for row in starts]
        want = [(profits[d].sum(axis=0) - profits.sum(axis=0)).max() for d in drawn]
        assert np.allclose(chance.greatest_lifts(profits, starts, 5), want)


def test_p_values_near_those_of_all_draws(spark):
    profits = np.array([[5, -1], [0, 2], [-2, 0], [4, 1], [1, -3], [-1, 2], [3, 0]], dtype=float)
    day = lambda i: dt.datetime(2025, 6, 2 + i, 10)
    trades = spark.createDataFrame([(s, day(i), float(p)) for i, row in enumerate(profits) for s, p in enumerate(row)],
                                   "param_id int, exit_time timestamp_ntz, pnl double")
    report = trades.groupBy("param_id").agg(F.sum("pnl").alias("total_pnl"))
    dates = trades.select(F.to_date("exit_time").alias("trade_date"))
    lifts = chance.greatest_lifts(profits, np.array(list(itertools.product(range(7), repeat=2))), 5)
    got = [{r.param_id: r.p_value for r in chance.beats_chance(report, trades.repartition(n), dates).collect()} for n in (1, 4)]
    assert got[0] == got[1]
    for s, total in enumerate(profits.sum(axis=0)):
        assert got[0][s] == pytest.approx((lifts >= total).mean(), abs=0.01)


def test_later_updates_and_prints_change_no_earlier_sale(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-06-09 {text}")
    updates = [(1, 7, " A", True, 10, 100.0, at("09:00")), (2, 7, "A", True, 4, 100.0, at("10:00:30")),
               (3, 7, "A", None, 0, None, at("11:00")), (4, 7, "A", True, 5, 90.0, at("12:00"))]
    prints = [("A", 1, at("10:00:10"), 110.0), ("A", 2, at("10:00:10"), 111.0), ("A", 3, at("10:00:31"), 500.0)]
    schema = ("update_id long, account_id long, symbol string, in_position boolean, qty long, avg_price double, "
              "updated_at timestamp_ntz")

    def found(ups, feed):
        sold = accounts.sales(spark.createDataFrame(ups, schema))
        rows = accounts.market_prices(sold, spark.createDataFrame(feed, "symbol string, seq long, ts timestamp_ntz, price double"))
        return {r.update_id: (r.sold, r.cost, r.exit_price) for r in rows.collect()}

    assert found(updates, prints) == {2: (6, 100.0, 111.0), 3: (4, 100.0, 500.0)}
    assert found(updates[:2] * 2, prints[:2]) == {2: (6, 100.0, 111.0)}
    assert found(updates[:2], prints[2:]) == {2: (6, 100.0, None)}


def test_similar_pullbacks_don_t_depend_on_the_blocks(spark, data_root, monkeypatch):
    from candela.operators import pullbacks
    from candela.plans import jobs
    root = os.path.join(data_root, "sf0.001")
    whole = jobs.similar_pullbacks(spark, root).toPandas()
    assert (whole["matches"] == 10).any()
    monkeypatch.setattr(pullbacks, "BLOCK_COURSES", 20)
    assert not diff(jobs.similar_pullbacks(spark, root).toPandas(), whole, ["symbol", "ts"])
