"""Rules checked on small made-up rows: rejection reasons, venue ties,
positions after a signal cycle."""

import datetime as dt
import json

from candela.operators import bars as B
from candela.sources import charts, positions

T = dt.datetime
RESPONSE_SCHEMA = ("response_id bigint, api_id string, symbol string, tic_scope string, "
                   "base_dt string, adj_price string, cont_yn string, next_key string, "
                   "fetched_at timestamp_ntz, http_status int, body string")


def record(time="20250627090000", close="+70100", volume="10"):
    return {"cntr_tm": time, "open_pric": "-70000", "high_pric": "+70200", "low_pric": "69900",
            "cur_prc": close, "trde_qty": volume}


def body(records, rc=0, array="stk_min_pole_chart_qry"):
    return json.dumps({"stk_cd": "000123", "return_code": rc, array: records})


def test_rejection_reasons_in_order(spark):
    # Every response below is made up for the test.
    fetched = T(2025, 6, 27, 16)
    rows = [
        (1, 429, body([record()])),                          # rate limited
        (2, 200, None),                                      # no body
        (3, 200, body([record()])[:-5]),                     # cut off mid-JSON
        (4, 200, body([record()], rc=3)),                    # broker error code
        (5, 200, json.dumps({"return_code": 0})),            # no record array
        (6, 200, body([record(), record(time="2025062709000")])),  # time one digit short
        (7, 200, body([record(close=""), record(volume="x")])),    # empty price, bad volume
        (8, 200, body([record(), record(time="20250627091500", close="-70300")])),
        (9, 200, body([])),                                  # empty array is accepted
        (10, 200, body([record()]).replace('"', "'")),       # single quotes aren't JSON
        (11, 200, body([record()]) + " x"),                  # text after the end
        (12, 200, body([record()]) + "," + body([record()])),
        (13, 200, "[]"),                                     # valid, but not a response
        (14, 200, body("none")),                             # records that aren't an array
        (15, 200, body([record() | {"pred_pre": float("nan")}])),  # NaN isn't JSON, in no field
        (16, 200, body([record(volume=float("nan"))])),
        (17, 200, body([record(), record(time="20250627091500", close=float("inf"))])),
    ]
    df = spark.createDataFrame(
        [(i, "ka10080", " 000123", "15", None, "1", "N", None, fetched, status, b)
         for i, status, b in rows], RESPONSE_SCHEMA)
    got = {r["response_id"]: (r["reason"], r["bad_records"])
           for r in charts.rejects_from_staged(charts.staged_responses(df)).collect()}
    assert got == {1: ("http_status", 0), 2: ("no_body", 0), 3: ("bad_json", 0),
                   4: ("return_code", 0), 5: ("no_records", 0), 6: ("bad_time", 1),
                   7: ("bad_number", 2), 10: ("bad_json", 0), 11: ("bad_json", 0), 12: ("bad_json", 0),
                   13: ("return_code", 0), 14: ("no_records", 0), 15: ("bad_json", 0), 16: ("bad_json", 0),
                   17: ("bad_json", 0)}
    bars = charts.chart_bars(df).orderBy("ts").collect()
    assert [(b["symbol"], b["ts"].minute, b["close"], b["bar_end"].minute) for b in bars] == [
        ("000123", 0, 70100.0, 15), ("000123", 15, 70300.0, 30)]
    assert all(b["open"] == 70000.0 for b in bars)


def test_forming_bar_ignored_and_latest_fetch_wins(spark):
    # Two made-up fetches of the same bars: the second revises the 09:00 bar
    # and holds a 09:15 bar still forming at fetch time.
    first = body([record(close="+70100")])
    second = body([record(close="+70150"), record(time="20250627091500", close="+70400")])
    df = spark.createDataFrame(
        [(1, "ka10080", "000123", "15", None, "1", "N", None, T(2025, 6, 27, 9, 20), 200, first),
         (2, "ka10080", "000123", "15", None, "1", "N", None, T(2025, 6, 27, 9, 25), 200, second)],
        RESPONSE_SCHEMA)
    got = [(b["ts"].minute, b["close"]) for b in charts.chart_bars(df).collect()]
    assert got == [(0, 70150.0)]


def test_venue_ties_go_to_the_main_code(spark):
    schema = ("symbol string, timeframe string, ts timestamp_ntz, open double, high double, "
              "low double, close double, volume double, first_ts timestamp_ntz, last_ts timestamp_ntz")
    t0 = T(2025, 6, 27, 9)
    rows = [("000123", "15m", t0, 100.0, 105.0, 99.0, 104.0, 10.0, t0, T(2025, 6, 27, 9, 14)),
            ("000123_NX", "15m", t0, 101.0, 106.0, 98.0, 103.0, 5.0, t0, T(2025, 6, 27, 9, 14))]
    listings = spark.createDataFrame([("000123", "000123")], "symbol string, base_code string")
    got = B.consolidate_venues(spark.createDataFrame(rows, schema), listings).collect()
    assert [(r["base_code"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["venues"])
            for r in got] == [("000123", 100.0, 106.0, 98.0, 104.0, 15.0, 2)]


def test_signal_cycle_updates_positions(spark):
    schema = ("account_id bigint, symbol string, in_position boolean, qty bigint, "
              "avg_price double, updated_at timestamp_ntz, update_id bigint")
    t = T(2025, 6, 27, 10)
    current = spark.createDataFrame(
        [(1, "000123", True, 5, 100.0, t, 9), (1, "000456", False, 0, None, t, 10)], schema)
    decisions = spark.createDataFrame(
        [(1, "000123", "SELL", T(2025, 6, 27, 10, 15)), (1, "000456", "BUY", T(2025, 6, 27, 10, 15)),
         (1, "000789", "HOLD", T(2025, 6, 27, 10, 15))],
        "account_id bigint, symbol string, signal string, ts timestamp_ntz")
    after = {r["symbol"]: r["in_position"]
             for r in positions.apply_signals(current, decisions).collect()}
    assert after == {"000123": False, "000456": True}
