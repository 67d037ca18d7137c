"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the tables as views named after them and returns the
job's columns.  The SQL is written from the definitions, independently of
the Spark code, and the tests compare the two.  Recursive indicators use
recursive CTEs; the as-of join uses ``ASOF LEFT JOIN``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Clean bars of both chart types as CTEs ending in "bars".
CHART_BARS_CTE = (_SQL_DIR / "_chart_bars.sql").read_text()

# The same, opening a recursive WITH clause.
CHART_BARS_RECURSIVE_CTE = CHART_BARS_CTE.replace("WITH resp AS", "WITH RECURSIVE resp AS", 1)

# Row numbers per series, the base of every rolling indicator.
_NUMBERED = """,
nb AS (
    SELECT *, row_number() OVER w AS t,
           lag(close) OVER w AS prev_close, lag(high) OVER w AS prev_high,
           lag(low) OVER w AS prev_low
    FROM bars
    WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)
),
trs AS (
    SELECT *, CASE WHEN prev_close IS NULL THEN high - low
                   ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr
    FROM nb
)
"""

_W = "PARTITION BY symbol, timeframe ORDER BY ts"

INGEST_MINUTE_CHARTS_SQL = CHART_BARS_CTE + """
SELECT * FROM bars WHERE timeframe <> '1d'
"""

INGEST_DAILY_CHARTS_SQL = CHART_BARS_CTE + """
SELECT * FROM bars WHERE timeframe = '1d'
"""

REJECT_BAD_SERIES_SQL = CHART_BARS_CTE + """
SELECT DISTINCT response_id, symbol,
       CASE WHEN api_id = 'ka10080' THEN tic_scope || 'm' WHEN api_id = 'ka10081' THEN '1d' END
           AS timeframe,
       fetched_at, reason, CAST(bad_records AS BIGINT) AS bad_records
FROM verdict WHERE reason IS NOT NULL
"""

PARSE_CHART_RECORDS_SQL = CHART_BARS_CTE + """
SELECT DISTINCT response_id, CAST(position AS INTEGER) AS position, raw_time, ts,
       open, high, low, close, volume,
       ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
           AND close IS NOT NULL AND volume IS NOT NULL AS ok
FROM typed
"""

CHRONOLOGICAL_RANK_SQL = CHART_BARS_CTE + f"""
SELECT symbol, timeframe, ts, row_number() OVER ({_W}) AS row_no FROM bars
"""

LATEST_BARS_SQL = CHART_BARS_CTE + f"""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) AS INTEGER)
               AS rank_desc
    FROM bars)
WHERE rank_desc <= 1
"""

COMPLETE_SYMBOLS_SQL = CHART_BARS_CTE + """
SELECT symbol, count(*) FILTER (WHERE timeframe = '15m') AS bars_15m,
       count(*) FILTER (WHERE timeframe = '60m') AS bars_60m
FROM bars GROUP BY symbol
HAVING bars_15m > 0 AND bars_60m > 0
"""

TYPICAL_PRICE_VOLUME_SQL = CHART_BARS_CTE + """
SELECT symbol, timeframe, ts, (high + low + close) / 3 AS typical,
       (high + low + close) / 3 * volume AS tpv
FROM bars
"""

TRUE_RANGE_SQL = CHART_BARS_CTE + _NUMBERED + """
SELECT symbol, timeframe, ts, tr FROM trs
"""

SMA_CLOSE_SQL = CHART_BARS_CTE + _NUMBERED + f"""
SELECT symbol, timeframe, ts,
       CASE WHEN t >= 50 THEN avg(close) OVER ({_W} ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN t >= 200 THEN avg(close) OVER ({_W} ROWS 199 PRECEDING) END AS sma_200
FROM nb
"""

VOLUME_AVERAGE_SQL = CHART_BARS_CTE + _NUMBERED + f"""
SELECT symbol, timeframe, ts,
       CASE WHEN t >= 20 THEN avg(volume) OVER ({_W} ROWS 19 PRECEDING) END AS vol_avg_20,
       avg(volume) OVER ({_W} ROWS 19 PRECEDING) AS vol_avg_20_any
FROM nb
"""

ATR_SIMPLE_SQL = CHART_BARS_CTE + _NUMBERED + f"""
SELECT symbol, timeframe, ts,
       CASE WHEN t >= 14 THEN avg(tr) OVER ({_W} ROWS 13 PRECEDING) END AS atr_14,
       avg(tr) OVER ({_W} ROWS 13 PRECEDING) AS atr_14_any
FROM trs
"""

RSI_SIMPLE_SQL = CHART_BARS_CTE + _NUMBERED + f""",
gl AS (
    SELECT *, CASE WHEN prev_close IS NOT NULL THEN greatest(close - prev_close, 0) END AS gain,
              CASE WHEN prev_close IS NOT NULL THEN greatest(prev_close - close, 0) END AS loss
    FROM nb
),
m AS (
    SELECT *, CASE WHEN t >= 15 THEN avg(gain) OVER ({_W} ROWS 13 PRECEDING) END AS g,
              CASE WHEN t >= 15 THEN avg(loss) OVER ({_W} ROWS 13 PRECEDING) END AS l
    FROM gl
)
SELECT symbol, timeframe, ts,
       CASE WHEN l = 0 AND g > 0 THEN 100.0
            WHEN l = 0 THEN NULL
            ELSE 100 - 100 / (1 + g / l) END AS rsi_14
FROM m
"""

_DI_CTE = _NUMBERED + f""",
dm AS (
    SELECT *,
           CASE WHEN high - prev_high > prev_low - low AND high - prev_high > 0
                THEN high - prev_high ELSE 0 END AS plus_dm,
           CASE WHEN prev_low - low > high - prev_high AND prev_low - low > 0
                THEN prev_low - low ELSE 0 END AS minus_dm,
           CASE WHEN t >= 14 THEN avg(tr) OVER ({_W} ROWS 13 PRECEDING) END AS atr_14
    FROM trs
),
di AS (
    SELECT *,
           CASE WHEN t >= 14 AND atr_14 <> 0
                THEN 100 * avg(plus_dm) OVER ({_W} ROWS 13 PRECEDING) / atr_14 END AS plus_di,
           CASE WHEN t >= 14 AND atr_14 <> 0
                THEN 100 * avg(minus_dm) OVER ({_W} ROWS 13 PRECEDING) / atr_14 END AS minus_di
    FROM dm
),
dx AS (
    SELECT *, CASE WHEN plus_di + minus_di <> 0
                   THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx
    FROM di
)
"""

DIRECTIONAL_INDICATORS_SQL = CHART_BARS_CTE + _DI_CTE + """
SELECT symbol, timeframe, ts, CAST(plus_dm AS DOUBLE) AS plus_dm,
       CAST(minus_dm AS DOUBLE) AS minus_dm, plus_di, minus_di
FROM dx
"""

ADX_SIMPLE_SQL = CHART_BARS_CTE + _DI_CTE + f"""
SELECT symbol, timeframe, ts, dx,
       CASE WHEN count(dx) OVER ({_W} ROWS 13 PRECEDING) = 14
            THEN avg(dx) OVER ({_W} ROWS 13 PRECEDING) END AS adx_14
FROM dx
"""

_BANDS_CTE = _NUMBERED + f""",
s AS (
    SELECT *, count(close) OVER ({_W} ROWS 19 PRECEDING) AS n,
              sum(close) OVER ({_W} ROWS 19 PRECEDING) AS s1,
              sum(close * close) OVER ({_W} ROWS 19 PRECEDING) AS s2,
              avg(close) OVER ({_W} ROWS 19 PRECEDING) AS mean20
    FROM nb
),
bb AS (
    SELECT *, CASE WHEN n >= 20 THEN mean20 END AS bb_mid,
              CASE WHEN n >= 20 THEN sqrt(greatest(0, (n * s2 - s1 * s1) / (n * (n - 1)))) END AS sd
    FROM s
),
bw AS (
    SELECT *, bb_mid + 2 * sd AS bb_upper, bb_mid - 2 * sd AS bb_lower,
              (bb_mid + 2 * sd) - (bb_mid - 2 * sd) AS bb_width
    FROM bb
)
"""

BOLLINGER_BANDS_SQL = CHART_BARS_CTE + _BANDS_CTE + """
SELECT symbol, timeframe, ts, bb_mid, bb_upper, bb_lower, bb_width FROM bw
"""

BOLLINGER_SQUEEZE_SQL = CHART_BARS_CTE + _BANDS_CTE + f"""
SELECT symbol, timeframe, ts, bb_width,
       coalesce(count(bb_width) OVER ({_W} ROWS 19 PRECEDING) = 20
                AND bb_width = min(bb_width) OVER ({_W} ROWS 19 PRECEDING), false) AS bb_squeeze
FROM bw
"""

PULLBACK_FROM_HIGH_SQL = CHART_BARS_CTE + _NUMBERED + f"""
SELECT symbol, timeframe, ts,
       CASE WHEN t >= 20 THEN (close - max(close) OVER ({_W} ROWS 19 PRECEDING))
                              / max(close) OVER ({_W} ROWS 19 PRECEDING) END AS pullback,
       (close - max(close) OVER ({_W} ROWS 19 PRECEDING))
           / max(close) OVER ({_W} ROWS 19 PRECEDING) AS pullback_any
FROM nb
"""

SESSION_VWAP_SQL = CHART_BARS_CTE + """,
c AS (
    SELECT *, sum((high + low + close) / 3 * volume) OVER d AS ctpv, sum(volume) OVER d AS cvol
    FROM bars
    WINDOW d AS (PARTITION BY symbol, timeframe, CAST(ts AS DATE) ORDER BY ts
                 ROWS UNBOUNDED PRECEDING)
)
SELECT symbol, timeframe, ts, CASE WHEN cvol <> 0 THEN ctpv / cvol END AS vwap FROM c
"""

# EMA by recursion over row numbers, all spans in one pass.
EMA_CLOSE_SQL = CHART_BARS_RECURSIVE_CTE + _NUMBERED + """,
r AS (
    SELECT symbol, timeframe, t, ts, close,
           close AS e5, close AS e12, close AS e20, close AS e26, close AS e34, close AS e50,
           close AS e55, close AS e60, close AS e100, close AS e200
    FROM nb WHERE t = 1
    UNION ALL
    SELECT n.symbol, n.timeframe, n.t, n.ts, n.close,
           (1 - 2.0/6) * r.e5 + 2.0/6 * n.close, (1 - 2.0/13) * r.e12 + 2.0/13 * n.close,
           (1 - 2.0/21) * r.e20 + 2.0/21 * n.close, (1 - 2.0/27) * r.e26 + 2.0/27 * n.close,
           (1 - 2.0/35) * r.e34 + 2.0/35 * n.close, (1 - 2.0/51) * r.e50 + 2.0/51 * n.close,
           (1 - 2.0/56) * r.e55 + 2.0/56 * n.close, (1 - 2.0/61) * r.e60 + 2.0/61 * n.close,
           (1 - 2.0/101) * r.e100 + 2.0/101 * n.close, (1 - 2.0/201) * r.e200 + 2.0/201 * n.close
    FROM r JOIN nb n ON n.symbol = r.symbol AND n.timeframe = r.timeframe AND n.t = r.t + 1
)
SELECT symbol, timeframe, ts, e5 AS ema_5, e12 AS ema_12, e20 AS ema_20, e26 AS ema_26,
       e34 AS ema_34, e50 AS ema_50, e55 AS ema_55, e60 AS ema_60, e100 AS ema_100,
       e200 AS ema_200
FROM r
"""

# Supertrend(14, 3) by recursion; row 15 seeds the Wilder average.
SUPERTREND_LINE_SQL = CHART_BARS_RECURSIVE_CTE + _NUMBERED + """,
seed AS (
    SELECT symbol, timeframe, sum(tr) / 14 AS a
    FROM trs WHERE t BETWEEN 2 AND 15 GROUP BY symbol, timeframe
),
r AS (
    SELECT x.symbol, x.timeframe, x.t, x.ts, s.a AS a, 1 AS dir,
           (x.high + x.low) / 2 + 3 * s.a AS up, (x.high + x.low) / 2 - 3 * s.a AS lo
    FROM trs x JOIN seed s USING (symbol, timeframe) WHERE x.t = 15
    UNION ALL
    SELECT q.symbol, q.timeframe, q.t, q.ts, q.a2,
           CASE WHEN q.close > q.up THEN 1 WHEN q.close < q.lo THEN -1 ELSE q.dir END,
           CASE WHEN q.close > q.up OR q.close < q.lo OR q.dir = 1 THEN q.bu
                ELSE least(q.bu, q.up) END,
           CASE WHEN q.close > q.up OR q.close < q.lo OR q.dir = -1 THEN q.bl
                ELSE greatest(q.bl, q.lo) END
    FROM (
        SELECT n.symbol, n.timeframe, n.t, n.ts, n.close, r.dir, r.up, r.lo,
               (13 * r.a + n.tr) / 14 AS a2,
               (n.high + n.low) / 2 + 3 * ((13 * r.a + n.tr) / 14) AS bu,
               (n.high + n.low) / 2 - 3 * ((13 * r.a + n.tr) / 14) AS bl
        FROM r JOIN trs n ON n.symbol = r.symbol AND n.timeframe = r.timeframe AND n.t = r.t + 1
    ) q
)
SELECT b.symbol, b.timeframe, b.ts,
       CASE WHEN r.dir = 1 THEN r.lo WHEN r.dir = -1 THEN r.up END AS supertrend,
       CAST(r.dir AS INTEGER) AS direction, r.up AS st_upper, r.lo AS st_lower
FROM trs b LEFT JOIN r ON b.symbol = r.symbol AND b.timeframe = r.timeframe AND b.t = r.t
"""

# ---------------------------------------------------------------- trade feed

_FIRST_DELIVERY = """
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at,
                   ts IS NULL, price IS NULL, size IS NULL, side IS NULL,
                   ts, price, size, side) AS rn,
              count(*) OVER (PARTITION BY symbol, seq) AS dup_count
    FROM ticks
),
first_delivery AS (SELECT * EXCLUDE (rn) FROM d WHERE rn = 1),
session AS (
    SELECT * FROM first_delivery
    WHERE price > 0 AND size > 0
      AND hour(ts) * 60 + minute(ts) >= 540 AND hour(ts) * 60 + minute(ts) < 930
)
"""

DEDUPE_TICKS_SQL = _FIRST_DELIVERY + """
SELECT symbol, seq, ts, price, size, side, received_at, dup_count FROM first_delivery
"""

_TICK_BARS = _FIRST_DELIVERY + """,
slots AS (
    SELECT *, date_trunc('day', ts) + INTERVAL 9 HOUR
              + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts) - 540) / 15) * 15 AS BIGINT)) AS s15,
              date_trunc('day', ts) + INTERVAL 9 HOUR
              + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts) - 540) / 60) * 60 AS BIGINT)) AS s60
    FROM session
),
tick_bars AS (
    SELECT symbol, '15m' AS timeframe, s15 AS ts,
           least(s15 + INTERVAL 15 MINUTE, date_trunc('day', s15) + INTERVAL '15 hours 30 minutes') AS bar_end,
           arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, seq)) AS close, sum(size) AS volume
    FROM slots GROUP BY symbol, s15
    UNION ALL
    SELECT symbol, '60m', s60,
           least(s60 + INTERVAL 60 MINUTE, date_trunc('day', s60) + INTERVAL '15 hours 30 minutes'),
           arg_min(price, (ts, seq)), max(price), min(price), arg_max(price, (ts, seq)), sum(size)
    FROM slots GROUP BY symbol, s60
)
"""

BARS_FROM_TICKS_SQL = _TICK_BARS + """
SELECT * FROM tick_bars
"""

DAILY_BARS_FROM_TICKS_SQL = _FIRST_DELIVERY + """
SELECT symbol, '1d' AS timeframe, date_trunc('day', ts) AS ts,
       date_trunc('day', ts) + INTERVAL 1 DAY AS bar_end,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, sum(size) AS volume
FROM session GROUP BY symbol, date_trunc('day', ts)
"""

TICK_VWAP_DAILY_SQL = _FIRST_DELIVERY + """
SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS prints, sum(size) AS volume,
       sum(price * size) AS turnover, sum(price * size) / sum(size) AS vwap
FROM session GROUP BY symbol, CAST(ts AS DATE)
"""

LATE_TICK_AUDIT_SQL = _FIRST_DELIVERY + """,
w AS (
    SELECT *, date_trunc('day', ts) + INTERVAL 9 HOUR
              + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts) - 540) / 15) * 15 AS BIGINT)) AS s
    FROM session
),
e AS (
    SELECT *, least(s + INTERVAL 15 MINUTE, date_trunc('day', s) + INTERVAL '15 hours 30 minutes') AS bar_end
    FROM w
)
SELECT symbol, s AS ts, count(*) AS late_prints, sum(size) AS late_volume,
       max(CAST(floor(epoch(received_at) - epoch(bar_end)) AS BIGINT)) AS max_lag_seconds
FROM e WHERE received_at > bar_end + INTERVAL 60 SECOND
GROUP BY symbol, s
"""

TICK_QUALITY_REPORT_SQL = """
WITH raw AS (
    SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS rows,
           count(DISTINCT seq) AS prints
    FROM ticks GROUP BY ALL
),
whole AS (
    SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM ticks) GROUP BY ALL
),
d AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at,
                   ts IS NULL, price IS NULL, size IS NULL, side IS NULL,
                   ts, price, size, side) AS rn
    FROM ticks
),
p AS (
    SELECT symbol, CAST(ts AS DATE) AS trade_date,
           count(*) FILTER (WHERE received_at > ts + INTERVAL 60 SECOND) AS late,
           count(*) FILTER (WHERE price IS NULL) AS null_price,
           count(*) FILTER (WHERE price = 0) AS zero_price,
           count(*) FILTER (WHERE size IS NULL OR size = 0) AS bad_size,
           count(*) FILTER (WHERE hour(ts) * 60 + minute(ts) < 540
                              OR hour(ts) * 60 + minute(ts) >= 930) AS off_session
    FROM d WHERE rn = 1 GROUP BY ALL
)
SELECT raw.symbol, raw.trade_date, raw.rows, raw.prints,
       raw.rows - whole.distinct_rows AS exact_copies,
       whole.distinct_rows - raw.prints AS resends,
       p.late, p.null_price, p.zero_price, p.bad_size, p.off_session
FROM raw JOIN whole USING (symbol, trade_date) JOIN p USING (symbol, trade_date)
"""

# ---------------------------------------------------------------- positions and watchlists

CURRENT_POSITIONS_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT * FROM position_updates),
r AS (
    SELECT account_id, trim(symbol) AS symbol, coalesce(in_position, qty > 0) AS in_position,
           qty, avg_price, updated_at, update_id,
           row_number() OVER (PARTITION BY account_id, trim(symbol)
                              ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM u
)
SELECT account_id, symbol, in_position, qty, avg_price, updated_at, update_id FROM r WHERE rn = 1
"""

WATCHLIST_UNIVERSE_SQL = """
WITH p AS (
    SELECT DISTINCT watchlist_id, account_id, cadence_min, ema_col, trim(s) AS symbol
    FROM (SELECT *, unnest(symbols) AS s FROM watchlists)
    WHERE trim(s) <> ''
)
SELECT watchlist_id, symbol, account_id, cadence_min, ema_col,
       symbol IN (SELECT symbol FROM listings) AS listed
FROM p
"""

STREAM_TICK_DEDUPE_SQL = """
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at,
                   ts IS NULL, price IS NULL, size IS NULL, side IS NULL,
                   ts, price, size, side) AS rn
    FROM ticks WHERE received_at <= ts + INTERVAL 10 MINUTE
)
SELECT symbol, seq, ts, price, size, side, received_at FROM d WHERE rn = 1
"""

STREAM_BARS_FROM_TICKS_SQL = """
WITH first AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at,
                   ts IS NULL, price IS NULL, size IS NULL, side IS NULL,
                   ts, price, size, side) AS nth
    FROM ticks
),
v AS (
    SELECT * FROM first
    WHERE nth = 1 AND price > 0 AND size > 0
      AND hour(ts) * 60 + minute(ts) >= 540 AND hour(ts) * 60 + minute(ts) < 930
),
w AS (
    SELECT v.*, z.size_min,
           date_trunc('day', ts) + INTERVAL 9 HOUR
           + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts) - 540) / z.size_min) * z.size_min
                             AS BIGINT)) AS s
    FROM v, (VALUES (15), (60)) z(size_min)
),
e AS (
    SELECT *, least(s + to_minutes(size_min), date_trunc('day', s) + INTERVAL '15 hours 30 minutes')
              AS bar_end
    FROM w
),
on_time AS (
    SELECT * FROM e WHERE received_at <= bar_end + INTERVAL 60 SECOND
)
SELECT symbol, size_min || 'm' AS timeframe, s AS ts, bar_end,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, sum(size) AS volume
FROM on_time
GROUP BY symbol, size_min, s, bar_end
"""

STREAM_LATEST_QUOTE_SQL = """
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY received_at) AS rn
    FROM ticks WHERE price > 0 AND size > 0
),
p AS (SELECT * FROM d WHERE rn = 1),
last AS (
    SELECT symbol, arg_max(ts, (ts, seq)) AS last_ts, arg_max(seq, (ts, seq)) AS last_seq,
           arg_max(price, (ts, seq)) AS last_price
    FROM p GROUP BY symbol
)
SELECT l.symbol, l.last_ts, l.last_seq, l.last_price, sum(p.size) AS day_volume,
       count(*) AS day_prints
FROM last l JOIN p ON p.symbol = l.symbol AND CAST(p.ts AS DATE) = CAST(l.last_ts AS DATE)
GROUP BY ALL
"""

# Every indicator of every series, as CTEs ending in "feat".
_FEATURES = CHART_BARS_RECURSIVE_CTE + _NUMBERED + (_SQL_DIR / "_features.sql").read_text()

FEATURES_15MIN_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, close, ema_5, ema_20, ema_50, ema_55, rsi_14, atr_14, adx_14,
       bb_mid, bb_upper, bb_lower, bb_width, bb_squeeze, vol_avg_20, tpv, vwap, supertrend,
       direction, up, down
FROM feat WHERE timeframe = '15m'
"""

FEATURES_60MIN_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, close, ema_50, ema_100, ema_200, rsi_14, atr_14, adx_14, macd,
       macd_signal, macd_hist, bb_mid, bb_upper, bb_lower, bb_width, bb_squeeze, supertrend,
       direction, up, down
FROM feat WHERE timeframe = '60m'
"""

FEATURES_DAILY_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, close, sma_50, sma_200, ema_50, ema_100, macd, macd_signal,
       macd_hist, rsi_14, atr_14, adx_14, bb_mid, bb_upper, bb_lower, bb_width, bb_squeeze,
       vol_avg_20
FROM feat WHERE timeframe = '1d'
"""

MACD_LINES_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, macd, macd_signal, macd_hist FROM feat
"""

TREND_FLAGS_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, up, down FROM feat
"""

_ALIGNED = _FEATURES + """,
f15 AS (SELECT * FROM feat WHERE timeframe = '15m'),
f60 AS (SELECT * FROM feat WHERE timeframe = '60m'),
aligned AS (
    SELECT f15.symbol, f15.ts, f15.bar_end, f15.close, f15.ema_50, f15.atr_14,
           f15.up AS up15, f15.down AS down15, f60.ts AS match_ts,
           coalesce(f60.up, false) AS up60, coalesce(f60.down, false) AS down60,
           f60.atr_14 AS atr_14_60, f60.ema_50 AS ema_50_60, f60.ema_100 AS ema_100_60,
           f60.ema_200 AS ema_200_60
    FROM f15 ASOF LEFT JOIN f60 ON f15.symbol = f60.symbol AND f15.bar_end >= f60.bar_end
)
"""

ASOF_JOIN_TIMEFRAMES_SQL = _ALIGNED + """
SELECT * FROM aligned
"""

# The live rule replayed bar by bar, carrying the position from FLAT.
SIGNAL_HISTORY_BACKFILL_SQL = _ALIGNED + """,
al AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
           up15 OR up60 AS b, down15 OR down60 AS s
    FROM aligned
),
replay AS (
    SELECT symbol, k, ts, close, false AS long_before, b AS long_after FROM al WHERE k = 1
    UNION ALL
    SELECT a.symbol, a.k, a.ts, a.close, r.long_after,
           CASE WHEN NOT r.long_after AND a.b THEN true
                WHEN r.long_after AND a.s THEN false
                ELSE r.long_after END
    FROM replay r JOIN al a ON a.symbol = r.symbol AND a.k = r.k + 1
)
SELECT symbol, ts, close, CASE WHEN long_before THEN 'LONG' ELSE 'FLAT' END AS status_before,
       CASE WHEN NOT long_before AND long_after THEN 'BUY'
            WHEN long_before AND NOT long_after THEN 'SELL' ELSE 'HOLD' END AS signal
FROM replay
"""

FEATURES_5MIN_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, close, ema_34, rsi_14, atr_14, tpv, vwap
FROM feat WHERE timeframe <> '1d'
"""

FORWARD_FILL_BARS_SQL = _FEATURES + """
SELECT symbol, timeframe, ts, close,
       last_value(rsi_14 IGNORE NULLS) OVER w AS rsi_14,
       last_value(atr_14 IGNORE NULLS) OVER w AS atr_14,
       last_value(adx_14 IGNORE NULLS) OVER w AS adx_14,
       last_value(bb_mid IGNORE NULLS) OVER w AS bb_mid,
       last_value(bb_upper IGNORE NULLS) OVER w AS bb_upper,
       last_value(bb_lower IGNORE NULLS) OVER w AS bb_lower,
       last_value(vwap IGNORE NULLS) OVER w AS vwap,
       last_value(supertrend IGNORE NULLS) OVER w AS supertrend
FROM feat WHERE timeframe = '15m'
WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS UNBOUNDED PRECEDING)
"""

TREND_FLIP_STATS_SQL = _FEATURES + """,
p AS (
    SELECT *, last_value(direction IGNORE NULLS) OVER (
                  PARTITION BY symbol, timeframe ORDER BY ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_dir
    FROM feat
)
SELECT symbol, timeframe, count(*) AS bars, count(direction) AS directed,
       count(*) FILTER (WHERE direction IS NOT NULL AND prev_dir IS NOT NULL
                         AND direction <> prev_dir) AS flips,
       CASE WHEN count(direction) > 0
            THEN count(*) FILTER (WHERE direction = 1) / count(direction) END AS up_share
FROM p GROUP BY symbol, timeframe
"""

_PULLBACK_DAILY = _FEATURES + """,
pd_feat AS (
    SELECT symbol, timeframe, ts, close, volume, ema_20, ema_60, atr_14_any AS atr_14,
           bb_mid, bb_upper, bb_lower, vol_avg_20 AS vol_ma20, pullback
    FROM feat WHERE timeframe = '1d'
)
"""

PULLBACK_DAILY_FEATURES_SQL = _PULLBACK_DAILY + """
SELECT * FROM pd_feat
"""

_PULLBACK_MINUTE = _FEATURES + """,
pm_feat AS (
    SELECT symbol, timeframe, ts, close, volume, ema_5, ema_20, atr_14_any AS atr_14,
           bb_mid_any AS bb_mid, bb_upper_pop AS bb_upper, bb_lower_pop AS bb_lower,
           vol_avg_20_any AS vol_ma20, pullback_any AS pullback
    FROM feat WHERE timeframe <> '1d'
)
"""

PULLBACK_MINUTE_FEATURES_SQL = _PULLBACK_MINUTE + """
SELECT * FROM pm_feat
"""

PULLBACK_REBOUND_SCREEN_SQL = _PULLBACK_MINUTE + """
SELECT symbol, timeframe, ts, close, volume, ema_5, bb_mid, vol_ma20, pullback
FROM pm_feat
WHERE timeframe = '15m' AND pullback < 0 AND close <= bb_mid AND close > ema_5
  AND volume > 1.5 * vol_ma20
"""

_TREND_SCREEN = _PULLBACK_DAILY + """,
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM pd_feat)
    WHERE rn = 1
),
screen AS (
    SELECT symbol, ts, close,
           coalesce(close > ema_20 AND ema_20 > ema_60, false) AS trend_ok,
           coalesce(volume > 1.5 * vol_ma20, false) AS volume_ok
    FROM latest
),
relaxed AS (
    SELECT symbol, timeframe, ts, close, volume, ema_20, ema_60, vol_ma20,
           (ema_20 - ema_60) / ema_60 AS gap_ratio
    FROM pd_feat
    WHERE close > ema_20 AND (ema_20 - ema_60) / ema_60 > -0.01 AND volume > 1.1 * vol_ma20
)
"""

TREND_VOLUME_SCREEN_SQL = _TREND_SCREEN + """
SELECT symbol, ts, close, trend_ok, volume_ok, trend_ok AND volume_ok AS passed FROM screen
"""

RELAXED_SCREEN_SQL = _TREND_SCREEN + """
SELECT * FROM relaxed
"""

SCREEN_ALL_LISTINGS_DAILY_SQL = _TREND_SCREEN + """
SELECT s.symbol, trim(l.name) AS name, l.market, l.venue, s.ts, s.close, s.trend_ok,
       s.volume_ok, s.trend_ok AND s.volume_ok AS passed,
       coalesce(l.delisted_on <= CAST(s.ts AS DATE), false) AS delisted
FROM screen s JOIN listings l ON l.symbol = s.symbol
"""

PULLBACK_SCREEN_REPORT_SQL = _TREND_SCREEN + """
SELECT s.symbol, s.ts, s.close, s.trend_ok AND s.volume_ok AS passed,
       coalesce(h.n, 0) AS relaxed_hits, h.last_ts AS last_hit_ts
FROM screen s
LEFT JOIN (SELECT symbol, count(*) AS n, max(ts) AS last_ts FROM relaxed GROUP BY symbol) h
       USING (symbol)
"""

RESAMPLE_BARS_SQL = CHART_BARS_CTE + """,
h AS (
    SELECT *, date_trunc('day', ts) + INTERVAL 9 HOUR
              + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts) - 540) / 60) * 60 AS BIGINT)) AS s
    FROM bars WHERE timeframe = '15m'
)
SELECT symbol, '60m' AS timeframe, s AS ts,
       least(s + INTERVAL 60 MINUTE, date_trunc('day', s) + INTERVAL '15 hours 30 minutes') AS bar_end,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume
FROM h GROUP BY symbol, s
"""

BAR_GAP_REPORT_SQL = CHART_BARS_CTE + """,
days AS (
    SELECT DISTINCT symbol, timeframe, CAST(ts AS DATE) AS d FROM bars
    WHERE timeframe IN ('15m', '60m')
),
slots AS (
    SELECT symbol, timeframe,
           CAST(d AS TIMESTAMP) + INTERVAL 9 HOUR
           + to_minutes(CAST(unnest(CASE WHEN timeframe = '15m' THEN range(0, 390, 15)
                                         ELSE range(0, 361, 60) END) AS BIGINT)) AS ts
    FROM days
)
SELECT s.symbol, s.timeframe, s.ts FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.timeframe = s.timeframe
                  AND b.ts = s.ts)
"""

INTRADAY_DAILY_RECONCILE_SQL = CHART_BARS_CTE + """,
built AS (
    SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_min(open, ts) AS o, max(high) AS h,
           min(low) AS l, arg_max(close, ts) AS c, sum(volume) AS v, count(*) AS n
    FROM bars WHERE timeframe = '15m' GROUP BY ALL
),
daily AS (SELECT *, CAST(ts AS DATE) AS trade_date FROM bars WHERE timeframe = '1d')
SELECT d.symbol, d.trade_date, d.close AS daily_close, b.c AS built_close,
       d.volume AS daily_volume, b.v AS built_volume,
       d.open = b.o AND d.high = b.h AND d.low = b.l AND d.close = b.c AS ohlc_match,
       CAST(26 - b.n AS INTEGER) AS missing_15m
FROM daily d JOIN built b USING (symbol, trade_date)
WHERE NOT (d.open = b.o AND d.high = b.h AND d.low = b.l AND d.close = b.c) OR d.volume <> b.v
"""

UNSIGNED_PRICE_SQL = CHART_BARS_CTE + """
SELECT DISTINCT * FROM (
    SELECT response_id, CAST(position AS INTEGER) AS position, 'open_pric' AS field,
           raw_open AS raw, open AS price FROM typed
    UNION ALL SELECT response_id, CAST(position AS INTEGER), 'high_pric', raw_high, high FROM typed
    UNION ALL SELECT response_id, CAST(position AS INTEGER), 'low_pric', raw_low, low FROM typed
    UNION ALL SELECT response_id, CAST(position AS INTEGER), 'cur_prc', raw_close, close FROM typed
)
"""

BAR_TIME_PARSE_SQL = CHART_BARS_CTE + """
SELECT DISTINCT response_id, CAST(position AS INTEGER) AS position, raw_time, ts,
       ts IS NOT NULL AS valid
FROM typed
"""

CHART_REFETCH_REVISIONS_SQL = CHART_BARS_CTE + """
SELECT symbol, timeframe, ts, count(DISTINCT response_id) AS fetches,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       arg_min(close, (fetched_at, response_id)) AS first_close,
       arg_max(close, (fetched_at, response_id)) AS last_close,
       arg_max(volume, (fetched_at, response_id)) - arg_min(volume, (fetched_at, response_id))
           AS volume_change
FROM records GROUP BY symbol, timeframe, ts
HAVING count(DISTINCT response_id) >= 2 AND count(DISTINCT (open, high, low, close, volume)) >= 2
"""

READ_BARS_WINDOW_SQL = CHART_BARS_CTE + """
SELECT * FROM bars
WHERE timeframe = '15m' AND symbol IN (SELECT trim(symbol) FROM listings)
"""

HEAVY_SYMBOLS_APPROX_SQL = """
WITH p AS (SELECT DISTINCT symbol, seq FROM ticks),
c AS (SELECT symbol, count(*) AS n FROM p GROUP BY symbol),
t AS (SELECT count(*) AS total FROM p)
SELECT symbol, n AS est_prints, n / total AS est_share FROM c, t WHERE n / total >= 0.02
"""

VENUE_BAR_CONSOLIDATION_SQL = _TICK_BARS + """,
vb AS (
    SELECT symbol, '15m' AS timeframe, s15 AS ts, arg_min(price, (ts, seq)) AS open,
           max(price) AS high, min(price) AS low, arg_max(price, (ts, seq)) AS close,
           sum(size) AS volume, min(ts) AS first_ts, max(ts) AS last_ts
    FROM slots GROUP BY symbol, s15
    UNION ALL
    SELECT symbol, '60m', s60, arg_min(price, (ts, seq)), max(price), min(price),
           arg_max(price, (ts, seq)), sum(size), min(ts), max(ts)
    FROM slots GROUP BY symbol, s60
),
based AS (
    SELECT vb.*, coalesce(l.base_code, regexp_replace(vb.symbol, '_NX$', '')) AS base_code,
           CASE WHEN right(vb.symbol, 3) = '_NX' THEN 0 ELSE 1 END AS main
    FROM vb LEFT JOIN (SELECT DISTINCT symbol, base_code FROM listings) l USING (symbol)
)
SELECT base_code, timeframe, ts, arg_min(open, (first_ts, -main, symbol)) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, (last_ts, main, symbol)) AS close,
       sum(volume) AS volume, CAST(count(DISTINCT symbol) AS INTEGER) AS venues
FROM based GROUP BY base_code, timeframe, ts
"""

POSITION_MARK_TO_MARKET_SQL = CHART_BARS_CTE + """,
u AS (SELECT DISTINCT * FROM position_updates),
cur AS (
    SELECT * FROM (
        SELECT account_id, trim(symbol) AS symbol, coalesce(in_position, qty > 0) AS in_position,
               qty, avg_price,
               row_number() OVER (PARTITION BY account_id, trim(symbol)
                                  ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM u)
    WHERE rn = 1
),
last AS (SELECT symbol, arg_max(close, ts) AS last_close FROM bars WHERE timeframe = '15m'
         GROUP BY symbol),
o AS (SELECT c.*, l.last_close FROM cur c LEFT JOIN last l USING (symbol)
      WHERE c.in_position AND c.qty > 0)
SELECT account_id, count(*) AS positions, count(last_close) AS priced,
       coalesce(sum(qty * last_close), 0) AS market_value,
       coalesce(sum(CASE WHEN last_close IS NOT NULL THEN qty * avg_price END), 0) AS cost,
       coalesce(sum(qty * last_close), 0)
           - coalesce(sum(CASE WHEN last_close IS NOT NULL THEN qty * avg_price END), 0) AS unrealized
FROM o GROUP BY account_id
"""

PARAMETER_GRID_EXPAND_SQL = CHART_BARS_CTE + """,
cs AS (
    SELECT symbol FROM bars WHERE timeframe IN ('15m', '60m') GROUP BY symbol
    HAVING count(*) FILTER (WHERE timeframe = '15m') > 0
       AND count(*) FILTER (WHERE timeframe = '60m') > 0
)
SELECT p.param_id, cs.symbol, p.ema_col, p.atr_k, p.profit_pct, p.capital
FROM cs, strategy_params p WHERE p.grid = 'fixed_stake'
"""

_CURRENT = """,
u AS (SELECT DISTINCT * FROM position_updates),
cur AS (
    SELECT * FROM (
        SELECT account_id, trim(symbol) AS symbol, coalesce(in_position, qty > 0) AS in_position,
               row_number() OVER (PARTITION BY account_id, trim(symbol)
                                  ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM u)
    WHERE rn = 1
),
last_row AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM aligned)
    WHERE rn = 1
)
"""

LATEST_SIGNAL_SQL = _ALIGNED + _CURRENT + """,
held AS (
    SELECT DISTINCT symbol FROM cur
    WHERE in_position AND account_id = (SELECT min(account_id) FROM position_updates)
)
SELECT r.symbol, r.ts, r.close,
       CASE WHEN h.symbol IS NOT NULL THEN 'LONG' ELSE 'FLAT' END AS status_before,
       CASE WHEN h.symbol IS NULL AND (r.up15 OR r.up60) THEN 'BUY'
            WHEN h.symbol IS NOT NULL AND (r.down15 OR r.down60) THEN 'SELL'
            ELSE 'HOLD' END AS signal
FROM last_row r LEFT JOIN held h USING (symbol)
"""

LIVE_SIGNAL_BATCH_SQL = _ALIGNED + _CURRENT + """,
wl AS (
    SELECT DISTINCT watchlist_id, account_id, ema_col, trim(s) AS symbol
    FROM (SELECT *, unnest(symbols) AS s FROM watchlists)
    WHERE trim(s) <> ''
),
j AS (
    SELECT w.watchlist_id, w.symbol, r.ts, r.close, r.up15, r.up60, r.down15, r.down60,
           coalesce(c.in_position, false) AS held,
           CASE WHEN w.ema_col IS NULL THEN true
                WHEN w.ema_col = 'ema_50' THEN coalesce(r.close > r.ema_50, false)
                WHEN w.ema_col = 'ema_50_60' THEN coalesce(r.close > r.ema_50_60, false)
                WHEN w.ema_col = 'ema_100_60' THEN coalesce(r.close > r.ema_100_60, false)
                WHEN w.ema_col = 'ema_200_60' THEN coalesce(r.close > r.ema_200_60, false)
                ELSE false END AS ema_ok
    FROM wl w JOIN last_row r USING (symbol)
    LEFT JOIN cur c ON c.account_id = w.account_id AND c.symbol = w.symbol
)
SELECT watchlist_id, symbol, ts, close,
       CASE WHEN held THEN 'LONG' ELSE 'FLAT' END AS status_before,
       CASE WHEN NOT held AND (up15 OR up60) AND ema_ok THEN 'BUY'
            WHEN held AND (down15 OR down60) THEN 'SELL' ELSE 'HOLD' END AS signal
FROM j
"""

ORACLE_SQL: dict[str, str] = {
    "ingest_minute_charts": INGEST_MINUTE_CHARTS_SQL,
    "ingest_daily_charts": INGEST_DAILY_CHARTS_SQL,
    "reject_bad_series": REJECT_BAD_SERIES_SQL,
    "parse_chart_records": PARSE_CHART_RECORDS_SQL,
    "chronological_rank": CHRONOLOGICAL_RANK_SQL,
    "latest_bars": LATEST_BARS_SQL,
    "complete_symbols": COMPLETE_SYMBOLS_SQL,
    "typical_price_volume": TYPICAL_PRICE_VOLUME_SQL,
    "true_range": TRUE_RANGE_SQL,
    "sma_close": SMA_CLOSE_SQL,
    "volume_average": VOLUME_AVERAGE_SQL,
    "atr_simple": ATR_SIMPLE_SQL,
    "rsi_simple": RSI_SIMPLE_SQL,
    "directional_indicators": DIRECTIONAL_INDICATORS_SQL,
    "adx_simple": ADX_SIMPLE_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "bollinger_squeeze": BOLLINGER_SQUEEZE_SQL,
    "pullback_from_high": PULLBACK_FROM_HIGH_SQL,
    "session_vwap": SESSION_VWAP_SQL,
    "ema_close": EMA_CLOSE_SQL,
    "supertrend_line": SUPERTREND_LINE_SQL,
    "dedupe_ticks": DEDUPE_TICKS_SQL,
    "bars_from_ticks": BARS_FROM_TICKS_SQL,
    "daily_bars_from_ticks": DAILY_BARS_FROM_TICKS_SQL,
    "tick_vwap_daily": TICK_VWAP_DAILY_SQL,
    "late_tick_audit": LATE_TICK_AUDIT_SQL,
    "tick_quality_report": TICK_QUALITY_REPORT_SQL,
    "current_positions_upsert": CURRENT_POSITIONS_UPSERT_SQL,
    "watchlist_universe": WATCHLIST_UNIVERSE_SQL,
    "features_15min": FEATURES_15MIN_SQL,
    "features_60min": FEATURES_60MIN_SQL,
    "features_daily": FEATURES_DAILY_SQL,
    "macd_lines": MACD_LINES_SQL,
    "trend_flags": TREND_FLAGS_SQL,
    "asof_join_timeframes": ASOF_JOIN_TIMEFRAMES_SQL,
    "signal_history_backfill": SIGNAL_HISTORY_BACKFILL_SQL,
    "stream_live_signals": SIGNAL_HISTORY_BACKFILL_SQL,
    "features_5min": FEATURES_5MIN_SQL,
    "forward_fill_bars": FORWARD_FILL_BARS_SQL,
    "trend_flip_stats": TREND_FLIP_STATS_SQL,
    "pullback_daily_features": PULLBACK_DAILY_FEATURES_SQL,
    "pullback_minute_features": PULLBACK_MINUTE_FEATURES_SQL,
    "pullback_rebound_screen": PULLBACK_REBOUND_SCREEN_SQL,
    "trend_volume_screen": TREND_VOLUME_SCREEN_SQL,
    "relaxed_screen": RELAXED_SCREEN_SQL,
    "screen_all_listings_daily": SCREEN_ALL_LISTINGS_DAILY_SQL,
    "pullback_screen_report": PULLBACK_SCREEN_REPORT_SQL,
    "resample_bars": RESAMPLE_BARS_SQL,
    "bar_gap_report": BAR_GAP_REPORT_SQL,
    "intraday_daily_reconcile": INTRADAY_DAILY_RECONCILE_SQL,
    "unsigned_price": UNSIGNED_PRICE_SQL,
    "bar_time_parse": BAR_TIME_PARSE_SQL,
    "chart_refetch_revisions": CHART_REFETCH_REVISIONS_SQL,
    "read_bars_window": READ_BARS_WINDOW_SQL,
    "heavy_symbols_approx": HEAVY_SYMBOLS_APPROX_SQL,
    "venue_bar_consolidation": VENUE_BAR_CONSOLIDATION_SQL,
    "position_mark_to_market": POSITION_MARK_TO_MARKET_SQL,
    "parameter_grid_expand": PARAMETER_GRID_EXPAND_SQL,
    "latest_signal": LATEST_SIGNAL_SQL,
    "live_signal_batch": LIVE_SIGNAL_BATCH_SQL,
    "export_features_csv": FEATURES_15MIN_SQL,
    "stream_tick_dedupe": STREAM_TICK_DEDUPE_SQL,
    "stream_bars_from_ticks": STREAM_BARS_FROM_TICKS_SQL,
    "stream_latest_quote": STREAM_LATEST_QUOTE_SQL,
    "stream_position_state": CURRENT_POSITIONS_UPSERT_SQL,
    "stream_bars_from_chart_files": INGEST_MINUTE_CHARTS_SQL,
}
