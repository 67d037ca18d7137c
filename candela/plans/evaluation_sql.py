"""Reference SQL (DuckDB dialect) for the jobs that judge entries, symbols and accounts."""

from candela.plans.oracle import _ALIGNED, CHART_BARS_CTE, DEDUPE_TICKS_SQL, PULLBACK_REBOUND_SCREEN_SQL, WATCHLIST_UNIVERSE_SQL

ENTRY_OUTCOMES_SQL = _ALIGNED + """,
x AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS t, count(*) OVER (PARTITION BY symbol) AS n
    FROM aligned WHERE symbol IN (SELECT symbol FROM bars WHERE timeframe = '60m')
),
e AS (
    SELECT x.*, atr_k, close + atr_k * atr_14 AS target, close - atr_k * atr_14 AS stop
    FROM x, (SELECT DISTINCT atr_k FROM strategy_params WHERE grid = 'fixed_stake' AND atr_k > 0)
    WHERE (up15 OR up60) AND close > 0 AND atr_14 > 0
),
h AS (
    SELECT e.symbol, e.t, e.atr_k, min(l.t) AS hit FROM e JOIN x l ON l.symbol = e.symbol AND l.t > e.t
    WHERE l.close >= e.target OR l.close <= e.stop GROUP BY ALL
)
SELECT e.symbol, e.ts, e.atr_k, e.up15 AND e.up60 AS both_up, l.ts AS exit_time, l.close AS exit_price,
       CASE WHEN h.hit IS NULL THEN 'End of data' WHEN l.close >= e.target THEN 'Take-profit' ELSE 'Stop-loss ATR' END AS exit_reason,
       l.t - e.t AS bars_held, l.close / e.close - 1 AS ret
FROM e LEFT JOIN h USING (symbol, t, atr_k) JOIN x l ON l.symbol = e.symbol AND l.t = coalesce(h.hit, e.n)
"""

SYMBOL_PEERS_SQL = CHART_BARS_CTE + """,
r AS (
    SELECT * FROM (
        SELECT symbol, ts, regexp_replace(symbol, '(_NX|_AL)$', '') AS share,
               close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r
        FROM bars WHERE timeframe = '1d')
    WHERE r IS NOT NULL
),
c AS (
    SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS corr, count(*) AS days
    FROM r a JOIN r b ON a.ts = b.ts AND a.share <> b.share
    GROUP BY ALL HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY corr DESC, peer) AS rank, peer, corr, days
FROM c QUALIFY rank <= 10
"""

ACCOUNT_REALIZED_PROFIT_SQL = f"""
WITH p AS (SELECT symbol, ts, seq, price FROM ({DEDUPE_TICKS_SQL}) WHERE price > 0 AND size > 0),
u AS (
    SELECT DISTINCT update_id, account_id, trim(symbol) AS symbol, updated_at, avg_price,
           CASE WHEN coalesce(in_position, qty > 0) THEN qty ELSE 0 END AS held
    FROM position_updates
),
s AS (
    SELECT *, lag(held) OVER w - held AS sold, lag(avg_price) OVER w AS cost
    FROM u WINDOW w AS (PARTITION BY account_id, symbol ORDER BY updated_at, update_id)
),
x AS (
    SELECT update_id, arg_max(price, (ts, seq)) AS exit_price
    FROM s JOIN p ON p.symbol = s.symbol AND p.ts <= s.updated_at WHERE sold > 0 GROUP BY update_id
)
SELECT update_id, account_id, symbol, updated_at, sold, cost, exit_price, sold * (exit_price - cost) AS pnl
FROM s LEFT JOIN x USING (update_id) WHERE sold > 0
"""

STREAM_SILENT_FEED_SQL = """
WITH a AS (
    SELECT DISTINCT symbol, CAST(received_at AS DATE) AS d, received_at AS t FROM ticks
    WHERE hour(received_at) * 60 + minute(received_at) BETWEEN 540 AND 929
),
clock AS (SELECT d, max(t) AS latest FROM a GROUP BY d),
since AS (SELECT symbol, min(d) AS d FROM a GROUP BY symbol),
signs AS (
    SELECT * FROM a
    UNION SELECT s.symbol, c.d, CAST(c.d AS TIMESTAMP) + INTERVAL 9 HOUR FROM since s JOIN clock c ON c.d > s.d
),
gaps AS (SELECT symbol, d, t, lead(t) OVER (PARTITION BY symbol, d ORDER BY t) AS next FROM signs)
SELECT symbol, t AS silent_from, t + INTERVAL 15 MINUTE AS alarm_at, next AS resumed_at
FROM gaps JOIN clock USING (d) WHERE coalesce(next, latest) >= t + INTERVAL 15 MINUTE
"""

# Every run of the job is spelled out, one row for each start.
WATCHLIST_REPLAY_SQL = _ALIGNED + f""",
u AS (
    SELECT watchlist_id, symbol, cadence_min, coalesce(ema_col, '') AS ema
    FROM ({WATCHLIST_UNIVERSE_SQL}) WHERE cadence_min > 0
),
b AS (SELECT *, lead(bar_end) OVER (PARTITION BY symbol ORDER BY ts) AS next_end FROM aligned WHERE close > 0),
ends AS (SELECT symbol, arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close FROM b GROUP BY symbol),
starts AS (
    SELECT c.cadence_min, d.day + to_minutes(CAST(m.m AS BIGINT)) AS at
    FROM (SELECT DISTINCT cadence_min FROM u) c,
         (SELECT DISTINCT date_trunc('day', bar_end) + to_days(CAST(x AS INTEGER)) AS day FROM b, range(2) r(x)) d, range(1440) m(m)
    WHERE m.m % c.cadence_min = 0
),
decided AS (
    SELECT DISTINCT s.cadence_min, b.* FROM b JOIN starts s
        ON s.at >= b.bar_end AND s.at < coalesce(b.next_end, b.bar_end + INTERVAL 2 DAY)
),
al AS (
    SELECT d.symbol, d.ts, d.close, k.cadence_min, k.ema, down15 OR down60 AS s,
           (up15 OR up60) AND CASE k.ema WHEN '' THEN true WHEN 'ema_50' THEN coalesce(close > ema_50, false)
               WHEN 'ema_50_60' THEN coalesce(close > ema_50_60, false) WHEN 'ema_100_60' THEN coalesce(close > ema_100_60, false)
               WHEN 'ema_200_60' THEN coalesce(close > ema_200_60, false) ELSE false END AS b,
           row_number() OVER (PARTITION BY d.symbol, k.cadence_min, k.ema ORDER BY d.ts) AS k
    FROM decided d JOIN (SELECT DISTINCT symbol, cadence_min, ema FROM u) k ON k.symbol = d.symbol AND k.cadence_min = d.cadence_min
),
replay AS (
    SELECT symbol, cadence_min, ema, k, close, b AS long, CASE WHEN b THEN close END AS bought, CAST(b AS INT) AS trades,
           CAST(1.0 AS DOUBLE) AS growth
    FROM al WHERE k = 1
    UNION ALL
    SELECT a.symbol, a.cadence_min, a.ema, a.k, a.close, CASE WHEN r.long THEN NOT a.s ELSE a.b END,
           CASE WHEN r.long THEN r.bought WHEN a.b THEN a.close END, r.trades + CAST(NOT r.long AND a.b AS INT),
           CASE WHEN r.long AND a.s THEN r.growth * a.close / r.bought ELSE r.growth END
    FROM replay r JOIN al a ON a.symbol = r.symbol AND a.cadence_min = r.cadence_min AND a.ema = r.ema AND a.k = r.k + 1
),
made AS (
    SELECT symbol, cadence_min, ema, arg_max(trades, k) AS trades,
           arg_max(growth * CASE WHEN long THEN last_close / bought ELSE 1 END, k) AS growth
    FROM replay JOIN ends USING (symbol) GROUP BY ALL
)
SELECT watchlist_id, count(*) AS symbols, CAST(sum(trades) AS BIGINT) AS trades, avg(growth - 1) AS mean_return,
       avg(last_close / first_close - 1) AS hold_return
FROM u JOIN made USING (symbol, cadence_min, ema) JOIN ends USING (symbol) GROUP BY watchlist_id
"""

SIMILAR_PULLBACKS_SQL = CHART_BARS_CTE + f""",
rebounds AS ({PULLBACK_REBOUND_SCREEN_SQL}),
b AS (
    SELECT symbol, ts, close, count(*) OVER p AS n, array_agg(close) OVER p AS closes, avg(close) OVER p AS m,
           stddev_pop(close) OVER p AS sd, lead(close, 20) OVER s / close - 1 AS next_return, lead(ts, 20) OVER s AS known_on
    FROM bars WHERE timeframe = '15m'
    WINDOW s AS (PARTITION BY symbol ORDER BY ts), p AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
),
c AS (
    SELECT symbol, ts, next_return, known_on, list_transform(closes, lambda x: (x - m) / sd) AS course
    FROM b SEMI JOIN rebounds USING (symbol, ts) WHERE n = 20 AND sd > 0
),
d AS (
    SELECT q.symbol, q.ts, k.symbol AS match_symbol, k.ts AS match_ts, k.next_return, list_distance(q.course, k.course) AS distance
    FROM c q JOIN c k ON k.known_on <= q.ts
    QUALIFY row_number() OVER (PARTITION BY q.symbol, q.ts ORDER BY distance, k.ts, k.symbol) <= 10
),
a AS (
    SELECT symbol, ts, count(*) AS matches, arg_min(match_symbol, (distance, match_ts, match_symbol)) AS match_symbol,
           arg_min(match_ts, (distance, match_ts, match_symbol)) AS match_ts, min(distance) AS distance,
           avg(next_return) AS expected_return
    FROM d GROUP BY ALL
)
SELECT c.symbol, c.ts, coalesce(matches, 0) AS matches, match_symbol, match_ts, distance, expected_return, c.next_return
FROM c LEFT JOIN a ON a.symbol = c.symbol AND a.ts = c.ts
"""

EVALUATION_SQL = {
    "similar_pullbacks": SIMILAR_PULLBACKS_SQL,
    "watchlist_replay": WATCHLIST_REPLAY_SQL,
    "account_realized_profit": ACCOUNT_REALIZED_PROFIT_SQL,
    "stream_silent_feed": STREAM_SILENT_FEED_SQL,
    "entry_outcomes": ENTRY_OUTCOMES_SQL,
    "symbol_peers": SYMBOL_PEERS_SQL,
}
