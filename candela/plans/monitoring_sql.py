"""Reference SQL (DuckDB dialect) for the jobs that watch over live data."""

from candela.plans.oracle import (BARS_FROM_TICKS_SQL, BAR_GAP_REPORT_SQL, CHART_BARS_CTE, DEDUPE_TICKS_SQL,
                                  STREAM_BARS_FROM_TICKS_SQL, SUPERTREND_LINE_SQL, WATCHLIST_UNIVERSE_SQL)

CHART_REFETCH_WORKLIST_SQL = CHART_BARS_CTE + f""",
u AS ({WATCHLIST_UNIVERSE_SQL}),
wanted AS (
    SELECT symbol, timeframe, count(DISTINCT watchlist_id) AS watchlists
    FROM u, (VALUES ('15m'), ('60m')) t(timeframe) WHERE listed GROUP BY ALL
),
g AS (SELECT symbol, timeframe, count(*) AS n FROM ({BAR_GAP_REPORT_SQL}) GROUP BY ALL),
checked AS (
    SELECT w.*, (SELECT max(ts) FROM bars b WHERE b.symbol = w.symbol AND b.timeframe = w.timeframe) AS last_ts,
           (SELECT max(ts) FROM bars b WHERE b.timeframe = w.timeframe) AS newest, coalesce(g.n, 0) AS missing
    FROM wanted w LEFT JOIN g USING (symbol, timeframe)
),
fetches AS (
    SELECT symbol, tic_scope || 'm' AS timeframe, reason,
           row_number() OVER (PARTITION BY symbol, tic_scope ORDER BY fetched_at DESC, response_id DESC) AS nth
    FROM verdict WHERE api_id = 'ka10080'
)
SELECT c.symbol, c.timeframe,
       CASE WHEN last_ts IS NULL THEN 'no_bars' WHEN last_ts < newest THEN 'stale' ELSE 'gaps' END AS reason,
       last_ts, missing, f.reason AS last_reject, watchlists
FROM checked c LEFT JOIN fetches f ON f.symbol = c.symbol AND f.timeframe = c.timeframe AND f.nth = 1
WHERE last_ts IS NULL OR last_ts < newest OR missing > 0
"""

# The records of each response take the place of the bars; the response is the series.
_LIVE_TRENDS = SUPERTREND_LINE_SQL.replace(
    "FROM bars\n    WINDOW", """FROM (
        SELECT DISTINCT CAST(response_id AS VARCHAR) AS symbol, timeframe, ts, open, high, low, close, volume FROM records
    )
    WINDOW""", 1)

FORMING_BAR_SIGNAL_AUDIT_SQL = CHART_BARS_CTE + f""",
newest AS (
    SELECT DISTINCT response_id, symbol, timeframe, ts, close AS live_close
    FROM records r
    WHERE timeframe <> '1d' AND bar_end > fetched_at
      AND ts = (SELECT max(ts) FROM records o WHERE o.response_id = r.response_id)
),
live AS ({_LIVE_TRENDS}),
final AS ({SUPERTREND_LINE_SQL})
SELECT n.*, l.direction AS live_direction, b.close AS final_close, f.direction AS final_direction,
       coalesce(l.direction <> f.direction, false) AS flipped
FROM newest n
LEFT JOIN live l ON l.symbol = CAST(n.response_id AS VARCHAR) AND l.ts = n.ts
LEFT JOIN bars b ON b.symbol = n.symbol AND b.timeframe = n.timeframe AND b.ts = n.ts
LEFT JOIN final f ON f.symbol = n.symbol AND f.timeframe = n.timeframe AND f.ts = n.ts
"""

WATCHLIST_CORRELATION_SQL = CHART_BARS_CTE + f""",
u AS ({WATCHLIST_UNIVERSE_SQL}),
changes AS (
    SELECT symbol, ts, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r
    FROM bars WHERE timeframe = '1d'
),
c AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.r, b.r) AS corr
    FROM changes a JOIN changes b ON a.ts = b.ts AND a.symbol < b.symbol
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT x.watchlist_id, count(*) AS pairs, avg(corr) AS mean_corr, max(corr) AS max_corr,
       arg_min(symbol_a, (-corr, symbol_a, symbol_b)) AS symbol_a,
       arg_min(symbol_b, (-corr, symbol_a, symbol_b)) AS symbol_b
FROM c JOIN u x ON x.symbol = symbol_a JOIN u y ON y.symbol = symbol_b AND y.watchlist_id = x.watchlist_id
GROUP BY x.watchlist_id
"""

_BOTH_CHANNELS = "FROM (FROM ticks UNION ALL BY NAME FROM late_ticks)"

_ALL_BARS = BARS_FROM_TICKS_SQL.replace("FROM ticks", _BOTH_CHANNELS, 1)

LATE_PRINT_BAR_CORRECTION_SQL = f"""
SELECT symbol, timeframe, ts, n.open, n.high, n.low, n.close, n.volume, o.close AS old_close, o.volume AS old_volume
FROM ({BARS_FROM_TICKS_SQL}) o FULL JOIN ({_ALL_BARS}) n USING (symbol, timeframe, ts)
WHERE (o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume)
"""

STREAM_QUOTE_LATE_PRINTS_SQL = f"""
WITH p AS (
    SELECT * FROM ({DEDUPE_TICKS_SQL.replace("FROM ticks", _BOTH_CHANNELS, 1)}) WHERE price > 0 AND size > 0
),
q AS (SELECT symbol, max((ts, seq)) AS last, max(ts) AS last_ts FROM p GROUP BY symbol)
SELECT symbol, seq, ts, received_at, price, size, (ts, seq) = last AS is_last,
       CAST(ts AS DATE) = CAST(last_ts AS DATE) AS in_day
FROM p JOIN q USING (symbol) WHERE received_at > ts + INTERVAL 24 HOUR
"""

STREAM_EXIT_ALERTS_SQL = f"""
WITH b AS (
    SELECT *, row_number() OVER w AS t,
           greatest(high - low, coalesce(abs(high - lag(close) OVER w), 0), coalesce(abs(low - lag(close) OVER w), 0)) AS tr
    FROM ({STREAM_BARS_FROM_TICKS_SQL}) WHERE timeframe = '15m'
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
a AS (
    SELECT *, CASE WHEN t >= 14 THEN avg(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING) END AS atr
    FROM b
),
u AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY account_id, symbol ORDER BY updated_at, update_id) AS until
    FROM (SELECT DISTINCT update_id, account_id, trim(symbol) AS symbol, coalesce(in_position, qty > 0) AS held,
                 avg_price, updated_at FROM position_updates)
),
l AS (
    SELECT u.*, avg_price - 2 * atr AS stop, avg_price + 2 * atr AS target
    FROM u ASOF JOIN a ON a.symbol = u.symbol AND a.bar_end <= u.updated_at
    WHERE held AND avg_price > 0 AND atr > 0
),
hit AS (
    SELECT l.update_id, l.account_id, l.symbol, a.ts, a.close, stop, target,
           CASE WHEN close >= target THEN 'Take-profit' ELSE 'Stop-loss ATR' END AS reason,
           row_number() OVER (PARTITION BY update_id ORDER BY a.ts) AS nth
    FROM l JOIN a ON a.symbol = l.symbol AND a.bar_end > updated_at AND (until IS NULL OR a.bar_end <= until)
    WHERE close >= target OR close <= stop
)
SELECT * EXCLUDE (nth) FROM hit WHERE nth = 1
"""

MONITORING_SQL = {
    "chart_refetch_worklist": CHART_REFETCH_WORKLIST_SQL,
    "forming_bar_signal_audit": FORMING_BAR_SIGNAL_AUDIT_SQL,
    "watchlist_correlation": WATCHLIST_CORRELATION_SQL,
    "late_print_bar_correction": LATE_PRINT_BAR_CORRECTION_SQL,
    "stream_quote_late_prints": STREAM_QUOTE_LATE_PRINTS_SQL,
    "stream_exit_alerts": STREAM_EXIT_ALERTS_SQL,
}
