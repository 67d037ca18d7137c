-- Every indicator of every series, following "bars", "nb" and "trs"; the
-- WITH clause must be recursive.  Ends in "feat".
,
ema_r AS (
    SELECT symbol, timeframe, t, close AS e5, close AS e12, close AS e20, close AS e26,
           close AS e34, close AS e50, close AS e55, close AS e60, close AS e100, close AS e200,
           CAST(0 AS DOUBLE) AS msig
    FROM nb WHERE t = 1
    UNION ALL
    SELECT n.symbol, n.timeframe, n.t,
           (1 - 2.0/6) * r.e5 + 2.0/6 * n.close, (1 - 2.0/13) * r.e12 + 2.0/13 * n.close,
           (1 - 2.0/21) * r.e20 + 2.0/21 * n.close, (1 - 2.0/27) * r.e26 + 2.0/27 * n.close,
           (1 - 2.0/35) * r.e34 + 2.0/35 * n.close, (1 - 2.0/51) * r.e50 + 2.0/51 * n.close,
           (1 - 2.0/56) * r.e55 + 2.0/56 * n.close, (1 - 2.0/61) * r.e60 + 2.0/61 * n.close,
           (1 - 2.0/101) * r.e100 + 2.0/101 * n.close, (1 - 2.0/201) * r.e200 + 2.0/201 * n.close,
           (1 - 2.0/10) * r.msig + 2.0/10 * (((1 - 2.0/13) * r.e12 + 2.0/13 * n.close)
                                            - ((1 - 2.0/27) * r.e26 + 2.0/27 * n.close))
    FROM ema_r r JOIN nb n ON n.symbol = r.symbol AND n.timeframe = r.timeframe AND n.t = r.t + 1
),
seed AS (
    SELECT symbol, timeframe, sum(tr) / 14 AS a
    FROM trs WHERE t BETWEEN 2 AND 15 GROUP BY symbol, timeframe
),
st_r AS (
    SELECT x.symbol, x.timeframe, x.t, s.a AS a, 1 AS dir,
           (x.high + x.low) / 2 + 3 * s.a AS up, (x.high + x.low) / 2 - 3 * s.a AS lo
    FROM trs x JOIN seed s USING (symbol, timeframe) WHERE x.t = 15
    UNION ALL
    SELECT q.symbol, q.timeframe, q.t, q.a2,
           CASE WHEN q.close > q.up THEN 1 WHEN q.close < q.lo THEN -1 ELSE q.dir END,
           CASE WHEN q.close > q.up OR q.close < q.lo OR q.dir = 1 THEN q.bu ELSE least(q.bu, q.up) END,
           CASE WHEN q.close > q.up OR q.close < q.lo OR q.dir = -1 THEN q.bl ELSE greatest(q.bl, q.lo) END
    FROM (
        SELECT n.symbol, n.timeframe, n.t, n.close, r.dir, r.up, r.lo,
               (13 * r.a + n.tr) / 14 AS a2,
               (n.high + n.low) / 2 + 3 * ((13 * r.a + n.tr) / 14) AS bu,
               (n.high + n.low) / 2 - 3 * ((13 * r.a + n.tr) / 14) AS bl
        FROM st_r r JOIN trs n ON n.symbol = r.symbol AND n.timeframe = r.timeframe AND n.t = r.t + 1
    ) q
),
w1 AS (
    SELECT *,
           CASE WHEN t >= 14 THEN avg(tr) OVER (w ROWS 13 PRECEDING) END AS atr_14,
           avg(tr) OVER (w ROWS 13 PRECEDING) AS atr_14_any,
           avg(volume) OVER (w ROWS 19 PRECEDING) AS vol_avg_20_any,
           max(close) OVER (w ROWS 19 PRECEDING) AS max20,
           CASE WHEN prev_close IS NOT NULL THEN greatest(close - prev_close, 0) END AS gain,
           CASE WHEN prev_close IS NOT NULL THEN greatest(prev_close - close, 0) END AS loss,
           CASE WHEN high - prev_high > prev_low - low AND high - prev_high > 0
                THEN high - prev_high ELSE 0 END AS plus_dm,
           CASE WHEN prev_low - low > high - prev_high AND prev_low - low > 0
                THEN prev_low - low ELSE 0 END AS minus_dm,
           count(close) OVER (w ROWS 19 PRECEDING) AS n20,
           sum(close) OVER (w ROWS 19 PRECEDING) AS s1,
           sum(close * close) OVER (w ROWS 19 PRECEDING) AS s2,
           avg(close) OVER (w ROWS 19 PRECEDING) AS mean20,
           CASE WHEN t >= 20 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS vol_avg_20,
           CASE WHEN t >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
           CASE WHEN t >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS sma_200,
           (high + low + close) / 3 * volume AS tpv,
           sum((high + low + close) / 3 * volume) OVER d AS ctpv,
           sum(volume) OVER d AS cvol
    FROM trs
    WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts),
           d AS (PARTITION BY symbol, timeframe, CAST(ts AS DATE) ORDER BY ts
                 ROWS UNBOUNDED PRECEDING)
),
w2 AS (
    SELECT *,
           CASE WHEN t >= 15 THEN avg(gain) OVER (w ROWS 13 PRECEDING) END AS g,
           CASE WHEN t >= 15 THEN avg(loss) OVER (w ROWS 13 PRECEDING) END AS l,
           CASE WHEN t >= 14 AND atr_14 <> 0
                THEN 100 * avg(plus_dm) OVER (w ROWS 13 PRECEDING) / atr_14 END AS plus_di,
           CASE WHEN t >= 14 AND atr_14 <> 0
                THEN 100 * avg(minus_dm) OVER (w ROWS 13 PRECEDING) / atr_14 END AS minus_di,
           CASE WHEN n20 >= 20 THEN mean20 END AS bb_mid,
           CASE WHEN n20 >= 20 THEN sqrt(greatest(0, (n20 * s2 - s1 * s1) / (n20 * (n20 - 1)))) END AS sd,
           CASE WHEN cvol <> 0 THEN ctpv / cvol END AS vwap,
           sqrt(greatest(0, (n20 * s2 - s1 * s1) / (n20 * n20))) AS sd_pop,
           CASE WHEN t >= 20 THEN (close - max20) / max20 END AS pullback,
           (close - max20) / max20 AS pullback_any
    FROM w1
    WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)
),
w3 AS (
    SELECT *,
           CASE WHEN l = 0 AND g > 0 THEN 100.0 WHEN l = 0 THEN NULL
                ELSE 100 - 100 / (1 + g / l) END AS rsi_14,
           CASE WHEN plus_di + minus_di <> 0
                THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx,
           bb_mid + 2 * sd AS bb_upper, bb_mid - 2 * sd AS bb_lower,
           (bb_mid + 2 * sd) - (bb_mid - 2 * sd) AS bb_width
    FROM w2
),
feat AS (
    SELECT w3.symbol, w3.timeframe, w3.ts, w3.bar_end, w3.close, w3.t,
           e.e5 AS ema_5, e.e12 AS ema_12, e.e20 AS ema_20, e.e26 AS ema_26, e.e34 AS ema_34,
           e.e50 AS ema_50, e.e55 AS ema_55, e.e60 AS ema_60, e.e100 AS ema_100, e.e200 AS ema_200,
           e.e12 - e.e26 AS macd, e.msig AS macd_signal, (e.e12 - e.e26) - e.msig AS macd_hist,
           w3.sma_50, w3.sma_200, w3.rsi_14, w3.atr_14,
           CASE WHEN count(w3.dx) OVER (w ROWS 13 PRECEDING) = 14
                THEN avg(w3.dx) OVER (w ROWS 13 PRECEDING) END AS adx_14,
           w3.bb_mid, w3.bb_upper, w3.bb_lower, w3.bb_width,
           coalesce(count(w3.bb_width) OVER (w ROWS 19 PRECEDING) = 20
                    AND w3.bb_width = min(w3.bb_width) OVER (w ROWS 19 PRECEDING), false) AS bb_squeeze,
           w3.vol_avg_20, w3.tpv, w3.vwap, w3.volume, w3.atr_14_any, w3.vol_avg_20_any,
           w3.pullback, w3.pullback_any, w3.mean20 AS bb_mid_any,
           w3.mean20 + 2 * w3.sd_pop AS bb_upper_pop, w3.mean20 - 2 * w3.sd_pop AS bb_lower_pop,
           CASE WHEN st.dir = 1 THEN st.lo WHEN st.dir = -1 THEN st.up END AS supertrend,
           CAST(st.dir AS INTEGER) AS direction,
           coalesce(st.dir = 1, false) AS up, coalesce(st.dir = -1, false) AS down
    FROM w3
    JOIN ema_r e ON e.symbol = w3.symbol AND e.timeframe = w3.timeframe AND e.t = w3.t
    LEFT JOIN st_r st ON st.symbol = w3.symbol AND st.timeframe = w3.timeframe AND st.t = w3.t
    WINDOW w AS (PARTITION BY w3.symbol, w3.timeframe ORDER BY w3.ts)
)
