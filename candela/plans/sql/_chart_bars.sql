-- Clean bars of every accepted chart response (both chart types), as CTEs
-- ending in "bars"; statements that need bars start with this text.
WITH resp AS (
    SELECT DISTINCT response_id, api_id, trim(symbol) AS symbol, tic_scope, fetched_at,
           http_status, body
    FROM chart_responses
),
doc AS (
    SELECT *,
           CASE api_id WHEN 'ka10080' THEN 'cntr_tm' WHEN 'ka10081' THEN 'dt' END AS time_name,
           CASE api_id WHEN 'ka10080' THEN 'stk_min_pole_chart_qry'
                       WHEN 'ka10081' THEN 'stk_dt_pole_chart_qry' END AS arr_name,
           coalesce(body IS NOT NULL AND json_valid(body), false) AS json_ok
    FROM resp
),
arr AS (
    SELECT *,
           CASE WHEN json_ok THEN json_extract(body, '$.' || arr_name) END AS recs,
           CASE WHEN json_ok THEN json_extract_string(body, '$.return_code') END AS rc
    FROM doc
),
lists AS (
    SELECT *, json_extract(recs, '$[*]') AS lst
    FROM arr
    WHERE json_type(recs) = 'ARRAY'
),
pos AS (
    SELECT response_id, api_id, symbol, tic_scope, fetched_at, time_name, lst,
           unnest(range(len(lst))) AS position
    FROM lists
),
rec AS (
    SELECT response_id, api_id, symbol, tic_scope, fetched_at, position,
           json_extract_string(lst[position + 1], '$.' || time_name) AS raw_time,
           json_extract_string(lst[position + 1], '$.open_pric') AS raw_open,
           json_extract_string(lst[position + 1], '$.high_pric') AS raw_high,
           json_extract_string(lst[position + 1], '$.low_pric') AS raw_low,
           json_extract_string(lst[position + 1], '$.cur_prc') AS raw_close,
           json_extract_string(lst[position + 1], '$.trde_qty') AS raw_volume
    FROM pos
),
typed AS (
    SELECT *,
           CASE WHEN api_id = 'ka10080' AND regexp_full_match(raw_time, '[0-9]{14}')
                     THEN try_strptime(raw_time, '%Y%m%d%H%M%S')
                WHEN api_id = 'ka10081' AND regexp_full_match(raw_time, '[0-9]{8}')
                     THEN try_strptime(raw_time, '%Y%m%d') END AS ts,
           CASE WHEN regexp_full_match(replace(replace(raw_open, '+', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                THEN CAST(replace(replace(raw_open, '+', ''), '-', '') AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(replace(replace(raw_high, '+', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                THEN CAST(replace(replace(raw_high, '+', ''), '-', '') AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(replace(replace(raw_low, '+', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                THEN CAST(replace(replace(raw_low, '+', ''), '-', '') AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(replace(replace(raw_close, '+', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                THEN CAST(replace(replace(raw_close, '+', ''), '-', '') AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(raw_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(raw_volume AS DOUBLE) END AS volume,
           regexp_full_match(replace(replace(raw_volume, '+', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+') AS volume_ok
    FROM rec
),
verdict AS (
    SELECT a.response_id, a.api_id, a.symbol, a.tic_scope, a.fetched_at,
           CASE WHEN a.http_status <> 200 THEN 'http_status'
                WHEN a.body IS NULL THEN 'no_body'
                WHEN NOT a.json_ok THEN 'bad_json'
                WHEN a.rc IS NULL OR TRY_CAST(a.rc AS DOUBLE) IS DISTINCT FROM 0 THEN 'return_code'
                WHEN json_type(a.recs) IS DISTINCT FROM 'ARRAY' THEN 'no_records'
                WHEN coalesce(b.bad_time, 0) > 0 THEN 'bad_time'
                WHEN coalesce(b.bad_any, 0) > 0 THEN 'bad_number' END AS reason,
           CASE WHEN a.http_status = 200 AND a.body IS NOT NULL AND a.json_ok
                     AND TRY_CAST(a.rc AS DOUBLE) = 0 AND json_type(a.recs) = 'ARRAY'
                THEN coalesce(b.bad_any, 0) ELSE 0 END AS bad_records
    FROM arr a
    LEFT JOIN (
        SELECT response_id,
               count(*) FILTER (WHERE ts IS NULL) AS bad_time,
               count(*) FILTER (WHERE ts IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
                                OR close IS NULL OR NOT coalesce(volume_ok, false)) AS bad_any
        FROM typed GROUP BY response_id
    ) b USING (response_id)
),
accepted AS (
    SELECT DISTINCT response_id FROM verdict WHERE reason IS NULL
),
records AS (
    SELECT t.response_id, t.fetched_at, t.symbol,
           CASE WHEN t.api_id = 'ka10080' THEN t.tic_scope || 'm' ELSE '1d' END AS timeframe,
           t.ts,
           CASE WHEN t.api_id = 'ka10081' THEN t.ts + INTERVAL 1 DAY
                ELSE least(t.ts + to_minutes(CAST(t.tic_scope AS BIGINT)),
                           date_trunc('day', t.ts) + INTERVAL '15 hours 30 minutes') END AS bar_end,
           t.open, t.high, t.low, t.close, t.volume
    FROM typed t JOIN accepted USING (response_id)
    WHERE t.api_id = 'ka10081' OR t.tic_scope IS NOT NULL
),
bars AS (
    SELECT symbol, timeframe, ts, bar_end, open, high, low, close, volume
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts
                                     ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM records WHERE bar_end <= fetched_at
    ) WHERE rn = 1
)
