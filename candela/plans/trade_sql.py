"""Reference SQL (DuckDB) for the trade logs and the reports built on them.

The strategies are written as a recursive state machine over the aligned
bars of every (parameter set, complete symbol): one recursion step per bar,
carrying cash, shares, money put in, entry time and the stop and target.
It is an independent statement of the rules in ``operators.trades``.
"""

from __future__ import annotations

from candela.plans.oracle import _ALIGNED

# Parameter rows of each preset's default single run, as SQL.
DEFAULT_PARAMS = {
    "compound": "SELECT 0 AS param_id, 300000.0 AS capital, 2.0 AS atr_k, "
                "CAST(NULL AS VARCHAR) AS ema_col, CAST(NULL AS DOUBLE) AS profit_pct",
    "fixed_stake": "SELECT 0 AS param_id, 100000.0 AS capital, 1.5 AS atr_k, "
                   "CAST(NULL AS VARCHAR) AS ema_col, 0.10 AS profit_pct",
    "scale_in": "SELECT 0 AS param_id, 100000.0 AS capital, 1.5 AS atr_k, "
                "CAST(NULL AS VARCHAR) AS ema_col, 0.10 AS profit_pct",
}

GRID_PARAMS = ("SELECT param_id, capital, atr_k, ema_col, profit_pct FROM strategy_params "
               "WHERE grid = '{grid}'")

_ENTER = {
    "compound": "(x.up15 OR x.up60) AND x.ok",
    "fixed_stake": "x.up15 AND x.up60",
    "scale_in": "x.up15 OR (x.up60 AND x.ok)",
}

_TREND_EXIT = {
    "compound": "x.down15 OR x.down60",
    "fixed_stake": "x.down15 AND x.down60",
    "scale_in": "x.down15 AND x.down60",
}


def _levels(price: str, atr: str) -> tuple[str, str]:
    has = f"(x.atr_k IS NOT NULL AND x.atr_k <> 0 AND {atr} IS NOT NULL AND {atr} <> 0)"
    stop = f"CASE WHEN {has} THEN {price} - x.atr_k * {atr} END"
    base = f"CASE WHEN {has} THEN {price} + x.atr_k * {atr} END"
    cap = f"{price} * (1 + x.profit_pct)"
    target = (f"CASE WHEN x.profit_pct IS NULL THEN {base} WHEN {base} IS NULL THEN {cap} "
              f"ELSE least({base}, {cap}) END")
    return stop, target


def trades_sql(strategy: str, params_sql: str) -> str:
    """Trade log (with param_id) of ``strategy`` for every parameter row of
    ``params_sql`` and every complete symbol."""
    enter, trend = _ENTER[strategy], _TREND_EXIT[strategy]
    budget = "x.capital" if strategy == "fixed_stake" else "x.cash"
    stop, target = _levels("x.c", "x.atr")
    add = "x.up60 AND x.ok" if strategy == "scale_in" else "false"
    ema_exit = ("x.ev IS NOT NULL AND x.c < x.ev" if strategy == "fixed_stake" else "false")

    def inner(expr: str) -> str:
        return expr.replace("x.", "y.")

    return _ALIGNED + f""",
cs AS (
    SELECT symbol FROM bars WHERE timeframe IN ('15m', '60m') GROUP BY symbol
    HAVING count(*) FILTER (WHERE timeframe = '15m') > 0
       AND count(*) FILTER (WHERE timeframe = '60m') > 0
),
params AS ({params_sql}),
al AS (
    SELECT a.*, row_number() OVER (PARTITION BY a.symbol ORDER BY a.ts) AS k
    FROM aligned a JOIN cs USING (symbol)
),
st AS (
    SELECT p.param_id, cs.symbol, 0 AS k, CAST(p.capital AS DOUBLE) AS cash, CAST(0 AS BIGINT) AS qty,
           CAST(0 AS DOUBLE) AS invest, CAST(NULL AS TIMESTAMP) AS entry_ts,
           CAST(NULL AS DOUBLE) AS stop, CAST(NULL AS DOUBLE) AS target,
           CAST(NULL AS VARCHAR) AS ex_reason, CAST(NULL AS BIGINT) AS ex_qty,
           CAST(NULL AS DOUBLE) AS ex_invest, CAST(NULL AS TIMESTAMP) AS ex_entry,
           CAST(NULL AS DOUBLE) AS ex_price, CAST(NULL AS TIMESTAMP) AS ex_ts
    FROM params p, cs
    UNION ALL
    SELECT x.param_id, x.symbol, x.k,
           CASE WHEN x.qty = 0 AND x.enter AND x.q_in > 0 THEN x.cash - x.q_in * x.c
                WHEN x.qty > 0 AND x.adding AND x.q_add > 0 THEN x.cash - x.q_add * x.c
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.cash + x.qty * x.c
                ELSE x.cash END,
           CASE WHEN x.qty = 0 AND x.enter AND x.q_in > 0 THEN x.q_in
                WHEN x.qty > 0 AND x.adding AND x.q_add > 0 THEN x.qty + x.q_add
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN 0
                ELSE x.qty END,
           CASE WHEN x.qty = 0 AND x.enter AND x.q_in > 0 THEN x.q_in * x.c
                WHEN x.qty > 0 AND x.adding AND x.q_add > 0 THEN x.invest + x.q_add * x.c
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN 0
                ELSE x.invest END,
           CASE WHEN x.qty = 0 AND x.enter AND x.q_in > 0 THEN x.ts
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN NULL
                ELSE x.entry_ts END,
           CASE WHEN (x.qty = 0 AND x.enter AND x.q_in > 0) OR (x.qty > 0 AND x.adding AND x.q_add > 0)
                THEN {stop}
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN NULL
                ELSE x.stop END,
           CASE WHEN (x.qty = 0 AND x.enter AND x.q_in > 0) OR (x.qty > 0 AND x.adding AND x.q_add > 0)
                THEN {target}
                WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN NULL
                ELSE x.target END,
           CASE WHEN x.qty > 0 AND NOT x.adding THEN x.reason END,
           CASE WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.qty END,
           CASE WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.invest END,
           CASE WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.entry_ts END,
           CASE WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.c END,
           CASE WHEN x.qty > 0 AND NOT x.adding AND x.reason IS NOT NULL THEN x.ts END
    FROM (
        SELECT y.*,
               {inner(enter)} AS enter,
               CAST(floor({inner(budget)} / y.c) AS BIGINT) AS q_in,
               CAST(floor(y.cash / y.c) AS BIGINT) AS q_add,
               {inner(add)} AS adding,
               CASE WHEN {inner(ema_exit)} THEN 'EMA(' || y.ema_col || ') cross'
                    WHEN y.target IS NOT NULL AND y.c >= y.target THEN 'Take-profit'
                    WHEN y.stop IS NOT NULL AND y.c <= y.stop THEN 'Stop-loss ATR'
                    WHEN {inner(trend)} THEN 'Supertrend down' END AS reason
        FROM (
            SELECT r.param_id, r.symbol, a.k, a.ts, a.close AS c, a.atr_14 AS atr,
                   a.up15, a.down15, a.up60, a.down60,
                   r.cash, r.qty, r.invest, r.entry_ts, r.stop, r.target,
                   p.capital, p.atr_k, p.profit_pct, p.ema_col,
                   CASE p.ema_col WHEN 'ema_50' THEN a.ema_50 WHEN 'ema_50_60' THEN a.ema_50_60
                                  WHEN 'ema_100_60' THEN a.ema_100_60
                                  WHEN 'ema_200_60' THEN a.ema_200_60 END AS ev,
                   p.ema_col IS NULL OR coalesce(a.close > CASE p.ema_col
                        WHEN 'ema_50' THEN a.ema_50 WHEN 'ema_50_60' THEN a.ema_50_60
                        WHEN 'ema_100_60' THEN a.ema_100_60
                        WHEN 'ema_200_60' THEN a.ema_200_60 END, false) AS ok
            FROM st r
            JOIN al a ON a.symbol = r.symbol AND a.k = r.k + 1
            JOIN params p ON p.param_id = r.param_id
        ) y
    ) x
),
closed AS (
    SELECT param_id, symbol, ex_entry AS entry_time, ex_ts AS exit_time, ex_qty AS qty,
           ex_invest AS invest, ex_price AS exit_price, ex_reason AS exit_reason
    FROM st WHERE ex_reason IS NOT NULL
),
last_state AS (
    SELECT * FROM (
        SELECT st.*, row_number() OVER (PARTITION BY param_id, symbol ORDER BY k DESC) AS rn
        FROM st)
    WHERE rn = 1 AND qty > 0
),
forced AS (
    SELECT s.param_id, s.symbol, s.entry_ts AS entry_time, a.ts AS exit_time, s.qty,
           s.invest, a.close AS exit_price, 'End of data' AS exit_reason
    FROM last_state s JOIN al a ON a.symbol = s.symbol AND a.k = s.k
),
trades AS (
    SELECT param_id, symbol, entry_time, exit_time, invest / qty AS entry_price, exit_price,
           qty, invest, qty * exit_price AS final_value, qty * exit_price - invest AS pnl,
           (qty * exit_price - invest) / invest AS pnl_pct, exit_reason
    FROM (SELECT * FROM closed UNION ALL SELECT * FROM forced)
)
"""


_TRADE_COLUMNS = ("symbol, entry_time, exit_time, entry_price, exit_price, qty, invest, "
                  "final_value, pnl, pnl_pct, exit_reason")

COMPOUND_TRADES_SQL = trades_sql("compound", DEFAULT_PARAMS["compound"]) + f"""
SELECT {_TRADE_COLUMNS} FROM trades
"""

FIXED_STAKE_TRADES_SQL = trades_sql("fixed_stake", DEFAULT_PARAMS["fixed_stake"]) + f"""
SELECT {_TRADE_COLUMNS} FROM trades
"""

SCALE_IN_TRADES_SQL = trades_sql("scale_in", DEFAULT_PARAMS["scale_in"]) + f"""
SELECT {_TRADE_COLUMNS} FROM trades
"""

_BALANCES = """,
bal AS (
    SELECT cs.symbol, 300000.0 AS initial_cash, 300000.0 + coalesce(sum(t.pnl), 0) AS final_cash,
           count(t.pnl) AS trades
    FROM cs LEFT JOIN trades t USING (symbol) GROUP BY cs.symbol
)
"""

SYMBOL_BALANCES_SQL = trades_sql("compound", DEFAULT_PARAMS["compound"]) + _BALANCES + """
SELECT symbol, initial_cash, final_cash, final_cash - initial_cash AS profit,
       (final_cash / initial_cash - 1) * 100 AS return_pct, trades
FROM bal
"""

PORTFOLIO_TOTALS_SQL = trades_sql("compound", DEFAULT_PARAMS["compound"]) + _BALANCES + """
SELECT count(*) AS symbols, count(*) * 300000.0 AS initial_total,
       coalesce(sum(final_cash), 0) AS final_total,
       coalesce(sum(final_cash), 0) - count(*) * 300000.0 AS profit,
       CASE WHEN count(*) > 0 THEN (coalesce(sum(final_cash), 0) / (count(*) * 300000.0) - 1) * 100
       END AS return_pct,
       CAST(coalesce(sum(trades), 0) AS BIGINT) AS trades
FROM bal
"""

_RETURNS = """,
ret AS (
    SELECT cs.symbol, count(t.pnl) AS trades, coalesce(sum(t.invest), 0) AS invest,
           coalesce(sum(t.pnl), 0) AS pnl,
           CASE WHEN count(t.pnl) = 0 THEN 0.0 ELSE sum(t.pnl) / sum(t.invest) END AS ret
    FROM cs LEFT JOIN trades t USING (symbol) GROUP BY cs.symbol
)
"""

SYMBOL_RETURNS_SQL = trades_sql("fixed_stake", DEFAULT_PARAMS["fixed_stake"]) + _RETURNS + """
SELECT * FROM ret
"""

MEAN_RETURN_SQL = trades_sql("fixed_stake", DEFAULT_PARAMS["fixed_stake"]) + _RETURNS + """
SELECT count(*) AS symbols, coalesce(avg(ret), 0) AS mean_ret FROM ret
"""

FIXED_STAKE_GRID_REPORT_SQL = trades_sql(
    "fixed_stake", GRID_PARAMS.format(grid="fixed_stake")) + """
SELECT p.param_id, p.ema_col, p.atr_k, p.profit_pct, count(t.pnl) AS trades,
       coalesce(sum(t.invest), 0) AS total_invest, coalesce(sum(t.pnl), 0) AS total_pnl,
       CASE WHEN count(t.pnl) = 0 THEN 0.0 ELSE sum(t.pnl) / sum(t.invest) END AS avg_return
FROM params p LEFT JOIN trades t USING (param_id)
GROUP BY p.param_id, p.ema_col, p.atr_k, p.profit_pct
"""

SCALE_IN_GRID_REPORT_SQL = trades_sql("scale_in", GRID_PARAMS.format(grid="compound")) + """
SELECT p.param_id, p.ema_col, p.atr_k, p.profit_pct, n.symbols,
       n.symbols * p.capital AS initial_capital,
       n.symbols * p.capital + coalesce(sum(t.pnl), 0) AS final_capital,
       coalesce(sum(t.pnl), 0) AS profit,
       CASE WHEN n.symbols * p.capital <> 0
            THEN coalesce(sum(t.pnl), 0) / (n.symbols * p.capital) * 100 END AS return_pct,
       count(t.pnl) AS trades
FROM params p CROSS JOIN (SELECT count(*) AS symbols FROM cs) n
LEFT JOIN trades t USING (param_id)
GROUP BY p.param_id, p.ema_col, p.atr_k, p.profit_pct, p.capital, n.symbols
"""

BEST_PARAMS_PER_SYMBOL_SQL = trades_sql(
    "fixed_stake", GRID_PARAMS.format(grid="fixed_stake")) + """,
per AS (
    SELECT cs.symbol, p.param_id, count(t.pnl) AS trades, coalesce(sum(t.pnl), 0) AS total_pnl,
           CASE WHEN count(t.pnl) = 0 THEN 0.0 ELSE sum(t.pnl) / sum(t.invest) END AS ret
    FROM cs CROSS JOIN params p
    LEFT JOIN trades t ON t.symbol = cs.symbol AND t.param_id = p.param_id
    GROUP BY cs.symbol, p.param_id
)
SELECT symbol, param_id, ret, trades, total_pnl, evaluated FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS evaluated,
           row_number() OVER (PARTITION BY symbol ORDER BY ret DESC, param_id) AS rn
    FROM per)
WHERE rn = 1
"""

TRADE_SQL: dict[str, str] = {
    "compound_trades": COMPOUND_TRADES_SQL,
    "write_trades_csv": COMPOUND_TRADES_SQL,
    "fixed_stake_trades": FIXED_STAKE_TRADES_SQL,
    "scale_in_trades": SCALE_IN_TRADES_SQL,
    "symbol_balances": SYMBOL_BALANCES_SQL,
    "compound_backtest_report": SYMBOL_BALANCES_SQL,
    "portfolio_totals": PORTFOLIO_TOTALS_SQL,
    "symbol_returns": SYMBOL_RETURNS_SQL,
    "mean_return": MEAN_RETURN_SQL,
    "fixed_stake_grid_report": FIXED_STAKE_GRID_REPORT_SQL,
    "scale_in_grid_report": SCALE_IN_GRID_REPORT_SQL,
    "best_params_per_symbol": BEST_PARAMS_PER_SYMBOL_SQL,
}
