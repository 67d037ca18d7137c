"""Jobs against their DuckDB reference SQL, on the small and the odd tables."""

import os

import pytest

from candela.plans import jobs
from candela.plans.evaluation_sql import EVALUATION_SQL
from candela.plans.monitoring_sql import MONITORING_SQL
from candela.plans.oracle import ORACLE_SQL as INDICATOR_SQL
from candela.plans.trade_sql import TRADE_SQL
from candela.streaming import jobs as streams
from compare import diff, duck

STREAMS = {
    "stream_tick_dedupe": streams.tick_dedupe_table,
    "stream_bars_from_ticks": streams.tick_bars_table,
    "stream_latest_quote": streams.latest_quote_table,
    "stream_position_state": streams.position_state_table,
    "stream_bars_from_chart_files": streams.chart_bars_table,
    "stream_live_signals": streams.live_signals_table,
    "stream_quote_late_prints": streams.quote_late_prints_table,
    "stream_exit_alerts": streams.exit_alerts_table,
    "stream_silent_feed": streams.silent_feed_table,
}

ORACLE_SQL = {**INDICATOR_SQL, **TRADE_SQL, **MONITORING_SQL, **EVALUATION_SQL}

KEYS = {
    "compound_trades": ["symbol", "entry_time"],
    "write_trades_csv": ["symbol", "entry_time"],
    "fixed_stake_trades": ["symbol", "entry_time"],
    "scale_in_trades": ["symbol", "entry_time"],
    "symbol_balances": ["symbol"],
    "compound_backtest_report": ["symbol"],
    "portfolio_totals": [],
    "symbol_returns": ["symbol"],
    "mean_return": [],
    "fixed_stake_grid_report": ["param_id"],
    "scale_in_grid_report": ["param_id"],
    "best_params_per_symbol": ["symbol"],
    "reject_bad_series": ["response_id"],
    "parse_chart_records": ["response_id", "position"],
    "complete_symbols": ["symbol"],
    "dedupe_ticks": ["symbol", "seq"],
    "tick_vwap_daily": ["symbol", "trade_date"],
    "late_tick_audit": ["symbol", "ts"],
    "tick_quality_report": ["symbol", "trade_date"],
    "current_positions_upsert": ["account_id", "symbol"],
    "watchlist_universe": ["watchlist_id", "symbol"],
    "stream_tick_dedupe": ["symbol", "seq"],
    "stream_latest_quote": ["symbol"],
    "stream_position_state": ["account_id", "symbol"],
    "trend_flip_stats": ["symbol", "timeframe"],
    "trend_volume_screen": ["symbol"],
    "screen_all_listings_daily": ["symbol"],
    "pullback_screen_report": ["symbol"],
    "intraday_daily_reconcile": ["symbol", "trade_date"],
    "unsigned_price": ["response_id", "position", "field"],
    "bar_time_parse": ["response_id", "position"],
    "heavy_symbols_approx": ["symbol"],
    "venue_bar_consolidation": ["base_code", "timeframe", "ts"],
    "position_mark_to_market": ["account_id"],
    "parameter_grid_expand": ["param_id", "symbol"],
    "latest_signal": ["symbol"],
    "live_signal_batch": ["watchlist_id", "symbol"],
    "asof_join_timeframes": ["symbol", "ts"],
    "signal_history_backfill": ["symbol", "ts"],
    "forming_bar_signal_audit": ["response_id"],
    "watchlist_correlation": ["watchlist_id"],
    "stream_quote_late_prints": ["symbol", "seq"],
    "stream_exit_alerts": ["update_id"],
    "chart_refetch_worklist": ["symbol", "timeframe"],
    "stream_live_signals": ["symbol", "ts"],
    "watchlist_replay": ["watchlist_id"],
    "similar_pullbacks": ["symbol", "ts"],
    "entry_outcomes": ["symbol", "ts", "atr_k"],
    "symbol_peers": ["symbol", "rank"],
    "account_realized_profit": ["update_id"],
    "stream_silent_feed": ["symbol", "silent_from"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    job = STREAMS.get(name) or getattr(jobs, name)
    got = job(spark, root).toPandas()
    want = duck(root, ORACLE_SQL[name])
    problems = diff(got, want, KEYS.get(name, ["symbol", "timeframe", "ts"]))
    assert not problems, "\n".join(problems)

