"""End-to-end jobs over a table folder.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that publish a table
(bars, deduplicated ticks, trade logs, screens) write it into a fresh folder
under the session's shared work folder and return what they wrote, read
back, so the result is exactly the stored table and later steps start from
it instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as ind
from candela.operators import accounts, chance, levels, monitoring, pullbacks, quality, reports, screens, signals, similarity
from candela.operators import trades as T
from candela.operators.joins import asof_stacked, complete_symbols as _complete
from candela.operators.scan import EMA_SPANS, ScanSpec, recursive_indicators
from candela.plans import features as fs
from candela.session import new_output_path
from candela.sources import bar_store, charts, exports, positions, ticks as tk, watchlists
from candela.sources.tables import materialize, read_table, write_parquet
from candela.streaming.keyed import KeyedTable

KEY = ["symbol", "timeframe", "ts"]


# ---------------------------------------------------------------- inputs

def _responses(spark, root) -> DataFrame:
    return read_table(spark, root, "chart_responses")


def _parsed(spark, root) -> DataFrame:
    return charts.parse_responses(_responses(spark, root))


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean 15- and 60-minute bars from the saved minute charts."""
    return charts.chart_bars(_responses(spark, root), charts.MINUTE_API)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars from the saved daily charts."""
    return charts.chart_bars(_responses(spark, root), charts.DAILY_API)


def all_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar of both chart types, in one pass over the responses."""
    return charts.chart_bars(_responses(spark, root))


def _tf(bars: DataFrame, timeframe: str) -> DataFrame:
    return bars.where(F.col("timeframe") == timeframe)


def _ticks(spark, root) -> DataFrame:
    return read_table(spark, root, "ticks")


def _prints(spark, root) -> DataFrame:
    return tk.session_prints(_ticks(spark, root))


# ---------------------------------------------------------------- charts

def _staged_once(spark, root, api_id: str, name: str) -> DataFrame:
    """Responses parsed and judged once, written, for jobs that derive both
    the quarantine and the bars (the JSON parse is the costly part)."""
    responses = _responses(spark, root).where(F.col("api_id") == api_id)
    return materialize(spark, charts.staged_responses(responses), name)


def _quarantine(spark, staged: DataFrame, name: str) -> None:
    write_parquet(charts.rejects_from_staged(staged).dropDuplicates(["response_id"]),
                  new_output_path(spark, name))


def _ingest(spark, root, api_id: str, name: str) -> DataFrame:
    staged = _staged_once(spark, root, api_id, f"{name}_staged")
    _quarantine(spark, staged, f"{name}_quarantine")
    bars = charts.closed_bars(charts.records_from_staged(staged))
    path = new_output_path(spark, name)
    bar_store.write_bars(bars, path)
    return bar_store.read_bars(spark, path)


def ingest_minute_charts(spark: SparkSession, root: str) -> DataFrame:
    """Saved minute charts to the intraday bar table (rejects quarantined)."""
    return _ingest(spark, root, charts.MINUTE_API, "intraday_bars")


def ingest_daily_charts(spark: SparkSession, root: str) -> DataFrame:
    """Saved daily charts to the daily bar table (rejects quarantined)."""
    return _ingest(spark, root, charts.DAILY_API, "daily_bars")


def parse_chart_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every valid-JSON response as one typed row."""
    return charts.chart_records(_parsed(spark, root)).select(
        F.col("response_id").cast("bigint"), "position", "raw_time", "ts", "open", "high", "low",
        "close", "volume", "ok")


def unsigned_price(spark: SparkSession, root: str) -> DataFrame:
    """The four price strings of every record, signs removed and read as numbers."""
    rec = charts.chart_records(_parsed(spark, root))
    fields = [(raw, name) for raw, name in charts.PRICE_FIELDS.items()]
    stacked = F.array(*[F.struct(F.lit(raw).alias("field"), F.col(f"raw_{name}").alias("raw"),
                                 F.col(name).alias("price")) for raw, name in fields])
    return rec.select("response_id", "position", F.inline(stacked)).select(
        F.col("response_id").cast("bigint"), "position", "field", "raw", "price")


def bar_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """The time string of every record, parsed, with a validity flag."""
    return charts.chart_records(_parsed(spark, root)).select(
        F.col("response_id").cast("bigint"), "position", "raw_time", "ts",
        F.col("ts").isNotNull().alias("valid"))


def reject_bad_series(spark: SparkSession, root: str) -> DataFrame:
    """Saved responses that cannot be used, with the first failing reason."""
    return charts.rejected_responses(_parsed(spark, root)).select(
        F.col("response_id").cast("bigint"), "symbol", "timeframe", "fetched_at", "reason",
        "bad_records")


def chart_refetch_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose values changed between accepted fetches."""
    return quality.refetch_revisions(charts.accepted_records(_responses(spark, root)))


def read_bars_window(spark: SparkSession, root: str, symbols=None, timeframe: str = "15m",
                     base_date: dt.date | str | None = None) -> DataFrame:
    """Stored bars of some symbols and one timeframe up to a base date (the
    whole base date included), as a chart request would return them.

    The bar table of both chart types is written once and then read with
    partition pruning.  Without ``symbols`` every listed symbol is
    requested; without ``base_date`` there is no upper bound, as a request
    dated today.
    """
    path = new_output_path(spark, "bars")
    bar_store.write_bars(all_bars(spark, root), path)
    wanted = read_table(spark, root, "listings", ["symbol"]) if symbols is None else symbols
    return bar_store.read_bars(spark, path, wanted, timeframe, base_date)


# ---------------------------------------------------------------- ticks

def dedupe_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade print from its earliest delivery; written as a table."""
    df = tk.dedupe_ticks(_ticks(spark, root))
    path = new_output_path(spark, "ticks_dedup")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*tk.TICK_COLUMNS, "dup_count")


def bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """15- and 60-minute bars from the trade feed; written as the bar table."""
    path = new_output_path(spark, "tick_bars")
    bar_store.write_bars(B.intraday_bars(_prints(spark, root)), path)
    return bar_store.read_bars(spark, path)


def daily_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One daily bar per symbol and date from the trade feed."""
    return B.daily_from_intraday(B.bars_from_prints(_prints(spark, root), 15))


def late_tick_audit(spark: SparkSession, root: str, delay_seconds: int = 60) -> DataFrame:
    """Prints a live 15-minute bar stream would drop as too late."""
    prints = tk.dedupe_ticks(_ticks(spark, root), ("symbol", "seq", "ts", "price", "size",
                                                   "received_at"))
    prints = prints.where(tk.valid_print() & tk.in_session("ts"))
    return quality.late_prints(prints, 15, delay_seconds)


def tick_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts of the trade feed per symbol."""
    return quality.tick_quality(_ticks(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5/50/95th percentile price per symbol and day."""
    prints = tk.dedupe_ticks(_ticks(spark, root), ("symbol", "seq", "ts", "price", "size",
                                                   "received_at"))
    return quality.price_quantiles(prints)


def heavy_symbols_approx(spark: SparkSession, root: str, threshold: float = 0.02) -> DataFrame:
    """Symbols holding an outsized share of all prints."""
    prints = _ticks(spark, root).select("symbol", "seq").distinct()
    return quality.heavy_symbols(prints, threshold)


def tick_vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily VWAP and turnover per symbol from the trade feed."""
    return quality.tick_vwap(_prints(spark, root))


def venue_bar_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """Bars of main and alternative-venue codes merged per base code."""
    bars = B.intraday_bars(_prints(spark, root), keep_print_times=True)
    return B.consolidate_venues(bars, read_table(spark, root, "listings"))


# ---------------------------------------------------------------- bar utilities

def resample_bars(spark: SparkSession, root: str, size: int = 60) -> DataFrame:
    """Stored 15-minute bars combined into ``size``-minute bars."""
    return B.resample(_tf(minute_bars(spark, root), "15m"), size)


def bar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Expected intraday bar slots missing from the stored bars."""
    return B.bar_gaps(minute_bars(spark, root))


def chronological_rank(spark: SparkSession, root: str) -> DataFrame:
    """Position of every bar in its series."""
    return B.chronological_rank(all_bars(spark, root))


def latest_bars(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The newest ``n`` bars of every series."""
    return B.latest_bars(all_bars(spark, root), n).select(
        *charts.BAR_COLUMNS, F.col("rank_desc").cast("int"))


def complete_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with both 15- and 60-minute bars."""
    return _complete(minute_bars(spark, root)).select(
        "symbol", F.col("bars_15m").cast("bigint"), F.col("bars_60m").cast("bigint"))


def intraday_daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars that disagree with the day built from 15-minute bars."""
    bars = all_bars(spark, root)
    return quality.reconcile_daily(_tf(bars, "1d"), _tf(bars, "15m"))


# ---------------------------------------------------------------- indicators

def _indicator(spark, root, fn, cols) -> DataFrame:
    return fn(all_bars(spark, root)).select(*KEY, *cols)


def typical_price_volume(spark, root):
    """typical and tpv of every bar."""
    return _indicator(spark, root, ind.typical_price_volume, ["typical", "tpv"])


def sma_close(spark, root):
    """50- and 200-bar simple moving averages of close."""
    return _indicator(spark, root, lambda b: ind.sma(ind.sma(b, 50), 200), ["sma_50", "sma_200"])


def volume_average(spark, root):
    """20-bar average volume, strict and short-history."""
    def fn(b):
        b = ind.volume_average(b, 20)
        return ind.volume_average(b, 20, name="vol_avg_20_any", min_periods=1)
    return _indicator(spark, root, fn, ["vol_avg_20", "vol_avg_20_any"])


def true_range(spark, root):
    """True range of every bar."""
    return _indicator(spark, root, ind.true_range, ["tr"])


def atr_simple(spark, root):
    """14-bar simple ATR, strict and short-history."""
    def fn(b):
        return ind.atr(ind.atr(b, 14), 14, name="atr_14_any", min_periods=1)
    return _indicator(spark, root, fn, ["atr_14", "atr_14_any"])


def rsi_simple(spark, root):
    """14-bar RSI with simple averages."""
    return _indicator(spark, root, lambda b: ind.rsi(b, 14), ["rsi_14"])


def directional_indicators(spark, root):
    """+DM, -DM, +DI and -DI over 14 bars."""
    return _indicator(spark, root, lambda b: ind.directional_indicators(b, 14),
                      ["plus_dm", "minus_dm", "plus_di", "minus_di"])


def adx_simple(spark, root):
    """DX and the 14-bar ADX with simple averages."""
    return _indicator(spark, root, lambda b: ind.adx(b, 14), ["dx", "adx_14"])


def bollinger_bands(spark, root):
    """20-bar Bollinger bands with two sample deviations."""
    return _indicator(spark, root, lambda b: ind.bollinger(b, 20, 2.0),
                      ["bb_mid", "bb_upper", "bb_lower", "bb_width"])


def bollinger_squeeze(spark, root):
    """Bars whose band width is the narrowest of the last 20."""
    return _indicator(spark, root, lambda b: ind.bollinger_squeeze(ind.bollinger(b, 20, 2.0)),
                      ["bb_width", "bb_squeeze"])


def pullback_from_high(spark, root):
    """Distance of close below its 20-bar high, strict and short-history."""
    def fn(b):
        return ind.pullback(ind.pullback(b, 20), 20, name="pullback_any", min_periods=1)
    return _indicator(spark, root, fn, ["pullback", "pullback_any"])


def session_vwap(spark, root):
    """VWAP restarted every calendar date."""
    return _indicator(spark, root, ind.session_vwap, ["vwap"])


def ema_close(spark, root):
    """EMAs of close for every span the feature sets use."""
    df = recursive_indicators(all_bars(spark, root), ScanSpec(ema_spans=EMA_SPANS))
    return df.select(*KEY, *[f"ema_{s}" for s in EMA_SPANS])


def macd_lines(spark, root):
    """MACD(12, 26, 9) line, signal and histogram."""
    df = recursive_indicators(all_bars(spark, root), ScanSpec(macd=True))
    return df.select(*KEY, "macd", "macd_signal", "macd_hist")


def _supertrend(bars: DataFrame) -> DataFrame:
    return recursive_indicators(ind.true_range(bars), ScanSpec(supertrend=True))


def supertrend_line(spark, root):
    """Supertrend(14, 3) line, direction and final bands."""
    return _supertrend(all_bars(spark, root)).select(
        *KEY, "supertrend", "direction", "st_upper", "st_lower")


def trend_flags(spark, root):
    """Never-NULL up/down flags from the Supertrend direction."""
    return ind.trend_flags(_supertrend(all_bars(spark, root))).select(*KEY, "up", "down")


def trend_flip_stats(spark, root):
    """Supertrend direction changes and up-trend share per series."""
    st = _supertrend(all_bars(spark, root))
    w = Window.partitionBy("symbol", "timeframe").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("direction", ignorenulls=True).over(w)
    st = st.withColumn("_flip", F.col("direction").isNotNull() & prev.isNotNull()
                       & (F.col("direction") != prev))
    directed = F.count("direction")
    return st.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"), directed.cast("bigint").alias("directed"),
        F.count_if(F.col("_flip")).cast("bigint").alias("flips"),
        F.try_divide(F.count_if(F.col("direction") == 1), directed).alias("up_share"))


# ---------------------------------------------------------------- feature sets

def features_5min(spark, root):
    """Short intraday feature set over every intraday series."""
    return fs.features_5min(fs.intraday(minute_bars(spark, root)))


def features_15min(spark, root):
    """The 15-minute feature set the signals read."""
    return fs.features_15min(_tf(minute_bars(spark, root), "15m"), keep_bar_end=False)


def features_60min(spark, root):
    """The 60-minute feature set."""
    return fs.features_60min(_tf(minute_bars(spark, root), "60m"), keep_bar_end=False)


def features_daily(spark, root):
    """The daily feature set."""
    return fs.features_daily(daily_bars(spark, root))


def forward_fill_bars(spark, root):
    """15-minute features with indicator gaps filled from the last value."""
    cols = ["rsi_14", "atr_14", "adx_14", "bb_mid", "bb_upper", "bb_lower", "vwap", "supertrend"]
    f = fs.features_15min(_tf(minute_bars(spark, root), "15m"), keep_bar_end=False)
    return ind.forward_fill(f, cols).select(*KEY, "close", *cols)


def pullback_daily_features(spark, root):
    """Daily pullback feature set."""
    return fs.pullback_daily_features(daily_bars(spark, root))


def pullback_minute_features(spark, root):
    """Intraday pullback feature set (short-history windows)."""
    return fs.pullback_minute_features(fs.intraday(minute_bars(spark, root)))


# ---------------------------------------------------------------- alignment and signals

ALIGNED_COLUMNS = ("symbol", "ts", "bar_end", "close", "ema_50", "atr_14", "up15", "down15",
                   "match_ts", "up60", "down60", "atr_14_60", "ema_50_60", "ema_100_60",
                   "ema_200_60")


def align(bars: DataFrame, on: str = "bar_end", complete_only: bool = False) -> DataFrame:
    """15-minute rows with the latest closed 60-minute row attached.

    Only the columns alignment needs are computed (ATR 14, EMA 50/100/200,
    Supertrend flags), for both timeframes in one pass over bars clustered
    by symbol.  That clustering serves the per-series windows, the recursive
    pass and the completeness test; the as-of window shuffles what the pass
    returns once more.  The chart responses are parsed once.
    """
    bars = bars.where(F.col("timeframe").isin("15m", "60m")).repartition("symbol")
    if complete_only:
        per_symbol = Window.partitionBy("symbol")
        for tf in ("15m", "60m"):
            bars = bars.withColumn(f"_has_{tf}",
                                   F.max((F.col("timeframe") == tf).cast("int")).over(per_symbol))
        bars = bars.where((F.col("_has_15m") == 1) & (F.col("_has_60m") == 1))
    feats = ind.trend_flags(recursive_indicators(
        ind.atr(bars, 14), ScanSpec(ema_spans=(50, 100, 200), supertrend=True)))
    left = ["symbol", "ts", "bar_end", "close", "ema_50", "atr_14",
            F.col("up").alias("up15"), F.col("down").alias("down15")]
    df = asof_stacked(feats, F.col("timeframe") == "60m", on=on, left_cols=left,
                      right_cols=("up", "down", "atr_14", "ema_50", "ema_100", "ema_200"))
    return (df.withColumn("up60", F.coalesce(F.col("up_60"), F.lit(False)))
              .withColumn("down60", F.coalesce(F.col("down_60"), F.lit(False)))
              .select(*ALIGNED_COLUMNS))


def aligned_frame(spark: SparkSession, root: str, complete_only: bool = True) -> DataFrame:
    """The aligned frame, written once: every backtest reads it many times."""
    return materialize(spark, align(minute_bars(spark, root), complete_only=complete_only), "aligned")


def asof_join_timeframes(spark, root, on: str = "bar_end"):
    """Every 15-minute bar with the latest 60-minute bar closed by then."""
    return align(minute_bars(spark, root), on=on)


def signal_history_backfill(spark, root, ema_col: str | None = None):
    """BUY/SELL/HOLD replayed on every 15-minute bar; written as a table."""
    hist = signals.signal_history(align(minute_bars(spark, root)), ema_col)
    path = new_output_path(spark, "signal_history")
    hist.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _position_table(spark, location: str | None) -> KeyedTable:
    return KeyedTable(location or new_output_path(spark, "current_positions"), ["account_id", "symbol"])


def current_positions_upsert(spark, root, location: str | None = None):
    """Position log merged into the current-positions table at ``location``
    (default: a new one), which is returned."""
    table = _position_table(spark, location)
    stored = table.current(spark) if table.exists(spark) else None
    table.upsert(positions.current_positions(read_table(spark, root, "position_updates"), stored))
    return table.current(spark, list(positions.POSITION_COLUMNS))


def _current_positions(spark, root) -> DataFrame:
    return positions.current_positions(read_table(spark, root, "position_updates"))


def _first_account(spark, root) -> int:
    row = read_table(spark, root, "position_updates", ["account_id"]).agg(F.min("account_id")).first()
    return row[0] if row and row[0] is not None else 0


def latest_signal(spark, root, account_id: int | None = None, ema_col: str | None = None):
    """Decision on each symbol's newest bar for one account (default: the
    lowest account id in the log)."""
    acct = _first_account(spark, root) if account_id is None else account_id
    return signals.latest_signal(align(minute_bars(spark, root)), _current_positions(spark, root),
                                 acct, ema_col)


def watchlist_universe(spark, root):
    """Clean (watchlist, symbol) pairs with a listed flag."""
    return watchlists.watchlist_universe(read_table(spark, root, "watchlists"),
                                         read_table(spark, root, "listings"))


def live_signal_batch(spark, root, location: str | None = None, signal_log: str | None = None,
                      decided_at: dt.datetime | None = None):
    """One live decision cycle for every watchlist symbol.

    Merges the position log into the current-positions table at ``location``,
    decides, appends the decisions to ``signal_log`` and applies its BUYs and
    SELLs to the table, so the next cycle with the same places starts from them.
    Both places are new by default.  ``decided_at`` is the cycle's time on the
    exchange's clock, now by default.
    """
    table = _position_table(spark, location)
    current = current_positions_upsert(spark, root, table.path)
    decided_at = decided_at or dt.datetime.now(ZoneInfo("Asia/Seoul")).replace(tzinfo=None)
    time = F.lit(decided_at.isoformat(sep=" ")).cast("timestamp_ntz")
    decided = signals.watchlist_signals(watchlist_universe(spark, root), align(minute_bars(spark, root)), current)
    log_path = signal_log or new_output_path(spark, "signal_log")
    decided.withColumn("decided_at", time).write.mode("append").parquet(log_path)
    out = spark.read.parquet(log_path).where(F.col("decided_at") == time)
    table.upsert(positions.apply_signals(current, out, "decided_at"))
    return out.select("watchlist_id", "symbol", "ts", "close", "status_before", "signal")


def watchlist_replay(spark, root):
    """What following the live signals would have earned on every saved
    watchlist over the whole chart history."""
    return signals.replay_watchlists(watchlist_universe(spark, root), align(minute_bars(spark, root)))


def _last_fetch_date(spark, root) -> dt.date | None:
    newest = _responses(spark, root).where(F.col("api_id") == charts.MINUTE_API).agg(F.max("fetched_at")).first()[0]
    return newest and newest.date()


def refresh_stored_features(spark, root, since: dt.datetime | None = None, location: str | None = None):
    """Rows of the 15-minute feature table that charts fetched from ``since`` on change.

    Features are recomputed only for symbols with a new or revised bar, and only the rows from its first one
    on are rewritten in the table at ``location``.  Without a table there (default: a new one), the features
    of the earlier responses are stored first.  ``since`` is 09:00 on the date of the newest fetch by
    default.  A second run over the same input leaves the table as it is.
    """
    if since is None:
        date = _last_fetch_date(spark, root)
        since = dt.datetime.combine(date, dt.time(9)) if date else dt.datetime.max
    records = charts.records_from_staged(_staged_once(spark, root, charts.MINUTE_API, "chart_staged")).where("timeframe = '15m'")
    before = charts.closed_bars(records.where(F.col("fetched_at") < F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")))
    bars = materialize(spark, charts.closed_bars(records), "refreshed_bars")
    values = F.struct("open", "high", "low", "close", "volume")
    changed = bars.select(*KEY, values.alias("new")).join(before.select(*KEY, values.alias("old")), KEY, "left").where(
        ~F.col("new").eqNullSafe(F.col("old"))).groupBy("symbol").agg(F.min("ts").alias("_since"))
    changed = materialize(spark, changed, "changed_symbols")
    table = KeyedTable(location or new_output_path(spark, "stored_features"), KEY)
    if not table.exists(spark):
        table.upsert(fs.features_15min(before, keep_bar_end=False))
    features = fs.features_15min(bars.join(changed, "symbol", "left_semi"), keep_bar_end=False)
    rows = materialize(spark, features.join(changed, "symbol").where(F.col("ts") >= F.col("_since")).drop("_since"),
                       "refreshed_features")
    table.upsert(rows)
    return rows


def position_mark_to_market(spark, root):
    """Open positions valued at each symbol's latest 15-minute close."""
    last = (B.latest_bars(_tf(minute_bars(spark, root), "15m"), 1)
            .select("symbol", F.col("close").alias("last_close")))
    return positions.mark_to_market(_current_positions(spark, root), last)


# ---------------------------------------------------------------- backtests

def _params(spark, root, grid: str) -> list:
    return T.grid_params(read_table(spark, root, "strategy_params"), grid)


def _universe(aligned: DataFrame) -> DataFrame:
    return aligned.select("symbol").distinct()


def _trade_log(df: DataFrame) -> DataFrame:
    return df.select(*T.TRADE_COLUMNS)


def compound_trades(spark, root):
    """Trade log of the compounding strategy with its defaults."""
    return _trade_log(T.trades(aligned_frame(spark, root), "compound"))


def fixed_stake_trades(spark, root):
    """Trade log of the fixed-stake strategy with its defaults."""
    return _trade_log(T.trades(aligned_frame(spark, root), "fixed_stake"))


def scale_in_trades(spark, root):
    """Trade log of the scale-in strategy with its defaults."""
    return _trade_log(T.trades(aligned_frame(spark, root), "scale_in"))


def symbol_balances(spark, root, cash: float = 300000.0):
    """Per-symbol balances of the compounding strategy."""
    aligned = aligned_frame(spark, root)
    tr = T.trades(aligned, "compound", {"capital": cash})
    return reports.symbol_balances(tr, _universe(aligned), cash)


def portfolio_totals(spark, root, cash: float = 300000.0):
    """Totals of a compounding run over all symbols."""
    return reports.portfolio_totals(symbol_balances(spark, root, cash), cash)


def symbol_returns(spark, root):
    """Pooled fixed-stake return per symbol."""
    aligned = aligned_frame(spark, root)
    return reports.symbol_returns(T.trades(aligned, "fixed_stake"), _universe(aligned))


def mean_return(spark, root):
    """Unweighted mean of the per-symbol fixed-stake returns."""
    return reports.mean_return(symbol_returns(spark, root))


def write_trades_csv(spark, root):
    """Compounding trade log written as CSV, one folder per symbol."""
    tr = materialize(spark, _trade_log(T.trades(aligned_frame(spark, root), "compound")), "trades")
    path = new_output_path(spark, "trades_csv")
    exports.write_csv_by_symbol(tr, path, order_by=("entry_time",))
    schema = T.TRADE_SCHEMA
    schema = type(schema)([f for f in schema.fields if f.name != "param_id"])
    return exports.read_csv_by_symbol(spark, path, schema)


def compound_backtest_report(spark, root):
    """The single backtest run: balances per symbol of the compounding strategy
    with the 'single' parameter row; also writes the rejects, the trade log
    as CSV and the portfolio totals."""
    staged = _staged_once(spark, root, charts.MINUTE_API, "chart_staged")
    _quarantine(spark, staged, "chart_quarantine")
    (single,) = _params(spark, root, "single")
    bars = charts.closed_bars(charts.records_from_staged(staged))
    aligned = materialize(spark, align(bars, complete_only=True), "aligned")
    tr = materialize(spark, T.trades(aligned, "compound", single), "trades")
    exports.write_csv_by_symbol(_trade_log(tr), new_output_path(spark, "trades_csv"),
                                order_by=("entry_time",))
    cash = float(single["capital"])
    bal = materialize(spark, reports.symbol_balances(tr, _universe(aligned), cash), "balances")
    reports.portfolio_totals(bal, cash).write.parquet(new_output_path(spark, "portfolio_totals"))
    return bal


def parameter_grid_expand(spark, root, grid: str = "fixed_stake"):
    """Every complete symbol paired with every parameter set of a grid."""
    params = _params(spark, root, grid)
    table = read_table(spark, root, "strategy_params").where(F.col("grid") == grid)
    ids = F.array(*[F.lit(int(p["param_id"])) for p in params]) if params else F.array().cast("array<int>")
    pairs = complete_symbols(spark, root).select("symbol", F.explode(ids).alias("param_id"))
    return pairs.join(table, "param_id").select(
        "param_id", "symbol", "ema_col", "atr_k", "profit_pct", "capital")


def _grid_trades(spark, root, grid: str, strategy: str):
    params = _params(spark, root, grid)
    aligned = aligned_frame(spark, root)
    grid_df = read_table(spark, root, "strategy_params").where(F.col("grid") == grid)
    return T.trades(aligned, strategy, params), grid_df, aligned, params


def fixed_stake_grid_report(spark, root):
    """Fixed-stake strategy over all 48 parameter sets: pooled profit each."""
    tr, grid_df, _, _ = _grid_trades(spark, root, "fixed_stake", "fixed_stake")
    return reports.fixed_stake_grid(tr, grid_df)


def scale_in_grid_report(spark, root):
    """Scale-in strategy over all 36 parameter sets: capital start and end."""
    tr, grid_df, aligned, _ = _grid_trades(spark, root, "compound", "scale_in")
    return reports.capital_grid(tr, grid_df, _universe(aligned))


def best_params_per_symbol(spark, root):
    """Per symbol, the fixed-stake parameter set with the best pooled return."""
    tr, _, aligned, params = _grid_trades(spark, root, "fixed_stake", "fixed_stake")
    return reports.best_params(tr, [p["param_id"] for p in params], _universe(aligned))


def walk_forward_grid(spark, root):
    """Choose each symbol's fixed-stake parameters on all earlier weeks and
    trade them the next week, rolling forward.

    Trades of every parameter set are replayed once over the whole history.
    For each symbol and week, the parameter set with the best pooled return of
    the trades closed in earlier weeks (ties to the smallest id; weeks without any such
    trade are skipped) is the choice, and the trades it opens in that week are
    the out-of-sample result.  Nothing that happens in a week bears on its choice.
    Columns: symbol, week, param_id, train_ret, train_trades, test_trades,
    test_invest, test_pnl, test_ret.
    """
    tr, _, aligned, params = _grid_trades(spark, root, "fixed_stake", "fixed_stake")
    week = F.date_trunc("WEEK", F.col("ts")).cast("date")
    weeks = aligned.select("symbol", week.alias("week")).distinct()
    ids = F.array(*[F.lit(int(p["param_id"])) for p in params]) if params else F.array().cast("array<int>")
    cells = weeks.select("symbol", "week", F.explode(ids).alias("param_id"))
    sides = F.array(*[F.struct(F.date_trunc("WEEK", F.col(time)).cast("date").alias("week"), F.lit(past).alias("past"))
                      for time, past in (("entry_time", False), ("exit_time", True))])
    totals = {f"{p}{name}": F.sum(F.when(F.col("past") == (p != ""), value))
              for p in ("", "past_") for name, value in (("n", F.lit(1)), ("inv", F.col("invest")), ("pnl", F.col("pnl")))}
    per = (tr.select("symbol", "param_id", "invest", "pnl", F.inline(sides))
           .groupBy("symbol", "param_id", "week").agg(*[v.alias(k) for k, v in totals.items()]))
    df = cells.join(per, ["symbol", "param_id", "week"], "left").fillna(0, list(totals))
    past = Window.partitionBy("symbol", "param_id").orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1)
    df = (df.withColumn("train_trades", F.coalesce(F.sum("past_n").over(past), F.lit(0)))
            .withColumn("_tinv", F.coalesce(F.sum("past_inv").over(past), F.lit(0.0)))
            .withColumn("_tpnl", F.coalesce(F.sum("past_pnl").over(past), F.lit(0.0)))
            .withColumn("train_ret", F.when(F.col("train_trades") > 0,
                                            F.try_divide(F.col("_tpnl"), F.col("_tinv")))
                        .otherwise(F.lit(0.0))))
    has_history = Window.partitionBy("symbol", "week")
    pick = Window.partitionBy("symbol", "week").orderBy(F.col("train_ret").desc(), "param_id")
    df = (df.withColumn("_any", F.max("train_trades").over(has_history))
            .where(F.col("_any") > 0)
            .withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1))
    return df.select(
        "symbol", "week", "param_id", "train_ret", F.col("train_trades").cast("bigint"),
        F.col("n").cast("bigint").alias("test_trades"), F.col("inv").alias("test_invest"),
        F.col("pnl").alias("test_pnl"),
        F.when(F.col("n") > 0, F.try_divide(F.col("pnl"), F.col("inv"))).otherwise(F.lit(0.0))
         .alias("test_ret"))


def daily_equity_curve(spark, root, cash: float = 300000.0):
    """The compounding backtest's whole portfolio at the end of every trading
    date, with its drawdown from the highest value so far."""
    aligned = aligned_frame(spark, root)
    tr = materialize(spark, _trade_log(T.trades(aligned, "compound", {"capital": cash})), "trades")
    return reports.equity_curve(tr, aligned, cash)


def entry_outcomes(spark, root):
    """Whether the target or the stop comes first after every possible entry,
    for each ATR multiple of the fixed-stake grid."""
    multiples = sorted({float(p["atr_k"]) for p in _params(spark, root, "fixed_stake") if p["atr_k"] and p["atr_k"] > 0})
    return levels.entry_outcomes(align(minute_bars(spark, root), complete_only=True), multiples)


def symbol_peers(spark, root):
    """The ten other symbols whose daily returns move most like each symbol's own."""
    return similarity.nearest_peers(daily_bars(spark, root))


def grid_beats_chance(spark, root):
    """Every fixed-stake parameter set with the probability that luck alone
    makes the best of them gain as much."""
    tr, grid_df, aligned, _ = _grid_trades(spark, root, "fixed_stake", "fixed_stake")
    tr = materialize(spark, tr.select("param_id", "exit_time", "invest", "pnl"), "grid_trades")
    report = reports.fixed_stake_grid(tr, grid_df)
    return chance.beats_chance(report, tr, aligned.select(F.to_date("ts").alias("trade_date"))).select(
        "param_id", "ema_col", "atr_k", "profit_pct", "trades", "total_pnl", "p_value")


def account_realized_profit(spark, root):
    """What every account earned on each sale, at the market price of that moment."""
    prints = tk.dedupe_ticks(_ticks(spark, root), ("symbol", "seq", "ts", "price", "size", "received_at"))
    sold = accounts.sales(read_table(spark, root, "position_updates"))
    return accounts.market_prices(sold, prints.where(tk.valid_print()).select("symbol", "ts", "seq", "price")).select(
        "update_id", "account_id", "symbol", "updated_at", "sold", "cost", "exit_price",
        (F.col("sold") * (F.col("exit_price") - F.col("cost"))).alias("pnl"))


# ---------------------------------------------------------------- feed and broker

def five_minute_pullback_run(spark, root):
    """5-minute bars of the trade feed with the short intraday features and
    the pullback rebounds; also writes the bars and the rebound bars."""
    path = new_output_path(spark, "five_minute_bars")
    bar_store.write_bars(B.bars_from_prints(_prints(spark, root), 5), path)
    bars = bar_store.read_bars(spark, path)
    out = materialize(spark, screens.mark_rebounds(fs.five_minute_features(bars)), "five_minute_pullbacks")
    out.where("rebound").write.parquet(new_output_path(spark, "five_minute_rebounds"))
    return out


def tick_bars_reconcile(spark, root):
    """15-minute bars of the trade feed against the broker's own, from the
    charts requested after each session: one row per symbol and slot."""
    feed = B.bars_from_prints(_prints(spark, root), 15)
    broker = _tf(charts.chart_bars(read_table(spark, root, "session_charts"), charts.MINUTE_API), "15m")
    return quality.reconcile_bars(feed, broker)


def late_print_bar_correction(spark, root, location: str | None = None):
    """Bars of the trade feed that change once late prints are counted.

    Corrects them in the bar table at ``location``, where a removed bar has no
    close; other bars stay as they are.  Without a table there (default: a new
    one), the feed's own bars are stored first.  A second run finds no changes.
    """
    table = KeyedTable(location or new_output_path(spark, "corrected_bars"), KEY)
    if not table.exists(spark):
        table.upsert(B.intraday_bars(_prints(spark, root)))
    late = read_table(spark, root, "late_ticks")
    stored = table.current(spark).where(F.col("close").isNotNull())
    corrected = B.intraday_bars(monitoring.prints_to_correct(_ticks(spark, root), late))
    changes = materialize(spark, monitoring.changed_bars(stored, corrected, late), "bar_corrections")
    table.upsert(changes.select(*B.BAR_COLUMNS))
    return changes.drop("bar_end")


# ---------------------------------------------------------------- monitoring

def chart_refetch_worklist(spark, root):
    """Charts to request again so that the live signal job has current,
    complete bars for every listed symbol on a watchlist."""
    staged = _staged_once(spark, root, charts.MINUTE_API, "chart_staged")
    bars = materialize(spark, charts.closed_bars(charts.records_from_staged(staged)), "worklist_bars")
    return monitoring.refetch_worklist(watchlist_universe(spark, root), bars, staged)


def forming_bar_signal_audit(spark, root):
    """Trend that live runs read from a still forming bar against the trend
    once it had closed, one row per response that ended in such a bar."""
    records = charts.records_from_staged(_staged_once(spark, root, charts.MINUTE_API, "chart_staged"))
    return monitoring.compare_trends(monitoring.forming_bar_trends(records), _supertrend(charts.closed_bars(records)))


def watchlist_correlation(spark, root):
    """How closely the daily returns of each watchlist's symbols move together,
    and the pair that moves most alike."""
    lists = watchlist_universe(spark, root).select("watchlist_id", "symbol")
    return monitoring.list_correlations(lists, daily_bars(spark, root))


# ---------------------------------------------------------------- screens

def trend_volume_screen(spark, root, volume_ratio: float = 1.5):
    """Latest-bar trend and volume verdict per symbol."""
    return screens.trend_volume_screen(fs.pullback_daily_features(daily_bars(spark, root)),
                                       volume_ratio)


def relaxed_screen(spark, root):
    """All daily bars passing the relaxed trend and volume screen."""
    return screens.relaxed_screen(fs.pullback_daily_features(daily_bars(spark, root)))


def pullback_rebound_screen(spark, root):
    """15-minute pullback-and-rebound bars; also writes per-symbol counts of
    each condition."""
    minute = materialize(spark, fs.pullback_minute_features(_tf(minute_bars(spark, root), "15m")),
                         "pullback_minute_features")
    screens.rebound_condition_counts(minute).write.parquet(
        new_output_path(spark, "rebound_condition_counts"))
    return screens.pullback_rebound_screen(minute)


def similar_pullbacks(spark, root):
    """Every pullback rebound judged by what followed the ten earlier ones,
    of any symbol, whose price course looked most alike."""
    bars = materialize(spark, _tf(minute_bars(spark, root), "15m"), "pullback_bars")
    rebounds = screens.pullback_rebound_screen(fs.pullback_minute_features(bars))
    return pullbacks.similar_courses(materialize(spark, pullbacks.courses(rebounds, bars), "pullback_courses"))


def screen_all_listings_daily(spark, root):
    """The daily trend screen over the whole listed universe."""
    return screens.screen_listings(trend_volume_screen(spark, root),
                                   read_table(spark, root, "listings"))


def pullback_screen_report(spark, root):
    """The daily pullback screening run: verdicts and relaxed hits; writes
    the rejected responses and the relaxed-screen rows."""
    daily = ingest_daily_charts(spark, root)
    feats = materialize(spark, fs.pullback_daily_features(daily), "pullback_daily_features")
    relaxed = screens.relaxed_screen(feats)
    path = new_output_path(spark, "relaxed_screen")
    relaxed.write.parquet(path)
    return screens.pullback_report(feats, screens.trend_volume_screen(feats),
                                   spark.read.parquet(path))


def export_features_csv(spark, root):
    """15-minute features written as CSV, one folder per symbol, read back."""
    f = features_15min(spark, root)
    path = new_output_path(spark, "features_csv")
    exports.write_csv_by_symbol(f, path)
    return exports.read_csv_by_symbol(spark, path, f.schema)
