"""Feature sets: the indicator bundles each timeframe's jobs read.

Each set is native windows first and then one recursive pass, so a set
costs one exchange (by series) whatever its width.  Column names are the
same in every timeframe; only the as-of join adds a ``_60`` suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators.scan import ScanSpec, recursive_indicators

FEATURES_5MIN = ("symbol", "timeframe", "ts", "close", "ema_34", "rsi_14", "atr_14", "tpv", "vwap")

FEATURES_15MIN = (
    "symbol", "timeframe", "ts", "close", "ema_5", "ema_20", "ema_50", "ema_55", "rsi_14",
    "atr_14", "adx_14", "bb_mid", "bb_upper", "bb_lower", "bb_width", "bb_squeeze",
    "vol_avg_20", "tpv", "vwap", "supertrend", "direction", "up", "down")

FEATURES_60MIN = (
    "symbol", "timeframe", "ts", "close", "ema_50", "ema_100", "ema_200", "rsi_14", "atr_14",
    "adx_14", "macd", "macd_signal", "macd_hist", "bb_mid", "bb_upper", "bb_lower", "bb_width",
    "bb_squeeze", "supertrend", "direction", "up", "down")

FEATURES_DAILY = (
    "symbol", "timeframe", "ts", "close", "sma_50", "sma_200", "ema_50", "ema_100", "macd",
    "macd_signal", "macd_hist", "rsi_14", "atr_14", "adx_14", "bb_mid", "bb_upper", "bb_lower",
    "bb_width", "bb_squeeze", "vol_avg_20")

PULLBACK_DAILY = (
    "symbol", "timeframe", "ts", "close", "volume", "ema_20", "ema_60", "atr_14", "bb_mid",
    "bb_upper", "bb_lower", "vol_ma20", "pullback")

PULLBACK_MINUTE = PULLBACK_DAILY[:5] + ("ema_5", "ema_20") + PULLBACK_DAILY[7:]


def _select(df: DataFrame, cols, keep_bar_end: bool) -> DataFrame:
    extra = ["bar_end"] if keep_bar_end and "bar_end" in df.columns else []
    return df.select(*cols, *extra)


def features_5min(bars: DataFrame, keep_bar_end: bool = False) -> DataFrame:
    """EMA 34, RSI 14, ATR 14, typical price volume and session VWAP."""
    df = ind.rsi(ind.atr(bars, 14), 14)
    df = ind.session_vwap(ind.typical_price_volume(df))
    df = recursive_indicators(df, ScanSpec(ema_spans=(34,)), FEATURES_5MIN)
    return _select(df, FEATURES_5MIN, keep_bar_end)


def features_15min(bars: DataFrame, keep_bar_end: bool = True) -> DataFrame:
    """The 15-minute set the signals read (see ``FEATURES_15MIN``)."""
    df = ind.adx(ind.directional_indicators(ind.rsi(ind.atr(bars, 14), 14), 14), 14)
    df = ind.bollinger_squeeze(ind.bollinger(df, 20, 2.0))
    df = ind.volume_average(df, 20)
    df = ind.session_vwap(ind.typical_price_volume(df))
    df = recursive_indicators(df, ScanSpec(ema_spans=(5, 20, 50, 55), supertrend=True), FEATURES_15MIN)
    df = ind.trend_flags(df)
    return _select(df, FEATURES_15MIN, keep_bar_end)


def features_60min(bars: DataFrame, keep_bar_end: bool = True) -> DataFrame:
    """The 60-minute set: long EMAs, MACD and the trend (see ``FEATURES_60MIN``)."""
    df = ind.adx(ind.directional_indicators(ind.rsi(ind.atr(bars, 14), 14), 14), 14)
    df = ind.bollinger_squeeze(ind.bollinger(df, 20, 2.0))
    df = recursive_indicators(df, ScanSpec(ema_spans=(50, 100, 200), macd=True, supertrend=True), FEATURES_60MIN)
    df = ind.trend_flags(df)
    return _select(df, FEATURES_60MIN, keep_bar_end)


def features_daily(bars: DataFrame, keep_bar_end: bool = False) -> DataFrame:
    """The daily set: SMA 50/200, EMA 50/100, MACD and the oscillators."""
    df = ind.sma(ind.sma(bars, 50), 200)
    df = ind.adx(ind.directional_indicators(ind.rsi(ind.atr(df, 14), 14), 14), 14)
    df = ind.bollinger_squeeze(ind.bollinger(df, 20, 2.0))
    df = ind.volume_average(df, 20)
    df = recursive_indicators(df, ScanSpec(ema_spans=(50, 100), macd=True), FEATURES_DAILY)
    return _select(df, FEATURES_DAILY, keep_bar_end)


def pullback_daily_features(bars: DataFrame) -> DataFrame:
    """Daily pullback set: EMA 20/60, ATR from row 1, sample Bollinger bands,
    20-day volume average and pullback from the 20-day high (strict)."""
    df = ind.atr(bars, 14, min_periods=1)
    df = ind.bollinger(df, 20, 2.0, sample=True, width=False)
    df = ind.volume_average(df, 20, name="vol_ma20")
    df = ind.pullback(df, 20)
    df = recursive_indicators(df, ScanSpec(ema_spans=(20, 60)), PULLBACK_DAILY)
    return df.select(*PULLBACK_DAILY)


def pullback_minute_features(bars: DataFrame) -> DataFrame:
    """Intraday pullback set: every window accepts short history and the bands
    use the population deviation."""
    df = ind.atr(bars, 14, min_periods=1)
    df = ind.bollinger(df, 20, 2.0, sample=False, min_periods=1, width=False)
    df = ind.volume_average(df, 20, name="vol_ma20", min_periods=1)
    df = ind.pullback(df, 20, min_periods=1)
    df = recursive_indicators(df, ScanSpec(ema_spans=(5, 20)), PULLBACK_MINUTE)
    return df.select(*PULLBACK_MINUTE)


def intraday(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("timeframe") != "1d")


def five_minute_features(bars: DataFrame) -> DataFrame:
    """Bars with EMA 34, RSI 14, ATR 14 and session VWAP, and what the rebound
    screen reads, whose windows accept short history."""
    df = ind.rsi(ind.atr(bars, 14), 14)
    df = ind.session_vwap(ind.typical_price_volume(df))
    df = ind.bollinger(df, 20, 2.0, sample=False, min_periods=1, width=False)
    df = ind.volume_average(df, 20, name="vol_ma20", min_periods=1)
    df = ind.pullback(df, 20, min_periods=1)
    return recursive_indicators(df, ScanSpec(ema_spans=(5, 34)), (
        "open", "high", "low", "close", "volume", "rsi_14", "atr_14", "vwap", "bb_mid", "vol_ma20", "pullback"))
