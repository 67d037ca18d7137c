"""Screens of symbols over the pullback feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_symbol(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trend_volume_screen(daily: DataFrame, volume_ratio: float = 1.5) -> DataFrame:
    """Verdict on each symbol's newest daily row: close above EMA 20, EMA 20
    above EMA 60, and volume above ``volume_ratio`` times its 20-day mean."""
    trend_ok = (F.col("close") > F.col("ema_20")) & (F.col("ema_20") > F.col("ema_60"))
    volume_ok = F.coalesce(F.col("volume") > F.lit(volume_ratio) * F.col("vol_ma20"), F.lit(False))
    return (latest_per_symbol(daily)
            .select("symbol", "ts", "close", F.coalesce(trend_ok, F.lit(False)).alias("trend_ok"),
                    volume_ok.alias("volume_ok"))
            .withColumn("passed", F.col("trend_ok") & F.col("volume_ok")))


def relaxed_screen(daily: DataFrame, gap: float = -0.01, volume_ratio: float = 1.1) -> DataFrame:
    """Every daily row above its EMA 20, with EMA 20 at most ``-gap`` below
    EMA 60 and volume above ``volume_ratio`` times its average."""
    gap_ratio = F.try_divide(F.col("ema_20") - F.col("ema_60"), F.col("ema_60"))
    cond = ((F.col("close") > F.col("ema_20")) & (gap_ratio > F.lit(gap))
            & (F.col("volume") > F.lit(volume_ratio) * F.col("vol_ma20")))
    return (daily.where(F.coalesce(cond, F.lit(False)))
            .select("symbol", "timeframe", "ts", "close", "volume", "ema_20", "ema_60", "vol_ma20",
                    gap_ratio.alias("gap_ratio")))


def _rebound_conditions(volume_ratio: float) -> dict:
    """The four rebound conditions, by the name of their hit count."""
    return {
        "below_high": F.col("pullback") < 0,
        "below_mid": F.col("close") <= F.col("bb_mid"),
        "above_ema5": F.col("close") > F.col("ema_5"),
        "heavy_volume": F.col("volume") > F.lit(volume_ratio) * F.col("vol_ma20"),
    }


def pullback_rebound_screen(minute: DataFrame, volume_ratio: float = 1.5) -> DataFrame:
    """15-minute bars that pulled back below their high and the Bollinger
    middle yet closed above EMA 5 on heavy volume."""
    cond = None
    for c in _rebound_conditions(volume_ratio).values():
        cond = c if cond is None else cond & c
    return (minute.where(F.col("timeframe") == "15m").where(F.coalesce(cond, F.lit(False)))
            .select("symbol", "timeframe", "ts", "close", "volume", "ema_5", "bb_mid", "vol_ma20",
                    "pullback"))


def mark_rebounds(bars: DataFrame, volume_ratio: float = 1.5) -> DataFrame:
    """Every bar with its short intraday features and whether it is a pullback rebound."""
    rebound = F.lit(True)
    for c in _rebound_conditions(volume_ratio).values():
        rebound = rebound & c
    return bars.select("symbol", "ts", "open", "high", "low", "close", "volume", "ema_34", "rsi_14", "atr_14", "vwap",
                       F.coalesce(rebound, F.lit(False)).alias("rebound"))


def rebound_condition_counts(minute: DataFrame, volume_ratio: float = 1.5) -> DataFrame:
    """Per symbol, how many 15-minute bars meet each rebound condition."""
    conds = _rebound_conditions(volume_ratio)
    return (minute.where(F.col("timeframe") == "15m").groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"),
                 *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conds.items()]))


def screen_listings(screen: DataFrame, listings: DataFrame) -> DataFrame:
    """Attach listing details to the screen verdicts of listed symbols."""
    lst = listings.select("symbol", F.trim("name").alias("name"), "market", "venue", "delisted_on")
    df = screen.join(lst, "symbol")
    delisted = F.coalesce(F.col("delisted_on") <= F.to_date("ts"), F.lit(False))
    return df.select("symbol", "name", "market", "venue", "ts", "close", "trend_ok", "volume_ok",
                     "passed", delisted.alias("delisted"))


def pullback_report(daily: DataFrame, screen: DataFrame, relaxed: DataFrame) -> DataFrame:
    """Per symbol: latest bar, the trend verdict and the relaxed-screen hits."""
    hits = relaxed.groupBy("symbol").agg(F.count(F.lit(1)).alias("relaxed_hits"),
                                         F.max("ts").alias("last_hit_ts"))
    return (screen.select("symbol", "ts", "close", "passed")
            .join(hits, "symbol", "left")
            .select("symbol", "ts", "close", "passed",
                    F.coalesce(F.col("relaxed_hits"), F.lit(0)).cast("bigint").alias("relaxed_hits"),
                    "last_hit_ts"))
