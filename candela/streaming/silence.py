"""Symbols from which the trade feed has delivered nothing for a while.

What a symbol delivered in a session is kept as stretches: times of arrival less than the
limit apart are one stretch from the first to the last.  A session has few of them, and new arrivals
can be merged into them in any order.  Silences are the gaps between stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING = "9 hours"


def _length(minutes: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def stretches(arrivals: DataFrame, minutes: int) -> DataFrame:
    """(symbol, trade_date, first, last) of rows with those columns, merged where less than ``minutes`` apart."""
    day = Window.partitionBy("symbol", "trade_date").orderBy("first", "last")
    before = F.max("last").over(day.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") >= before + _length(minutes), F.lit(True))
    return (arrivals.withColumn("_new", new).withColumn("_nth", F.count_if("_new").over(day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("symbol", "trade_date", "_nth").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_nth"))


def daily_arrivals(ticks: DataFrame, minutes: int) -> DataFrame:
    """The stretches of a batch of the feed.  Arrivals of one minute are reduced
    first, so a heavy symbol's prints are not sorted."""
    at = F.col("received_at")
    per_minute = ticks.groupBy("symbol", F.date_trunc("MINUTE", at).alias("minute")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    return stretches(per_minute.select("symbol", F.to_date("first").alias("trade_date"), "first", "last"), minutes)


def silences(days: DataFrame, minutes: int) -> DataFrame:
    """The silences of each (symbol, trade_date) of ``days`` as an array.

    ``days`` has ``heard``, the day's stretches in order (null: none), ``watched_since``, the symbol's
    first date, and ``clock``, the session's last arrival from any symbol.
    """
    opening = F.when(F.col("trade_date") > F.col("watched_since"), F.col("trade_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {OPENING}"))
    heard = F.coalesce("heard", F.array().cast("array<struct<first:timestamp_ntz,last:timestamp_ntz>>"))
    lasts = F.concat(F.array(opening), F.transform(heard, lambda s: s["last"]))
    firsts = F.concat(F.transform(heard, lambda s: s["first"]), F.array(F.lit(None).cast("timestamp_ntz")))
    gaps = F.transform(F.arrays_zip(lasts.alias("a"), firsts.alias("b")), lambda g: F.struct(
        g["a"].alias("silent_from"), (g["a"] + _length(minutes)).alias("alarm_at"), g["b"].alias("resumed_at")))
    return days.select("symbol", "trade_date", F.filter(gaps, lambda g: F.coalesce(
        F.coalesce(g["resumed_at"], F.col("clock")) >= g["alarm_at"], F.lit(False))).alias("silences"))
