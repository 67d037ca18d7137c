"""Stop and target alerts on the positions that accounts hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators.joins import asof_join
from candela.operators.levels import first_exits

ALERT_COLUMNS = ("update_id", "account_id", "symbol", "ts", "close", "stop", "target", "reason")


def position_watches(updates: DataFrame) -> DataFrame:
    """Updates that leave an account in a position with a known price, each with
    ``until``, the time of that account's next update for the symbol."""
    log = Window.partitionBy("account_id", "symbol").orderBy("updated_at", "update_id")
    return (updates.withColumn("until", F.lead("updated_at").over(log))
            .where(F.col("in_position") & (F.col("avg_price") > 0))
            .select("update_id", "account_id", "symbol", "avg_price", "updated_at", "until"))


def exit_alerts(watches: DataFrame, bars: DataFrame, atr_k: float = 2.0) -> DataFrame:
    """The first bar of each watch that closes at its stop or target.

    Both lie ``atr_k`` ATRs from the average price, with the ATR of the newest
    bar that had closed at the update; without one there is no watch.
    No watch is paired with bars that don't reach a level (see ``levels``).
    """
    bars = ind.atr(bars, 14).select("symbol", "ts", "bar_end", "close", "atr_14").withColumn("time", F.col("bar_end"))
    levels = asof_join(watches.withColumn("time", F.col("updated_at")), bars, on="time", right_cols=("atr_14",), suffix="")
    width = F.lit(atr_k) * F.col("atr_14")
    levels = levels.where(F.col("atr_14") > 0).select(
        "update_id", "account_id", "symbol", "updated_at", "until",
        (F.col("avg_price") - width).alias("stop"), (F.col("avg_price") + width).alias("target"))
    return first_exits(levels, bars)
