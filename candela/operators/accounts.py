"""What accounts earned on the shares they sold, at the market price of the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.joins import asof_join


def sales(updates: DataFrame) -> DataFrame:
    """Updates that leave an account with fewer shares than its one before for the symbol.

    Columns: update_id, account_id, symbol, updated_at, sold, and cost, the average
    price before the sale.  Repeated updates count once.
    """
    held = F.when(F.coalesce(F.col("in_position"), F.col("qty") > 0), F.col("qty")).otherwise(0)
    log = Window.partitionBy("account_id", "symbol").orderBy("updated_at", "update_id")
    return (updates.select("update_id", "account_id", F.trim("symbol").alias("symbol"), "updated_at", "avg_price",
                           held.cast("long").alias("held")).distinct()
            .withColumns({"sold": F.lag("held").over(log) - F.col("held"), "cost": F.lag("avg_price").over(log)})
            .where("sold > 0").drop("held", "avg_price"))


def market_prices(times: DataFrame, prints: DataFrame) -> DataFrame:
    """``times`` (symbol, updated_at and more) with ``exit_price``, the price of the
    symbol's newest print by then, null without one.

    A print of the same minute is looked up among that minute's prints only.  Otherwise the last print of
    an earlier minute counts, from one row a minute.  So no task gets all prints of a heavy symbol.
    """
    minute = lambda time: F.date_trunc("MINUTE", F.col(time)).cast("timestamp_ntz")
    times, prints = times.withColumn("minute", minute("updated_at")), prints.withColumn("minute", minute("ts"))
    newest = F.max_by("price", F.struct("ts", "seq"))
    last = prints.groupBy("symbol", "minute").agg(newest.alias("last_price")).select(
        "symbol", F.col("minute").alias("ts"), (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute"), "last_price")
    keys = ["symbol", "minute"]
    nearby = prints.join(times.select(*keys).distinct(), keys, "left_semi").select(
        *keys, F.col("ts").alias("updated_at"), "seq", "price")
    so_far = Window.partitionBy(*keys).orderBy("updated_at", F.col("price").isNull(), "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    asked = times.withColumn("_asked", F.lit(True)).unionByName(nearby, allowMissingColumns=True)
    asked = asked.withColumn("now_price", F.last("price", ignorenulls=True).over(so_far)).where("_asked")
    found = asof_join(asked.select(*times.columns, "now_price"), last, on="minute", right_cols=("last_price",), suffix="")
    return found.withColumn("exit_price", F.coalesce("now_price", "last_price")).drop(
        "minute", "now_price", "last_price", "match_ts")
