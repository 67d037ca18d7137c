"""Account positions: the update log and the current-positions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_COLUMNS = ("account_id", "symbol", "in_position", "qty", "avg_price", "updated_at",
                    "update_id")


def current_positions(updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current position per (account_id, trimmed symbol).

    The update with the greatest ``updated_at``, then ``update_id``, wins.
    Merging an existing current table is the same rule over the union, so
    replaying old or repeated updates never overrides a newer one and a
    rerun gives the same table.  A NULL ``in_position`` is read from
    ``qty > 0``.
    """
    rows = updates.select(
        "account_id", F.trim("symbol").alias("symbol"),
        F.coalesce(F.col("in_position"), F.col("qty") > 0).alias("in_position"),
        "qty", "avg_price", "updated_at", "update_id")
    if current is not None:
        rows = rows.unionByName(current.select(*POSITION_COLUMNS))
    order = F.struct("updated_at", "update_id")
    latest = F.max_by(F.struct("in_position", "qty", "avg_price", "updated_at", "update_id"), order)
    return (rows.groupBy("account_id", "symbol").agg(latest.alias("v"))
            .select("account_id", "symbol", "v.*"))


def apply_signals(current: DataFrame, decisions: DataFrame, decided_at_col: str = "ts") -> DataFrame:
    """Current positions after BUY and SELL decisions of a signal cycle.

    ``decisions`` has account_id, symbol, signal and the decision time; a BUY
    opens and a SELL closes the position.  The decision is applied as an
    update stamped with its bar time, so it merges by the same rule.
    """
    acts = decisions.where(F.col("signal").isin("BUY", "SELL")).select(
        "account_id", "symbol", (F.col("signal") == "BUY").alias("in_position"),
        F.lit(0).cast("bigint").alias("qty"), F.lit(None).cast("double").alias("avg_price"),
        F.col(decided_at_col).alias("updated_at"), F.lit(None).cast("bigint").alias("update_id"))
    return current_positions(acts, current)


def mark_to_market(current: DataFrame, last_close: DataFrame) -> DataFrame:
    """Value every account's open positions at each symbol's latest close.

    ``last_close`` has symbol and last_close.
    """
    open_pos = current.where(F.col("in_position") & (F.col("qty") > 0))
    df = open_pos.join(last_close, "symbol", "left")
    priced = F.col("last_close").isNotNull()
    value = F.when(priced, F.col("qty") * F.col("last_close"))
    cost = F.when(priced & F.col("avg_price").isNotNull(), F.col("qty") * F.col("avg_price"))
    out = df.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("positions"),
        F.count_if(priced).cast("bigint").alias("priced"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("market_value"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost"))
    return out.withColumn("unrealized", F.col("market_value") - F.col("cost"))
