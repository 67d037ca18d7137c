"""Profit reports over trade logs.

Every report starts from the universe of symbols (or of parameter sets), so
a symbol or a parameter set without trades still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _per_symbol(trades: DataFrame, keys) -> DataFrame:
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("pnl").alias("pnl"), F.sum("invest").alias("invest"))


def symbol_balances(trades: DataFrame, universe: DataFrame, cash: float) -> DataFrame:
    """Final cash, profit, return in percent and trade count per symbol of a
    compounding run; symbols without trades keep their cash."""
    agg = _per_symbol(trades, ["symbol"])
    df = universe.select("symbol").join(agg, "symbol", "left")
    final = F.lit(float(cash)) + F.coalesce(F.col("pnl"), F.lit(0.0))
    return df.select(
        "symbol", F.lit(float(cash)).alias("initial_cash"), final.alias("final_cash"),
        (final - F.lit(float(cash))).alias("profit"),
        F.try_divide(final, F.lit(float(cash))).alias("_ratio"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"),
    ).withColumn("return_pct", (F.col("_ratio") - 1) * 100).select(
        "symbol", "initial_cash", "final_cash", "profit", "return_pct", "trades")


def portfolio_totals(balances: DataFrame, cash: float) -> DataFrame:
    """One row of totals over all symbol accounts."""
    agg = balances.agg(F.count(F.lit(1)).alias("symbols"),
                       F.sum("final_cash").alias("_final"), F.sum("trades").alias("_trades"))
    initial = F.col("symbols") * F.lit(float(cash))
    final = F.coalesce(F.col("_final"), F.lit(0.0))
    return agg.select(
        F.col("symbols").cast("bigint").alias("symbols"), initial.cast("double").alias("initial_total"),
        final.alias("final_total"), (final - initial).alias("profit"),
        ((F.try_divide(final, initial) - 1) * 100).alias("return_pct"),
        F.coalesce(F.col("_trades"), F.lit(0)).cast("bigint").alias("trades"))


def symbol_returns(trades: DataFrame, universe: DataFrame) -> DataFrame:
    """Pooled return per symbol: total profit over total money put in."""
    agg = _per_symbol(trades, ["symbol"])
    df = universe.select("symbol").join(agg, "symbol", "left")
    invest = F.coalesce(F.col("invest"), F.lit(0.0))
    pnl = F.coalesce(F.col("pnl"), F.lit(0.0))
    return df.select(
        "symbol", F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"),
        invest.alias("invest"), pnl.alias("pnl"),
        F.when(F.coalesce(F.col("trades"), F.lit(0)) == 0, F.lit(0.0))
         .otherwise(F.try_divide(pnl, invest)).alias("ret"))


def mean_return(returns: DataFrame) -> DataFrame:
    """Unweighted mean of per-symbol returns; 0 for an empty universe."""
    return returns.agg(F.count(F.lit(1)).cast("bigint").alias("symbols"),
                       F.coalesce(F.avg("ret"), F.lit(0.0)).alias("mean_ret"))


def fixed_stake_grid(trades: DataFrame, grid: DataFrame) -> DataFrame:
    """Pooled profit per parameter set, one row per set even without trades."""
    agg = trades.groupBy("param_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("invest").alias("_inv"), F.sum("pnl").alias("_pnl"))
    df = grid.select("param_id", "ema_col", "atr_k", "profit_pct").join(agg, "param_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    inv = F.coalesce(F.col("_inv"), F.lit(0.0))
    pnl = F.coalesce(F.col("_pnl"), F.lit(0.0))
    return df.select(
        "param_id", "ema_col", "atr_k", "profit_pct", n.cast("bigint").alias("trades"),
        inv.alias("total_invest"), pnl.alias("total_pnl"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.try_divide(pnl, inv)).alias("avg_return"))


def capital_grid(trades: DataFrame, grid: DataFrame, universe: DataFrame) -> DataFrame:
    """Capital at start and end per parameter set of a compounding grid."""
    symbols = universe.agg(F.count(F.lit(1)).alias("symbols"))
    agg = trades.groupBy("param_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("pnl").alias("_pnl"))
    df = (grid.select("param_id", "ema_col", "atr_k", "profit_pct", "capital")
          .crossJoin(symbols).join(agg, "param_id", "left"))
    initial = F.col("symbols") * F.col("capital")
    final = initial + F.coalesce(F.col("_pnl"), F.lit(0.0))
    return df.select(
        "param_id", "ema_col", "atr_k", "profit_pct", F.col("symbols").cast("bigint").alias("symbols"),
        initial.alias("initial_capital"), final.alias("final_capital"),
        (final - initial).alias("profit"),
        (F.try_divide(final - initial, initial) * 100).alias("return_pct"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("trades"))


def best_params(trades: DataFrame, param_ids: list, universe: DataFrame) -> DataFrame:
    """Per symbol, the parameter set with the highest pooled return (ties to
    the smallest param_id), searched over the whole grid.

    ``param_ids`` is the grid's (size-checked) id list; every symbol is
    paired with each id by a generator, not a join.
    """
    agg = trades.groupBy("symbol", "param_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("invest").alias("_inv"), F.sum("pnl").alias("_pnl"))
    ids = F.array(*[F.lit(int(i)) for i in param_ids]) if param_ids else F.array().cast("array<int>")
    pairs = universe.select("symbol", F.explode(ids).alias("param_id"))
    df = pairs.join(agg, ["symbol", "param_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    df = df.select(
        "symbol", "param_id", n.cast("bigint").alias("trades"),
        F.coalesce(F.col("_pnl"), F.lit(0.0)).alias("total_pnl"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("_pnl"), F.col("_inv"))).alias("ret"))
    w = Window.partitionBy("symbol")
    rank = Window.partitionBy("symbol").orderBy(F.col("ret").desc(), F.col("param_id").asc())
    return (df.withColumn("evaluated", F.count(F.lit(1)).over(w))
            .withColumn("_rn", F.row_number().over(rank))
            .where(F.col("_rn") == 1)
            .select("symbol", "param_id", "ret", "trades", "total_pnl",
                    F.col("evaluated").cast("bigint").alias("evaluated")))


def equity_curve(trades: DataFrame, bars: DataFrame, cash: float) -> DataFrame:
    """Value of all accounts at the end of every date that has bars.

    Every symbol of ``bars`` (symbol, ts, close) starts with ``cash``.  A trade
    adds its profit from the date it closes on; until then it counts at the
    symbol's latest close.  Columns: trade_date, equity, open_trades, peak
    (the highest equity so far, the start included) and drawdown.

    A trade touches only the dates between its entry and exit, so the work
    follows the open positions; per-date sums are tiny (one row a date).
    """
    start = float(bars.select("symbol").distinct().count() * cash)
    dates = bars.select(F.to_date("ts").alias("trade_date")).distinct()
    closes = bars.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(F.max_by("close", "ts").alias("close"))
    entry, exit_ = F.to_date("entry_time"), F.to_date("exit_time")
    # Days without a bar of the symbol take its latest close before.
    held = (trades.where(entry < exit_)
            .select("symbol", "qty", "entry_price", F.explode(F.sequence(entry, F.date_sub(exit_, 1))).alias("trade_date"))
            .join(dates, "trade_date", "left_semi"))
    known = (closes.select("symbol", "trade_date", "close", F.lit(None).cast("long").alias("qty"),
                           F.lit(None).cast("double").alias("entry_price"))
             .unionByName(held.withColumn("close", F.lit(None).cast("double"))))
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("close").isNotNull(), F.struct("trade_date", "close"))).over(so_far)["close"]
    open_ = (known.withColumn("last", last).where(F.col("qty").isNotNull()).groupBy("trade_date")
             .agg(F.sum(F.col("qty") * (F.col("last") - F.col("entry_price"))).alias("open_pnl"),
                  F.count(F.lit(1)).alias("open_trades")))
    closed = trades.groupBy(exit_.alias("trade_date")).agg(F.sum("pnl").alias("pnl"))
    by_date = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = dates.join(open_, "trade_date", "left").join(closed, "trade_date", "left").fillna(0)
    days = days.withColumn("equity", F.lit(start) + F.sum("pnl").over(by_date) + F.col("open_pnl"))
    peak = F.greatest(F.lit(start), F.max("equity").over(by_date))
    return days.withColumn("peak", peak).select("trade_date", "equity", "open_trades", "peak",
                                                (F.col("equity") / F.col("peak") - 1).alias("drawdown"))
