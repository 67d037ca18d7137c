"""BUY / SELL / HOLD decisions on the aligned 15- and 60-minute trend.

``b = (up15 or up60) and ema_ok`` asks to be long, ``s = down15 or down60``
asks to be flat.  From FLAT, b buys; from LONG, s sells; otherwise HOLD.
When b and s hold together the position flips on every bar.

The history needs no per-row Python: b alone sets the position, s alone
clears it and both together toggle it, so with ``toggles`` the running count
of (b and s) bars and ``anchor`` the latest bar where exactly one holds,
``long = (int(b at anchor) + toggles at anchor + toggles) % 2``.  Two
cumulative windows over the series compute it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Entry-filter columns the aligned frame carries.
EMA_COLUMNS = ("ema_50", "ema_50_60", "ema_100_60", "ema_200_60")


def ema_ok(ema_col: str | None) -> Column:
    """True without a filter; else close above that EMA (false when NULL)."""
    if ema_col is None:
        return F.lit(True)
    if ema_col not in EMA_COLUMNS:
        raise ValueError(f"unknown EMA column {ema_col!r}")
    return F.coalesce(F.col("close") > F.col(ema_col), F.lit(False))


def ema_ok_by_name(name_col: Column) -> Column:
    """``ema_ok`` where the filter column is named per row (NULL = none)."""
    ok = F.when(name_col.isNull(), F.lit(True))
    for c in EMA_COLUMNS:
        ok = ok.when(name_col == c, F.coalesce(F.col("close") > F.col(c), F.lit(False)))
    return ok.otherwise(F.lit(False))


def buy_wanted(ok: Column) -> Column:
    return (F.col("up15") | F.col("up60")) & ok


def sell_wanted() -> Column:
    return F.col("down15") | F.col("down60")


def decide(long_before: Column, b: Column, s: Column) -> Column:
    return (F.when(~long_before & b, F.lit("BUY"))
             .when(long_before & s, F.lit("SELL"))
             .otherwise(F.lit("HOLD")))


def signal_history(aligned: DataFrame, ema_col: str | None = None, by: str = "symbol", ok: Column | None = None) -> DataFrame:
    """The live decision replayed on every bar, carrying the position from
    FLAT.  Columns: symbol, ts, close, status_before, signal.

    ``ok`` takes the place of the filter by ``ema_col`` where that differs by row."""
    w = Window.partitionBy(by).orderBy("ts")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    df = aligned.withColumn("_b", buy_wanted(ema_ok(ema_col) if ok is None else ok)).withColumn("_s", sell_wanted())
    df = df.withColumn("_toggles", F.sum((F.col("_b") & F.col("_s")).cast("int")).over(cum))
    anchor = F.when(F.col("_b") != F.col("_s"), F.col("_b").cast("int") + F.col("_toggles"))
    df = df.withColumn("_anchor", F.coalesce(F.last(anchor, ignorenulls=True).over(cum), F.lit(0)))
    df = df.withColumn("_long", ((F.col("_anchor") + F.col("_toggles")) % 2) == 1)
    before = F.lag("_long", 1, False).over(w)
    df = df.withColumn("_before", before)
    return df.select(
        by, "ts", "close",
        F.when(F.col("_before"), "LONG").otherwise("FLAT").alias("status_before"),
        decide(F.col("_before"), F.col("_b"), F.col("_s")).alias("signal"))


def latest_rows(aligned: DataFrame, by: str = "symbol") -> DataFrame:
    """The newest aligned row of every symbol."""
    w = Window.partitionBy(by).orderBy(F.col("ts").desc())
    return aligned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_signal(aligned: DataFrame, positions: DataFrame, account_id: int,
                  ema_col: str | None = None) -> DataFrame:
    """Decision on each symbol's newest bar given one account's positions.

    ``positions`` is the current-positions table; a symbol is LONG when the
    account holds it with ``in_position`` true, else FLAT.
    """
    held = (positions.where((F.col("account_id") == account_id) & F.col("in_position"))
            .select("symbol", F.lit(True).alias("_held")).dropDuplicates(["symbol"]))
    rows = latest_rows(aligned).join(held, "symbol", "left")
    long_before = F.coalesce(F.col("_held"), F.lit(False))
    return rows.select(
        "symbol", "ts", "close",
        F.when(long_before, "LONG").otherwise("FLAT").alias("status_before"),
        decide(long_before, buy_wanted(ema_ok(ema_col)), sell_wanted()).alias("signal"))


def watchlist_signals(universe: DataFrame, aligned: DataFrame, positions: DataFrame) -> DataFrame:
    """One decision cycle for every (watchlist, symbol) with 15-minute bars.

    ``universe`` has watchlist_id, symbol, account_id and ema_col; the entry
    filter and the position are the watchlist owner's.
    """
    latest = latest_rows(aligned)
    held = (positions.where(F.col("in_position"))
            .select("account_id", "symbol", F.lit(True).alias("_held"))
            .dropDuplicates(["account_id", "symbol"]))
    rows = (universe.select("watchlist_id", "symbol", "account_id", F.col("ema_col").alias("_ema_name"))
            .join(latest, "symbol")
            .join(held, ["account_id", "symbol"], "left"))
    long_before = F.coalesce(F.col("_held"), F.lit(False))
    b = buy_wanted(ema_ok_by_name(F.col("_ema_name")))
    return rows.select(
        "watchlist_id", "symbol", "ts", "close",
        F.when(long_before, "LONG").otherwise("FLAT").alias("status_before"),
        decide(long_before, b, sell_wanted()).alias("signal"),
        "account_id")


def decided_rows(aligned: DataFrame, every: Column, by: str = "symbol") -> DataFrame:
    """The rows that a job decides on which runs every ``every`` minutes from each midnight.

    A run takes the newest row that has ended by then, so a row is skipped if the
    next one ends before or when the first run after it starts."""
    midnight = F.date_trunc("DAY", F.col("bar_end")).cast("timestamp_ntz")
    elapsed = F.hour("bar_end") * 3600 + F.minute("bar_end") * 60 + F.second("bar_end")
    # Runs start anew at midnight.
    wait = F.least(F.ceil(elapsed / (every * 60)) * every * 60, F.lit(86400)).cast("int")
    run = midnight + F.make_dt_interval(secs=wait)
    following = F.lead("bar_end").over(Window.partitionBy(by).orderBy("ts"))
    return aligned.withColumn("_next", following).where(F.col("_next").isNull() | (run < F.col("_next"))).drop("_next")


def replay_watchlists(lists: DataFrame, aligned: DataFrame) -> DataFrame:
    """What following the live signals would have earned on each watchlist.

    ``lists`` has watchlist_id, symbol, cadence_min and ema_col.  Watchlists with the same cadence
    and entry filter share one replay of a symbol.  Returns, over a list's symbols with bars of a
    positive close: symbols, trades, mean_return and hold_return (of holding throughout).
    """
    plan = ["symbol", "cadence_min", "ema_col"]
    lists = lists.where("cadence_min > 0").select("watchlist_id", *plan[:2], F.coalesce("ema_col", F.lit("")).alias("ema_col"))
    bars = aligned.where("close > 0")
    ends = bars.groupBy("symbol").agg(F.min_by("close", "ts").alias("first_close"), F.max_by("close", "ts").alias("last_close"))
    runs = bars.join(lists.select(*plan).distinct(), "symbol").withColumn("run", F.struct(*plan))
    ok = ema_ok_by_name(F.nullif("run.ema_col", F.lit("")))
    acts = signal_history(decided_rows(runs, F.col("cadence_min"), by="run"), by="run", ok=ok).where("signal <> 'HOLD'")
    sold = F.lead("close").over(Window.partitionBy("run").orderBy("ts"))
    trades = acts.withColumn("sold", sold).where("signal = 'BUY'").select("run.*", "close", "sold").join(ends, "symbol")
    grown = trades.groupBy(*plan).agg(F.count(F.lit(1)).alias("trades"), F.product(
        F.coalesce("sold", "last_close") / F.col("close")).alias("growth"))
    return (lists.join(ends, "symbol").join(grown, plan, "left").groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("symbols"), F.coalesce(F.sum("trades"), F.lit(0)).alias("trades"),
        F.avg(F.coalesce("growth", F.lit(1.0)) - 1).alias("mean_return"),
        F.avg(F.col("last_close") / F.col("first_close") - 1).alias("hold_return")))
