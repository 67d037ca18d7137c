"""OHLCV bars: building, combining, ranking and auditing.

Intraday windows start at 09:00 and every ``size`` minutes after; the last
window of a day ends at 15:30 at the latest.  A bar covers ``[ts, bar_end)``.

Bars are built from prints once, at the finest size (15 minutes), with a
partial aggregation before the shuffle, so the shuffle carries one row per
bar and task rather than one per print.  Coarser bars (30, 45, 60 minutes,
days) are combinations of finer ones: open of the earliest, close of the
latest, high max, low min, volume sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela import SERIES_KEYS
from candela.functions.prices import minutes, session_close, session_open
from candela.sources.ticks import SESSION_START_MIN, minute_of_day, print_order

BAR_COLUMNS = ("symbol", "timeframe", "ts", "bar_end", "open", "high", "low", "close", "volume")


def window_start(ts: Column, size: int) -> Column:
    """Start of the ``size``-minute session window holding ``ts``."""
    slot = F.floor((minute_of_day(ts) - SESSION_START_MIN) / size) * size
    return session_open(ts) + minutes(slot.cast("int"))


def window_end(start: Column, size: int) -> Column:
    return F.least(start + minutes(size), session_close(start))


def bars_from_prints(prints: DataFrame, size: int = 15, keep_print_times: bool = False) -> DataFrame:
    """Bars of ``size`` minutes from session prints (``symbol, ts, seq,
    price, size``).  Open and close are the first and last print by
    (ts, seq).  With ``keep_print_times`` the first and last print times are
    kept as ``first_ts`` and ``last_ts``."""
    order = F.col("_order")
    start = window_start(F.col("ts"), size)
    extra = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")] if keep_print_times else []
    bars = (prints.withColumns({"_start": start, "_order": print_order()})
            .groupBy("symbol", "_start")
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"), *extra))
    cols = [F.col("symbol"), F.lit(f"{size}m").alias("timeframe"), F.col("_start").alias("ts"),
            window_end(F.col("_start"), size).alias("bar_end"),
            "open", "high", "low", "close", "volume"]
    if keep_print_times:
        cols += ["first_ts", "last_ts"]
    return bars.select(*cols)


def combine_bars(bars: DataFrame, size: int | None, timeframe: str,
                 keep_print_times: bool = False) -> DataFrame:
    """Coarser bars from finer ones of the same symbol.

    ``size`` is the window in minutes; ``None`` makes daily bars (midnight to
    midnight).  Missing finer bars are not filled.
    """
    start = F.to_date("ts").cast("timestamp_ntz") if size is None else window_start(F.col("ts"), size)
    extra = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")] \
        if keep_print_times else []
    out = (bars.withColumn("_start", start)
           .groupBy("symbol", "_start")
           .agg(F.min_by("open", F.col("ts")).alias("open"), F.max("high").alias("high"),
                F.min("low").alias("low"), F.max_by("close", F.col("ts")).alias("close"),
                F.sum("volume").alias("volume"), *extra))
    bar_end = (F.col("_start") + F.expr("INTERVAL 1 DAY")) if size is None \
        else window_end(F.col("_start"), size)
    cols = [F.col("symbol"), F.lit(timeframe).alias("timeframe"), F.col("_start").alias("ts"),
            bar_end.alias("bar_end"), "open", "high", "low", "close", "volume"]
    if keep_print_times:
        cols += ["first_ts", "last_ts"]
    return out.select(*cols)


def intraday_bars(prints: DataFrame, keep_print_times: bool = False) -> DataFrame:
    """15- and 60-minute bars; every 60-minute bar is the combination of its
    15-minute bars."""
    b15 = bars_from_prints(prints, 15, keep_print_times)
    b60 = combine_bars(b15, 60, "60m", keep_print_times)
    return b15.unionByName(b60)


def resample(bars: DataFrame, size: int) -> DataFrame:
    """Combine 15-minute bars into ``size``-minute bars (30, 45 or 60)."""
    if size not in (30, 45, 60):
        raise ValueError("size must be 30, 45 or 60 minutes")
    return combine_bars(bars.where(F.col("timeframe") == "15m"), size, f"{size}m")


def daily_from_intraday(bars15: DataFrame) -> DataFrame:
    """One daily bar per symbol and date from its 15-minute bars."""
    return combine_bars(bars15, None, "1d")


def chronological_rank(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``row_no``: 1-based position of each bar in its series by ts."""
    w = Window.partitionBy(*keys).orderBy("ts")
    return bars.select(*keys, "ts", F.row_number().over(w).cast("bigint").alias("row_no"))


def latest_bars(bars: DataFrame, n: int = 1, keys=SERIES_KEYS) -> DataFrame:
    """The newest ``n`` bars of every series with ``rank_desc`` (1 = newest).

    Planned as a per-partition top-n (``WindowGroupLimit``), so only ``n``
    rows per series leave each task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return (bars.withColumn("rank_desc", F.row_number().over(w))
            .where(F.col("rank_desc") <= n))


# Expected bar starts per timeframe on a trading day, in minutes after 09:00.
EXPECTED_SLOTS = {"15m": list(range(0, 390, 15)), "60m": list(range(0, 361, 60))}


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Expected 15- or 60-minute slots with no bar, for every (symbol,
    timeframe, date) that has at least one bar."""
    days = (bars.where(F.col("timeframe").isin(*EXPECTED_SLOTS))
            .select("symbol", "timeframe", F.to_date("ts").alias("d")).distinct())
    slots = F.when(F.col("timeframe") == "15m",
                   F.array(*[F.lit(m) for m in EXPECTED_SLOTS["15m"]])) \
             .otherwise(F.array(*[F.lit(m) for m in EXPECTED_SLOTS["60m"]]))
    expected = days.select("symbol", "timeframe", "d", F.explode(slots).alias("_slot")).select(
        "symbol", "timeframe",
        (F.col("d").cast("timestamp_ntz") + F.expr("INTERVAL '09:00' HOUR TO MINUTE")
         + minutes(F.col("_slot"))).alias("ts"))
    have = bars.select("symbol", "timeframe", "ts")
    return expected.join(have, ["symbol", "timeframe", "ts"], "left_anti")


def consolidate_venues(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge the bars of a company's main and alternative-venue codes.

    ``bars`` must carry ``first_ts`` and ``last_ts`` (the first and last
    print times).  The base code is the listing's ``base_code``, or the symbol
    without a trailing ``_NX`` when unlisted.  Open comes from the venue bar
    with the earliest first print and close from the one with the latest
    last print; ties go to the code without the venue suffix.
    """
    codes = listings.select("symbol", F.col("base_code").alias("_listed_base")).dropDuplicates(["symbol"])
    df = bars.join(codes, "symbol", "left").withColumn(
        "base_code", F.coalesce("_listed_base", F.regexp_replace("symbol", "_NX$", "")))
    main = (~F.col("symbol").endswith("_NX")).cast("int")
    out = df.groupBy("base_code", "timeframe", "ts").agg(
        F.min_by("open", F.struct(F.col("first_ts"), -main, F.col("symbol"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.struct(F.col("last_ts"), main, F.col("symbol"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count_distinct("symbol").cast("int").alias("venues"))
    return out.select("base_code", "timeframe", "ts", "open", "high", "low", "close", "volume", "venues")
