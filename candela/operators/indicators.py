"""Rolling indicators as native window expressions.

Every function takes a bar DataFrame with ``symbol, timeframe, ts, open,
high, low, close, volume`` and returns it with columns added.  Windows count
rows, not time, and run across nights and gaps; row ``t`` is the t-th bar of
its (symbol, timeframe) series in ``ts`` order.

All windows share one specification (partitioned by series, ordered by
``ts``), so Spark evaluates a whole stack of them after a single exchange
and a single sort.  Only the session VWAP adds a per-day partition, which
costs a sort but no exchange.

Averages are simple means, not Wilder smoothing.  Warm-up rows are NULL,
never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candela import SERIES_KEYS
from candela.functions.prices import typical_price

ROW_NO = "_row_no"


def series_window(keys=SERIES_KEYS) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts")


def trailing(n: int, keys=SERIES_KEYS) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys).rowsBetween(-(n - 1), 0)


def cumulative(keys=SERIES_KEYS) -> WindowSpec:
    return series_window(keys).rowsBetween(Window.unboundedPreceding, 0)


def with_row_no(df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Add the 1-based position of each bar in its series (kept as ``_row_no``)."""
    if ROW_NO in df.columns:
        return df
    return df.withColumn(ROW_NO, F.row_number().over(series_window(keys)))


def rolling(agg, col: str, n: int, min_periods: int | None = None, keys=SERIES_KEYS) -> Column:
    """``agg`` over the last ``n`` rows once at least ``min_periods`` values
    (default ``n``) are present; NULL before that."""
    w = trailing(n, keys)
    need = n if min_periods is None else min_periods
    return F.when(F.count(col).over(w) >= need, agg(col).over(w))


def sma(df: DataFrame, n: int, col: str = "close", name: str | None = None,
        min_periods: int | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Simple moving average of ``col`` over ``n`` bars."""
    return df.withColumn(name or f"sma_{n}", rolling(F.avg, col, n, min_periods, keys))


def volume_average(df: DataFrame, n: int = 20, name: str | None = None,
                   min_periods: int | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Mean volume over ``n`` bars, the current bar included."""
    return df.withColumn(name or f"vol_avg_{n}", rolling(F.avg, "volume", n, min_periods, keys))


def true_range(df: DataFrame, name: str = "tr", keys=SERIES_KEYS) -> DataFrame:
    """Largest of high-low, |high-prev close| and |low-prev close|; the first
    bar of a series has high-low."""
    prev_close = F.lag("close").over(series_window(keys))
    hl = F.col("high") - F.col("low")
    tr = F.when(prev_close.isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high") - prev_close), F.abs(F.col("low") - prev_close)))
    return df.withColumn(name, tr)


def atr(df: DataFrame, n: int = 14, name: str | None = None, min_periods: int | None = None,
        keys=SERIES_KEYS) -> DataFrame:
    """Average true range as a simple mean of ``tr`` over ``n`` bars."""
    if "tr" not in df.columns:
        df = true_range(df, keys=keys)
    return df.withColumn(name or f"atr_{n}", rolling(F.avg, "tr", n, min_periods, keys))


def rsi(df: DataFrame, n: int = 14, name: str | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Relative strength index with simple means of gains and losses.

    The first bar has no change, so the first value is on row ``n + 1``.
    100 when there were gains and no losses; NULL when there was neither.
    """
    d = F.col("close") - F.lag("close").over(series_window(keys))
    df = df.withColumn("_gain", F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)))
    df = df.withColumn("_loss", F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0)))
    g = rolling(F.avg, "_gain", n, keys=keys)
    lo = rolling(F.avg, "_loss", n, keys=keys)
    value = (F.when(lo == 0, F.when(g > 0, F.lit(100.0)))
              .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))
    return df.withColumn(name or f"rsi_{n}", value).drop("_gain", "_loss")


def directional_indicators(df: DataFrame, n: int = 14, keys=SERIES_KEYS) -> DataFrame:
    """+DM, -DM and the simple-mean directional indicators +DI and -DI.

    ``up = high - prev high`` and ``down = prev low - low``; +DM is ``up``
    when it beats ``down`` and is positive, otherwise 0 (ties and the first
    bar give 0), and -DM mirrors it.  ``DI = 100 * mean(DM) / ATR``, NULL
    before row ``n`` and where the ATR is 0.
    """
    w = series_window(keys)
    up = F.col("high") - F.lag("high").over(w)
    down = F.lag("low").over(w) - F.col("low")
    df = df.withColumn("plus_dm", F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0)))
    df = df.withColumn("minus_dm", F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0)))
    atr_col = f"atr_{n}"
    if atr_col not in df.columns:
        df = atr(df, n, keys=keys)
    a = F.col(atr_col)
    for side in ("plus", "minus"):
        mean_dm = rolling(F.avg, f"{side}_dm", n, keys=keys)
        df = df.withColumn(f"{side}_di", F.when(a != 0, F.lit(100.0) * mean_dm / a))
    return df


def adx(df: DataFrame, n: int = 14, name: str | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Average directional index: the simple mean of DX over ``n`` bars,
    defined only when all ``n`` DX values are; one undefined DX blanks
    ``n`` rows."""
    if "plus_di" not in df.columns:
        df = directional_indicators(df, n, keys)
    s = F.col("plus_di") + F.col("minus_di")
    dx = F.when(s != 0, F.lit(100.0) * F.abs(F.col("plus_di") - F.col("minus_di")) / s)
    df = df.withColumn("dx", dx)
    return df.withColumn(name or f"adx_{n}", rolling(F.avg, "dx", n, keys=keys))


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0, sample: bool = True,
              min_periods: int | None = None, suffix: str = "", keys=SERIES_KEYS,
              width: bool = True) -> DataFrame:
    """Bollinger bands of close: mid = mean, bands = mid +/- k * sd.

    ``sample`` picks the sample (divisor n-1) or population (divisor n)
    deviation.  The variance is taken from the window sums as
    ``(m * sum(x^2) - sum(x)^2) / (m * (m - ddof))``, which is exact for
    integer prices and gives identical widths for identical windows, so the
    squeeze test below can compare widths exactly.
    """
    w = trailing(n, keys)
    need = n if min_periods is None else min_periods
    cnt = F.count("close").over(w)
    s1 = F.sum("close").over(w)
    s2 = F.sum(F.col("close") * F.col("close")).over(w)
    ddof = 1 if sample else 0
    var = F.greatest(F.lit(0.0), F.try_divide(cnt * s2 - s1 * s1, cnt * (cnt - ddof)))
    ok = cnt >= F.lit(max(need, ddof + 1))
    mid = F.when(cnt >= need, F.avg("close").over(w))
    df = df.withColumn(f"_sd{suffix}", F.when(ok, F.sqrt(var)))
    df = df.withColumn(f"bb_mid{suffix}", mid)
    df = df.withColumn(f"bb_upper{suffix}", F.col(f"bb_mid{suffix}") + F.lit(k) * F.col(f"_sd{suffix}"))
    df = df.withColumn(f"bb_lower{suffix}", F.col(f"bb_mid{suffix}") - F.lit(k) * F.col(f"_sd{suffix}"))
    if width:
        df = df.withColumn(f"bb_width{suffix}", F.col(f"bb_upper{suffix}") - F.col(f"bb_lower{suffix}"))
    return df.drop(f"_sd{suffix}")


def bollinger_squeeze(df: DataFrame, n: int = 20, suffix: str = "", keys=SERIES_KEYS) -> DataFrame:
    """True where the band width equals the minimum of the last ``n`` widths,
    all of them defined; false otherwise, never NULL."""
    width = f"bb_width{suffix}"
    w = trailing(n, keys)
    flag = (F.count(width).over(w) == n) & (F.col(width) == F.min(width).over(w))
    return df.withColumn(f"bb_squeeze{suffix}", F.coalesce(flag, F.lit(False)))


def pullback(df: DataFrame, n: int = 20, name: str = "pullback", min_periods: int | None = None,
             keys=SERIES_KEYS) -> DataFrame:
    """(close - m) / m with m the highest close of the last ``n`` bars; 0 on
    a new high, negative below it."""
    m = rolling(F.max, "close", n, min_periods, keys)
    return df.withColumn(name, F.try_divide(F.col("close") - m, m))


def typical_price_volume(df: DataFrame) -> DataFrame:
    """typical = (high + low + close) / 3 and tpv = typical * volume."""
    df = df.withColumn("typical", typical_price())
    return df.withColumn("tpv", F.col("typical") * F.col("volume"))


def session_vwap(df: DataFrame, name: str = "vwap", keys=SERIES_KEYS) -> DataFrame:
    """Running sum of typical*volume over running volume, restarted each
    calendar date; NULL while that day's volume is still 0."""
    if "tpv" not in df.columns:
        df = typical_price_volume(df)
    day = Window.partitionBy(*keys, F.to_date("ts")).orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0)
    vol = F.sum("volume").over(day)
    return df.withColumn(name, F.when(vol != 0, F.sum("tpv").over(day) / vol))


def trend_flags(df: DataFrame, direction: str = "direction") -> DataFrame:
    """``up`` exactly when direction is +1, ``down`` when -1; never NULL."""
    d = F.col(direction)
    return (df.withColumn("up", F.coalesce(d == 1, F.lit(False)))
              .withColumn("down", F.coalesce(d == -1, F.lit(False))))


def forward_fill(df: DataFrame, cols, keys=SERIES_KEYS) -> DataFrame:
    """Carry each column's last non-NULL value forward within its series;
    leading NULLs stay."""
    w = cumulative(keys)
    for c in cols:
        df = df.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return df
