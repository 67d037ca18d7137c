"""Joins between series: the multi-timeframe as-of join and universe filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_stacked(df: DataFrame, is_right, on: str = "bar_end", by: str = "symbol",
                 left_cols=(), right_cols=(), suffix: str = "_60",
                 match_col: str = "match_ts") -> DataFrame:
    """The as-of join of rows of one frame: rows where ``is_right`` holds are
    matched to the others (see ``asof_join``).

    When both sides come from one computation (as the 15- and 60-minute
    features of the same bars), stacking them avoids computing the input
    twice, and a frame already clustered by ``by`` needs no exchange.
    """
    payload = F.struct(F.col("ts").alias(match_col),
                       *[F.col(c).alias(f"{c}{suffix}") for c in right_cols])
    w = (Window.partitionBy(by).orderBy(on, "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    marked = df.withColumn("_side", F.when(is_right, F.lit(0)).otherwise(F.lit(1)))
    carried = marked.withColumn(
        "_m", F.last(F.when(F.col("_side") == 0, payload), ignorenulls=True).over(w))
    return carried.where(F.col("_side") == 1).select(*left_cols, "_m.*")


def asof_join(left: DataFrame, right: DataFrame, on: str = "bar_end", by: str = "symbol",
              right_cols=(), suffix: str = "_60", match_col: str = "match_ts") -> DataFrame:
    """Backward as-of left join without tolerance.

    Every ``left`` row gets the ``right`` row of the same ``by`` key with the
    greatest ``on`` value not after its own.  Both sides are stacked into one
    frame and the latest right row is carried forward with a cumulative
    ``last(..., ignorenulls)`` over a window ordered by (``on``, side), right
    rows first on ties.  That is one exchange by ``by`` and one sort; no
    inequality join, which would be quadratic per key.

    The right row travels as one struct, so a NULL field is never filled from
    an older row.  Right columns get ``suffix``; ``match_col`` holds the
    matched right row's ``ts``.
    """
    left_cols = left.columns
    rows = left.select(*left_cols, F.lit(False).alias("_right"))
    needed = list(dict.fromkeys([by, on, "ts", *right_cols]))
    rights = right.select(*needed, F.lit(True).alias("_right"))
    stacked = rows.unionByName(rights, allowMissingColumns=True)
    return asof_stacked(stacked, F.col("_right"), on=on, by=by, left_cols=left_cols,
                        right_cols=right_cols, suffix=suffix, match_col=match_col)


def complete_symbols(bars: DataFrame, timeframes=("15m", "60m")) -> DataFrame:
    """Symbols that have bars in every one of ``timeframes``, with counts
    (``bars_15m``, ``bars_60m``)."""
    counts = [F.count_if(F.col("timeframe") == tf).alias(f"bars_{tf}") for tf in timeframes]
    df = bars.where(F.col("timeframe").isin(*timeframes)).groupBy("symbol").agg(*counts)
    cond = None
    for tf in timeframes:
        c = F.col(f"bars_{tf}") > 0
        cond = c if cond is None else cond & c
    return df.where(cond)
