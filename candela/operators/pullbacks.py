"""Earlier price courses that looked like a given one, and what followed them.

Courses are dealt into blocks by time, and a task compares one block of questions with one block of
candidates by matrix products.  Blocks that lie wholly after a question's are never read for it.  Each task
keeps only its nearest few, so pairs are never rows of a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.session import ship_package

#: Courses in a block.
BLOCK_COURSES = 2048
#: How far a squared distance from a matrix product may be off.
SLACK = 1e-6


def courses(rebounds: DataFrame, bars: DataFrame, length: int = 20) -> DataFrame:
    """Each rebound's last ``length`` closes less their mean, in standard deviations.

    Columns: symbol, ts, course, next_return (over the ``length`` bars after it) and known_on, when
    that return was known; both are null at the end of a series.  Rebounds with a shorter history or a
    constant price have no course and are left out.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    past = series.rowsBetween(1 - length, 0)
    shaped = bars.withColumns({
        "closes": F.collect_list("close").over(past), "mean": F.avg("close").over(past), "sd": F.stddev_pop("close").over(past),
        "next_return": F.lead("close", length).over(series) / F.col("close") - 1, "known_on": F.lead("ts", length).over(series)})
    course = F.transform("closes", lambda c: (c - F.col("mean")) / F.col("sd"))
    return (shaped.join(rebounds.select("symbol", "ts"), ["symbol", "ts"], "left_semi")
            .where((F.size("closes") == length) & (F.col("sd") > 0))
            .select("symbol", "ts", course.alias("course"), "next_return", "known_on"))


def _nearest(asked: pd.DataFrame, known: pd.DataFrame, count: int) -> list[tuple]:
    """For each course asked for, the ``count`` nearest of those whose outcome was known by then."""
    a, b = np.stack(asked["course"]), np.stack(known["course"])
    about = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    about[known["known_on"].to_numpy()[None, :] > asked["ts"].to_numpy()[:, None]] = np.inf
    limit = np.partition(about, min(count, len(known)) - 1, axis=1)[:, min(count, len(known)) - 1]
    rows = []
    for i in np.flatnonzero(np.isfinite(about).any(axis=1)).tolist():
        near = np.flatnonzero((about[i] <= limit[i] + SLACK) & np.isfinite(about[i]))
        distance = np.sqrt(((b[near] - a[i]) ** 2).sum(axis=1))
        found = sorted(zip(distance.tolist(), known["ts"].iloc[near], known["symbol"].iloc[near], known["next_return"].iloc[near]))
        rows += [(asked["symbol"].iat[i], asked["ts"].iat[i], *f) for f in found[:count]]
    return rows


def similar_courses(shaped: DataFrame, count: int = 10) -> DataFrame:
    """Each course of ``courses`` judged by the ``count`` earlier ones, of any symbol, that looked most alike.

    Only courses whose next return was known by then are matched.  Ties go to the earlier, then to
    the smaller symbol.  Columns: symbol, ts, matches, match_symbol, match_ts, distance (of the nearest),
    expected_return (mean of the matches' next returns) and next_return.
    """
    blocks = max(-(-shaped.count() // BLOCK_COURSES), 1)
    time = F.unix_micros(F.col("ts").cast("timestamp"))
    cuts = shaped.agg(F.percentile_approx(time, [i / blocks for i in range(1, blocks)], 10_000)).first()[0] if blocks > 1 else []
    number = lambda t: sum((F.when(t >= c, 1).otherwise(0) for c in sorted(set(cuts or []))), F.lit(0))
    dealt = shaped.withColumn("mine", number(time))
    # What a block's courses led to may be known in any later block, the same one included.
    asked = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("mine")))).select("symbol", "ts", "course", "mine", "other")
    last = len(set(cuts or []))
    known = dealt.where("known_on IS NOT NULL").withColumnRenamed("mine", "other").withColumn(
        "mine", F.explode(F.sequence(number(F.unix_micros(F.col("known_on").cast("timestamp"))), F.lit(last))))
    columns = ["symbol", "ts", "distance", "match_ts", "match_symbol", "match_return"]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = _nearest(left, right, count) if len(left) and len(right) else []
        return pd.DataFrame(rows, columns=columns)

    ship_package(shaped.sparkSession)
    found = asked.groupBy("mine", "other").cogroup(known.groupBy("mine", "other")).applyInPandas(
        run, "symbol string, ts timestamp_ntz, distance double, match_ts timestamp_ntz, match_symbol string, match_return double")
    order = Window.partitionBy("symbol", "ts").orderBy("distance", "match_ts", "match_symbol")
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("matches"), F.min_by(F.struct("match_symbol", "match_ts", "distance"), "nth").alias("m"),
        F.avg("match_return").alias("expected_return"))
    return shaped.select("symbol", "ts", "next_return").join(best, ["symbol", "ts"], "left").select(
        "symbol", "ts", F.coalesce("matches", F.lit(0)).alias("matches"), "m.*", "expected_return", "next_return")
