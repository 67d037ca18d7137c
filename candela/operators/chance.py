"""Whether the best of many parameter sets earned more than luck would explain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import ship_package

#: Resamples in all, and those that a task draws at once.
RESAMPLES = 100_000
DRAWN_AT_ONCE = 1_000


def greatest_lifts(profits: np.ndarray, starts: np.ndarray, run: int) -> np.ndarray:
    """For each row of ``starts``, how much the luckiest column of ``profits`` (dates by sets)
    gains over its total when the dates are drawn in runs of ``run`` that begin there."""
    dates = len(profits)
    wrapped = np.concatenate([profits] * (run // dates + 2))
    sums = np.concatenate([np.zeros((1, profits.shape[1])), np.cumsum(wrapped, axis=0)])
    rest = dates - run * (starts.shape[1] - 1)  # the last run is cut short
    drawn = sum(sums[s + run] - sums[s] for s in starts[:, :-1].T) + sums[starts[:, -1] + rest] - sums[starts[:, -1]]
    return (drawn - profits.sum(axis=0)).max(axis=1)


def beats_chance(report: DataFrame, trades: DataFrame, dates: DataFrame, run: int = 5,
                 resamples: int = RESAMPLES) -> DataFrame:
    """``report`` (one row per param_id, with total_pnl) with ``p_value``: how likely the
    luckiest set gains at least that much when the dates are drawn anew.

    A resample draws as many dates as there are, in runs of consecutive ones so that streaks stay whole,
    the same for all sets.  ``trades`` has param_id, exit_time and pnl; ``dates`` trade_date.  Only profits
    by set and date reach the driver, which neither more symbols nor more bars add to.  Every group of
    draws has its own random numbers, so equal input gives equal p_values however the tasks are run.
    """
    spark = report.sparkSession
    days = sorted(r[0] for r in dates.select("trade_date").distinct().collect())
    totals = {r["param_id"]: r["total_pnl"] for r in report.select("param_id", "total_pnl").collect()}
    if not totals:
        return report.withColumn("p_value", F.lit(None).cast("double"))
    sets, place = sorted(totals), {day: i for i, day in enumerate(days)}
    profits = np.zeros((max(len(days), 1), len(sets)))
    by_date = trades.groupBy("param_id", F.to_date("exit_time").alias("day")).agg(F.sum("pnl").alias("pnl"))
    for r in by_date.collect():
        profits[place[r["day"]], sets.index(r["param_id"])] = r["pnl"]
    reached, runs = np.array([totals[s] for s in sets]), -(-len(profits) // run)

    def draw(batches):
        for batch in batches:
            for group in batch["id"]:
                starts = np.random.default_rng([run, int(group)]).integers(0, len(profits), (DRAWN_AT_ONCE, runs))
                lifts = greatest_lifts(profits, starts, run)
                yield pd.DataFrame({"param_id": sets, "beaten": (lifts[:, None] >= reached).sum(axis=0)})

    ship_package(spark)
    groups = -(-resamples // DRAWN_AT_ONCE)
    beaten = (spark.range(groups).mapInPandas(draw, "param_id int, beaten long").groupBy("param_id")
              .agg((F.sum("beaten") / (groups * DRAWN_AT_ONCE)).alias("p_value")))
    return report.join(beaten, "param_id")
