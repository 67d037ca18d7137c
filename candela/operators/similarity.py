"""How closely the daily returns of symbols move together.

Every symbol's returns travel as one array.  Symbols are dealt into blocks, and a task compares
two blocks with matrix products, so neither pairs of symbols nor their common dates are ever rows of a table.
The products only choose candidates: the correlations that are reported come from a pass
over the two series, so that equal series tie exactly and both directions agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.operators.indicators import series_window
from candela.session import ship_package

#: Symbols in a block.
BLOCK_SYMBOLS = 256
#: How far a matrix product may be off.
SLACK = 1e-6


def daily_returns(daily: DataFrame) -> DataFrame:
    """Each symbol's returns: symbol, ``days`` (days since 1970) and ``returns``."""
    change = F.try_divide(F.col("close"), F.lag("close").over(series_window())) - 1
    day = F.datediff(F.col("ts"), F.lit("1970-01-01"))
    return (daily.select("symbol", F.struct(day.alias("day"), change.alias("r")).alias("v")).where("v.r IS NOT NULL")
            .groupBy("symbol").agg(F.array_sort(F.collect_list("v")).alias("v"))
            .select("symbol", F.col("v.day").alias("days"), F.col("v.r").alias("returns")))


def pearson(a: np.ndarray, b: np.ndarray, min_dates: int) -> float | None:
    """The correlation of two series where both have a value, if there are
    ``min_dates`` such dates and neither series is constant over them."""
    both = ~(np.isnan(a) | np.isnan(b))
    a, b = a[both], b[both]
    if len(a) < min_dates or a.min() == a.max() or b.min() == b.max():
        return None
    a, b = a - a.mean(), b - b.mean()
    scale = np.sqrt((a * a).sum() * (b * b).sum())
    return float((a * b).sum() / scale) if scale > 0 else None


def _matrix(vectors: pd.DataFrame) -> np.ndarray:
    """One row of returns for each symbol and one column for each day, NaN where there is none."""
    days = np.unique(np.concatenate(vectors["days"].to_list()))
    out = np.full((len(vectors), len(days)), np.nan)
    for row, mine, returns in zip(out, vectors["days"], vectors["returns"]):
        row[np.searchsorted(days, mine)] = returns
    return out


def _products(values: np.ndarray, min_dates: int) -> np.ndarray:
    """About the correlation of every two rows; 2 where rounding leaves it open, -2 with too few dates."""
    known = (~np.isnan(values)).astype(float)
    centre = np.nansum(values, axis=1, keepdims=True) / known.sum(1, keepdims=True)
    x = np.where(known > 0, values - centre, 0.0)
    n, sums, squares = known @ known.T, x @ known.T, (x * x) @ known.T
    with np.errstate(divide="ignore", invalid="ignore"):
        variance = squares - sums * sums / n
        corr = (x @ x.T - sums * sums.T / n) / np.sqrt(variance * variance.T)
    open_ = ~(variance > 1e-6 * squares.max(initial=0.0)) | ~np.isfinite(corr)
    return np.where(n < min_dates, -2.0, np.where(open_ | open_.T, 2.0, corr))


def _blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    count = max(-(-vectors.count() // BLOCK_SYMBOLS), 1)
    return vectors.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(count)).cast("int")), count


def _paired(blocks: DataFrame, count: int) -> DataFrame:
    """Each symbol's returns once for every pair of blocks that its own is part of."""
    other = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    return other.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other")


def nearest_peers(daily: DataFrame, peers: int = 10, min_dates: int = 20) -> DataFrame:
    """For each symbol the ``peers`` others with the greatest correlation of daily returns.

    Codes that are equal but for a venue suffix are one share and never peers.  Ties go to
    the smaller code.  Columns: symbol, rank, peer, corr, days (common dates).
    """
    vectors = daily_returns(daily).persist()
    blocks, count = _blocks(vectors)
    columns = ["symbol", "peer", "corr", "days"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("symbol").reset_index(drop=True)
        values, names, block = _matrix(pdf), pdf["symbol"].to_list(), pdf["block"].to_numpy()
        share = pdf["symbol"].str.replace("(_NX|_AL)$", "", regex=True).to_numpy()
        about, known, rows = _products(values, min_dates), ~np.isnan(values), []
        within = pdf["one"].iloc[0] == pdf["two"].iloc[0]
        about[share[:, None] == share[None, :]] = -2.0
        if not within:  # pairs inside a block belong to that block's own task
            about[block[:, None] == block[None, :]] = -2.0
        for i, near in enumerate(about):
            sure = np.sort(near[(near > -2) & (near < 2)])[::-1]
            floor = sure[peers - 1] - SLACK if len(sure) >= peers else -1.5
            found = []
            for j in np.flatnonzero(near >= floor).tolist():
                corr = pearson(values[min(i, j)], values[max(i, j)], min_dates)
                if corr is not None:
                    found.append((-corr, names[j], int((known[i] & known[j]).sum())))
            rows += [(names[i], peer, -c, days) for c, peer, days in sorted(found)[:peers]]
        return pd.DataFrame(rows, columns=columns)

    ship_package(daily.sparkSession)
    found = _paired(blocks, count).groupBy("one", "two").applyInPandas(run, "symbol string, peer string, corr double, days long")
    order = Window.partitionBy("symbol").orderBy(F.col("corr").desc(), "peer")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)
            .select("symbol", "rank", "peer", "corr", "days"))


def pair_correlations(pairs: DataFrame, daily: DataFrame, min_dates: int = 20) -> DataFrame:
    """The correlation of given pairs (distinct symbol_a < symbol_b), for those that count."""
    vectors = daily_returns(daily).persist()
    blocks, count = _blocks(vectors)
    names = blocks.select("symbol", "block")
    for side in "ab":
        pairs = pairs.join(names.withColumnsRenamed({"symbol": f"symbol_{side}", "block": side}), f"symbol_{side}")
    pairs = pairs.select("symbol_a", "symbol_b", F.least("a", "b").alias("one"), F.greatest("a", "b").alias("two"))
    columns = ["symbol_a", "symbol_b", "corr"]

    def run(wanted: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty:
            return pd.DataFrame(columns=columns)
        values, row = _matrix(series), {s: i for i, s in enumerate(series["symbol"])}
        found = [pearson(values[row[a]], values[row[b]], min_dates) for a, b in zip(wanted["symbol_a"], wanted["symbol_b"])]
        return wanted.assign(corr=pd.Series(found, index=wanted.index, dtype="float64"))[columns].dropna()

    ship_package(daily.sparkSession)
    return pairs.groupBy("one", "two").cogroup(_paired(blocks, count).groupBy("one", "two")).applyInPandas(
        run, "symbol_a string, symbol_b string, corr double")
