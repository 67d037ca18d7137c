"""Saved watchlists: the symbols each account runs the live signal job on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_universe(watchlists: DataFrame, listings: DataFrame) -> DataFrame:
    """Clean (watchlist, symbol) pairs: blanks trimmed, empties dropped,
    repeats once, case kept; ``listed`` marks codes found in ``listings``."""
    pairs = (watchlists.select("watchlist_id", "account_id", "cadence_min", "ema_col",
                               F.explode("symbols").alias("raw"))
             .select("watchlist_id", "account_id", "cadence_min", "ema_col",
                     F.trim("raw").alias("symbol"))
             .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
             .dropDuplicates(["watchlist_id", "symbol"]))
    listed = listings.select("symbol", F.lit(True).alias("_listed")).dropDuplicates(["symbol"])
    return (pairs.join(listed, "symbol", "left")
            .select("watchlist_id", "symbol", "account_id", "cadence_min", "ema_col",
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("listed")))
