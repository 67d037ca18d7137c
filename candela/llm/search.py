"""Exact top-k search by inner product, through histograms of all scores.

Every query is scored against every row.  Histograms of the scores, summed
over all tasks, show which bin holds a query's k-th best score; each pass cuts
that bin into finer ones until it is a single score or holds few rows.  A last
pass returns the rows from there on, and ties are broken by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import stage
from candela.session import ship_package
from candela.sources.tables import read_table

#: Queries that are held by every task at once; more are searched in turn.
BLOCK_BYTES = 4 << 20
BINS = 256
#: Scores that a task holds at once.
SCORES = 1 << 20
#: Beyond this, sums of products aren't exact in floating point.
EXACT = 2 ** 53
LARGEST = 2 ** 61


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: every component times ``scale``, rounded down.
    Without rows whose vector is null or holds a null or non-finite component."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", finite)).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("vector"))


def _scores(matrix: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of all rows and queries, as exact integers up to 2^61."""
    bound = matrix.shape[1] * np.abs(matrix).max(initial=0).astype(float) * np.abs(queries).max(initial=0).astype(float)
    if bound < EXACT:
        return (matrix.astype(float) @ queries.astype(float).T).astype(np.int64)
    exact = matrix.astype(object) @ queries.astype(object).T
    if np.abs(exact).max(initial=0) >= LARGEST:
        raise ValueError("inner products of 2^61 or more can't be ranked")
    return exact.astype(np.int64)


def _scored(batches, ids: np.ndarray, queries: np.ndarray):
    """Blocks of (row ids, scores, whether a row is another row than the query)."""
    step = max(1, SCORES // max(1, len(ids)))
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.iloc[at:at + step]
            rows = part["vec_id"].to_numpy()
            matrix = np.array(part["vector"].tolist(), dtype=np.int64).reshape(len(rows), queries.shape[1])
            yield rows, _scores(matrix, queries), rows[:, None] != ids[None, :]


def _block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best k of ``rows`` for each query of one block."""
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0.0
    high = np.minimum(np.floor(norms * np.sqrt(longest) * (1 + 1e-9)) + 1, LARGEST).astype(np.int64)
    low, above = -high, np.zeros(len(ids), dtype=np.int64)  # the k-th best score is in [low, high]
    active = np.ones(len(ids), dtype=bool)
    while active.any():
        width = (high - low) // BINS + 1

        def count(batches, at=np.flatnonzero(active), low=low, high=high, width=width):
            seen = np.zeros((len(at), BINS), dtype=np.int64)
            for _, scores, others in _scored(batches, ids[at], queries[at]):
                inside = others & (scores >= low[at]) & (scores <= high[at])
                row, query = np.nonzero(inside)
                bins = (scores[row, query] - low[at][query]) // width[at][query]
                seen += np.bincount(query * BINS + bins, minlength=seen.size).reshape(seen.shape)
            # Below this task's own k-th best score there can't be the k-th best of all.
            better = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1] - seen
            query, bins = np.nonzero((seen > 0) & (better < k))
            yield pd.DataFrame({"query": at[query], "bin": bins, "n": seen[query, bins]})

        found = rows.mapInPandas(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        # At most BINS rows for each query of the block, and mostly about k.
        bins = found.toPandas().sort_values(["query", "bin"], ascending=[True, False])
        bins["upto"] = bins.groupby("query")["n"].cumsum() + above[bins["query"]]
        hit = bins[bins["upto"] >= k].drop_duplicates("query")
        few = np.ones(len(ids), dtype=bool)
        few[hit["query"]] = False
        low[active & few] = -LARGEST  # fewer than k rows there are: all of them count
        active &= ~few
        q = hit["query"].to_numpy()
        low[q] += hit["bin"].to_numpy() * width[q]
        high[q] = np.minimum(high[q], low[q] + width[q] - 1)
        above[q] = (hit["upto"] - hit["n"]).to_numpy()
        active[q] = (hit["upto"].to_numpy() > 4 * k) & (width[q] > 1)

    def best(batches):
        kept = [pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": low[:0]})]
        for row_ids, scores, others in _scored(batches, ids, queries):
            row, query = np.nonzero(others & (scores >= low))
            found = pd.DataFrame({"query_id": ids[query], "vec_id": row_ids[row], "score": scores[row, query]})
            # Many rows may share the k-th score; only a task's first k of them can be among the k best.
            both = pd.concat([kept[0], found]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            kept[0] = both.groupby("query_id").head(k)
        yield kept[0]

    return rows.mapInPandas(best, "query_id long, vec_id long, score long")


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest inner product for every query.

    Both tables have vec_id and an integer ``vector``.  A row is not compared
    with the query of the same vec_id, nor with vectors of another length.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  With fewer than k rows, all are returned.

    Repeated rows each take a rank.  Queries repeated with one vec_id count
    once, with the smallest vector.  Rows with a null vec_id take no part.
    Scores beyond 2^61 are returned as 2^61, with their sign.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = stage(spark, rows.select("vec_id", "vector").where("vec_id IS NOT NULL"), "vectors")
    queries = stage(spark, queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    found = None
    for (size,) in queries.select(F.size("vector")).distinct().collect():
        same = queries.where(F.size("vector") == size)
        blocks = -(-same.count() * 8 * max(size, 1) // BLOCK_BYTES)
        for b in range(blocks):
            block = same.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas().sort_values("vec_id")
            if len(block):
                matrix = np.array(block["vector"].tolist(), dtype=np.int64).reshape(len(block), size)
                part = stage(spark, _block(rows.where(F.size("vector") == size), block["vec_id"].to_numpy(), matrix, k), "best")
                found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th embedding of the folder, the 5 others with the highest inner product."""
    rows = whole_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return top_k(rows, rows.where("vec_id % 50 = 0"), k=5)
