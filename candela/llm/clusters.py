"""Clusters of vectors around centroids (Lloyd's algorithm), split by dimension.

The vectors are stored in chunks of rows, and each chunk as blocks of columns.  In each round
the tasks on a block compare its columns with the same columns of every centroid.  The partial
distances of a chunk's blocks then meet in one shuffle, where they are added and each vector's
nearest centroid is chosen.  The sums by cluster give the next centroids.

All arithmetic is in whole numbers, so neither the partitioning nor the order of rows changes
the result.  Only the centroids, clusters times dimensions numbers, pass through the driver.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import discard, stage
from candela.session import ship_package
from candela.sources.tables import read_table

#: Components are counted in steps of 1 / SCALE.
SCALE = 256
#: Columns in a block.
BLOCK = 32
#: Vectors in a chunk.
CHUNK = 8192
LIMIT = 1 << 26
#: Squared distances over a block of smaller numbers than this are exact as floats, which multiply much faster.
EXACT = 1 << 22


def usable_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors with exactly ``dimensions``
    components, none of them null or not finite."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), x).where((F.size(x) == dimensions) & finite)


def _steps(components: np.ndarray) -> np.ndarray:
    """Components in whole steps, rounded down."""
    if (np.abs(components) >= LIMIT // SCALE).any():
        raise ValueError("a component is too large")
    return np.floor(components * SCALE).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as their minimum and what each has above it, in as few bytes as the greatest needs.

    All lowest bytes come first, then all second ones, so high bytes that are mostly zero compress well.
    """
    low = int(numbers.min())
    above = np.ascontiguousarray(numbers - low)
    width = max(1, (int(above.max()).bit_length() + 7) // 8)
    places = ((above >> 8 * i).astype(np.uint8).tobytes() for i in range(width))
    return b"".join([low.to_bytes(8, "little", signed=True), bytes([width]), *places])


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    """The numbers given to ``_pack`` as a matrix with so many ``columns``."""
    low, width = int.from_bytes(packed[:8], "little", signed=True), packed[8]
    places = np.frombuffer(packed, np.uint8, offset=9).reshape(width, -1)
    above = sum(place.astype(np.int64) << 8 * i for i, place in enumerate(places))
    return above.reshape(-1, columns) + low


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The vectors as chunks of rows, each cut into blocks of columns.  A chunk's first block has the ids."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                rows = batch.slice(at, CHUNK)
                x = _steps(rows["embedding"].flatten().cast(pa.float64()).to_numpy().reshape(len(rows), dimensions))
                parts = [_pack(x[:, start:start + BLOCK]) for start in range(0, dimensions, BLOCK)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([rows["row"][0].as_py()] * len(parts), pa.int64()),
                    "block": pa.array(range(len(parts)), pa.int32()),
                    "vec_ids": pa.array([rows["vec_id"].to_pylist()] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
                    "columns": pa.array(parts, pa.binary())})

    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding")
    return numbered.mapInArrow(run, "chunk long, block int, vec_ids array<long>, columns binary")


def _partial_distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``blocks`` with the squared distances of their rows to the same columns of all centroids."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                start = batch["block"][i].as_py() * BLOCK
                part = centroids[:, start:start + BLOCK]
                x = _unpack(batch["columns"][i].as_py(), part.shape[1])
                if max(np.abs(x).max(), np.abs(part).max()) < EXACT:
                    x, part = x.astype(np.float64), part.astype(np.float64)
                apart = (x * x).sum(1)[:, None] - 2 * (x @ part.T) + (part * part).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, pa.array([_pack(apart.astype(np.int64))], pa.binary())],
                    [*batch.schema.names, "apart"])

    return blocks.mapInArrow(run, "chunk long, block int, vec_ids array<long>, columns binary, apart binary")


def _chunks(batches, clusters: int):
    """Each chunk's blocks in order, with the distances of its vectors to all centroids."""
    rows = ({name: batch[name][i] for name in batch.schema.names} for batch in batches for i in range(len(batch)))
    for _, blocks in groupby(rows, key=lambda row: row["chunk"].as_py()):
        blocks = list(blocks)
        yield blocks, sum(_unpack(block["apart"].as_py(), clusters) for block in blocks)


def _met(distances: DataFrame, needed: str) -> DataFrame:
    """The blocks of every chunk brought together, with the column that is ``needed`` besides distances."""
    return distances.select("chunk", "block", needed, "apart").repartition("chunk").sortWithinPartitions("chunk", "block")


def _sums(distances: DataFrame, clusters: int, dimensions: int) -> DataFrame:
    """The sum of every column over the vectors nearest to each centroid: cluster, at, total, size."""
    def run(batches):
        sums, sizes = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for blocks, apart in _chunks(batches, clusters):
            nearest = apart.argmin(1)
            sizes += np.bincount(nearest, minlength=clusters)
            for start, block in zip(range(0, dimensions, BLOCK), blocks):
                x = _unpack(block["columns"].as_py(), min(BLOCK, dimensions - start))
                for c in np.unique(nearest):
                    sums[c, start:start + BLOCK] += x[nearest == c].sum(0)
        found = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(found, pa.int32()), "size": pa.array(sizes[found]),
            "sums": pa.array(sums[found].tolist(), pa.list_(pa.int64()))})

    # Each task sends one row for a cluster, so a cluster with most vectors is no burden.
    per_task = _met(distances, "columns").mapInArrow(run, "cluster int, size long, sums array<long>")
    return (per_task.select("cluster", "size", F.posexplode("sums").alias("at", "total"))
            .groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("size").alias("size")))


def _nearest(distances: DataFrame, clusters: int) -> DataFrame:
    """Each vector's nearest centroid (ties: smaller number): vec_id, cluster, distance."""
    def run(batches):
        for blocks, apart in _chunks(batches, clusters):
            yield pa.RecordBatch.from_arrays(
                [blocks[0]["vec_ids"].values, pa.array(apart.argmin(1), pa.int32()), pa.array(apart.min(1))],
                ["vec_id", "cluster", "distance"])

    return _met(distances, "vec_ids").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, seed: str = "") -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` rounds of Lloyd's algorithm.

    ``vectors`` has vec_id and embedding.  Components count in whole steps of 1/256, rounded down.
    The first centroids are the vectors whose ``seed`` and vec_id have the smallest SHA-256.
    A round assigns each vector to the nearest centroid (squared distance; ties: smaller
    number) and moves centroids to the mean of their vectors, rounded down.
    Returns vec_id, cluster, distance, cluster_inertia, inertia (sums of distance
    over the cluster and over all) and centroid, its components.

    Null vectors, those with another number of components and those with a null, NaN or infinite one
    are left out.  Repeated rows count as often as they occur.  With fewer vectors than
    ``clusters``, each starts as a centroid; without any, the result is empty.  Components of
    262,144 or more raise an error, as their distances would not fit in 64 bits.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, dimensions)
    blocks = stage(spark, _blocks(usable, dimensions), "vector-blocks")
    first = usable.orderBy(F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256), "vec_id", "embedding").limit(clusters)
    centroids = _steps(np.array([r.embedding for r in first.collect()] or [[0] * dimensions], dtype=np.float64))
    for _ in range(rounds):
        found = _sums(_partial_distances(blocks, centroids), len(centroids), dimensions).collect()  # clusters x dimensions rows
        for r in found:
            centroids[r.cluster, r["at"]] = r.total // r.size
    assigned = stage(spark, _nearest(_partial_distances(blocks, centroids), len(centroids)), "clusters")
    discard(blocks)
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame(
        [(c, total, sum(sums.values()), centroids[c].tolist()) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """40 clusters of the folder's 64-dimensional embeddings after 5 rounds, with a digest of each centroid."""
    found = cluster_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]),
                            clusters=40, rounds=5, dimensions=64, seed="2:")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
