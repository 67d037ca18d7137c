"""Dimension-sharded clustering against a plain loop over all vectors."""

import hashlib
import math
import os
import random

import pytest
from helpers import collected

from candela.llm.clusters import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, row int"


def lloyd(vectors, clusters, rounds, seed):
    """{vec_id: (cluster, distance, centroid)}, one vector and centroid at a time."""
    whole = [(i, [math.floor(256 * c) for c in v]) for i, v in vectors]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}{r[0]}".encode()).hexdigest(), r))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        mine = [[] for _ in centroids]
        for _, v in whole:
            mine[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(mine, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in whole)


@pytest.mark.parametrize("dimensions", [3, 32, 70])
def test_clusters_equal_a_plain_loop(spark, dimensions):
    rng = random.Random(dimensions)
    at = lambda: [rng.choice([-1.5, 0.0, 0.25, 1.0, rng.gauss(0, 1)]) for _ in range(dimensions)]
    rows = spark.createDataFrame([(i, at(), "x", 1) for i in range(150)] + [(7, [0.0] * dimensions, "x", 1)] * 3, SCHEMA)
    good = [(r.vec_id, r.embedding) for r in rows.collect()]
    odd = [None, [], [1.0] * (dimensions + 1), [None] + [0.0] * (dimensions - 1), [float("nan")] * dimensions,
           [float("-inf")] * dimensions]
    bad = spark.createDataFrame([(500 + i, v, "x", 1) for i, v in enumerate(odd)], SCHEMA)
    got = collected(cluster_vectors(rows.union(bad).repartition(5), 9, 3, dimensions, "s"))
    want = lloyd(good, 9, 3, "s")
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got) == want
    assert {r["inertia"] for r in got} == {sum(w[2] for w in want)}
    for r in got:
        assert r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"])


def test_more_partitions_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("candela.llm.clusters.CHUNK", 7)
    rng = random.Random(5)
    good = [(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(400)]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in good], SCHEMA.replace("float", "double")).repartition(3)
    # Small tables are otherwise shuffled to a single task, where blocks of different vectors can't part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = collected(cluster_vectors(rows, 9, 3, 64, "s"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got) == lloyd(good, 9, 3, "s")


def test_large_components(spark):
    # Beyond the size up to which distances are exact as floats.
    good = [(i, [200_000.0 + i * 0.7, -130_000.0 * (i % 3), 0.1 * i]) for i in range(40)]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in good], SCHEMA.replace("float", "double"))
    got = collected(cluster_vectors(rows, 4, 2, 3, "s"))
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got) == lloyd(good, 4, 2, "s")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(rows.limit(1).selectExpr("vec_id", "array(262144D, 0D, 0D) AS embedding"), 4, 2, 3)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.001], "x", 1)], SCHEMA)
    (row,) = collected(cluster_vectors(one, 40, 5, 2))
    assert (row["cluster"], row["distance"], row["centroid"]) == (0, 0, [128, -1])
    assert cluster_vectors(one.where("false"), 40, 5, 2).count() == 0


def test_embeddings_of_a_folder(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(root, "embeddings.parquet")).collect()
    good = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and len(r.embedding) == 64
            and all(c is not None and math.isfinite(c) for c in r.embedding)]
    got = collected(embedding_clusters(spark, root))
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in got) == sorted(
        (i, c, d, sha(centroid)) for i, c, d, centroid in lloyd(good, 40, 5, "2:"))
