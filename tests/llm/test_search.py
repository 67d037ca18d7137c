import math
import random

import numpy as np

from candela.llm import search

SCHEMA = "vec_id long, embedding array<double>, label int, score long, query string"


def expected(rows, every, k=5):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q and len(v) == len(w))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows, every, k=5):
    table = search.whole_vectors(spark.createDataFrame([(i, v, 0, 1, "x") for i, v in rows], SCHEMA).repartition(4))
    return sorted(tuple(r) for r in search.top_k(table, table.where(f"vec_id % {every} = 0"), k).collect())


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(8)]) for k in range(300)]
    rows += [(1000 + k, rows[10][1]) for k in range(120)]  # many equal rows: ties at the k-th place
    rows += [(2000, None), (2010, [None] * 8), (2020, [float("nan")] * 8), (2030, [float("inf")] * 8), (None, [1.0] * 8),
             (2040, [1.0, 2.0]), (2050, [0.5, 2.0]), (2060, [])]
    assert found(spark, rows, 10) == expected(rows, 10)


def test_very_large_components(spark):
    rows = [(k, [k * 1e5, 3.5e4, -1e5]) for k in range(20)]
    assert found(spark, rows, 5, 3) == expected(rows, 5, 3)


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 200)
    rng = random.Random(3)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(4)]) for k in range(60)]
    assert found(spark, rows, 5) == expected(rows, 5)


def test_few_or_no_rows(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(0, [1.0])], 1) == []
    assert found(spark, [(0, [1.0]), (1, [2.0])], 1) == [(0, 1, 1, 131072), (1, 1, 0, 131072)]


def test_embeddings_table(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in search.nearest_embeddings(spark, f"{data_root}/odd").collect()) == expected(rows, 50)
