"""Small tables for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, text_hash string, line int, name string"


def frame(spark, rows, parts=3):
    """Documents with extra columns that share names with internal ones."""
    return spark.createDataFrame([(i, t, "x", 1, "n") for i, t in rows], SCHEMA).repartition(parts)


def collected(df):
    return [r.asDict() for r in df.collect()]


def words(rng: random.Random, n: int, pool=None) -> str:
    pool = pool or [f"w{k}" for k in range(400)]
    return " ".join(rng.choice(pool) for _ in range(n))
