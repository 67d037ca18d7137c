"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
within a small bit distance are linked, and linked documents form a group.
A covering family of bit masks finds the candidates: for every pair within
the distance, at least one mask leaves out all bits in which they differ, so
the pair meets in that mask's table.  No pair can be missed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import documents, stage
from candela.llm.graph import smallest_reachable
from candela.session import ship_package

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if it is in over half the
    shingles' hashes.  0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(shingle_words))))
    shingles = joined if len(words) >= shingle_words else iter([b" ".join(words)])
    total, ones = 0, np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    while part := [digest(s, SEED) for s in itertools.islice(shingles, CHUNK)]:
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def masks(distance: int) -> list[int]:
    """Bit masks of which at least one avoids any ``distance`` bit positions.

    Bit i stands for a non-zero vector of ``distance + 1`` binary digits; the
    mask of a vector v holds the bits whose vectors have an odd product with
    v.  Any ``distance`` vectors leave some v orthogonal to all of them.
    """
    size = 1 << (distance + 1)
    odd = lambda i, v: ((1 + i % (size - 1)) & v).bit_count() % 2
    return [sum(1 << i for i in range(BITS) if odd(i, v)) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a > b between the nodes of fingerprints within ``distance`` bits.

    Only fingerprints that share a table's bucket with another go on.  Each
    of them then names the values reached by flipping up to half the distance
    of the bits its mask leaves out; fingerprints name a common value exactly
    if they are within the distance.  A value has few neighbours, so no group
    of near copies grows into pairs.
    """
    tables = [F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
              for t, m in enumerate(masks(distance))]
    keyed = prints.select("print", "node", F.explode(F.array(*tables)).alias("k")).select("print", "node", "k.*")
    shared = stage(prints.sparkSession, keyed.groupBy("t", "key").agg(
        F.min("print").alias("low"), F.max("print").alias("high")).where("low != high").select("t", "key"), "shared-buckets")
    near = keyed.join(shared, ["t", "key"])

    flips = F.lit(None)
    for t, m in enumerate(masks(distance)):
        free = [1 << i for i in range(BITS) if not m >> i & 1]
        sets = [sum(c) for k in range(distance // 2 + 1) for c in itertools.combinations(free, k)]
        flips = F.when(F.col("t") == t, F.array(*[F.lit(_signed(x)) for x in sets])).otherwise(flips)
    named = near.select("node", F.explode(F.transform(flips, lambda x: F.col("print").bitwiseXOR(x))).alias("value"))
    first = F.min("node").over(Window.partitionBy("value"))
    return named.select(F.col("node").alias("a"), first.alias("b")).where("a > b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Texts are compared by shingles of ``shingle_words`` words, with A-Z in
    lower case; a shorter text is one shingle.  ``distance``, an even number,
    is how many bits linked fingerprints may differ in.  Returns doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id that
    can be reached over links, the document's own included.

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows are all returned.  A row with a null doc_id gets the group
    of its fingerprint, null if no other row has that fingerprint.  Columns
    other than doc_id and text are ignored.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    docs = stage(spark, docs.select("doc_id", prints("text").alias("print")), "fingerprints")
    nodes = stage(spark, docs.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    lowest = smallest_reachable(spark, _links(nodes, distance))
    groups = stage(spark, nodes.join(lowest, nodes["node"] == lowest["a"], "left").select(
        "print", F.coalesce("b", "node").alias("component_id")), "fingerprint-groups")
    return docs.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document of the folder, its fingerprint of 3-word shingles and
    the smallest doc_id it is linked to through fingerprints at most 2 bits apart."""
    return near_duplicates(documents(spark, root), shingle_words=3, distance=2)
