"""Text quality scored by compression.

Two zstandard dictionaries are filled with text labelled good and text labelled bad.  A
text that compresses better with the good one resembles good text.  The size
difference per byte is turned into a probability by a logistic curve, fitted on
labelled documents that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import documents, stage
from candela.session import ship_package
from candela.sources.tables import read_table

#: Labelled documents used for the fit: those with the smallest hashes of their ids.
SAMPLE_DOCUMENTS = 10_000
#: Bytes of text in each dictionary.  They come from whole texts of up to EXAMPLE_BYTES, so that many
#: different ones fit.
DICTIONARY_BYTES, EXAMPLE_BYTES = 512 << 10, 4000
LEVEL = 7
#: Texts are compressed in parts, or a long one would soon be its own best dictionary.
PART_BYTES = 4000
#: Added to the length that the difference is divided by, as short texts tell little.
LEAST_BYTES = 50


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, bytes]):
    made = []
    for data in dictionaries:
        raw = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False).compress)
    return made


def difference(text: str | None, dictionaries: tuple[bytes, bytes]) -> float:
    """How many bytes per byte of text the good dictionary saves over the bad one."""
    good, bad = _compressors(dictionaries)
    data = (text or "").encode("utf-8", "replace")
    parts = [data[at:at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]
    return sum(len(bad(p)) - len(good(p)) for p in parts) / (len(data) + LEAST_BYTES)


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (x, y), by Newton steps of limited
    length.  A small penalty keeps the slope finite if x tells the classes apart fully."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (p - y) + [0.1 * w[0], 0]
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag([0.1, 1e-6]), gradient)
        w -= step / max(1.0, np.abs(step).max())
    return w[0] / scale, w[1]


def fit_quality(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learns from labelled documents; returns what turns a text column into scores from 0 to 1.

    ``labels`` has doc_id and quality, 1 for good and 0 for bad; at most
    SAMPLE_DOCUMENTS of them are used.  Labels that are null or have no
    document are ignored.  If only one class is left, every score is the share of good labels, 0.5
    without any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labels.select("doc_id", "quality").where("quality IN (0, 1) AND doc_id IS NOT NULL").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_DOCUMENTS)
    # The sample's size is fixed, so it is safe to broadcast.
    sample = stage(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "in_dictionary", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)) == 0), "labelled")
    # Whole texts in the order of their hashes, as many as a dictionary holds.
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text")
    size = F.sum(F.octet_length("text") + 1).over(order.rowsBetween(Window.unboundedPreceding, 0))
    short = F.octet_length("text").between(1, EXAMPLE_BYTES)
    whole = sample.where(F.col("in_dictionary") & short).withColumns(
        {"size": size, "nth": F.row_number().over(order)}).where(F.col("size") <= DICTIONARY_BYTES)
    texts = whole.select("quality", "nth", "text").toPandas().sort_values("nth")
    dictionaries = tuple("\n".join(texts.loc[texts["quality"] == q, "text"]).encode("utf-8", "replace") for q in (1, 0))
    shared = spark.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("double")
    def saved(batch: pd.Series) -> pd.Series:
        return pd.Series([difference(t, shared.value) for t in batch], dtype="float64")

    fitted = sample.where("NOT in_dictionary").select("quality", saved("text").alias("saved")).toPandas()
    if all(dictionaries) and fitted["quality"].nunique() == 2:
        slope, offset = map(float, _curve(fitted["saved"].to_numpy(), fitted["quality"].to_numpy(dtype=float)))
        return lambda text: 1 / (1 + F.exp(-(saved(text) * slope + offset)))
    share = sample.agg(F.avg("quality")).first()[0]
    return lambda text: F.lit(0.5 if share is None else float(share))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The probability that each text is good: doc_id, score, and predicted (1 if
    the score reaches ``threshold``).

    Only texts enter a score.  Null and empty texts get the score of a text
    that tells nothing.  Repeated rows are all scored, null doc_ids too.  Columns
    other than doc_id and text are ignored.
    """
    score = fit_quality(docs, labels)
    return docs.select("doc_id", score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id's checksum.
    One without an id has no label to learn from, and counts as kept out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document of the folder, learned from the labels
    of four fifths of them; the others (held_out) can measure how good it is."""
    labels = read_table(spark, root, "labels", ["doc_id", "quality"]).where(~held_out(F.col("doc_id")))
    scores = quality_scores(documents(spark, root), labels, threshold=0.3)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
