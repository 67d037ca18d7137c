"""Removal of lines that many documents share, such as menus and notices.

Lines are compared by a 64-bit hash of their key: the line without blanks at
both ends and with A-Z in lower case.  Only hashes and line positions are
shuffled to find the common lines; the texts meet their dropped positions in
one join at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import BLANKS, bound_once, documents, lower_ascii, stage


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Every document without the lines found in ``min_documents`` or more.

    Returns doc_id, text (the other lines, joined by line feeds), n_lines
    (before dropping) and n_dropped.  Keys shorter than ``min_chars`` code
    points are never dropped.

    A null or empty text is one empty line.  Every row counts as a document:
    repeated rows are kept and each adds to the count of its lines; a line
    repeated within a document counts once.  Rows with a null doc_id are
    treated like any other.  Columns other than doc_id and text are ignored.
    A different line would be dropped by mistake only if its hash met that of
    a common line; over 10^12 lines and 10^7 common ones, that is expected
    for less than one line.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))

    def hashed(line):
        key = F.btrim(line, F.lit(BLANKS))
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    hashes = stage(spark, docs.select(
        "doc_id", "text_hash",
        F.transform(F.split(lower_ascii(F.col("text")), "\n", -1), hashed).alias("hashes")), "line-hashes")
    common = stage(spark, (
        hashes.select(F.explode(F.array_distinct("hashes")).alias("line")).where("line IS NOT NULL")
        .groupBy("line").count().where(F.col("count") >= min_documents).select("line")), "common-lines")
    dropped = (
        hashes.select("doc_id", "text_hash", F.posexplode("hashes").alias("at", "line"))
        .join(common, "line").groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
        .withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"}))

    def kept(row):
        # The runs of lines between one dropped position and the next.
        ends = row["ends"]
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(ends) - 1),
            lambda i: F.slice(row["lines"], F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1)))

    lines = F.split("text", "\n", -1)
    ends = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size(lines)))
    rest = F.array_join(bound_once(F.struct(lines.alias("lines"), ends.alias("ends")), kept), "\n")
    same = docs["doc_id"].eqNullSafe(dropped["of_id"]) & (docs["text_hash"] == dropped["of_hash"])
    return docs.join(dropped, same, "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the folder, how many lines it loses to the removal of
    lines shared by 10 or more documents, and a digest of what stays."""
    kept = drop_common_lines(documents(spark, root), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
