"""Groups of documents with equal text, by deterministic block naming.

A text without white space is cut into fixed-size blocks.  Equal blocks get
the same integer name, different blocks different ones; then adjacent names
are paired and the pairs named in turn, until one name stands for the whole
text.  Names come from sorting and comparing the texts themselves, so two
different texts never share an identity, whatever their hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import BLANKS, discard, documents, stage

#: Code points per block.  Most documents are one block.
BLOCK_CHARS = 32768
#: A key is split over SPLITS tasks if it has more than this share of the rows,
#: so at most 1 / HOT_SHARE keys are.
HOT_SHARE = 0.004
SPLITS = 64


def _name(spark: SparkSession, rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """``rows`` with ``name``: the smallest ``at`` among rows equal in ``keys``.

    ``at`` is unique.  Rows must hold ``hash``, a hash of the keys: it
    finds keys with very many rows, which are sorted in parts before the parts'
    first rows are named together.  The keys are left out of the result.
    """
    limit = rows.count() * HOT_SHARE
    hot = rows.groupBy("hash").count().where(F.col("count") > max(limit, SPLITS)).select(
        F.col("hash").alias("hot_hash"))
    part = F.when(F.col("hot_hash").isNotNull(), F.pmod(F.xxhash64("at"), F.lit(SPLITS))).otherwise(-1)
    # At most 1 / HOT_SHARE hashes: their share bounds what is broadcast.
    parted = rows.join(F.broadcast(hot), F.col("hash") == F.col("hot_hash"), "left").withColumn("part", part)
    first = F.min("at").over(Window.partitionBy("hash", "part", *keys))
    lead = (F.col("part") >= 0) & (F.col("at") == F.col("name"))
    others = [c for c in rows.columns if c not in keys]
    named = stage(spark, parted.withColumn("name", first).select(
        *others, "name", F.when(lead, F.struct(*keys)).alias("lead")), f"{label}-parts")
    # One row for each part of a hot key: at most SPLITS / HOT_SHARE.
    joined = named.where("lead IS NOT NULL").select(
        F.col("name").alias("part_name"),
        F.min("name").over(Window.partitionBy("hash", "lead")).alias("key_name"))
    return named.join(F.broadcast(joined), F.col("name") == F.col("part_name"), "left").select(
        *others, F.coalesce("key_name", "name").alias("name"))


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when identical without ASCII white space.  The row with
    the most code points in its original text stays, then the smallest
    doc_id; of fully repeated rows, one.  Returns doc_id, keep_id,
    group_size, kept and text_sha256 (of the text without white space).

    A null text is empty, and empty texts are equal to each other.  A null
    doc_id comes before all others.  Columns other than doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.char_length("text").alias("n_chars"),
                       F.translate("text", BLANKS, "").alias("text"))
    cuts = F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length("text") / block_chars) - 1, F.lit(0)))
    blocks = docs.select(
        "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"), F.size(cuts).alias("n_blocks"),
        F.explode(F.transform(cuts, lambda i: F.struct(
            i.cast("int").alias("i"),
            F.substring("text", i * block_chars + 1, F.lit(block_chars)).alias("block")))).alias("b"))
    first = F.col("b.i") == 0
    blocks = stage(spark, blocks.select(
        F.monotonically_increasing_id().alias("at"), F.col("b.i").alias("i"), "n_blocks",
        F.xxhash64("b.block").alias("hash"), F.col("b.block").alias("block"),
        *[F.when(first, F.col(c)).alias(c) for c in ("doc_id", "n_chars", "text_sha256")]), "blocks")

    # A text's blocks follow each other, so at - i is the same for all of them.
    text = F.col("at") - F.col("i")
    level = stage(spark, _name(spark, blocks.select("at", "i", "n_blocks", "hash", "block"), ["block"], "blocks")
                  .select(text.alias("row"), "i", "n_blocks", F.col("n_blocks").alias("left"), "name"), "names")
    done = level.where("left = 1")
    longest = level.agg(F.max("left")).first()[0] or 1
    while longest > 1:
        half = F.floor(F.col("i") / 2).cast("int")
        side = lambda k: F.max(F.when(F.col("i") % 2 == k, F.col("name")))
        pairs = (level.where("left > 1").groupBy("row", half.alias("j"), "n_blocks", "left")
                 .agg(side(0).alias("a"), side(1).alias("b"))
                 .select("row", F.col("j").alias("i"), "n_blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                         "a", "b", F.xxhash64("a", "b").alias("hash"), (F.col("row") + F.col("j")).alias("at")))
        pairs = stage(spark, pairs, "pairs")
        level = stage(spark, _name(spark, pairs, ["a", "b"], "pairs")
                      .select("row", "i", "n_blocks", "left", "name"), "names")
        done = done.unionByName(level.where("left = 1"))
        longest = (longest + 1) // 2

    texts = blocks.where("i = 0").select(F.col("at").alias("row"), "doc_id", "n_chars", "text_sha256")
    # Texts with equally many blocks took equally many steps, so their names compare.
    texts = stage(spark, texts.join(done.select("row", "n_blocks", "name"), "row"), "identities")
    discard(blocks)
    groups = stage(spark, texts.groupBy("n_blocks", "name").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id", "row")).alias("keep")), "groups")
    return texts.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (texts["row"] == F.col("keep.row")).alias("kept"), "text_sha256")


def exact_group_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document of the folder, its group of equal texts and the one that stays."""
    return exact_groups(documents(spark, root))
