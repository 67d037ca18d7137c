"""A training corpus from raw documents: filter, remove copies, pack.

Each stage takes the documents that the one before it kept.  Every row is a document
of its own: of a repeated row one stays, and rows without a doc_id are treated like others.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import stage
from candela.llm.exact import exact_groups
from candela.llm.packing import pack
from candela.llm.quality import fit_quality, held_out
from candela.llm.simhash import near_duplicates
from candela.llm.suffixes import drop_repeated_strings
from candela.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``file`` and ``nth``, each row's place in the files it is read from.
    Documents that don't come from files are written first."""
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth")
    try:
        return docs.select(*COLUMNS, *place)
    except AnalysisException:
        return stage(spark, docs.select(*COLUMNS), "corpus/documents").select(*COLUMNS, *place)


def _rows(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under ids that no two rows share.  They sort by doc_id, nulls last."""
    return docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "file", "nth").alias("doc_id"), "text")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids are in ``kept``."""
    return docs.join(kept.select("doc_id.file", "doc_id.nth"), ["file", "nth"], "left_semi").select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Null and empty texts are scored like any other."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(~held_out(F.col("doc_id")))
    return docs.select(*COLUMNS).where(fit_quality(docs, labels)(F.col("text")) >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts.  Of all null, empty and blank texts, one stays."""
    docs = _with_places(spark, docs)
    return _only(docs, exact_groups(_rows(docs)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group.  Texts without words are one group."""
    docs = _with_places(spark, docs)
    return _only(docs, near_duplicates(_rows(docs), shingle_words=3, distance=2).where("doc_id = component_id"))


#: Over 50 words of prose: the shortest passage that counts as repeated.
PASSAGE_BYTES = 250


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has too, or that repeat within them.
    The first copy stays.  A character that a cut divides is left out.  A null text becomes empty."""
    kept = drop_repeated_strings(docs, length=PASSAGE_BYTES, carry=("lang", "source"), characters=True, keep_first=True)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return kept.select("doc_id", text.alias("text"), "carried.lang", "carried.source").select(
        "doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens.  An empty text is a lone end token."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_tokens=2048)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents", COLUMNS)
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
