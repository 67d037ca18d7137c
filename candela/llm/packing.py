"""Best-fit packing of token pieces into training sequences.

What a piece takes up of a sequence depends on its length alone: its tokens,
one document, and an attention cost of length squared.  So the best-fit
decisions are made once for each length and number of pieces, over groups of
sequences with equal room, and the plan stays small however many documents
there are.  Every piece then looks up its place by its rank among the pieces
of its length.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.common import documents, stage
from candela.session import ship_package

#: What tokens, documents and attention cost count when a sequence is chosen.
WEIGHTS = (1.0, 0.1, 0.1)
#: Words whose ids a Python worker remembers.
MEMORY_WORDS = 500_000
#: Words of printable ASCII and the accented letters of Western European languages.
#: They have one composed form, and each letter has one lower-case letter.
is_western = re.compile("[!-~À-ÖØ-öø-ÿ]*").fullmatch
#: The tokenizer's own split pattern, for such words in lower case.  Many words differ only in
#: capitals and punctuation, so their parts repeat more often than they do.
western_parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PartIds(dict):
    """The ids of single pre-tokens of Western words in lower case."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        # The model knows a letter by the signs that stand for its bytes.
        self.signs = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        signs = part if part.isascii() else part.translate(self.signs)
        self[part] = found = packed_ids([t.id for t in self.model.tokenize(signs)])
        return found


class WordIds(dict):
    """The ids of words, as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.parts = PartIds(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        if is_western(word):
            found = b"".join(map(self.parts.__getitem__, western_parts(word.lower())))
        else:
            found = packed_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text.  This vocabulary drops white space and no token
        crosses it, so a text's ids are those of its words."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0) -> DataFrame:
    """Every document's ids and ``end_id``, cut every ``max_tokens`` ids.

    Returns doc_id, piece, start, length and ids_crc32, with ``task`` and
    ``nth``: the piece is the nth of its length in that task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    long, int_ = pa.int64(), pa.int32()
    schema = pa.schema([("doc_id", long), ("piece", int_), ("start", long), ("length", long),
                        ("ids_crc32", long), ("task", int_), ("nth", long)])

    def cut(batches):
        encode, seen, task = word_ids(shared.value).encode, Counter(), TaskContext.get().partitionId()
        for batch in filter(len, batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    n = len(part) // 4
                    rows.append((doc, piece, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def plan(counts: dict[int, int], max_tokens: int, max_documents: int, max_attention: int,
         weights=WEIGHTS, rule: str = "norm") -> np.ndarray:
    """Vector best fit of ``counts[length]`` pieces of each length, longest first.

    A piece goes to the open sequence that it fits in all three capacities
    (tokens, documents, attention cost) and that has the smallest weighted norm of
    the room left (rule ``norm``) or the largest weighted dot product of room
    and need (rule ``dot``); if it fits none, to a new one.  Equal pieces fill
    a sequence one after the other, and sequences with equal room are handled together.

    Returns rows of (length, first, per_sequence, sequence, offset): the pieces
    ranked from ``first`` on go to ``sequence`` and those after it,
    ``per_sequence`` to each, starting at ``offset``.
    """
    caps = np.array([max_tokens, max_documents, max_attention], dtype=float)
    weights = np.array(weights, dtype=float)
    first_of = np.zeros(0, dtype=np.int64)  # of each group of sequences with equal room
    size_of = np.zeros(0, dtype=np.int64)
    room = np.zeros((0, 3))
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length * length], dtype=float), counts[length], 0
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                share = room[fits] / caps
                score = -(share @ (weights * need / caps)) if rule == "dot" else (share ** 2) @ weights
                g = fits[np.argmin(score)]
                start, size, free = first_of[g], size_of[g], room[g].copy()
            else:
                g, start, size, free = None, sequences, left, caps
            each = min(left, int((free // need).min()))
            used = min(size, left // each)
            rows.append((length, rank, each, start, max_tokens - int(free[0])))
            rank, left = rank + used * each, left - used * each
            if g is None:
                sequences += used
            elif used < size:
                first_of[g], size_of[g] = start + used, size - used
            else:
                size_of[g], room[g] = 0, -1
            first_of, size_of = np.append(first_of, start), np.append(size_of, used)
            room = np.vstack([room, free - each * need])
        open_ = room[:, 0] > 0
        first_of, size_of, room = first_of[open_], size_of[open_], room[open_]
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, max_documents: int | None = None,
         max_attention: int | None = None, weights=WEIGHTS, rule: str = "norm") -> DataFrame:
    """The place of every document's tokens in sequences of ``max_tokens``.

    Only documents longer than a sequence allows are cut.  Returns one row per piece:
    doc_id, piece, start (ids of the document before it), length, ids_crc32,
    sequence_id and offset.  Without further limits, documents and attention cost (the
    sum of squared lengths) may reach what the tokens allow.

    A null or empty text is one piece that holds only the end id.  Repeated
    rows are packed each; a null doc_id is kept.  Columns other than doc_id
    and text are ignored.
    """
    spark = docs.sparkSession
    max_documents, max_attention = max_documents or max_tokens, max_attention or max_tokens ** 2
    longest = min(max_tokens, math.isqrt(max_attention))
    pieces = stage(spark, token_pieces(docs, tokenizer_file, longest), "pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stage(spark, tasks.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                  "piece-counts")
    # One row for each length there is, so at most max_tokens.
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placing = plan(counts, max_tokens, max_documents, max_attention, weights, rule)
    placing = placing[np.lexsort((placing[:, 1], placing[:, 0]))]
    starts = {n: np.searchsorted(placing[:, 0], [n, n + 1]) for n in counts}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), dtype=np.int64)
        for n, rows in rank.groupby(length.to_numpy()).indices.items():
            low, high = starts[n]
            at[rows] = low - 1 + np.searchsorted(placing[low:high, 1], rank.to_numpy()[rows], side="right")
        _, first, each, sequence, offset = placing[at].T
        index = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + index // each, "offset": offset + index % each * length.to_numpy()})

    ranked = pieces.join(tasks.select("length", "task", "before"), ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of the folder packed into as few sequences of 2048 tokens as best fit finds.

    ``tokenizer_dir`` holds word_bpe_49k.json; by default it is the folder in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, root), os.path.join(folder, "word_bpe_49k.json"), max_tokens=2048)
