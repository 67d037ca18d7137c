"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens.  A minimal perfect hash finds the pre-tokens
that are in the vocabulary as a whole; all others are merged pair by pair, the
lowest rank first, with a heap over their linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import documents
from candela.session import ship_package

#: Splits a text into contractions, words, numbers, other characters and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers.
MEMORY_WORDS = 500_000
#: Keys of the perfect hash that share a seed, on average.
KEYS_PER_SEED = 4


class PerfectHash:
    """Maps each of n keys to its own slot among n.

    Keys fall into buckets, and each bucket, the largest first, takes the
    first hash seed that sends all its keys to free slots.  Buckets of one key are
    given a free slot outright, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        digest, n = xxhash.xxh64_intdigest, len(keys)
        buckets: list[list[int]] = [[] for _ in range(n // KEYS_PER_SEED + 1)]
        for k, key in enumerate(keys):
            buckets[digest(key, 0) % len(buckets)].append(k)
        self.seeds, slots = [0] * len(buckets), [-1] * n
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            members = buckets[b]
            if len(members) > 1:
                seed = 0
                while True:
                    seed += 1
                    at = {digest(keys[k], seed) % n for k in members}
                    if len(at) == len(members) and all(slots[s] < 0 for s in at):
                        break
                for k in members:
                    slots[digest(keys[k], seed) % n] = k
                self.seeds[b] = seed
            elif members:
                free = free or iter([s for s in range(n) if slots[s] < 0])
                slot = next(free)
                slots[slot], self.seeds[b] = members[0], -slot - 1
        self.slots, self.keys = slots, [keys[k] for k in slots]

    def find(self, key: bytes) -> int | None:
        """The position of ``key`` in the list of keys, None if it isn't there."""
        digest = xxhash.xxh64_intdigest
        seed = self.seeds[digest(key, 0) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else digest(key, seed) % len(self.keys)
        return self.slots[slot] if self.keys[slot] == key else None


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token: neighbours whose union has the lowest rank are
    merged, the leftmost first, until no union is in the vocabulary."""
    size = len(word)
    end = list(range(1, size + 1))  # where the part that starts here ends; 0: none does
    before = list(range(-1, size - 1))
    heap = [(r, i, i + 1, i + 2) for i in range(size - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle] = right, 0
        if right < size:
            before[right] = left
            if (r := ranks.get(word[left:end[right]])) is not None:
                heapq.heappush(heap, (r, left, right, end[right]))
        if (p := before[left]) >= 0 and (r := ranks.get(word[p:right])) is not None:
            heapq.heappush(heap, (r, p, left, right))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


class _Uneven(Exception):
    """A word that has white space at its ends."""


class Encoder(dict):
    """Encodes texts.  As a dictionary, it holds the ids of words after a
    blank, as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, tokens: list[bytes], table: PerfectHash):
        self.table, self.ranks = table, {t: r for r, t in enumerate(tokens)}
        self.split = regex.compile(PATTERN).findall
        self.others: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        # White space at a word's end would join the blank next to it.
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if len(self) >= MEMORY_WORDS:
            self.clear()
        self[word] = found = self.pieces(" " + word)
        return found

    def pieces(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            key = piece.encode("utf-8", "replace")
            whole = self.table.find(key)
            ids += merge(key, self.ranks) if whole is None else [whole]
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _Uneven
            return self.pieces(first) + b"".join(map(self.__getitem__, words))
        except _Uneven:
            return self.uneven(text)

    def uneven(self, text: str) -> bytes:
        """Encodes a text with longer runs of white space, which are split off first."""
        out = []
        for piece in self.split(text):
            if piece not in self.others:
                if len(self.others) >= MEMORY_WORDS:
                    self.others.clear()
                self.others[piece] = self.pieces(piece)
            out.append(self.others[piece])
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(shared) -> Encoder:
    return Encoder(*shared.value)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of every text: doc_id and ids.

    A null or empty text has no ids.  Repeated rows are each returned, null
    doc_ids too.  Columns other than doc_id and text are ignored.  Special
    tokens have no meaning here: their strings are ordinary text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokens = read_ranks(rank_file)
    shared = spark.sparkContext.broadcast((tokens, PerfectHash(tokens)))

    def run(batches):
        coder = _encoder(shared)
        for batch in batches:
            found = [coder.encode(t.as_py() or "") for t in batch["text"]]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids.cast(pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``bytes``, the text that the ids stand for.
    Null ids decode to no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b""
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def encoding_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document of the folder, digests of its token ids and of the bytes they decode to.

    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken; by default it is the folder in TOKENIZER_DIR."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode(encode(documents(spark, root), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
