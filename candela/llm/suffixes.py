"""Removal of long byte strings that occur more than once.

Documents enter an index in batches.  Each batch gets a sparse suffix array:
suffixes that start at sampled places, sorted by a hash of their first bytes.
The places are chosen by content, so that equal strings of the full length are sampled
at equal places.  A new batch is merge-scanned against the levels that exist, and
levels of equal size merge, so n batches leave about log n levels to scan.

Places that the scans find more than once are candidates only.  Their whole
surroundings are compared next, and where those differ, every string of the full
length in them, so the result is the same as that of comparing all strings.

``StoredStrings`` keeps the levels in a folder, so that documents that arrive later
are compared with all earlier ones without reading these as a whole again.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import discard, documents, is_complete, stage
from candela.session import ship_package
from candela.streaming.keyed import subfolders

#: Bytes hashed to choose a place.
GRAM = 24
#: Bytes of text handled at once by a task.
SLAB = 1 << 19
BATCHES = 4
#: One random number for each byte value, and a base whose powers tell places apart.
NUMBERS = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any strings within a piece of text, from running sums."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, text: np.ndarray):
        n = len(text)
        if len(Hashes._powers) < n + 1:
            power = lambda b: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b % (1 << 64), dtype=np.uint64)])
            Hashes._powers, Hashes._inverse = power(BASE), power(pow(BASE, -1, 1 << 64))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(NUMBERS[text] * Hashes._powers[:n], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end``, two arrays."""
        h = (self.sums[end] - self.sums[start]) * Hashes._inverse[start]
        return self.mixed(h)

    def grams(self, size: int) -> np.ndarray:
        h = self.sums[size:] - self.sums[:-size]
        h *= Hashes._inverse[:len(h)]
        return self.mixed(h)

    @staticmethod
    def mixed(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def slabs(texts, length: int):
    """Texts gathered into pieces of about SLAB bytes: (buffer, pieces), with
    (text number, start in the text, start in the buffer, bytes) for each piece.
    Parts of a long text overlap, so that each string of ``length`` bytes is in one of them."""
    held, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), SLAB):
            part = text[at:at + SLAB + length - 1]
            held.append(part)
            pieces.append((number, at, size, len(part)))
            size += len(part)
            if size >= SLAB:
                yield b"".join(held), pieces
                held, pieces, size = [], [], 0
    if held:
        yield b"".join(held), pieces


def runs(buffer: bytes, pieces, length: int):
    """Neighbouring strings of ``length`` bytes that share a sampled place.

    Each string is in one run.  The sampled place is where the lowest hash of
    GRAM bytes within the string begins.  Strings in which it lies in the first half
    and those in which it lies in the second are apart, so that a run's strings have
    over half of their bytes in common: ``core``, their hash, is what suffixes are sorted by.
    ``whole`` hashes all bytes of the run and the sampled place within.

    Returns arrays: piece number, first string, number of strings, core, whole.
    """
    hashes = Hashes(np.frombuffer(buffer, dtype=np.uint8))
    n = len(buffer)
    places = np.arange(n - GRAM + 1, dtype=np.uint64)
    lowest = _lowest(hashes.grams(GRAM) >> np.uint64(24) << np.uint64(24) | places, length - GRAM + 1)
    place = (lowest & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts = np.array([p[2] for p in pieces])
    ends = starts + [p[3] for p in pieces] - length + 1
    first = np.arange(n - length + 1)
    far = place - first > (length - GRAM - 1) // 2
    edge = np.zeros(n - length + 2, dtype=np.int8)
    edge[starts], edge[ends] = 1, 1
    edge[1:-1] |= (place[1:] != place[:-1]) | (far[1:] != far[:-1])
    low = np.flatnonzero(edge)
    high = np.r_[low[1:], n - length + 1]
    piece = np.searchsorted(starts, low, side="right") - 1
    inside = (low < ends[piece]) & (low < high)
    low, high, piece = low[inside], high[inside], piece[inside]
    at, far = place[low], far[low]
    half = (length - GRAM - 1) // 2
    core = hashes.of(np.where(far, at - half - 1, at), np.where(far, at + GRAM, at - half + length))
    whole = hashes.of(low, high - 1 + length)
    whole = Hashes.mixed(whole + (at - low).astype(np.uint64) * np.uint64(BASE))
    return piece, low, high - low, core ^ far.astype(np.uint64), whole


def _sampled(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts: doc_id, text_hash, start, strings, core, whole."""
    def run(batches):
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
            for buffer, pieces in slabs(texts, length):
                piece, low, count, core, whole = runs(buffer, pieces, length)
                number, at, begin, _ = np.array(pieces).T
                rows = pa.array(number[piece])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(low - begin[piece] + at[piece]),
                    pa.array(count.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc_id", "text_hash", "start", "strings", "core", "whole"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, start long, strings int, core long, whole long")


class SuffixIndex:
    """A family of levels, each the sorted cores of one or more batches.

    ``add`` takes the sampled suffixes of a batch.  ``repeated`` then has the
    cores that occur more than once in all batches so far.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []
        self.found: list[DataFrame] = []
        self.levels_written: list[DataFrame] = []

    def _sorted(self, cores: DataFrame) -> DataFrame:
        self.levels_written.append(stage(self.spark, cores.sortWithinPartitions("core"), "suffix-level"))
        return self.levels_written[-1]

    def add(self, suffixes: DataFrame) -> None:
        batch = self._sorted(suffixes.groupBy("core").agg((F.count("*") > 1).alias("again")))
        hits = [batch.where("again").select("core")]
        hits += [batch.select("core").join(level.select("core"), "core") for _, level in self.levels]
        for hit in hits:
            self.found.append(stage(self.spark, hit, "suffix-matches"))
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, level = self.levels.pop()
            batch = self._sorted(batch.select("core").union(level.select("core")).distinct())
            size *= 2
        self.levels.append((size, batch.select("core")))

    def repeated(self) -> DataFrame:
        found = self.found[0]
        for more in self.found[1:]:
            found = found.union(more)
        return stage(self.spark, found.distinct(), "repeated-suffixes")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """A hash of each string in the runs of ``texts``: core, hash, and the string's place."""
    def run(batches):
        for batch in batches:
            for doc, text_hash, text, found in zip(batch["doc_id"], batch["text_hash"], batch["text"], batch["runs"]):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                out = []
                for r in found.as_py():
                    part = Hashes(data[r["start"]:r["start"] + r["strings"] - 1 + length])
                    out.append((np.full(r["strings"], r["core"]), part.grams(length), np.full(r["strings"], r["start"]),
                                np.arange(r["strings"], dtype=np.int32)))
                core, hashed, start, nth = map(np.concatenate, zip(*out))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc.as_py()] * len(core), pa.int64()), pa.array(np.full(len(core), text_hash.as_py())),
                    pa.array(core), pa.array(hashed.view(np.int64)), pa.array(start), pa.array(nth)],
                    ["doc_id", "text_hash", "core", "hash", "start", "nth"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, core long, hash long, start long, nth int")


def _with_texts(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with the columns of ``rows``, which has one row for each doc_id and text_hash."""
    rows = rows.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    same = docs["doc_id"].eqNullSafe(rows["of_id"]) & (docs["text_hash"] == rows["of_hash"])
    return docs.join(rows, same, how).drop("of_id", "of_hash")


def repeated_spans(docs: DataFrame, length: int, batches: int, keep_first: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere (with ``keep_first``, earlier):
    doc_id, text_hash and ``spans``, an array of first start and number of starts."""
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches))
    suffixes = stage(spark, _sampled(docs, length).withColumn("batch", batch.cast("int")), "suffixes", ("batch",))
    index = SuffixIndex(spark)
    for b in range(batches):
        index.add(suffixes.where(F.col("batch") == b))

    near = stage(spark, suffixes.drop("batch").join(index.repeated(), "core"), "candidate-suffixes")
    discard(suffixes, *index.levels_written)
    # One run stands for all with equal surroundings.
    kinds = stage(spark, near.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start", "strings")).alias("one")), "surroundings")
    mixed = stage(spark, kinds.groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b")
                  .select("core"), "mixed-suffixes")
    open_runs = kinds.join(mixed, "core").select("core", "n", "one.*")
    per_text = open_runs.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("core", "start", "strings")).alias("runs"))
    made = stage(spark, _strings(_with_texts(docs, per_text, "inner").dropDuplicates(["doc_id", "text_hash"]), length),
                    "strings")
    strings = made.select("core", "hash", "doc_id", "text_hash", (F.col("start") + F.col("nth")).alias("start"))
    place = F.struct("doc_id", "text_hash", "start")
    first = [F.min(place).alias("first")] if keep_first else []
    twice = stage(spark, strings.groupBy("core", "hash").agg(F.count("*").alias("n"), *first).where("n > 1").drop("n"),
                  "repeated-strings")
    partly = strings.join(twice, ["core", "hash"], "left_semi").select("doc_id", "text_hash", "start", F.lit(1).alias("strings"))
    wholly = near.join(kinds.where("n > 1"), ["core", "whole"], "left_semi").select("doc_id", "text_hash", "start", "strings")
    if keep_first:
        partly = partly.withColumn("first", place).join(twice, "first", "left_anti").drop("first")
        # Of the runs that are equal, the one that stands for them keeps what no other run has earlier.
        wholly = wholly.withColumn("one", F.struct(*wholly.columns)).join(kinds.where("n > 1"), "one", "left_anti").drop("one")
    spans = stage(spark, wholly.union(partly).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "strings")).alias("spans")), "repeated-spans")
    discard(near, made)
    return spans


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the given (start, end) spans, and how many runs of bytes went."""
    kept, at, count = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not count:
            kept.append(text[at:start])
            count += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), count


def whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span from ``start`` to ``end`` with the rest of the UTF-8 characters that its ends divide."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _keyed(docs: DataFrame, *more) -> DataFrame:
    """The texts of ``docs`` as bytes, with their hashes and the columns ``more``."""
    return docs.select(F.col("doc_id").cast("long"), *more, F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).withColumn("text_hash", F.xxhash64("text"))


def drop_repeated_strings(docs: DataFrame, length: int = 400, batches: int = BATCHES, carry: tuple[str, ...] = (),
                          characters: bool = False, keep_first: bool = False, earlier: DataFrame | None = None) -> DataFrame:
    """Every text without the bytes of any string of ``length`` bytes that starts twice.

    Texts are UTF-8 bytes, and strings do not cross documents.  All
    occurrences go, the first too, judged on the input.  With ``keep_first``, the string's
    occurrence in the smallest doc_id stays; rows that are equal then count as one document.  Returns doc_id, kept
    (the remaining bytes), n_bytes, n_removed, n_spans (removed runs), and
    carried, a struct of the columns named in ``carry``.  With ``characters``,
    a character that would lose some of its bytes goes as a whole.  Strings of
    ``earlier``, a table with a column ``text`` of bytes, count as first occurrences outside ``docs``.

    A null text is empty.  Repeated rows are documents of their own, so
    texts of ``length`` bytes or more in them vanish.  Null doc_ids are kept.  Columns other
    than doc_id and text are ignored.  ``length`` must be at least 50.
    """
    if length < 2 * GRAM + 2:
        raise ValueError(f"length must be at least {2 * GRAM + 2}")
    spark = docs.sparkSession
    ship_package(spark)
    docs = _keyed(docs, F.struct(F.lit(length).alias("length"), *carry).alias("carried"))
    compared = docs.drop("carried")
    if earlier is not None:
        # Places are in order of doc_id, nulls first, and then of text_hash: a null and a negative hash come first.
        positive = F.shiftrightunsigned("text_hash", 1)
        docs, compared = docs.withColumn("text_hash", positive), compared.withColumn("text_hash", positive)
        before = _keyed(earlier.select(F.lit(None).alias("doc_id"), "text")).withColumn("text_hash", -1 - positive)
        compared = compared.unionByName(before.dropDuplicates(["text_hash"]))
    spans = repeated_spans(compared, length, batches, keep_first)

    def run(found):
        for batch in found:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                text = text.as_py()
                ends = [(s["start"], s["start"] + s["strings"] - 1 + length) for s in spans or ()]
                if characters:
                    ends = [whole_characters(text, *span) for span in ends]
                kept, count = cut(text, ends) if ends else (text, 0)
                rows.append((kept, len(text), len(text) - len(kept), count))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["carried"], *map(pa.array, columns, kinds)],
                                             ["doc_id", "carried", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select("doc_id", "carried").schema
    for name, kind in (("kept", "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        schema = schema.add(name, kind)
    return _with_texts(docs, spans, "left").select("doc_id", "carried", "text", "spans").mapInArrow(run, schema)


class StoredStrings:
    """The strings of ``length`` bytes of all documents added so far, kept in ``folder`` between runs.

    For each new batch, take ``drop_known``, store its result, and then ``add`` the batch.
    An ``add`` that failed can be repeated.  Only one may run at a time.

    A level covers neighbouring batches and is named by the first and the last of them.  A new
    batch takes in the levels before it that are no larger, all in one write, so about log n levels are
    in use after n batches.  Levels that have been taken in are not read again and may be removed.
    """

    LEVEL = "core long, whole long, one struct<doc_id: long, text_hash: long, start: long, strings: int>"
    TEXT = "doc_id long, text binary, text_hash long"

    def __init__(self, spark: SparkSession, folder: str, length: int = 400):
        self.spark, self.length, self.folder = spark, length, f"{folder.rstrip('/')}/strings-{length}"
        ship_package(spark)

    def levels(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and folder of each level in use, oldest batches first."""
        found = [(*map(int, name.split("-")[:2]), path) for name, path in subfolders(self.spark, self.folder, "level-").items()]
        used, at = [], 0
        for first, last, path in sorted(found, key=lambda level: (level[0], -level[1])):
            if first == at and is_complete(self.spark, path):
                used.append((first, last, path))
                at = last + 1
        return used

    def _read(self, levels) -> DataFrame:
        return self.spark.read.schema(self.LEVEL).parquet(*(path for *_, path in levels))

    def add(self, docs: DataFrame) -> None:
        """Makes the strings of ``docs`` known.  Null, empty and other texts under ``length`` bytes have none."""
        run = uuid.uuid4().hex
        texts = f"{self.folder}/texts/{run}"
        _keyed(docs).where(F.octet_length("text") >= self.length).write.parquet(texts)
        rows = _sampled(self.spark.read.schema(self.TEXT).parquet(texts), self.length).select(
            "core", "whole", F.struct("doc_id", "text_hash", "start", "strings").alias("one"))
        levels = self.levels()
        first = last = levels[-1][1] + 1 if levels else 0
        merged = []
        while levels and levels[-1][1] - levels[-1][0] <= last - first:
            merged.append(levels.pop())
            first = merged[-1][0]
        if merged:
            rows = rows.unionByName(self._read(merged))
        rows = rows.groupBy("core", "whole").agg(F.min("one").alias("one"))
        rows.sortWithinPartitions("core").write.parquet(f"{self.folder}/level-{first}-{last}-{run}")

    def _alike(self, docs: DataFrame) -> DataFrame:
        """The parts of known texts that may share strings with ``docs``: text."""
        cores = stage(self.spark, _sampled(_keyed(docs), self.length).select("core").distinct(), "new-suffixes")
        hits = [self._read([level]).join(cores, "core", "left_semi").select("one.*") for level in self.levels()]
        per_text = reduce(DataFrame.unionByName, hits).groupBy("doc_id", "text_hash").agg(
            F.collect_set(F.struct("start", "strings")).alias("runs"))
        texts = self.spark.read.schema(self.TEXT).parquet(f"{self.folder}/texts/*")
        part = lambda run: F.substring("text", (run["start"] + 1).cast("int"), run["strings"] - 1 + self.length)
        parts = _with_texts(texts, per_text, "inner").select(F.explode(F.transform("runs", part)).alias("text"))
        return stage(self.spark, parts, "known-strings")

    def drop_known(self, docs: DataFrame, **options) -> DataFrame:
        """``drop_repeated_strings`` of ``docs`` with ``keep_first``, where all that was added before comes first.

        Adding batch after batch so leaves what one run over all of them leaves, if later batches have larger
        doc_ids.  A document that was added before is a copy like any other.
        """
        earlier = self._alike(docs) if self.levels() else None
        return drop_repeated_strings(docs, self.length, keep_first=True, earlier=earlier, **options)


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the folder, what it loses to the removal of 400-byte
    strings that occur more than once, and what stays with its digest."""
    kept = drop_repeated_strings(documents(spark, root), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
