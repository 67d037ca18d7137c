"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words that reads the same when shifted by its period and
that cannot be made longer.  Every run ends in a square, two equal halves of one period
each, whose next word breaks the period.  Such a square starts at two suffixes that agree in
exactly one period, so it shows in the suffix array: both lie in one interval
of suffixes with a common prefix of that length, but in different children of it.

For each interval it is enough to look at the suffixes outside its largest child, and to ask the
inverse suffix array whether the place one period before or after lies in the interval
too.  That is at most n log n questions for n words, and no suffix tree is built.  The squares are then
rotated to the left as far as the period holds, which gives the runs.

Texts are handled in groups of about GROUP_WORDS words, a longer text alone.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import ship_package

#: Words that a task looks at together.
GROUP_WORDS = 1 << 18
#: Questions to the inverse suffix array that are asked at once.
AT_ONCE = 1 << 20
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the suffixes of ``words`` in sorted order, and the place of each start in it."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.r_[True, words[order][1:] != words[order][:-1]]
    place = np.empty(n, dtype=np.int64)
    place[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1
    while not new.all():
        # Only suffixes that equal a neighbour in their first ``width`` words are sorted again.
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        start = order[tied]
        after = start + width
        key = place[start] * (n + 1) + np.where(after < n, place[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[tied], key = start[by], key[by]
        new[tied] = np.r_[True, key[1:] != key[:-1]]
        place[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        width *= 2
    return order, place


def common_prefixes(words: np.ndarray, order: np.ndarray, place: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one before it in sorted order."""
    text, before, at = [*words.tolist(), -1], order.tolist(), place.tolist()
    shared, length = [0] * len(before), 0
    for start, rank in enumerate(at):
        if not rank:
            length = 0
            continue
        other = before[rank - 1]
        while text[start + length] == text[other + length]:
            length += 1
        shared[rank] = length
        length = max(length - 1, 0)
    return shared


def prefix_intervals(shared: list[int]) -> np.ndarray:
    """Intervals of suffixes with a common prefix, as rows: length of the prefix, first
    and last place, first and last place of the largest child."""
    found, open_ = [], [[0, 0, 0, 0]]
    for at, depth in enumerate([*shared[1:], 0], 1):
        low, child = at - 1, None
        while open_[-1][0] > depth:
            length, low, big_low, big_high = open_.pop()
            found.append((length, low, at - 1, big_low, big_high))
            child = low, at - 1
            parent = open_[-1]
            if parent[0] >= depth:
                if child[1] - child[0] > parent[3] - parent[2]:
                    parent[2:] = child
                child = None
        if open_[-1][0] < depth:
            open_.append([depth, low, *(child or (low, low))])
    return np.array(found, dtype=np.int64).reshape(-1, 5)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for ``count[0]`` numbers, then the same for the next."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def last_squares(words: np.ndarray, order, place, intervals: np.ndarray) -> np.ndarray:
    """Squares after which the period breaks, as rows: end, period."""
    n = len(words)
    text = np.r_[words, -1]
    found = [np.empty((0, 2), dtype=np.int64)]
    sizes = np.cumsum(intervals[:, 2] - intervals[:, 1] - (intervals[:, 4] - intervals[:, 3]))
    for part in np.split(intervals, np.flatnonzero(np.diff(sizes // AT_ONCE)) + 1):
        period, low, high, big_low, big_high = part.T
        for first, count in ((low, big_low - low), (big_high + 1, high - big_high)):
            start = order[_spread(first, count)]
            p, lo, hi = (np.repeat(x, count) for x in (period, low, high))
            for start in (start, start - p):
                # Both halves lie in the interval, so they are equal; the word after must differ.
                inside = (start >= 0) & (start + 2 * p <= n)
                s, q = start[inside], p[inside]
                one, two = place[s], place[s + q]
                l, h = lo[inside], hi[inside]
                square = (one >= l) & (one <= h) & (two >= l) & (two <= h) & (text[s + q] != text[s + 2 * q])
                found.append(np.stack([s[square] + 2 * q[square], q[square]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def periodic_runs(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words``, non-negative numbers, by start and period."""
    if len(words) < 2:
        return []
    order, place = suffix_array(words)
    squares = last_squares(words, order, place, prefix_intervals(common_prefixes(words, order, place)))
    text, runs, ending, last = words.tolist(), [], [], -1
    for end, period in squares.tolist():
        if end != last:
            ending, last = [], end
        start = end - 2 * period
        # A square of several periods of a run is part of that run.
        if any(period % p == 0 and s <= start for s, p in ending):
            continue
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        ending.append((start, period))
        if end - start >= shortest:
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _may_repeat(words: np.ndarray, text_of: np.ndarray, size: int) -> np.ndarray:
    """The numbers of the texts in which ``size`` neighbouring words occur twice.
    Hashes decide, so a text may be named for nothing, but none is missed."""
    if len(words) < size:
        return np.empty(0, dtype=np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    grams = text_of[:len(words) - size + 1].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    for nth in range(size):
        grams = grams * np.uint64(0x94D049BB133111EB) + mixed[nth:nth + len(grams)]
    order = np.argsort(grams)
    again = order[1:][grams[order][1:] == grams[order][:-1]]
    return np.unique(text_of[again])


def runs_of_texts(texts: list[list[bytes]], shortest: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    names = defaultdict(lambda: len(names))
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.fromiter((names[w] for t in texts for w in t), dtype=np.int64, count=int(sizes.sum()))
    text_of = np.repeat(np.arange(len(texts)), sizes)
    # A run of ``shortest`` words or more has at least half of them in common with itself, one period on.
    chosen = _may_repeat(words, text_of, max(shortest // 2, 1))
    runs = [[] for _ in texts]
    if not len(chosen):
        return runs
    inside = np.isin(text_of, chosen)
    # Words of different texts differ, so that no run crosses from one text to the next.
    keys = text_of[inside] * len(names) + words[inside]
    starts = np.cumsum(sizes[chosen]) - sizes[chosen]
    for start, length, period in periodic_runs(keys, shortest):
        nth = int(np.searchsorted(starts, start, side="right")) - 1
        runs[chosen[nth]].append((start - int(starts[nth]), length, period))
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` with only the first period of every run, joined by blanks."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Each document's runs of at least ``shortest`` words, and its text without the repeats.

    Words are separated by ASCII white space.  A run holds at least two periods and its
    period is the smallest possible.  Returns doc_id, n_words, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``: the words that no run
    contains after its first period, joined by blanks.

    A null text is empty: no runs, and an empty text remains.  Null and repeated doc_ids are kept,
    one row for each row of ``docs``.  Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            ids, texts, held, first = batch["doc_id"], [], 0, 0
            for nth, text in enumerate(batch["text"]):
                texts.append(text.as_buffer().to_pybytes().split())
                held += len(texts[-1])
                if held >= GROUP_WORDS or nth + 1 == len(ids):
                    found = runs_of_texts(texts, shortest)
                    yield pa.RecordBatch.from_arrays([
                        ids.slice(first, len(texts)), pa.array([len(t) for t in texts], pa.int64()),
                        pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found],
                                 pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                        pa.array([without_repeats(*pair).decode() for pair in zip(texts, found)], pa.string())],
                        ["doc_id", "n_words", "runs", "collapsed"])
                    texts, held, first = [], 0, nth + 1

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, its longest run (the first of equal
    ones; nulls without runs), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
