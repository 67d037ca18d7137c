"""Finds credentials in texts with many patterns, most of which are tried on few texts only.

From each pattern's syntax tree follows what a matching text must contain: strings of
which one must occur, and so the trigrams that each of them is made of.  A task keeps an inverted
index of these trigrams for its texts, intersects their postings, and tries a pattern only on the texts
that remain.  Patterns without a mandatory trigram are tried on every text.

The index covers only trigrams that some pattern asks for, and lives as long as the
task needs it: a scan reads every text once anyway, and nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import documents
from candela.session import ship_package

#: Bytes of text that share an index.
SEGMENT = 1 << 22
#: Strings that stand for one part of a pattern; a part with more is not followed.
MANY = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its group ``part`` must be at least."""

    kind: str
    pattern: str
    part: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"(?:gh[opsur]|github_pat)_[A-Za-z0-9_]{30,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("address_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)


def _choices(members) -> set[str] | None:
    """The characters of a class, in lower case, if they are few."""
    found = set()
    for kind, value in members:
        if kind is op.LITERAL:
            found.add(chr(value).lower())
        elif kind is op.RANGE and value[1] - value[0] < MANY:
            found.update(chr(c).lower() for c in range(value[0], value[1] + 1))
        else:
            return None
    return found if len(found) <= 4 else None


def _part(kind, value) -> tuple[set[str] | None, list[set[str]]]:
    """What one node of the syntax tree demands: all strings that it can match,
    if they are few, and otherwise sets of strings of which one each must occur."""
    if kind is op.LITERAL:
        return {chr(value).lower()}, []
    if kind is op.IN:
        return _choices(value), []
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, []
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        exact, demands = zip(*map(_sequence, value[1]))
        if None not in exact and len(set().union(*exact)) <= MANY:
            return set().union(*exact), []
        # One of each branch's demands holds, so one of the strings of all of them occurs.
        one = [min([e] if e else d, key=len, default=None) for e, d in zip(exact, demands)]
        return None, [set().union(*one)] if None not in one else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, body = value
        exact, demands = _sequence(body)
        if exact is not None and (least, most) == (0, 1):
            return exact | {""}, []
        if exact is not None and least:
            return None, [exact]
        return None, demands if least else []
    return None, []


def _sequence(tree) -> tuple[set[str] | None, list[set[str]]]:
    whole, demands, here = True, [], {""}
    for kind, value in tree:
        exact, more = _part(kind, value)
        if exact is not None and len(here) * len(exact) <= MANY:
            here = {a + b for a, b in product(here, exact)}
            continue
        whole = False
        demands += [here, *more]
        here = {""} if exact is None else exact
    return (here, []) if whole else (None, [*demands, here])


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What every text that ``pattern`` matches has in its lower-case form: of each inner
    list, all trigrams of at least one set.  Empty if nothing is mandatory."""
    exact, demands = _sequence(_parser.parse(pattern, re.ASCII))
    query = []
    for strings in [exact] if exact is not None else demands:
        strings = [s.encode() for s in strings]
        if strings and min(map(len, strings)) >= 3:
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings])
    return query


class TrigramIndex:
    """Which of some texts contain each of the trigrams in ``queries``."""

    def __init__(self, queries):
        self.names = {t: n for n, t in enumerate(sorted({t for q in queries for any_of in q for all_of in any_of for t in all_of}))}
        self.wanted = np.full(1 << 24, -1, dtype=np.int16)
        for trigram, name in self.names.items():
            self.wanted[int.from_bytes(trigram)] = name
        self.texts, self.postings = 0, {}

    def fill(self, texts: list[bytes]) -> None:
        """Replaces the indexed texts."""
        self.texts = len(texts)
        data = np.frombuffer(b"\0".join(texts).lower() + b"\0\0\0", dtype=np.uint8).astype(np.int32)
        name = self.wanted[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(name >= 0)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        text = np.searchsorted(starts, at, side="right") - 1
        name, text = np.divmod(np.unique(name[at].astype(np.int64) * len(texts) + text), len(texts))
        self.postings = dict(zip(self.names.values(), np.split(text, np.searchsorted(name, range(1, len(self.names))))))

    def matching(self, query) -> list[int]:
        """The texts that fulfil a query."""
        found = np.ones(self.texts, dtype=bool)
        for any_of in query:
            one = np.zeros(self.texts, dtype=bool)
            for all_of in any_of:
                count = np.zeros(self.texts, dtype=np.int32)
                for trigram in all_of:
                    count[self.postings[self.names[trigram]]] += 1
                one |= count == len(all_of)
            found &= one
        return np.flatnonzero(found).tolist()


def _segments(texts: list[bytes]):
    """Neighbouring texts of about SEGMENT bytes: number of the first, texts."""
    first, size = 0, 0
    for nth, text in enumerate(texts, 1):
        size += len(text)
        if size >= SEGMENT or nth == len(texts):
            yield first, texts[first:nth]
            first, size = nth, 0


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Where the texts of ``docs`` match ``rules``: doc_id and ``found``, an array of
    kind, start and end in code points, end exclusive, sorted by start, then in the order of the rules.

    Matches of one rule don't overlap and are taken from left to right; those of different
    rules may.  A null text is empty and has no matches.  Null and repeated doc_ids are kept, one row for each
    row of ``docs``.  Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex(queries)
        for batch in batches:
            texts, found = [t.as_buffer().to_pybytes() for t in batch["text"]], []
            for _, segment in _segments(texts):
                index.fill(segment)
                spans, decoded = [[] for _ in segment], {}
                for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                    for nth in index.matching(query):
                        if nth not in decoded:
                            decoded[nth] = segment[nth].decode()
                        spans[nth] += [(m.start(), order, m.end()) for m in pattern.finditer(decoded[nth])
                                       if m.end(rule.part) - m.start(rule.part) >= rule.shortest]
                found += [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(s)]
                          for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, found array<struct<kind:string,start:bigint,end:bigint>>")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the folder, how many assigned passwords, access keys and long
    hexadecimal numbers it holds, a digest of where they are, and the places of secrets of all kinds."""
    main = ("assign", "access", "hex")

    def places(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(documents(spark, root)).select(
        "doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in main],
        F.sha2(places(F.filter("found", lambda s: s["kind"].isin(*main))), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"))
