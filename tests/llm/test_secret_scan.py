"""Secrets found through the trigram index against trying every pattern on every text.
All credentials in these texts are made up for the test."""

import os
import re

import pytest
from helpers import collected, frame

from candela.llm.secret_scan import RULES, TrigramIndex, find_secrets, secret_report, trigram_query

MADE_UP = [
    "password = 'hunter22' and PassWd:abcdef",
    'api_key="k.e-y_1/2+3=" apikey: short1 token=tiny',
    "token = token=secret: abcdefgh",
    "AKIA" + "Q7" * 9 + " AKIASHORT xAKIA" + "Z" * 16,
    "id " + "0123456789abcdef" * 2 + " " + "f" * 23 + " " + "0" * 24,
    "-----BEGIN RSA PRIVATE KEY----- -----BEGIN PRIVATE KEY-----",
    "ghp_" + "a1B2" * 9 + " github_pat_" + "x" * 40 + " xoxb-" + "12345-" * 4 + " AIza" + "s" * 35,
    "sk_live_" + "4" * 24 + " rk_test_" + "b" * 16 + " eyJ" + "a" * 10 + ".eyJ" + "b" * 10 + ".sig",
    "https://user:pass@host/ é ü 密 token: geheim123 and ſecret: notasecret",
]


def each_pattern(text):
    found = [(m.start(), n, m.end(), r.kind) for n, r in enumerate(RULES) for m in re.finditer(r.pattern, text, re.ASCII)
             if len(m[r.part]) >= r.shortest]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_every_rule_is_found_once_indexed(spark):
    texts = [*MADE_UP, None, "", "nothing here", " ".join(MADE_UP) * 50, *MADE_UP]
    got = {r["doc_id"]: r["found"] for r in collected(find_secrets(frame(spark, enumerate(texts))))}
    assert {i: [tuple(s) for s in found] for i, found in got.items()} == {i: each_pattern(t or "") for i, t in enumerate(texts)}
    assert {s["kind"] for found in got.values() for s in found} == {r.kind for r in RULES}


def test_rows_without_id_and_no_rows(spark):
    rows = frame(spark, [(None, MADE_UP[0]), (3, MADE_UP[0]), (3, MADE_UP[0])])
    assert sorted(len(r["found"]) for r in collected(find_secrets(rows))) == [2, 2, 2]
    assert find_secrets(rows.where("false")).count() == 0


@pytest.mark.parametrize("pattern, texts, others", [
    ("(?i:pass(word|wd)|token)=x+", ["PASSWD=x", "a token=xx"], ["pass", "tok en", "word"]),
    ("ab?cd[ef]g+", ["acdegg", "ABCDFG"], ["abcxd", "cdxeg"]),
    ("(abc)+x*def", ["abcabcdef"], ["abc", "def"]),
    ("(foo[a-z]+|bar1)baz", ["fooxbaz", "bar1baz"], ["foo1", "baz"]),
])
def test_queries_hold_for_matching_texts(pattern, texts, others):
    query = trigram_query(pattern)
    index = TrigramIndex([query])
    index.fill([t.encode() for t in [*texts, *others]])
    assert index.matching(query) == list(range(len(texts)))


def test_patterns_without_mandatory_trigrams_try_every_text():
    for pattern in ("[0-9a-f]{24,}", "ab|cde", "(abc)?d", "(abc)*", "a.b.c"):
        assert trigram_query(pattern) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_of_a_folder(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    for r in collected(secret_report(spark, root)):
        found = each_pattern(texts[r["doc_id"]])
        assert r["spans"] == ",".join("%s:%d:%d" % s for s in found)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == k for s in found) for k in ("assign", "access", "hex")]
