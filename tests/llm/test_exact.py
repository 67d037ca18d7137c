import hashlib
import random
import re
from collections import defaultdict

from candela.llm.exact import exact_group_report, exact_groups
from helpers import collected, frame


def expected(rows):
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, t in rows:
        groups[plain(t)].append((-len(t or ""), i))
    return [(i, min(groups[plain(t)])[1], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
            for i, t in rows]


def test_groups_of_equal_texts(spark):
    rng = random.Random(3)
    long = "".join(rng.choice("abé ") for _ in range(900))
    rows = [(k, t) for k, t in enumerate([
        "a b", "ab", "a\tb\n", "", None, " ", "é", "e", long, long + " ", long + "x", "x" + long, long[:64], long * 9,
        long * 9 + "\n", long * 8, "aaaa" * 100, "aaaa" * 101, "aaaa" * 100])]
    rows += [(100 + k, "hot " + "copy " * 5) for k in range(300)]
    got = collected(exact_groups(frame(spark, rows), block_chars=16))
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == sorted(expected(rows))
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_repeated_rows_keep_one(spark):
    got = collected(exact_groups(frame(spark, [(1, "same"), (1, "same"), (1, "other"), (None, "same")])))
    assert sorted((r["group_size"], r["kept"]) for r in got) == [(1, True), (3, False), (3, False), (3, True)]


def test_empty_table(spark):
    assert exact_groups(frame(spark, [])).count() == 0


def test_documents_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    got = exact_group_report(spark, f"{data_root}/odd").select("doc_id", "keep_id", "group_size", "text_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs))
