import hashlib
import re
import string
from collections import Counter

from candela.llm.lines import common_line_report, drop_common_lines
from helpers import collected, frame

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, least):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    found = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if found[key(x)] < least]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_drops_lines_of_many_documents(spark):
    # Made-up texts: case, blanks, non-ASCII capitals, repeats within one document, repeated and null rows.
    rows = [(1, "Menu\nalpha\n menu \t"), (2, "MENU\r\nbeta\nÉtat"), (3, "menu\nétat\n\nétat"), (4, None), (5, ""),
            (6, "own\nown\nown"), (7, "état\nx"), (7, "menu"), (8, "état"), (8, "état"), (None, "menu\nz"), (9, "\n\n"),
            (10, "line\n" * 3000 + "menu\nend")]
    got = drop_common_lines(frame(spark, rows), min_documents=3)
    assert order((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in collected(got)) == order(expected(rows, 3))


def test_empty_table(spark):
    assert drop_common_lines(frame(spark, [])).count() == 0


def test_documents_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in expected(docs, 10)]
    got = [tuple(r) for r in common_line_report(spark, f"{data_root}/odd").collect()]
    assert sorted(got) == sorted(want)
    assert any(r[2] for r in got)
