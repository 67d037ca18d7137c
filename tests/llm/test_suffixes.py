import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from candela.llm import suffixes
from helpers import collected, frame


def expected(docs, length, keep_first=False):
    data = sorted(((i, (t or "").encode()) for i, t in docs), key=lambda d: (d[0] is not None, d[0]))
    seen = Counter(t[k:k + length] for _, t in data for k in range(len(t) - length + 1))
    out = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, dtype=int)
        for k in range(len(t) - length + 1):
            part = t[k:k + length]
            if keep_first and seen[part] > 1:
                seen[part] = -1  # the first one stays, those after it go
            elif seen[part] > 1 or seen[part] < 0:
                gone[k] += 1
                gone[k + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = int(np.sum(np.diff(np.r_[False, gone].astype(int)) == 1))
        out.append((i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs, length, **more):
    return digests(suffixes.drop_repeated_strings(docs, length, **more))


def digests(kept):
    rows = collected(kept)
    return sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
                   for r in rows), key=str)


def made_up(seed):
    """Documents that share passages of many lengths, near the limit in particular."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(rng.choice([50, 58, 59, 60, 61, 62, 70, 100, 300])) for _ in range(12)]
    docs = [(k, "".join(rng.choice([text(rng.randrange(80)), rng.choice(passages)]) for _ in range(rng.randrange(9))))
            for k in range(150)]
    part = rng.choice(passages)
    return docs + [(200, None), (201, ""), (202, "z" * 59), (203, "y" * 60), (204, "x" * 61), (205, "ab" * 200),
                   (206, part[5:] + text(9) + part), (207, text(900)), (208, text(5) + docs[3][1]), (None, docs[3][1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_strings(spark, seed):
    docs = made_up(seed)
    assert found(frame(spark, docs), 60, batches=3) == expected(docs, 60)
    assert found(frame(spark, docs), 60, keep_first=True) == expected(docs, 60, keep_first=True)


@pytest.mark.parametrize("slab", [1 << 19, 97, 1000])
def test_each_string_is_in_one_run(monkeypatch, slab):
    monkeypatch.setattr(suffixes, "SLAB", slab)
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab") for _ in range(n)).encode() for n in (10, 60, 61, 700, 59, 3000)]
    seen = Counter()
    for buffer, pieces in suffixes.slabs(texts, 60):
        piece, low, count, _, _ = suffixes.runs(buffer, pieces, 60)
        for p, a, n in zip(piece, low, count):
            number, at, begin, _ = pieces[p]
            seen.update((number, a - begin + at + k) for k in range(n))
    assert seen == Counter((i, k) for i, t in enumerate(texts) for k in range(len(t) - 59))


def test_levels_merge_by_size(spark):
    index = suffixes.SuffixIndex(spark)
    sizes = []
    for cores in ([1, 2], [3, 3], [2, 4], [5], [6, 1]):
        index.add(spark.createDataFrame([(c,) for c in cores], "core long"))
        sizes.append([n for n, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert sorted(r.core for r in index.repeated().collect()) == [1, 2, 3]


def test_batches_added_later_equal_one_run(spark, scratch):
    docs = sorted(made_up(3), key=lambda d: -1 if d[0] is None else d[0])
    batches, got, levels = [docs[:60], docs[60:61], [], docs[61:110], docs[110:]], [], []
    for batch in batches:
        index = suffixes.StoredStrings(spark, scratch, 60)
        got += digests(index.drop_known(frame(spark, batch), batches=2))
        index.add(frame(spark, batch))
        levels.append([last - first + 1 for first, last, _ in index.levels()])
    assert sorted(got, key=str) == expected(docs, 60, keep_first=True)
    assert levels == [[1], [2], [2, 1], [4], [4, 1]]
    again = digests(index.drop_known(frame(spark, docs), batches=2))
    assert all(gone == size for _, size, gone, _, _ in again if size >= 60)


def test_an_unfinished_level_is_not_read(spark, scratch):
    index = suffixes.StoredStrings(spark, scratch, 60)
    index.add(frame(spark, [(1, "first text " * 9)]))
    os.makedirs(f"{index.folder}/level-0-1-stopped")
    assert [level[:2] for level in index.levels()] == [(0, 0)]
    index.add(frame(spark, [(2, "other text " * 9)]))
    assert [level[:2] for level in index.levels()] == [(0, 1)]


def test_empty_table_and_repeated_rows(spark):
    assert found(frame(spark, []), 60) == []
    docs = [(1, "same text " * 9), (1, "same text " * 9), (2, "short")]
    assert found(frame(spark, docs), 60) == expected(docs, 60)


def test_documents_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    got = suffixes.repeated_string_report(spark, f"{data_root}/odd").collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(docs, 400)
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in got if "\ufffd" not in r.text)
