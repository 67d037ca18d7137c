import hashlib
import os
import random

import pytest
import tiktoken

from candela.llm import bpe
from helpers import collected, frame, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = {t: r for r, t in enumerate(bpe.read_ranks(RANKS))}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(9)
    signs = ["'s", "'LL", " ", "  ", "\n", "\t", "é", "é", "中文", "😀", " ", " ", "\x1c", "\x85", "12", "½", "_", "a", "Word", "&&&", "\0"]
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randrange(12))) for _ in range(3000)]
    return [None, "", " ", "a ", " a", "<|endoftext|>", "x" * 5000, " " * 3000 + "end", words(rng, 20_000), *mixed]


def test_ids_equal_the_library(spark, library):
    docs = list(enumerate(texts()))
    got = collected(bpe.decode(bpe.encode(frame(spark, docs), RANKS), RANKS))
    want = {i: library.encode_ordinary(t or "") for i, t in docs}
    assert {r["doc_id"]: r["ids"] for r in got} == want
    assert {r["doc_id"]: bytes(r["bytes"]) for r in got} == {i: (t or "").encode() for i, t in docs}


def test_perfect_hash_has_no_gap_or_clash():
    for n in (0, 1, 2, 5000):
        keys = [f"key {k}".encode() for k in range(n)]
        table = bpe.PerfectHash(keys)
        assert [table.find(k) for k in keys] == list(range(n)) and sorted(table.slots) == list(range(n))
        assert n == 0 or table.find(b"other") is None


def test_empty_table_and_repeated_rows(spark):
    assert bpe.decode(bpe.encode(frame(spark, []), RANKS), RANKS).count() == 0
    got = collected(bpe.encode(frame(spark, [(None, "a"), (1, "b"), (1, "b")]), RANKS))
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "None"]


def test_documents_table(spark, data_root, library):
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect():
        ids = library.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((r.text or "").encode())))
    assert sorted(map(tuple, bpe.encoding_report(spark, f"{data_root}/odd").collect())) == sorted(want)
