import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm import packing
from helpers import collected, frame, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(TOKENIZER)
    t.encode_special_tokens = True
    return t


def check(got, docs, tokenizer, most, most_documents=None, most_attention=None):
    """Every document is there once, whole and in order, and no sequence exceeds its limits."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append((r["start"], r["piece"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    want = defaultdict(list)
    longest = min(most, math.isqrt(most_attention or most ** 2))
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        for k, at in enumerate(range(0, len(ids), longest)):
            part = ids[at:at + longest]
            want[i].append((at, k, len(part), zlib.crc32(part.tobytes())))
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted(p) for i, p in want.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= most and len(places) <= (most_documents or most)
        assert sum(n * n for _, n in places) <= (most_attention or most ** 2)
    return len(sequences)


def test_packs_all_documents(spark, tokenizer):
    rng = random.Random(4)
    # Made-up texts with odd white space, accents, control strings and one very long document.
    docs = [(0, None), (1, ""), (2, "a b\x1cc d \x85 e"), (3, "<|endoftext|> it's İ ΑΣ é ́x"),
            (4, "Same  text\n"), (5, "Same  text\n"), (6, words(rng, 3000))]
    docs += [(10 + k, words(rng, rng.randrange(1, 40))) for k in range(300)]
    got = collected(packing.pack(frame(spark, docs), TOKENIZER, max_tokens=64))
    count = check(got, docs, tokenizer, 64)
    assert count <= 1.02 * sum(r["length"] for r in got) / 64 + 1


def test_word_by_word_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(4)
    signs = [chr(c) for c in range(0x21, 0x180)] + [*"  \n''ééßßΣςİſ日१", "e\u0301", "\u212a", "'LL", "l'été"]
    found = packing.WordIds(tokenizer.to_str())
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
        assert found.encode(text) == packing.packed_ids(tokenizer.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_keeps_all_capacities(spark, tokenizer, rule):
    rng = random.Random(6)
    docs = [(k, words(rng, rng.randrange(1, 25))) for k in range(200)]
    got = packing.pack(frame(spark, docs), TOKENIZER, max_tokens=64, max_documents=4, max_attention=2500,
                       weights=(1, 0.3, 0.3), rule=rule)
    check(collected(got), docs, tokenizer, 64, 4, 2500)


def test_empty_table_and_repeated_rows(spark):
    assert packing.pack(frame(spark, []), TOKENIZER).count() == 0
    got = collected(packing.pack(frame(spark, [(2 ** 60 + 1, "a"), (2 ** 60 + 1, "a"), (None, "b")]), TOKENIZER))
    assert sorted(str(r["doc_id"]) for r in got) == [str(2 ** 60 + 1)] * 2 + ["None"]
    assert sorted(r["offset"] for r in got) == [0, 2, 4]


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(8)
    counts = {n: rng.randrange(1, 60) for n in rng.sample(range(1, 101), 40)}
    room = []
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            fits = [k for k, r in enumerate(room) if r >= n]
            if fits:
                room[min(fits, key=lambda k: room[k])] -= n
            else:
                room.append(100 - n)
    rows = packing.plan(counts, 100, 100, 10_000)
    assert len({s + k // each for (n, first, each, s, _), last in zip(rows, [*rows[1:], [0]])
                for k in range((last[1] if last[0] == n else counts[n]) - first)}) == len(room)


def test_documents_table(spark, data_root, tokenizer):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    got = collected(packing.packed_documents(spark, f"{data_root}/odd"))
    count = check(got, docs, tokenizer, 2048)
    assert count <= -(-sum(r["length"] for r in got) // 2048) + 1


def test_weighing_all_capacities_costs_no_sequences():
    rng = np.random.default_rng(4)
    for lengths in (np.clip(rng.lognormal(6, 1, 20_000), 1, 2048).astype(int), rng.integers(1, 2049, 20_000)):
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        by_tokens, by_all = (len(sequences(counts, packing.plan(counts, 2048, 2048, 2048 ** 2, w))) for w in ((1, 0, 0), packing.WEIGHTS))
        assert by_all <= by_tokens


def sequences(counts, rows):
    """The sequences that a plan uses."""
    used, rows = set(), rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    for (length, first, each, sequence, _), after in zip(rows, [*rows[1:], None]):
        last = after[1] if after is not None and after[0] == length else counts[length]
        used.update(range(sequence, sequence - (first - last) // each))
    return used
