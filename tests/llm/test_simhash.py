import itertools
import random
import re

import xxhash

from candela.llm import simhash
from candela.llm.graph import smallest_reachable
from candela.llm.simhash import near_duplicate_report, near_duplicates
from helpers import collected, frame, words


def plain_print(text, n=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(found[k:k + n]) for k in range(len(found) - n + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest reachable id of every id, by comparing all pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    pairs = [(i, j) for (i, a), (j, b) in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= distance]
    while changed:
        changed = False
        for i, j in pairs:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return root


def check(got, docs, distance=2):
    prints = [(i, plain_print(t)) for i, t in docs]
    root = components(prints, distance)
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == sorted(
        (i, f"{p:016x}", root[i]) for i, p in prints)


def test_masks_avoid_every_pair_of_bits():
    for distance in (0, 2):
        found = simhash.masks(distance)
        for bits in itertools.combinations(range(64), distance):
            assert any(not any(m >> b & 1 for b in bits) for m in found)


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    base = words(rng, 900).split()
    docs = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "É é A"), (6, words(rng, 50))]
    for k in range(60):  # near copies of one text: a few words changed
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = "changed"
        docs.append((10 + k, " ".join(copy)))
    got = collected(near_duplicates(frame(spark, docs)))
    check(got, docs)
    assert len({r["fingerprint"] for r in got if r["doc_id"] >= 10}) > 3


def test_links_follow_bit_distance(spark):
    rng = random.Random(5)
    prints = [(0, 0)]
    for k in range(1, 400):  # chains of small changes, with jumps
        value = rng.choice(prints)[1] if k % 9 else rng.getrandbits(64)
        for _ in range(rng.randrange(4)):
            value ^= 1 << rng.randrange(64)
        prints.append((k, value))
    prints = [(k, p) for p, k in {p: k for k, p in reversed(prints)}.items()]
    rows = spark.createDataFrame([(simhash._signed(p), k) for k, p in prints], "print long, node long")
    got = {r.a: r.b for r in smallest_reachable(spark, simhash._links(rows, 2)).collect()}
    want = components(prints, 2)
    assert {k: got.get(k, k) for k, _ in prints} == want


def test_long_chain(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 300)
    links = [(max(p), min(p)) for p in zip(names, names[1:])]
    got = smallest_reachable(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.a, r.b) for r in got} == {(n, min(names)) for n in names if n != min(names)}


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    got = collected(near_duplicates(frame(spark, [(4, "a b c d"), (4, "a b c d"), (None, "a b c d")])))
    assert [r["component_id"] for r in got] == [4, 4, 4]


def test_documents_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    check(collected(near_duplicate_report(spark, f"{data_root}/odd")), docs)
