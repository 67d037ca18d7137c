import random
from collections import Counter

import pytest

import corpus_pipeline
from helpers import words


@pytest.fixture
def tables(spark, scratch):
    """Made-up documents with a copy, a near copy, a shared passage, shouted text, and odd rows."""
    rng = random.Random(2)
    text = lambda n: words(rng, n)
    long, passage = text(3000), text(150)
    docs = [(k, text(200) if k % 4 else " ".join(w.upper() + "!!" for w in text(200).split())) for k in range(400)]
    docs += [(1000, long), (1001, long + "\n"), (1002, long.replace("w7 ", "w8 ", 1)),
             (1003, text(99) + passage + "é"), (1004, passage + text(99)), (1005, None), (1006, ""), (None, text(50)), (3, docs[3][1])]
    columns = "doc_id long, text string, lang string, source string, n_chars long, text_hash int"
    spark.createDataFrame([(i, t, None, "s", 1, 1) for i, t in docs], columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch


def test_stages(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for k, (name, function) in enumerate(corpus_pipeline.STAGES):
        function(spark, docs, tables).write.parquet(f"{tables}/{k}")
        docs = spark.read.parquet(f"{tables}/{k}")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert k == 4 or docs.columns == corpus_pipeline.COLUMNS
    quality, exact, near, passages, packed = kept
    assert sum(i is not None and i < 400 and i % 4 == 0 for i in quality) <= 5
    assert {1000, 1001, 1002, 1003, 1004} <= set(quality)
    assert {1000, 1001, 1002} & set(exact) == {1001, 1002} and {1001, 1002} & set(near) == {1001}
    assert Counter(passages) == Counter(near) and set(packed) == set(near) and near.count(3) == 1 and None in near
    texts = {r.doc_id: r for r in spark.read.parquet(f"{tables}/3").collect()}
    assert all(r.n_chars == len(r.text) for r in texts.values())
    shared = [len(texts[i].text) < 600 for i in (1003, 1004)]
    assert shared == [False, True]  # the first copy of a passage stays


def test_repeated_rows_and_null_ids_stay_once(spark, scratch):
    # Made-up documents: one row three times, two without an id, and one id with two texts.
    rng = random.Random(5)
    a, b, c, d, e = (words(rng, 200) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, c), (2, d), (2, e), (None, d)]
    made = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    made.repartition(3).write.parquet(f"{scratch}/0")
    for first in (made, spark.read.parquet(f"{scratch}/0")):
        docs = first
        for name, function in corpus_pipeline.STAGES[1:4]:
            docs = function(spark, docs, scratch)
            assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, a), (0, b), (0, c), (2, d), (2, e)]), name


def test_only_divided_characters_leave_with_a_passage(spark, scratch):
    # Made-up texts, one with a replacement character of its own; é and è share their first byte.
    passage = words(random.Random(6), 150)
    docs = spark.createDataFrame([(1, f"x\ufffdA{passage}é1", None, "s", 1), (2, f"yB{passage}è2", None, "s", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, scratch)
    first = docs.first().text
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: (first, len(first)), 2: ("yB2", 3)}


def test_passages_of_fifty_words_stay_once(spark, scratch):
    # Made-up texts: passages of 55 short words, each in three documents, and texts that share nothing.
    rng = random.Random(8)
    passages = [words(rng, 75) for _ in range(20)]
    docs = [(k, f"{words(rng, 80)} {passages[k % 20]} {words(rng, 40)}") for k in range(60)]
    docs += [(100 + k, words(rng, 150)) for k in range(40)]
    made = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in docs],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, made, scratch).collect()}
    assert all(left[i] == text for i, text in docs if i < 20 or i >= 100)
    for i in range(20, 60):
        assert passages[i % 20] not in left[i] and len(left[i]) < len(docs[i][1]) - 240


def test_run_and_empty_tables(spark, tables, scratch):
    assert corpus_pipeline.run(spark, tables).count() > 250
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
