import random

from pyspark.sql import functions as F

from candela.llm.quality import quality_report, quality_scores
from helpers import collected, frame, words


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_tells_good_from_bad(spark):
    rng = random.Random(1)
    # Made-up texts: prose-like words against shouted ones.
    pool = ["".join(rng.choice(["ba", "ne", "tor", "lis", "um"]) for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    text = lambda: words(rng, 60, pool)
    docs = [(k, text() if k % 3 else " ".join(w.upper() + "!!" for w in text().split())) for k in range(600)]
    docs += [(1000, None), (1001, ""), (1002, docs[1][1] * 200), (None, docs[1][1]), (0, docs[0][1])]
    known = labels(spark, [(k, int(k % 3 > 0)) for k in range(300)] + [(5, None), (None, 1), (9999, 0)])
    got = collected(quality_scores(frame(spark, docs), known))
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    wrong = [r for r in got if r["doc_id"] is not None and 300 <= r["doc_id"] < 600 and r["predicted"] != (r["doc_id"] % 3 > 0)]
    assert len(wrong) <= 3
    assert {r["predicted"] for r in got if r["doc_id"] in (None, 1002)} == {1}


def test_without_labels_of_both_kinds(spark):
    docs = frame(spark, [(1, "a"), (2, None)])
    assert {r["score"] for r in collected(quality_scores(docs, labels(spark, [])))} == {0.5}
    assert {r["score"] for r in collected(quality_scores(docs, labels(spark, [(1, 1)])))} == {1.0}
    assert quality_scores(frame(spark, []), labels(spark, [(1, 1)])).count() == 0


def test_held_out_accuracy(spark, data_root):
    scores = quality_report(spark, f"{data_root}/sf0.1")
    known = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = scores.where("held_out").join(known, "doc_id").select("score", "predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.96 * len(rows)
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    better = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert better >= 0.98
