"""Periodic runs against a search over all periods, on made-up texts."""

import random

from helpers import collected, frame

from candela.llm.periods import collapse_periodic_runs, periodic_run_report, runs_of_texts


def all_runs(words, shortest):
    """Every stretch that keeps some period, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(shortest, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repeating(rng):
    """A few words, often with a part that repeats."""
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.choice([0, 1, 5, 30, 80]))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 7)
        words = words[:start] + (words[start:start + period] * 30)[:rng.randint(1, 70)] + words[:3]
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        texts, shortest = [repeating(rng) for _ in range(rng.randint(1, 5))], rng.choice([2, 5, 12])
        assert runs_of_texts(texts, shortest) == [all_runs(t, shortest) for t in texts]


def test_one_word_repeated_many_times():
    assert runs_of_texts([[b"a"] * 50_000], 12) == [[(0, 50_000, 1)]]


def test_texts_keep_the_first_period(spark):
    again = "one two three " * 4
    rows = [(1, again), (1, again), (2, None), (3, ""), (None, "x\x0by z " * 7), (5, "la " * 11), (6, "la " * 12)]
    got = sorted(collected(collapse_periodic_runs(frame(spark, rows))), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got] == [
        (1, 12, [(0, 12, 3)], "one two three"), (1, 12, [(0, 12, 3)], "one two three"), (2, 0, [], ""), (3, 0, [], ""),
        (5, 11, [], " ".join(["la"] * 11)), (6, 12, [(0, 12, 1)], "la"), (None, 14, [(0, 14, 2)], "x y z")]


def test_report_names_the_longest_run(spark):
    text = "a " * 12 + "b " + "c d " * 6 + "e"
    (row,) = collected(periodic_run_report(frame(spark, [(4, text)])))
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 0, 12, 1, 12000)
    (row,) = collected(periodic_run_report(frame(spark, [(4, None)])))
    assert (row["n_runs"], row["start"], row["exponent_milli"]) == (0, None, None)
    assert not periodic_run_report(frame(spark, [(4, "x")]).where("false")).count()
