"""Periodic runs against a search of every period from every word."""

import random

import numpy as np

from voltframe.llm import periodic


def every_run(words: list) -> list[tuple]:
    n, runs = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(6, 4 * p):
                runs.setdefault((i, j - i + p), p)
            i = max(j, i) + 1
    return sorted((start, length, p) for (start, length), p in runs.items())


def repetitive(rng: random.Random) -> list[int]:
    n, letters = rng.choice([0, 1, 5, 6, 7, 20, 80, 200]), rng.choice([1, 2, 3, 5])
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 8 and rng.random() < 0.6:
        a = rng.randrange(n)
        p = 1 + (n - a) // rng.randint(3, 10)
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 6))]
        found = periodic.find_runs([np.array(t, np.int64) for t in texts])
        assert [list(map(tuple, f.tolist())) for f in found] == list(map(every_run, texts))


def test_collapsed_texts_keep_the_first_period(spark, nothing):
    rows = [(1, "go a b a b a b a b stop"), (2, "x " * 7), (3, None), (4, ""), (5, "one two three"), (5, "one two three"),
            (None, "y\ty\ny y  y y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(1, 8, 2)], "go a b stop"), (2, [(0, 7, 1)], "x"), (3, [], ""), (4, [], ""), (5, [], "one two three"),
        (5, [], "one two three"), (None, [(0, 6, 1)], "y")], key=str)
    assert periodic.periodic_runs(nothing).count() == 0
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic.run_digests(docs).collect()}
    assert best[1] == (1, 1, 8, 2, 4000) and best[3] == (0, None, None, None, None)
