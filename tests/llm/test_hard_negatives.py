"""Hard negatives against scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from voltframe.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, query string"


def all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    held = {i: (label, np.floor(np.array(x, np.float32).astype(float) * 256).astype(int)) for i, label, x, _ in rows
            if label is not None and x is not None and all(c is not None and np.isfinite(c) for c in x)}
    out = set()
    for a in [i for i in held if i % every == 0]:
        scores = sorted((-int(held[a][1] @ v), i, label == held[a][0]) for i, (label, v) in held.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [(n, i) for n, i, same in scores if not same and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:3], 1)}
    return out


def test_equal_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (6, 12))
    x = centres[rng.integers(0, 6, 900)] + rng.normal(0, 0.05, (900, 12))
    x[100:400] = x[100]  # one vector many times over, so most scores tie
    rows = [(i, int(rng.integers(0, 3)), v.tolist(), "other") for i, v in enumerate(x)]
    rows += [(1000, None, x[0].tolist(), ""), (1001, 1, None, ""), (1050, 1, [None] * 12, ""), (1100, 1, [float("nan")] * 12, ""),
             (1150, 2, [0.0] * 12, "")]
    for name, value in (("TREE_ROWS", 300), ("QUERY_ROWS", 20), ("LEAF_ROWS", 16), ("CELLS", 500)):
        monkeypatch.setattr(hard_negatives, name, value)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, 50)
    twice = hard_negatives.mine(vectors.unionByName(vectors), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in found.collect()}
    assert hard_negatives.mine(vectors.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_nodes_outside_the_window_are_skipped(monkeypatch):
    import pandas as pd

    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(0, 300, (40, 8)), 100, axis=0) + rng.normal(0, 1, (4000, 8))
    tree = hard_negatives.CoverTree(pd.DataFrame({"vec_id": range(4000), "label": 0, "v": list(x)}))
    visited = []
    visit = tree._visit
    monkeypatch.setattr(tree, "_visit", lambda held, *rest: (visited.append(len(held)), visit(held, *rest)))
    scores, _ = tree.search([x[0]], np.array([0]), np.array([0]), np.array([-np.inf]), np.array([np.inf]), True, 5)
    assert scores[0].tolist() == sorted(x[1:] @ x[0], reverse=True)[:5]
    assert sum(visited) < 2000


def test_a_leaf_is_visited_at_most_twice_whatever_the_queries(monkeypatch):
    import pandas as pd

    x = np.random.default_rng(3).integers(-200, 200, (3000, 16)).astype(float)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 64)
    tree = hard_negatives.CoverTree(pd.DataFrame({"vec_id": range(3000), "label": 0, "v": list(x)}))
    visits, visit = [], tree._visit
    monkeypatch.setattr(tree, "_visit", lambda held, *rest: (visits.append(held[0]), visit(held, *rest)))
    asked = np.arange(100)
    scores, _ = tree.search(list(x[:100]), asked, np.zeros(100, int), np.full(100, -np.inf), np.full(100, np.inf), True, 3)
    assert len(visits) <= 2 * len(tree.leaves)
    products = x[:100] @ x.T
    products[asked, asked] = -np.inf
    assert np.array_equal(scores, -np.sort(-products, axis=1)[:, :3])
