"""Boosted trees, the kernel learner and the search, on rows made up for the test."""

import numpy as np
import pytest
from pyspark import TaskContext

from voltframe.models import fitted, kernel, lockstep, trees

WIDTH = 6


def block(n: int = 400, seed: int = 0) -> lockstep.Rows:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, WIDTH))
    y = np.sin(2 * x[:, 0]) + x[:, 1] * x[:, 2] / 2 + rng.normal(0, 0.1, n)
    return lockstep.Rows(x, (y - y.mean()) / y.std(), np.arange(n) % 4 == 0, rng.integers(0, 2 ** 63, n).astype(np.uint64))


def boosted(rows: lockstep.Rows, rounds: int, before: dict | None = None, patience: int = 50, **params) -> dict:
    edges = [np.unique(np.quantile(rows.x[~rows.held, k], np.arange(1, 32) / 32)).tolist() for k in range(WIDTH)]
    fit = {"params": fitted.LEAF_BUDGET_PARAMS | params, "edges": edges, "rounds": rounds, "patience": patience,
           "trees": before["trees"] if before else [], "errors": before["errors"] if before else []}
    return lockstep.advance([trees.boost(rows, fit)], lambda sums: sums)[0]


def leaves(tree: dict) -> int:
    return sum(c < 0 for c in tree["input"])


def test_trees_use_up_their_leaves_and_predict_held_rows():
    rows = block(1600)
    for budget in (20, 45):
        model = boosted(rows, 60, leaves=budget)
        assert {leaves(t) for t in model["trees"]} == {budget}
        error = np.abs(rows.y - trees.predict(model["trees"], rows.x))[rows.held].mean()
        assert error == pytest.approx(model["errors"][-1]) and error < 0.6 * np.abs(rows.y[rows.held]).mean()


def test_a_tree_takes_about_as_many_questions_as_it_is_deep():
    rows = block(1600)
    edges = [np.unique(np.quantile(rows.x[:, k], np.arange(1, 32) / 32)).tolist() for k in range(WIDTH)]
    fit = {"params": fitted.BOOSTED_PARAMS, "edges": edges, "rounds": 10, "patience": 50, "trees": [], "errors": []}
    asked = []
    model = lockstep.advance([trees.boost(rows, fit)], lambda sums: asked.append(1) or sums)[0]
    assert sum(map(leaves, model["trees"])) > 250
    assert len(asked) <= 10 * (fitted.BOOSTED_PARAMS["depth"] + 1) + 1


def test_leaves_at_the_depth_limit_are_asked_for_totals_only():
    rows = block(1600)
    edges = [np.unique(np.quantile(rows.x[:, k], np.arange(1, 32) / 32)).tolist() for k in range(WIDTH)]
    params = fitted.BOOSTED_PARAMS | {"depth": 3, "leaves": 8, "row_share": 1.1}
    fit = {"params": params, "edges": edges, "rounds": 10, "patience": 50, "trees": [], "errors": []}
    asked = []
    model = lockstep.advance([trees.boost(rows, fit)], lambda sums: asked.append(sums.size) or sums)[0]
    assert max(map(leaves, model["trees"])) == 8 and len(asked) == 10 * 4 + 1
    assert max(asked[3::4]) <= 4 * 3 * trees.BINS
    x, y = rows.x[~rows.held], rows.y[~rows.held]
    first, weight = trees.predict(model["trees"][:1], x), 1 / np.sqrt(y * y + trees.SMOOTH ** 2)
    for value in np.unique(first):
        own = first == value
        assert value == pytest.approx(params["rate"] * (y * weight)[own].sum() / (weight[own].sum() + params["l2"]))


def test_the_first_split_is_the_best_of_all():
    rows = block(80)
    model = boosted(rows, 1, leaves=2, row_share=1.1, column_share=1.0, l1=0.0, l2=0.5, least_rows=5)
    fitted_rows = ~rows.held
    x, y = rows.x[fitted_rows], rows.y[fitted_rows]
    weight = 1 / np.sqrt(y * y + trees.SMOOTH ** 2)
    worth = lambda part: (y * weight)[part].sum() ** 2 / (weight[part].sum() + 0.5)
    gains = {(k, cut): worth(x[:, k] <= cut) + worth(x[:, k] > cut)
             for k in range(WIDTH) for cut in np.unique(np.quantile(x[:, k], np.arange(1, 32) / 32))
             if 5 <= (x[:, k] <= cut).sum() <= len(x) - 5}
    tree = model["trees"][0]
    assert gains[tree["input"][0], tree["cut"][0]] == pytest.approx(max(gains.values()))


def test_a_resumed_fit_equals_one_in_one_go_and_stops_at_the_stall():
    rows = block()
    whole, first = boosted(rows, 20), boosted(rows, 8)
    later = boosted(rows, 12, first)
    assert first["errors"] + later["errors"] == pytest.approx(whole["errors"])
    stalled = boosted(rows, 200, patience=5, rate=0.5)
    assert len(stalled["errors"]) == len(stalled["trees"]) < 200
    assert len(stalled["errors"]) - 1 - int(np.argmin(stalled["errors"])) == 5


def test_many_tasks_fit_the_same_model_as_one(spark, scratch):
    rows = block(300)
    data = [(x.tolist(), float(y), bool(h), int(m)) for x, y, h, m in zip(rows.x, rows.y, rows.held, rows.mixed)]
    path = str(scratch / "rows")
    spark.createDataFrame(data, "x array<double>, y double, held boolean, mixed long").write.parquet(path)
    table = spark.read.parquet(path)
    fits = [{"params": fitted.LEAF_BUDGET_PARAMS | {"leaves": n}, "edges": fitted.bin_edges(table, WIDTH), "trees": [],
             "errors": [], "rounds": 4, "patience": 9} for n in (5, 9)]
    one, three = (lockstep.run(table, WIDTH, trees.boost, fits, block_rows=n) for n in (1000, 100))
    for a, b in zip(one, three):
        assert a["errors"] == pytest.approx(b["errors"])
        assert [t["input"] for t in a["trees"]] == [t["input"] for t in b["trees"]]


def test_fits_that_need_no_exchange_run_side_by_side(spark):
    def start(rows, fit):
        yield np.zeros(1)
        return [fit["n"], len(rows.y), TaskContext.get().taskAttemptId()]

    table = spark.createDataFrame([([0.5], 1.0, False, n) for n in range(9)], "x array<double>, y double, held boolean, mixed long")
    found = lockstep.run(table, 1, start, [{"n": n} for n in range(4)])
    assert [f[:2] for f in found] == [[n, 9] for n in range(4)] and len({f[2] for f in found}) == 4


def test_the_kernel_learner_reaches_the_exact_optimum():
    """With every row as a landmark, its loss meets the lower bound that a solver of the dual problem gives."""
    rows = block(90)
    rows.held[:] = False
    p, gram = {"c": 1.0, "epsilon": 0.1, "gamma": 0.1}, kernel.kernel(rows.x, rows.x, 0.1)
    found = lockstep.advance([kernel.regress(rows, {"params": p, "landmarks": rows.x.tolist(), "steps": 500})], lambda s: s)[0]
    w = np.array(found["weights"])
    loss = w @ gram @ w / 2 + p["c"] * np.maximum(np.abs(rows.y - gram @ w) - p["epsilon"], 0).sum()
    dual = np.zeros(len(w))
    for _ in range(2000):
        for i in range(len(w)):
            rest = rows.y[i] - gram[i] @ dual + gram[i, i] * dual[i]
            dual[i] = np.clip(np.sign(rest) * max(abs(rest) - p["epsilon"], 0) / gram[i, i], -p["c"], p["c"])
    bound = rows.y @ dual - p["epsilon"] * np.abs(dual).sum() - dual @ gram @ dual / 2
    assert bound - 1e-6 <= loss <= bound * 1.01
