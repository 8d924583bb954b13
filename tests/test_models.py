"""Learners and model selection: closed forms, exact round trips, held-out accuracy and brute-force curves."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.models import data
from voltframe.plans import hourly, modeling

FEATURES, LABEL = hourly.FEATURES, hourly.LABEL


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_ridge_matches_closed_form(spark, folder):
    st = data.split_table(spark, folder).select("area_code", "ts", "split", LABEL, *FEATURES).toPandas()
    fit, test = st[st.split != "test"], st[st.split == "test"]
    x = fit[FEATURES].to_numpy(float)
    m, s = x.mean(axis=0), x.std(axis=0)
    s[s == 0] = 1.0
    z, y = (x - m) / s, fit[LABEL].to_numpy(float)
    zc, yc = z - z.mean(axis=0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + np.eye(len(FEATURES)), zc.T @ yc)
    b = y.mean() - z.mean(axis=0) @ w
    want = dict(zip(zip(test.area_code, test.ts), b + ((test[FEATURES].to_numpy(float) - m) / s) @ w))

    got = {(r.area_code, r.ts): r.pred for r in modeling.ridge_price_model(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6)


def test_model_round_trip_is_exact(spark, folder):
    rows = modeling.model_round_trip(spark, folder).collect()
    assert rows and all(r.pred_saved == r.pred_loaded for r in rows)
    assert list(rows[0].feature_names) == FEATURES


def _mae(df, pred):
    return df.agg(F.avg(F.abs(F.col(LABEL) - F.col(pred)))).first()[0]


def test_learners_beat_the_mean_baseline_on_held_out_hours(spark, folder):
    baseline = modeling.baseline_mean_mae(spark, folder).agg(
        F.sum(F.col("mae") * F.col("test_rows")) / F.sum("test_rows")).first()[0]
    blend = modeling.ensemble_mean(spark, folder).cache()
    for pred in ["pred_boosted", "pred_leaf", "pred_kernel", "pred"]:
        assert _mae(blend, pred) < baseline, pred
    assert _mae(modeling.ridge_price_model(spark, folder), "pred") < baseline


def test_ensemble_is_the_plain_mean(spark, folder):
    for r in modeling.ensemble_mean(spark, folder).collect():
        assert r.pred == pytest.approx((r.pred_boosted + r.pred_leaf + r.pred_kernel) / 3)
        assert r.abs_error == pytest.approx(abs(r.price - r.pred))


# Validation curves made up for the test: learner, trial, round, loss; with ties and a stall.
CURVES = [("a", 1, r, v) for r, v in enumerate([5.0, 4.0, 4.0, 3.0, 3.5, 3.6, 3.7, 3.8, 3.9], 1)] + \
         [("a", 2, r, v) for r, v in enumerate([6.0, 2.0, 2.5, 2.5], 1)] + \
         [("b", 1, r, v) for r, v in enumerate([1.0], 1)]
