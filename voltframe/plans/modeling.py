"""Model jobs: baselines, the ridge, boosted and kernel learners, and their comparison.

All learners are fitted once per input folder on train plus validation
rows and saved under the shared checkpoint folder; later jobs on the same
input load the saved pipeline instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe import session
from voltframe.models import data, evaluate, fitted, kernel, lockstep, ridge, scaling
from voltframe.models.data import FEATURES, LABEL
from voltframe.models.fitted import PriceModel
from voltframe.plans import inference

KEYS = ["area_code", "ts"]


def baseline_mean_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: test rows predicted by the area's train mean price."""
    b = evaluate.baseline_mean(data.split_table(spark, folder), LABEL, ["area_code"])
    return b.groupBy("area_code").agg(
        F.first("train_mean").alias("train_mean"), F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col(LABEL) - F.col("train_mean"))).alias("mae"))


def persistence_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: test rows predicted by the price 24 rows earlier."""
    test = data.split_table(spark, folder).where(F.col("split") == "test")
    return test.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col(LABEL) - F.col("price_lag_24"))).alias("mae"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the 19 features with statistics of all areas' train and validation rows."""
    st = data.split_table(spark, folder)
    stats = scaling.fit_statistics(data.fitting_rows(st), FEATURES)
    return st.select(*KEYS, *scaling.z_columns(stats, FEATURES))


def ridge_model(spark: SparkSession, folder: str) -> PipelineModel:
    path = data.model_path(spark, folder, "ridge")
    return data.fit_or_load(spark, path, lambda: ridge.fit_ridge(
        data.fitting_rows(data.split_table(spark, folder)), FEATURES, LABEL, 1.0))


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return data.split_table(spark, folder).where(F.col("split") == "test")


def ridge_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge predictions and residuals on the test hours."""
    p = ridge_model(spark, folder).transform(test_rows(spark, folder))
    return p.select(*KEYS, LABEL, "pred", (F.col(LABEL) - F.col("pred")).alias("residual"))


def baseline_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, persistence and ridge models ranked by pooled test MAE."""
    st = data.split_table(spark, folder)
    mean_pred = evaluate.baseline_mean(st, LABEL).select(LABEL, F.col("train_mean").alias("p"))
    persist = st.where(F.col("split") == "test").select(LABEL, F.col("price_lag_24").alias("p"))
    rp = ridge_price_model(spark, folder).select(LABEL, F.col("pred").alias("p"))
    errs = [evaluate.mean_absolute_error(df, LABEL, "p").select(F.lit(name).alias("model"), "mae")
            for name, df in (("mean", mean_pred), ("persistence", persist), ("ridge", rp))]
    return evaluate.leaderboard(errs[0].unionByName(errs[1]).unionByName(errs[2]))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the ridge model, saves it, reloads it and predicts the test rows with both."""
    fitted = ridge.fit_ridge(data.fitting_rows(data.split_table(spark, folder)), FEATURES, LABEL, 1.0)
    path = session.job_folder(spark, "ridge-round-trip")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    test = test_rows(spark, folder).select(*KEYS, *FEATURES, LABEL)
    a = fitted.transform(test).select(*KEYS, F.col("pred").alias("pred_saved"))
    b = loaded.transform(test).select(*KEYS, F.col("pred").alias("pred_loaded"))
    names = F.array(*[F.lit(n) for n in ridge.feature_names(loaded)])
    return a.join(b, KEYS).select(*KEYS, "pred_saved", "pred_loaded", names.alias("feature_names"))


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge scores for every serving-feature row; null features take their fitting mean."""
    model = ridge_model(spark, folder)
    rows = inference.build_serving_features(spark, folder)
    rows = align_features(rows, ridge.feature_names(model))
    return model.transform(rows).select("area_code", "run_date", "ts", "pred", F.col("filled").cast("int"))


def align_features(df: DataFrame, names) -> DataFrame:
    """Adds any absent feature column as null so that it is filled like a missing value."""
    for n in names:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("double"))
    return df


def final_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """Written fitting table of train and validation rows, all of which are learned from."""
    rows, stats = lockstep.fitting_table(data.fitting_rows(data.split_table(spark, folder)), FEATURES, LABEL)
    return session.written(rows, "final_rows"), stats


def boosted_model(spark: SparkSession, folder: str) -> PriceModel:
    path = data.model_path(spark, folder, "boosted", fitted.BOOSTED_PARAMS)
    return data.learned_or_loaded(spark, path, lambda: fitted.fit_boosted(
        *final_rows(spark, folder), FEATURES, LABEL, fitted.BOOSTED_PARAMS))


def production_path(spark: SparkSession, folder: str) -> str:
    tag = hashlib.sha1(json.dumps([FEATURES, fitted.BOOSTED_PARAMS], sort_keys=True).encode()).hexdigest()[:12]
    return f"{session.kept_path(spark, 'production_model', folder)}/{tag}"


def production_model(spark: SparkSession, folder: str, renewed: PriceModel | None = None) -> PriceModel:
    """The saved boosted model of daily forecasts; ``renewed`` takes its place."""
    path = production_path(spark, folder)
    if renewed:
        renewed.save(spark, path)
        return renewed
    return data.learned_or_loaded(spark, path, lambda: boosted_model(spark, folder))


def leaf_budget_model(spark: SparkSession, folder: str) -> PriceModel:
    path = data.model_path(spark, folder, "leaf_budget", fitted.LEAF_BUDGET_PARAMS)
    return data.learned_or_loaded(spark, path, lambda: fitted.fit_boosted(
        *final_rows(spark, folder), FEATURES, LABEL, fitted.LEAF_BUDGET_PARAMS))


#: The kernel learner's penalty is chosen on the latest so many train rows.
KERNEL_TUNE_ROWS = 10_000
KERNEL_PENALTIES = (0.1, 1.0, 10.0)


def kernel_tuning_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """Written fitting table of the latest train rows, measured on the validation rows."""
    st = data.split_table(spark, folder)
    tail = st.where(F.col("split") == "train").orderBy(F.col("ts").desc(), F.col("area_code")).limit(KERNEL_TUNE_ROWS)
    return data.learning_table(tail.unionByName(st.where(F.col("split") == "validation")))


def kernel_model(spark: SparkSession, folder: str) -> PriceModel:
    """Kernel learner with the penalty that does best on validation rows, fitted on train and validation rows."""
    def fit():
        table, _ = kernel_tuning_rows(spark, folder)
        at, tried = kernel.landmarks(table), [kernel.KERNEL_PARAMS | {"c": c} for c in KERNEL_PENALTIES]
        errors = [f["errors"] for f in lockstep.run(table, len(FEATURES), kernel.regress,
                                                    [{"params": p, "landmarks": at} for p in tried])]
        best = min(zip(errors, range(len(tried))))[1]
        return fitted.fit_kernel(*final_rows(spark, folder), FEATURES, LABEL, tried[best])
    return data.learned_or_loaded(spark, data.model_path(spark, folder, "kernel", kernel.KERNEL_PARAMS), fit)


def _predict(model: PriceModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*KEYS, LABEL, "pred")


def boosted_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Production boosted-tree predictions on the test hours."""
    return _predict(boosted_model(spark, folder), test_rows(spark, folder))


def leaf_budget_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf-budget boosted-tree predictions on the test hours."""
    return _predict(leaf_budget_model(spark, folder), test_rows(spark, folder))


def kernel_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel-regressor predictions on the test hours."""
    return _predict(kernel_model(spark, folder), test_rows(spark, folder))


def ensemble_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the three learners' test predictions and its absolute error."""
    return blend(test_rows(spark, folder), boosted_model(spark, folder), leaf_budget_model(spark, folder),
                 kernel_model(spark, folder))


def blend(test: DataFrame, boosted_fit: PriceModel, leaf_fit: PriceModel, kernel_fit: PriceModel) -> DataFrame:
    """Each model's predictions of the ``test`` rows, their unweighted mean and its absolute error."""
    out = test.select(*KEYS, *FEATURES, LABEL)
    for name, model in (("boosted", boosted_fit), ("leaf", leaf_fit), ("kernel", kernel_fit)):
        out = model.transform(out).select(*out.columns, F.col("pred").alias(f"pred_{name}"))
    pred = (F.col("pred_boosted") + F.col("pred_leaf") + F.col("pred_kernel")) / 3.0
    return out.select(*KEYS, LABEL, "pred_boosted", "pred_leaf", "pred_kernel", pred.alias("pred"),
                      F.abs(F.col(LABEL) - pred).alias("abs_error"))


def prediction_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of the three learners' test predictions."""
    from voltframe.operators import stats
    e = ensemble_mean(spark, folder).withColumn("_all", F.lit("all"))
    m = stats.correlation_matrix(e, ["_all"], ["pred_boosted", "pred_leaf", "pred_kernel"])
    return m.select(F.col("col_a").alias("model_a"), F.col("col_b").alias("model_b"), "corr")

