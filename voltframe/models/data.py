"""The modelling table: features, label and chronological split, and model storage."""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe import session
from voltframe.models import lockstep
from voltframe.models.fitted import PriceModel
from voltframe.plans import hourly

FEATURES = hourly.FEATURES
LABEL = hourly.LABEL


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with their split, read from the written feature table."""
    return hourly.split_features(spark, folder)


def fitting_rows(df: DataFrame) -> DataFrame:
    """Train plus validation rows: everything the final models learn from."""
    return df.where(F.col("split") != "test")


def model_path(spark: SparkSession, folder: str, name: str, params: dict | None = None) -> str:
    """Where a model fitted on ``folder`` with ``params`` is saved and found again."""
    tag = hashlib.sha1(json.dumps(params or {}, sort_keys=True).encode()).hexdigest()[:12]
    return f"{hourly._table_path(spark, 'models', folder)}/{name}-{tag}"


def fit_or_load(spark: SparkSession, path: str, fit) -> PipelineModel:
    """Loads a saved pipeline from ``path`` or fits one with ``fit()`` and saves it there.

    A complete save holds its metadata folder, so an interrupted save is
    simply fitted again.
    """
    if session.path_exists(spark, f"{path}/metadata/_SUCCESS"):
        return PipelineModel.load(path)
    model = fit()
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def learning_table(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Written, standardised copy of feature rows, and its statistics; validation rows only measure if train rows are there."""
    table, stats = lockstep.fitting_table(rows, FEATURES, LABEL, F.col("split") == "validation")
    return session.written(table, "fitting_rows"), stats


def learned_or_loaded(spark: SparkSession, path: str, fit) -> PriceModel:
    """The learner saved under ``path``, or the one that ``fit()`` returns, saved there first."""
    model = PriceModel.load(spark, path)
    if model is None:
        model = fit()
        model.save(spark, path)
    return model
