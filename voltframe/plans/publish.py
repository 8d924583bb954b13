"""Publishing daily forecast documents from scored inference runs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe import session
from voltframe.functions import times
from voltframe.models.data import FEATURES
from voltframe.models.fitted import PriceModel
from voltframe.plans import inference, modeling
from voltframe.sources import forecast_json
from voltframe.sources.tables import Tables

RECORD_COLUMNS = ["segment", "ts_text", "real_price", "pred_price", "wind_forecast", "consumption_forecast",
                  "temp_helsinki", "residual_demand"]


def forecast_records(scored: DataFrame, run_info: DataFrame) -> DataFrame:
    """History and forecast records of each run from scored serving rows.

    ``now`` is the run's earliest fetch and ``M`` its local midnight:
    history covers [M - 168 h, now] and the forecast [now, M + 71 h], so an
    hour exactly at ``now`` is in both.  Runs without forecast rows are left out.
    """
    df = scored.join(run_info.select("area_code", "run_date", "tz", "M", F.col("first_fetch").alias("now")),
                     ["area_code", "run_date"])
    hist = df.where((F.col("ts") >= times.add_hours("M", -inference.HISTORY_HOURS)) & (F.col("ts") <= F.col("now")))
    fc = df.where((F.col("ts") >= F.col("now")) & (F.col("ts") <= times.add_hours("M", inference.FORECAST_HOURS)))
    none = F.lit(None).cast("double")
    h = hist.select("area_code", "run_date", "ts", "tz", F.lit("history").alias("segment"),
                    F.col("price").alias("real_price"), F.col("pred").alias("pred_price"),
                    none.alias("wind_forecast"), none.alias("consumption_forecast"), none.alias("temp_helsinki"),
                    none.alias("residual_demand"))
    f = fc.select("area_code", "run_date", "ts", "tz", F.lit("forecast").alias("segment"),
                  F.col("price").alias("real_price"), F.col("pred").alias("pred_price"),
                  F.col("wind_forecast_72h_mw").alias("wind_forecast"),
                  F.col("consumption_forecast_72h_mw").alias("consumption_forecast"),
                  F.col("temp_site1").alias("temp_helsinki"), "residual_demand")
    rec = h.unionByName(f)
    rec = rec.join(f.select("area_code", "run_date").distinct(), ["area_code", "run_date"], "left_semi")
    return rec.withColumn("ts_text", times.iso_local_text("ts", "tz")).withColumn("timestamp", F.col("ts_text"))


def publish(t: Tables, serving: DataFrame, model: PipelineModel | PriceModel, name: str) -> DataFrame:
    """Scores serving rows and writes each run's document in place of its earlier one; returns the records."""
    scored = model.transform(modeling.align_features(serving, FEATURES))
    rec = session.written(forecast_records(scored, inference.runs(t)), f"{name}-records")
    forecast_json.write_documents(forecast_json.assemble_documents(rec), session.kept_path(t.spark, name, t.folder))
    return rec.select("area_code", "run_date", *RECORD_COLUMNS)


def publish_forecast_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one JSON document per area and run from the ridge model's scores; returns its records."""
    return publish(Tables(spark, folder), inference.build_serving_features(spark, folder),
                   modeling.ridge_model(spark, folder), "forecast_documents_ridge")


def run_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every run with the saved production model and publishes its document; returns the records.

    New responses, prices or documents leave the model as it is; it is fitted
    only where none is saved.
    """
    return publish(Tables(spark, folder), inference.build_serving_features(spark, folder),
                   modeling.production_model(spark, folder), "forecast_documents")


def forecast_current_run(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Builds, scores and publishes one run per area, the latest unless ``run_date`` names a day.

    Responses of other runs are not parsed and their documents stay.  An area
    whose run has no price history or no forecast rows gets none.
    """
    t = inference.OneRun(spark, folder, run_date)
    return publish(t, inference.serving_features(inference.inference_rows(t), t.areas),
                   modeling.production_model(spark, folder), "forecast_documents")
