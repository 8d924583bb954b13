"""Archived daily runs replayed with what was known at the time.

Prices are published late and revised.  Each area and hour therefore gets one
price for every time at which rows of it were published, from running sums in
that order; a run looks up the one in force at its own start.  Forecasts come
from the archived responses, so features hold no later knowledge, while the
label is the price that settled in the end.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe.functions import times
from voltframe.plans import hourly, inference
from voltframe.sources import prices
from voltframe.sources.tables import Tables

ARCHIVES = {"grid_payloads": "grid_run_archive", "weather_payloads": "weather_run_archive"}
REPLAY_TABLES = ["areas", "sites", "datasets", "price_rows", *ARCHIVES.values()]
REPLAY_COLUMNS = ["area_code", "run_date", "ts", "lead_hours", hourly.LABEL, *hourly.FEATURES]
REPLAY_SCHEMA = T.StructType(
    [T.StructField("area_code", T.StringType()), T.StructField("run_date", T.DateType()),
     T.StructField("ts", T.TimestampType()), T.StructField("lead_hours", T.IntegerType()), T.StructField(hourly.LABEL, T.DoubleType())]
    + [T.StructField(f, T.IntegerType() if f in hourly.CALENDAR_COLUMNS else T.DoubleType()) for f in hourly.FEATURES])


class ArchivedRuns(Tables):
    """The landed tables with the archive of daily runs in place of the current responses."""

    def __call__(self, name: str) -> DataFrame:
        return super().__call__(ARCHIVES.get(name, name))


def price_versions(t: Tables) -> DataFrame:
    """Hourly mean price per area for each time its rows were published, and when the next version replaced it.

    Rows with an unreadable publication time are never seen.
    """
    rows = t.price_rows.withColumn("published", times.parse_utc_text("update_time_utc")).where("published is not null")
    priced = prices.area_price_rows(rows, t.areas, keep=["published"]).withColumn("ts", times.local_hour_start("instant", "tz"))
    sums = priced.groupBy("area_code", "ts", "published").agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    order = Window.partitionBy("area_code", "ts").orderBy("published")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("area_code", "ts", "published", F.lead("published").over(order).alias("replaced"),
                       F.try_divide(F.sum("total").over(so_far), F.sum("n").over(so_far)).alias("price"))


def known_prices(t: Tables, runs: DataFrame) -> DataFrame:
    """Each run's hourly prices of the 17 days before its horizon end, as published by its first fetch."""
    known = inference.prices_in_range(price_versions(t), runs, ["published", "replaced", "price"], ["first_fetch"])
    in_force = (F.col("published") <= F.col("first_fetch")) & F.coalesce(F.col("first_fetch") < F.col("replaced"), F.lit(True))
    return known.where(in_force).select(*inference.RUN, "ts", "price")


def replayed_rows(t: Tables) -> DataFrame:
    """One row per run and forecast hour with a settled price: that price, the lead time and the features known."""
    table = inference.inference_rows(t, partial(known_prices, t))
    features = inference.serving_features(table, t.areas).drop(hourly.LABEL)
    hour = 3_600_000_000
    ahead = F.unix_micros("ts") - F.unix_micros("first_fetch")
    forecast = (features.join(inference.runs(t), inference.RUN)
                .where((F.col("ts") >= F.col("first_fetch")) & (F.col("ts") <= times.add_hours("M", inference.FORECAST_HOURS)))
                .withColumn("lead_hours", F.floor(ahead / hour).cast("int")))
    settled = prices.hourly_prices(t.price_rows, t.areas).where("price is not null")
    return forecast.join(settled, ["area_code", "ts"]).select(*REPLAY_COLUMNS)


def replay_runs_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows from archived runs, written once per state of the archive and partitioned by area."""
    path = hourly._table_path(spark, "replayed_runs", folder, REPLAY_TABLES)
    return hourly.write_or_reuse(spark, lambda: replayed_rows(ArchivedRuns(spark, folder)), path, REPLAY_SCHEMA, REPLAY_COLUMNS)


def feature_skew(known: DataFrame, trained: DataFrame, features=tuple(hourly.FEATURES)) -> DataFrame:
    """Per area, day ahead and feature: how far ``known`` values lie from ``trained`` ones of the same area and hour.

    Sums for all features are taken in one pass, so a shuffled row stands for
    an area and a day ahead, not for a value.
    """
    both = (known.select("area_code", "ts", F.floor(F.col("lead_hours") / 24).cast("int").alias("lead_day"),
                         *[F.col(f).cast("double").alias(f"k_{f}") for f in features])
            .join(trained.select("area_code", "ts", *[F.col(f).cast("double").alias(f"t_{f}") for f in features]), ["area_code", "ts"]))
    sums = []
    for f in features:
        k, t = F.col(f"k_{f}"), F.col(f"t_{f}")
        paired = k.isNotNull() & t.isNotNull()
        sums.append(F.struct(F.lit(f).alias("feature"), F.count_if(paired).alias("pairs"), F.avg(F.when(paired, t)).alias("mean_trained"),
                             F.avg(F.when(paired, k)).alias("mean_known"), F.avg(F.abs(k - t)).alias("mae")))
    return (both.groupBy("area_code", "lead_day").agg(F.array(*sums).alias("found"))
            .select("area_code", "lead_day", F.inline("found")).where("pairs > 0"))


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the features known at forecast time and those the models are trained on."""
    return feature_skew(replay_runs_as_known(spark, folder), hourly.feature_table(spark, folder))
