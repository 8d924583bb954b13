"""Hourly means of grid export rows maintained from a stream, and the incremental file upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe import session
from voltframe.functions import times
from voltframe.sources.tables import SCHEMAS, Tables
from voltframe.streaming import upsert

MEANS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("area_code", T.StringType()), ("month", T.StringType()), ("dataset_id", T.IntegerType()),
    ("ts", T.TimestampType()), ("total", T.DoubleType()), ("readings", T.LongType())]])


def valid_export_readings(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Export rows with a valid instant and a numeric value, keyed to the local clock hour."""
    r = (rows.select("area_code", "dataset_id", "value", times.parse_instant("start_time").alias("instant"))
             .where(F.col("instant").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")))
    r = r.join(areas.select("area_code", "tz"), "area_code")
    return r.withColumn("ts", times.local_hour_start("instant", "tz"))


def _replace_keys(current: DataFrame, batch: DataFrame) -> DataFrame:
    keys = ["area_code", "dataset_id", "ts"]
    return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def maintain_hourly_means(spark: SparkSession, source: str, pattern: str, areas: DataFrame, target: str,
                          checkpoint: str, files_per_batch: int = upsert.FILES_PER_BATCH) -> DataFrame:
    """Runs the stream of export files matching ``pattern`` under ``source`` to completion and returns the hourly means.

    The sum and count of each hour live in Spark's checkpointed state
    store; each micro-batch emits the new totals of the hours it touched,
    and these replace the table's rows for those hours.  Replaying a batch
    after a failure writes the same totals again, so nothing is lost or
    counted twice, and rows arriving late are added to their hour.
    """
    stream = (spark.readStream.schema(SCHEMAS["grid_export_rows"]).option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", pattern).parquet(source))
    totals = (valid_export_readings(stream, areas).groupBy("area_code", "dataset_id", "ts")
              .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings")))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        upsert.upsert(batch.sparkSession, batch.withColumn("month", times.utc_month("ts")), target, MEANS_SCHEMA,
                      ["area_code", "month"], _replace_keys)

    q = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return (upsert.read_table(spark, target, MEANS_SCHEMA)
            .select("area_code", "dataset_id", "ts", (F.col("total") / F.col("readings")).alias("value"), "readings"))


def stream_export_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of export readings kept current from a stream of export rows."""
    t = Tables(spark, folder)
    base = session.state_path(spark, "stream_export_hourly_means", t.path("grid_export_rows"), MEANS_SCHEMA)
    return maintain_hourly_means(spark, *t.stream_source("grid_export_rows"), t.areas, f"{base}/table", f"{base}/checkpoint")


READING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("area_code", T.StringType()), ("dataset_id", T.IntegerType()), ("month", T.StringType()),
    ("instant", T.TimestampType()), ("file_name", T.StringType()), ("exported_at", T.TimestampType()),
    ("total", T.DoubleType()), ("n_values", T.LongType())]])
MANIFEST_SCHEMA = T.StructType([T.StructField("batch", T.IntegerType()), T.StructField("file_name", T.StringType())])


def reading_versions(rows: DataFrame, extra=()) -> DataFrame:
    """Per reading, file and export time: the sum and count of numeric values.

    ``extra`` columns are carried as further grouping keys.
    """
    r = (rows.select(*extra, "file_name", "area_code", "dataset_id", "exported_at", "value",
                     times.parse_instant("start_time").alias("instant"))
             .where(F.col("instant").isNotNull()))
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    return (r.groupBy(*extra, "file_name", "area_code", "dataset_id", "instant", "exported_at")
             .agg(F.sum(F.when(ok, F.col("value"))).alias("total"), F.count_if(ok).alias("n_values"))
             .withColumn("month", times.utc_month("instant")))


def _latest_wins(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per reading, what the files of the latest export time say; a file merged again replaces its own rows."""
    keys = ["area_code", "dataset_id", "month", "instant"]
    others = current.join(batch.select(*keys, "file_name").distinct(), [*keys, "file_name"], "left_anti")
    last = F.max("exported_at").over(Window.partitionBy(*keys))
    return others.unionByName(batch).withColumn("_last", last).where("exported_at = _last").drop("_last")


def merge_new_files(spark: SparkSession, rows: DataFrame, readings: str, manifest: str, months_per_batch: int) -> list[int]:
    """Merges the files of ``rows`` that the manifest lacks into the reading table; returns the batches merged."""
    merged = upsert.read_table(spark, manifest, MANIFEST_SCHEMA).select("file_name").distinct()
    day = times.local_date("exported_at", F.lit("UTC"))
    month = F.year(day) * 12 + F.month(day) - 1
    files = session.written(
        rows.groupBy("file_name").agg(F.max("exported_at").alias("exported_at"))
        .select("file_name", (month - F.pmod(month, F.lit(months_per_batch))).cast("int").alias("batch"))
        .where("batch is not null").join(merged, "file_name", "left_anti"), "export-files")
    batches = [r["batch"] for r in files.select("batch").distinct().orderBy("batch").collect()]
    if not batches:
        return batches
    staged = session.job_folder(spark, "export-readings")
    versions = reading_versions(rows.join(files, "file_name"), ["batch"])
    versions.write.partitionBy("batch").parquet(staged)
    pending = spark.read.schema(versions.schema).parquet(staged)
    for key in batches:
        upsert.upsert(spark, pending.where(F.col("batch") == key).drop("batch"), readings, READING_SCHEMA,
                      ["area_code", "month"], _latest_wins)
        files.where(F.col("batch") == key).select("batch", "file_name").write.mode("append").parquet(manifest)
    return batches


def incremental_export_upsert(spark: SparkSession, folder: str, months_per_batch: int = 3) -> DataFrame:
    """Merges new export files batch by batch, in export order, into a reading table; returns hourly values.

    Files are grouped into batches by the months they were exported in
    (``months_per_batch`` calendar months per batch).  A manifest lists every
    merged file, so a later run reads and merges only files that arrived
    since, late ones of an earlier month included.  A stop between a merge and
    its manifest entry is harmless: the file replaces its own rows.
    """
    t = Tables(spark, folder)
    base = session.state_path(spark, "incremental_export_upsert", t.path("grid_export_rows"), READING_SCHEMA)
    merge_new_files(spark, t.grid_export_rows, f"{base}/readings", f"{base}/manifest", months_per_batch)
    pooled = (upsert.read_table(spark, f"{base}/readings", READING_SCHEMA)
              .groupBy("area_code", "dataset_id", "instant", "exported_at")
              .agg((F.sum("total") / F.sum("n_values")).alias("reading_value")))
    hours = (pooled.join(t.areas.select("area_code", "tz"), "area_code")
             .withColumn("ts", times.local_hour_start("instant", "tz")))
    return (hours.groupBy("area_code", "dataset_id", "ts")
            .agg(F.avg("reading_value").alias("value"), F.count("reading_value").alias("readings"),
                 F.max("exported_at").alias("last_exported_at"))
            .where(F.col("readings") > 0))
