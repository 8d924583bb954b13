"""Grid responses and forecast documents ingested as streams into upserted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe import session
from voltframe.functions import times
from voltframe.sources import documents, payloads
from voltframe.sources.tables import SCHEMAS, Tables
from voltframe.streaming import upsert

SIGNAL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("area_code", T.StringType()), ("month", T.StringType()), ("signal", T.StringType()),
    ("ts", T.TimestampType()), ("fetched_at", T.TimestampType()), ("payload_id", T.LongType()), ("total", T.DoubleType()),
    ("n_values", T.LongType())]])


def _latest_fetch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per area, signal and hour, the totals of the latest fetch's responses; one that comes again replaces itself."""
    keys = ["area_code", "signal", "ts"]
    cur = current.join(batch.select(*keys, "payload_id"), [*keys, "payload_id"], "left_anti")
    both = cur.unionByName(batch)
    last = F.max("fetched_at").over(Window.partitionBy(*keys))
    return both.withColumn("_last", last).where("fetched_at = _last").drop("_last")


def ingest_grid_payloads(spark: SparkSession, source: str, pattern: str, areas: DataFrame, datasets: DataFrame, target: str,
                         skipped: str, checkpoint: str, files_per_batch: int = upsert.FILES_PER_BATCH) -> DataFrame:
    """Runs the stream of landed grid responses under ``source`` to completion; returns the signal table.

    Every micro-batch sums and counts its non-null record values per area,
    signal, hour and response, and merges them into the table, which keeps the
    responses of the latest fetch with a value for each hour.  The stream
    itself holds no state, and a batch that comes again changes nothing.
    Skipped responses are listed beside the table.
    """
    stream = (spark.readStream.schema(SCHEMAS["grid_payloads"]).option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", pattern).parquet(source))
    kept = ("payload_id", "area_code", "dataset_id", "fetched_at")
    rec = payloads.grid_records(stream, keep=kept).where(F.col("value").isNotNull())
    rec = rec.join(areas.select("area_code", "tz"), "area_code").join(datasets.select("dataset_id", "signal"),
                                                                     "dataset_id")
    rec = rec.withColumn("ts", times.local_hour_start("start_time", "tz"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        totals = (batch.groupBy("area_code", "signal", "ts", "fetched_at", "payload_id")
                  .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_values")))
        upsert.upsert(batch.sparkSession, totals.withColumn("month", times.utc_month("ts")), target, SIGNAL_SCHEMA,
                      ["area_code", "month"], _latest_fetch)

    q1 = (rec.writeStream.foreachBatch(write_batch)
          .option("checkpointLocation", f"{checkpoint}/signals").trigger(availableNow=True).start())
    skips = payloads.skipped_grid_payloads(stream)
    q2 = (skips.writeStream.format("parquet").option("path", skipped)
          .option("checkpointLocation", f"{checkpoint}/skipped").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return (upsert.read_table(spark, target, SIGNAL_SCHEMA).groupBy("area_code", "signal", "ts", "fetched_at")
            .agg((F.sum("total") / F.sum("n_values")).alias("value")).select("area_code", "signal", "ts", "value", "fetched_at"))


def stream_grid_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly signal table from landed grid responses, the latest fetch revising each hour."""
    t = Tables(spark, folder)
    base = session.state_path(spark, "stream_grid_payload_ingest", t.path("grid_payloads"), SIGNAL_SCHEMA)
    return ingest_grid_payloads(spark, *t.stream_source("grid_payloads"), t.areas, t.datasets, f"{base}/table",
                                f"{base}/skipped", f"{base}/checkpoint")


DOCUMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("area_code", T.StringType()), ("month", T.StringType()), ("run_date", T.DateType()),
    ("generated_at", T.TimestampType()), ("doc_id", T.LongType()), ("body", T.StringType())]])


def _newest_document(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per area and run date, the document with the greatest (generated_at, doc_id), once, whatever it holds."""
    newest = F.max(F.struct("generated_at", "doc_id", "body")).alias("d")
    return current.unionByName(batch).groupBy("area_code", "month", "run_date").agg(newest) \
        .select("area_code", "month", "run_date", "d.*")


def keep_latest_documents(spark: SparkSession, source: str, pattern: str, areas: DataFrame, target: str, checkpoint: str,
                          files_per_batch: int = upsert.FILES_PER_BATCH) -> DataFrame:
    """Runs the stream of published documents to completion; returns the reporting table.

    Whole documents compete, so a newer one without rows still replaces an
    older one.  A late older rerun or a batch that comes again changes nothing.
    """
    stream = (spark.readStream.schema(SCHEMAS["forecast_docs"]).option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", pattern).parquet(source))
    run_date = times.local_date("generated_at", "tz")
    docs = (stream.where("generated_at is not null").join(areas.select("area_code", "tz"), "area_code")
            .withColumn("run_date", run_date).withColumn("month", F.date_format("run_date", "yyyy-MM"))
            .select(*[f.name for f in DOCUMENT_SCHEMA.fields]))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        upsert.upsert(batch.sparkSession, batch, target, DOCUMENT_SCHEMA, ["area_code", "month"], _newest_document)

    q = (docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    kept = upsert.read_table(spark, target, DOCUMENT_SCHEMA)
    return documents.document_rows(kept, keep=("area_code", "run_date", "doc_id")).select(
        "area_code", "run_date", "segment", "ts", "doc_id", "real_price", "pred_price")


def stream_latest_forecast_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest document per area and run date, kept current from a stream of documents."""
    t = Tables(spark, folder)
    base = session.state_path(spark, "stream_latest_forecast_docs", t.path("forecast_docs"), DOCUMENT_SCHEMA)
    return keep_latest_documents(spark, *t.stream_source("forecast_docs"), t.areas, f"{base}/table", f"{base}/checkpoint")
