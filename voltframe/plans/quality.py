"""Validation of grid export rows: clean rows apart, set-aside rows with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe import session
from voltframe.functions import times
from voltframe.sources.tables import SCHEMAS, Tables

ROW_COLUMNS = [f.name for f in SCHEMAS["grid_export_rows"].fields]
REASONS = ["bad_time", "unknown_area", "unknown_dataset", "null_value", "duplicate"]


def classify_rows(rows: DataFrame, areas: DataFrame, datasets: DataFrame) -> DataFrame:
    """Groups identical rows and gives each group its first failing check.

    Identical rows share every check, so a group either fails one of the
    first four checks as a whole, or keeps one clean copy and sets the
    other copies aside as duplicates.  Grouping is a partial aggregate, so
    a row repeated in thousands of files is counted, never materialised
    in one task.
    """
    groups = rows.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known_area = areas.select("area_code", F.lit(True).alias("_area_ok")).distinct()
    known_ds = datasets.select("dataset_id", F.lit(True).alias("_ds_ok")).distinct()
    g = groups.join(known_area, "area_code", "left").join(known_ds, "dataset_id", "left")
    reason = (F.when(times.parse_instant("start_time").isNull(), F.lit("bad_time"))
               .when(F.col("_area_ok").isNull(), F.lit("unknown_area"))
               .when(F.col("_ds_ok").isNull(), F.lit("unknown_dataset"))
               .when(F.col("value").isNull() | F.isnan("value"), F.lit("null_value")))
    return g.withColumn("reason", reason).select(*ROW_COLUMNS, "copies", "reason")


def quarantine_counts(classified: DataFrame) -> DataFrame:
    """Rows set aside per file and reason."""
    set_aside = F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(F.col("copies") - 1)
    r = classified.select("file_name", F.coalesce("reason", F.lit("duplicate")).alias("reason"),
                          set_aside.alias("rows"))
    return r.where(F.col("rows") > 0).groupBy("file_name", "reason").agg(F.sum("rows").cast("long").alias("rows"))


def split_rows(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one copy per group) and set-aside rows with their reason, one row per input row."""
    clean = classified.where(F.col("reason").isNull()).select(*ROW_COLUMNS)
    n = F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(F.col("copies") - 1)
    aside = (classified.withColumn("_n", n).where(F.col("_n") > 0)
             .select(*ROW_COLUMNS, F.coalesce("reason", F.lit("duplicate")).alias("reason"),
                     F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
             .drop("_copy"))
    return clean, aside


def quarantine_bad_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes clean and set-aside export rows to their own tables; returns set-aside counts per file."""
    t = Tables(spark, folder)
    session.checkpoint_root(spark)
    # Most rows are unique, so grouping them where they are read would hold whole files in memory.
    dealt = t.grid_export_rows.repartition(session.series_tasks(spark, [t.path("grid_export_rows")]), *ROW_COLUMNS)
    classified = classify_rows(dealt, t.areas, t.datasets).checkpoint(eager=True)
    base = session.derived_table_path(spark, "quarantine", folder, [t.path(n) for n in
                                                                    ("grid_export_rows", "areas", "datasets")])
    clean, aside = split_rows(classified)
    if not session.path_exists(spark, f"{base}/clean/_SUCCESS"):
        clean.write.mode("overwrite").parquet(f"{base}/clean")
    if not session.path_exists(spark, f"{base}/quarantine/_SUCCESS"):
        aside.write.mode("overwrite").partitionBy("reason").parquet(f"{base}/quarantine")
    return quarantine_counts(classified)
