"""Writing forecast documents: one JSON object per area and run with time-ordered arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_FIELDS = ["timestamp", "real_price", "pred_price"]
FORECAST_FIELDS = ["timestamp", "pred_price", "real_price", "wind_forecast", "consumption_forecast",
                   "temp_helsinki", "residual_demand"]


def assemble_documents(records: DataFrame, keys=("area_code", "run_date")) -> DataFrame:
    """One row per run holding ``history`` and ``forecast`` arrays sorted by instant.

    ``records`` has ``segment``, ``ts`` and the record fields.  A run spans
    a fixed window of hours, so each collected array is bounded.
    """
    def arr(segment: str, fields) -> F.Column:
        item = F.struct(F.col("ts").alias("_ts"), *[F.col(f) for f in fields])
        coll = F.sort_array(F.collect_list(F.when(F.col("segment") == segment, item)))
        return F.transform(coll, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(segment)

    return records.groupBy(*keys).agg(arr("history", HISTORY_FIELDS), arr("forecast", FORECAST_FIELDS))


def write_documents(docs: DataFrame, path: str, keys=("area_code", "run_date")) -> None:
    """Writes the documents as JSON with explicit nulls, one folder per area and run.

    Dynamic partition overwrite replaces only the runs being written, so a
    rerun of a day supersedes that day's earlier document.
    """
    (docs.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("ignoreNullFields", "false").partitionBy(*keys).json(path))
