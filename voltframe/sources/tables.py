"""Declared schemas of the landed tables and a loader that never infers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltframe import session

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "datasets": _schema(("dataset_id", I), ("signal", S), ("unit", S), ("resolution_min", I), ("title", S)),
    "areas": _schema(("area_code", S), ("eic_code", S), ("display_name", S), ("tz", S), ("currency", S),
                     ("live_from", TS)),
    "sites": _schema(("site_name", S), ("area_code", S), ("slot", I), ("latitude", D), ("longitude", D)),
    "grid_export_rows": _schema(("file_name", S), ("area_code", S), ("dataset_id", I), ("start_time", S),
                                ("end_time", S), ("value", D), ("exported_at", TS)),
    "weather_obs": _schema(("file_name", S), ("station", S), ("year", I), ("month", I), ("day", I),
                           ("time_utc", S), ("wind_speed_ms", S), ("avg_temp_c", S), ("max_gust_ms", S),
                           ("precipitation_mm", S)),
    "price_rows": _schema(("file_name", S), ("datetime_utc", S), ("resolution_code", S), ("area_eic", S),
                          ("area_display_name", S), ("area_type_code", S), ("map_code", S), ("price", D),
                          ("currency", S), ("update_time_utc", S)),
    "grid_payloads": _schema(("payload_id", L), ("area_code", S), ("dataset_id", I), ("window_start", TS),
                             ("window_end", TS), ("fetched_at", TS), ("http_status", I), ("body", S)),
    "weather_payloads": _schema(("payload_id", L), ("area_code", S), ("site_name", S), ("window_start", TS),
                                ("window_end", TS), ("fetched_at", TS), ("http_status", I), ("body", S)),
    "raw_files": _schema(("file_id", L), ("feed", S), ("file_name", S), ("area_code", S), ("dataset_id", I),
                         ("site_name", S), ("content", S)),
    "forecast_docs": _schema(("doc_id", L), ("area_code", S), ("generated_at", TS), ("body", S)),
}
SCHEMAS["grid_run_archive"], SCHEMAS["weather_run_archive"] = SCHEMAS["grid_payloads"], SCHEMAS["weather_payloads"]


class Tables:
    """Loads the landed tables of one folder (``<folder>/<name>.parquet``) by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_source(self, name: str) -> tuple[str, str]:
        """Folder and file-name pattern from which a file stream picks up the table ``name``.

        A table written as a directory of part files streams from that
        directory; a table held in one file streams from the landed folder,
        filtered to that file's name.
        """
        table = self.path(name)
        if session.is_directory(self.spark, table):
            return table, "*.parquet"
        return self.folder, f"{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self(name)
        raise AttributeError(name)
