"""Grid-operator export rows: parse, validate and resample.

An export file has one line per reading: start time, end time and the
value in the third column.  The landed table keeps each line with its
file name, area, dataset id and export time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions import times
from voltframe.operators import resample


def grid_readings(rows: DataFrame, areas: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid readings with their area zone and signal name.

    Keeps rows whose start time is a full ISO instant and whose value is a
    number (null and NaN are dropped).
    """
    parsed = (rows.select("area_code", "dataset_id", "value",
                          times.parse_instant("start_time").alias("instant"))
                  .where(F.col("instant").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")))
    return (parsed.join(areas.select("area_code", "tz"), "area_code")
                  .join(datasets.select("dataset_id", "signal"), "dataset_id"))


def hourly_signals(rows: DataFrame, areas: DataFrame, datasets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hourly mean reading per area and signal, with empty hours inside each series' range; series are dealt to ``tasks`` tasks."""
    readings = grid_readings(rows, areas, datasets)
    return resample.hourly_means(readings, ["area_code", "signal"], "instant", "tz", ["value"], tasks=tasks) \
        .select("area_code", "signal", "ts", "value")
