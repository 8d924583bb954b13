"""Day-ahead price export rows pooled into hourly prices per area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions import numbers, times
from voltframe.operators import resample


def area_price_rows(rows: DataFrame, areas: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Price rows of each area: map code equal to the area code exactly, time parsed as UTC."""
    return (rows.select("map_code", *keep, numbers.nan_to_null("price").alias("price"),
                        times.parse_utc_text("datetime_utc").alias("instant"))
                .where(F.col("instant").isNotNull())
                .join(areas.select(F.col("area_code").alias("map_code"), "tz"), "map_code")
                .withColumnRenamed("map_code", "area_code"))


def hourly_prices(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean non-null price per area and local clock hour, from first to last hour with a row.

    Hourly and quarter-hour rows, both area types and overlapping monthly
    files are pooled; hours without rows inside the range have null price.
    """
    priced = area_price_rows(rows, areas)
    return resample.hourly_means(priced, ["area_code"], "instant", "tz", ["price"]) \
        .select("area_code", "ts", "price")
