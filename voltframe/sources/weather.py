"""Weather-station export rows: observation times from date parts, numbers from text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions import numbers


def observation_instant(year, month, day, hhmm) -> F.Column:
    """UTC instant of a date given as unpadded parts and a ``HH:mm`` time of day.

    Parts that form no valid date or time give null.
    """
    t = F.trim(F.col(hhmm))
    ok = t.rlike(r"^[0-9]{1,2}:[0-9]{1,2}$")
    hh = F.split(t, ":").getItem(0).try_cast("int")
    mm = F.split(t, ":").getItem(1).try_cast("int")
    return F.when(ok, F.try_make_timestamp(F.col(year), F.col(month), F.col(day), hh, mm,
                                           F.lit(0).cast("decimal(16,6)"), F.lit("UTC")))


def weather_observations(obs: DataFrame, sites: DataFrame, keep=("file_name",)) -> DataFrame:
    """One row per export row with a valid time; wind and temperature parsed from text.

    Area and slot come from the site catalogue by exact station name.
    """
    parsed = obs.select(
        *keep, "station",
        observation_instant("year", "month", "day", "time_utc").alias("ts"),
        numbers.parse_decimal_text("wind_speed_ms").alias("wind_speed"),
        numbers.parse_decimal_text("avg_temp_c").alias("temp"),
    ).where(F.col("ts").isNotNull())
    catalogue = sites.select(F.col("site_name").alias("station"), "area_code", "slot")
    return parsed.join(catalogue, "station", "left")


MEASURE_COLUMNS = ["wind_speed_ms", "avg_temp_c", "max_gust_ms", "precipitation_mm"]


def parse_failures(obs: DataFrame) -> DataFrame:
    """Per station and measure column: rows, missing text and text that is not a number."""
    aggs = []
    for c in MEASURE_COLUMNS:
        aggs += [F.count_if(numbers.is_missing_text(c)).alias(f"{c}__missing"),
                 F.count_if(numbers.is_unparseable_text(c)).alias(f"{c}__bad")]
    per_station = obs.groupBy("station").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"),
                 F.col(f"{c}__bad").alias("unparseable")) for c in MEASURE_COLUMNS]))
    return (per_station.select("station", "rows", stacked.alias("m"))
                       .select("station", "m.column_name", F.col("rows").cast("long").alias("rows"),
                               F.col("m.missing").cast("long").alias("missing"),
                               F.col("m.unparseable").cast("long").alias("unparseable")))


def collapse_repeats(observations: DataFrame) -> DataFrame:
    """One row per station and time, each field its first non-null value by file name.

    Original files sort before their ``_corrected`` files, so the original
    reading wins and corrections only fill fields it lacks.  ``min_by`` is
    a partial aggregate, so repeated rows of one station are combined
    before the shuffle.
    """
    def first_non_null(c: str) -> F.Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("file_name"))).alias(c)

    return (observations.groupBy("station", "ts")
                        .agg(first_non_null("wind_speed"), first_non_null("temp"),
                             F.count(F.lit(1)).alias("versions")))
