"""Feature arithmetic: calendar fields, supply and demand, price units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions import times

# Full English day names, Monday first, and month names, January first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def calendar_features(df: DataFrame, ts: str = "ts", tz: str = "tz") -> DataFrame:
    """Adds local ``hour``, ``day_of_week`` (Monday 0), ``month`` and ``is_weekend``."""
    dow = times.day_of_week(ts, tz)
    return (df.withColumn("hour", times.local_hour(ts, tz))
              .withColumn("day_of_week", dow)
              .withColumn("month", times.local_month(ts, tz))
              .withColumn("is_weekend", F.when(F.col("day_of_week") >= 5, 1).otherwise(0).cast("int")))


def day_name(day_of_week_col) -> F.Column:
    """English day name of a Monday-0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), day_of_week_col.cast("int") + 1)


def month_name(month_col) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month_col.cast("int"))


def supply_demand_features(df: DataFrame) -> DataFrame:
    """Cheap supply, residual demand and the supply-to-demand ratio.

    supply = nuclear + wind + solar; residual = consumption - supply;
    ratio = supply / (consumption + 1), null where the divisor is 0.
    Nulls propagate.
    """
    supply = F.col("nuclear_mw") + F.col("wind_forecast_72h_mw") + F.col("solar_forecast_72h_mw")
    return (df.withColumn("total_cheap_supply", supply)
              .withColumn("residual_demand", F.col("consumption_forecast_72h_mw") - F.col("total_cheap_supply"))
              .withColumn("supply_demand_ratio",
                          F.try_divide(F.col("total_cheap_supply"), F.col("consumption_forecast_72h_mw") + 1)))


def to_cents_per_kwh(c) -> F.Column:
    """EUR/MWh to c/kWh."""
    return (F.col(c) if isinstance(c, str) else c) / 10.0
