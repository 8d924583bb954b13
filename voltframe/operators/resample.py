"""Resampling readings to hourly and daily means on complete spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltframe.functions import times


def hourly_means(df: DataFrame, keys: Sequence[str], instant: str, tz: str, values: Sequence[str],
                 range_col: str | None = None, ts: str = "ts", tasks: int | None = None) -> DataFrame:
    """Mean of each value column per key and local clock hour, on a complete spine.

    The hour of an instant is the start of the local clock hour (zone in
    column ``tz``) that holds it, expressed as a UTC instant.  Means skip
    nulls.  Each key gets every hour from its first to its last hour that
    has a row (or, with ``range_col``, a row where that column is not null);
    hours without rows appear with null values.

    The readings are aggregated once, as a partial aggregate before the
    shuffle, so a hot key costs one row per hour and map task.  Gaps are
    then filled from the hourly rows themselves: each row looks up the next
    hour of its key and emits the empty hours up to it.  The raw input is
    therefore read once, and the window runs over hours, not readings.
    ``tasks`` says how many tasks the keys are dealt to for that, if not
    Spark's default.
    """
    keyed = df.withColumn(ts, times.local_hour_start(instant, tz))
    aggs = [F.avg(v).alias(v) for v in values]
    if range_col is not None:
        aggs.append(F.max(F.col(range_col).isNotNull()).alias("_in_range"))
    hourly = keyed.groupBy(*keys, ts).agg(*aggs)
    if tasks:
        hourly = hourly.repartition(tasks, *keys)
    if range_col is not None:
        whole = Window.partitionBy(*keys)
        hourly = (hourly.withColumn("_first", F.min(F.when(F.col("_in_range"), F.col(ts))).over(whole))
                        .withColumn("_last", F.max(F.when(F.col("_in_range"), F.col(ts))).over(whole))
                        .where(F.col(ts).between(F.col("_first"), F.col("_last"))))
    return complete_hours(hourly, keys, ts, values)


def complete_hours(hourly: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str]) -> DataFrame:
    """Adds the missing hours between each key's first and last hour, with null values.

    ``hourly`` holds at most one row per key and hour.  Each row looks up
    the next hour of its key and emits the empty hours up to it, so the
    spine comes from the rows themselves and their source is read once.
    """
    step = F.expr("INTERVAL 1 HOUR")
    nxt = F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts))
    hourly = hourly.withColumn("_until", F.coalesce(nxt - step, F.col(ts)))
    spread = hourly.select(*keys, *values, F.posexplode(F.sequence(F.col(ts), F.col("_until"), step))
                           .alias("_pos", ts))
    return spread.select(*keys, ts, *[F.when(F.col("_pos") == 0, F.col(v)).alias(v) for v in values])


def daily_means(df: DataFrame, keys: Sequence[str], ts: str, tz: str, value: str,
                day: str = "day") -> DataFrame:
    """Mean of ``value`` per key and local calendar day, with a row count per day.

    Days run from each key's first to last local date with rows; days with
    no rows appear with zero hours and a null mean.  Local days have 23, 24
    or 25 hours around daylight-saving changes.
    """
    dated = df.withColumn(day, times.local_date(ts, tz))
    daily = dated.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("hours"), F.avg(value).alias(f"{value}_mean"))
    bounds = daily.groupBy(*keys).agg(F.min(day).alias("d0"), F.max(day).alias("d1"))
    spine = bounds.select(*keys, F.explode(F.sequence("d0", "d1")).alias(day))
    return (spine.join(daily, [*keys, day], "left")
                 .select(*keys, day, F.coalesce("hours", F.lit(0)).cast("long").alias("hours"), f"{value}_mean"))
