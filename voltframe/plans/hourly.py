"""The clean hourly table and the training feature table, per bidding area.

Both tables are written once per input folder and reused by every later
job on the same input: the written table cuts the lineage, and a restart
finds a complete table (marked by ``_SUCCESS``) and skips the rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe import session
from voltframe.functions import features, times
from voltframe.operators import align, fill, stats, windows
from voltframe.sources import grid, prices, weather
from voltframe.sources.tables import Tables

KEYS = ["area_code"]
WEATHER_COLUMNS = ["wind_site1", "temp_site1", "wind_site2", "temp_site2"]
SIGNAL_COLUMNS = WEATHER_COLUMNS + align.MODEL_GRID_SIGNALS
HOURLY_COLUMNS = ["price"] + SIGNAL_COLUMNS
CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "is_weekend"]
# The 19 model inputs, in training order.
FEATURES = SIGNAL_COLUMNS + CALENDAR_COLUMNS + [
    "price_lag_24", "price_lag_168", "total_cheap_supply", "residual_demand", "supply_demand_ratio",
    "wind_forecast_roll_6h", "consumption_forecast_roll_6h"]
LABEL = "price"
FEATURE_TABLE_COLUMNS = ["area_code", "ts", *HOURLY_COLUMNS, *FEATURES[8:]]
# Cut dates of the chronological split, read as local midnights in each area's zone.
VALIDATION_START = "2025-06-01"
TEST_START = "2025-09-01"


def _schema(cols_types) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols_types])


CLEAN_SCHEMA = _schema([("area_code", T.StringType()), ("ts", T.TimestampType())]
                       + [(c, T.DoubleType()) for c in HOURLY_COLUMNS])
FEATURE_SCHEMA = _schema(
    [("area_code", T.StringType()), ("ts", T.TimestampType())]
    + [(c, T.IntegerType() if c in CALENDAR_COLUMNS else T.DoubleType()) for c in FEATURE_TABLE_COLUMNS[2:]])


def weather_hourly(obs: DataFrame, sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Hourly mean wind and temperature per area and site slot, one column pair per slot.

    One conditional aggregate per area and hour covers both slots, so the
    observations are read once and no join is needed.
    """
    o = weather.weather_observations(obs, sites, keep=()).where(F.col("area_code").isNotNull())
    o = o.join(areas.select("area_code", "tz"), "area_code")
    aggs = []
    for slot in (1, 2):
        at = F.col("slot") == slot
        aggs += [F.avg(F.when(at, F.col("wind_speed"))).alias(f"wind_site{slot}"),
                 F.avg(F.when(at, F.col("temp"))).alias(f"temp_site{slot}"),
                 F.max(at).alias(f"_seen{slot}")]
    hourly = o.withColumn("ts", times.local_hour_start("ts", "tz")).groupBy("area_code", "ts").agg(*aggs)
    # an hour counts only when both sites observed it, as an inner join of the two sites would keep
    return hourly.where("_seen1 AND _seen2").select("area_code", "ts", *WEATHER_COLUMNS)


def _series_tasks(t: Tables) -> int:
    return session.series_tasks(t.spark, [t.path(n) for n in ("grid_export_rows", "weather_obs", "price_rows")])


def aligned_hourly(t: Tables) -> DataFrame:
    """Price hours with observations at both sites, grid signals added where present."""
    p = prices.hourly_prices(t.price_rows, t.areas)
    w = weather_hourly(t.weather_obs, t.sites, t.areas)
    g = grid.hourly_signals(t.grid_export_rows, t.areas, t.datasets, _series_tasks(t))
    gw = align.pivot_signals(g.where(F.col("signal").isin(align.MODEL_GRID_SIGNALS)),
                             ["area_code", "ts"], "signal", "value", align.MODEL_GRID_SIGNALS)
    joined = align.enrich_left(align.align_inner(["area_code", "ts"], p, w), ["area_code", "ts"], gw)
    return joined.select("area_code", "ts", *HOURLY_COLUMNS)


def fill_hourly(aligned: DataFrame) -> DataFrame:
    """Every column, price included, interpolated and filled at both ends per area."""
    return fill.impute_gaps(aligned, KEYS, "ts", HOURLY_COLUMNS)


#: What the hourly table, and so every model, is made from; and what runs are made from.
EXPORT_TABLES = ["datasets", "areas", "sites", "grid_export_rows", "weather_obs", "price_rows"]
RUN_TABLES = ["datasets", "areas", "sites", "price_rows", "grid_payloads", "weather_payloads"]


def _table_path(spark: SparkSession, name: str, folder: str, tables=EXPORT_TABLES) -> str:
    t = Tables(spark, folder)
    return session.derived_table_path(spark, name, folder, [t.path(n) for n in tables])


def write_or_reuse(spark: SparkSession, df_builder, path: str, schema: T.StructType, columns) -> DataFrame:
    """Writes the table partitioned by area unless a complete copy already exists, then reads it."""
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        df_builder().write.mode("overwrite").partitionBy("area_code").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*columns)


def clean_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled hourly table of every area, written partitioned by area."""
    t = Tables(spark, folder)
    path = _table_path(spark, "clean_hourly", folder)
    return write_or_reuse(spark, lambda: fill_hourly(aligned_hourly(t).repartition(_series_tasks(t), *KEYS)), path, CLEAN_SCHEMA,
                          ["area_code", "ts", *HOURLY_COLUMNS])


def build_clean_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price, weather and grid exports to one gap-filled hourly table per area."""
    return clean_hourly_table(spark, folder)


def missing_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts per area and column of the aligned table, before and after filling."""
    t = Tables(spark, folder)
    before = stats.missing_summary(aligned_hourly(t), KEYS, HOURLY_COLUMNS).withColumn("stage", F.lit("before"))
    after = stats.missing_summary(clean_hourly_table(spark, folder), KEYS, HOURLY_COLUMNS) \
        .withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("area_code", "stage", "column_name", "missing", "pct", "rank")


def hourly_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and input column, the latest hour with a value before filling, against the latest priced hour.

    Gap filling hides a stalled feed by carrying its last value forward;
    this report reads the aligned table before filling, so a feed that
    stopped shows a positive lag in hours behind the prices.  A column
    with no value at all has a null last hour and lag.
    """
    aligned = aligned_hourly(Tables(spark, folder))
    last = aligned.groupBy(*KEYS).agg(*[F.max(F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c)
                                        for c in HOURLY_COLUMNS])
    stacked = last.select(*KEYS, F.col("price").alias("last_price_ts"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("last_ts")) for c in HOURLY_COLUMNS])).alias("_c"))
    hour = 3_600_000_000
    lag = ((F.unix_micros("last_price_ts") - F.unix_micros("_c.last_ts")) / hour).cast("long")
    return stacked.select(*KEYS, "_c.column_name", "_c.last_ts", "last_price_ts", lag.alias("lag_hours"))


def training_features(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Label and the 19 features for training, rows with any null dropped.

    Calendar fields are local; lags and rolling means count rows per area;
    nuclear output is delayed 72 rows so the model never sees it early.
    """
    df = clean.join(areas.select("area_code", "tz"), "area_code")
    df = features.calendar_features(df)
    df = windows.lag_features(df, KEYS, "price", (24, 168))
    df = windows.delay_signal(df, KEYS, "nuclear_mw", 72)
    df = features.supply_demand_features(df)
    df = windows.rolling_mean(df, KEYS, ["wind_forecast_72h_mw", "consumption_forecast_72h_mw"], 6,
                              names=["wind_forecast_roll_6h", "consumption_forecast_roll_6h"])
    return df.select(*FEATURE_TABLE_COLUMNS).dropna(how="any")


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written training feature table, columns in training order."""
    t = Tables(spark, folder)
    path = _table_path(spark, "training_features", folder)
    return write_or_reuse(spark, lambda: training_features(clean_hourly_table(spark, folder).repartition(_series_tasks(t), *KEYS), t.areas),
                          path, FEATURE_SCHEMA, FEATURE_TABLE_COLUMNS)


def build_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Label and 19 features per area and hour, warm-up rows dropped."""
    return feature_table(spark, folder)


def split_column(ts: str = "ts", tz: str = "tz", validation_start: str = VALIDATION_START,
                 test_start: str = TEST_START) -> F.Column:
    """'train', 'validation' or 'test' from half-open ranges between local-midnight cuts."""
    v = times.local_midnight(F.to_date(F.lit(validation_start)), F.col(tz))
    s = times.local_midnight(F.to_date(F.lit(test_start)), F.col(tz))
    return (F.when(F.col(ts) < v, F.lit("train"))
             .when(F.col(ts) < s, F.lit("validation"))
             .otherwise(F.lit("test")))


def split_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with a ``split`` column."""
    t = Tables(spark, folder)
    return (feature_table(spark, folder).join(t.areas.select("area_code", "tz"), "area_code")
            .withColumn("split", split_column()).drop("tz"))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation or test label of every feature row, by date."""
    return split_features(spark, folder).select("area_code", "ts", "split")


def last_rows_per_area(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The latest ``n`` feature rows of each area, position 1 the latest."""
    from voltframe.operators import ranking
    return ranking.edge_rows(feature_table(spark, folder), KEYS, "ts", n, last=True) \
        .select("area_code", "ts", "position", "price")


def write_table_csv(df: DataFrame, path: str) -> None:
    """Writes rows as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV files written by ``write_table_csv`` with a declared schema."""
    return spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)


CSV_SCHEMA = _schema([("area_code", T.StringType()), ("ts_text", T.StringType())]
                     + [(c, T.DoubleType()) for c in HOURLY_COLUMNS])


def hourly_table_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean hourly table as CSV with local-offset times and reads it back."""
    t = Tables(spark, folder)
    clean = clean_hourly_table(spark, folder).join(t.areas.select("area_code", "tz"), "area_code")
    out = clean.select("area_code", times.iso_local_text("ts", "tz", sep=" ").alias("ts_text"), *HOURLY_COLUMNS)
    path = session.job_folder(spark, "hourly-csv")
    write_table_csv(out, path)
    back = read_table_csv(spark, path, CSV_SCHEMA)
    return back.select("area_code", "ts_text", times.parse_offset_text("ts_text").alias("ts"), *HOURLY_COLUMNS)
