"""Operators on small hand-built series, including the worked edge cases of each rule."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe import session
from voltframe.functions import features, numbers, times
from voltframe.operators import align, fill, resample, stats, windows

UTC = dt.timezone.utc


def series(spark, values, key="k"):
    rows = [(key, dt.datetime(2024, 1, 1, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, ts timestamp, v double")


def values_of(df, col="v"):
    return [r[col] for r in df.orderBy("ts").collect()]


GAPPY = [None, 10.0, None, None, 40.0, None]


@pytest.mark.parametrize("op, expected", [
    (fill.interpolate_linear, [None, 10, 20, 30, 40, 40]),
    (fill.forward_fill, [None, 10, 10, 10, 40, 40]),
    (fill.backward_fill, [10, 10, 40, 40, 40, None]),
    (fill.impute_gaps, [10, 10, 20, 30, 40, 40]),
])
def test_fill_rules(spark, op, expected):
    out = values_of(op(series(spark, GAPPY), ["key"], "ts", ["v"]))
    assert out == expected


def test_interpolation_counts_rows_not_hours(spark):
    df = spark.createDataFrame([("k", dt.datetime(2024, 1, 1, h), v) for h, v in [(0, 0.0), (1, None), (10, 10.0)]],
                               "key string, ts timestamp, v double")
    assert values_of(fill.interpolate_linear(df, ["key"], "ts", ["v"])) == [0, 5, 10]


def test_all_null_series_stays_null_and_keys_do_not_mix(spark):
    df = series(spark, [None, None, None], "a").unionByName(series(spark, [1.0, None, 3.0], "b"))
    out = fill.impute_gaps(df, ["key"], "ts", ["v"])
    assert values_of(out.where("key = 'a'")) == [None, None, None]
    assert values_of(out.where("key = 'b'")) == [1, 2, 3]


def test_rolling_mean_needs_full_window(spark):
    df = series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    out = windows.rolling_mean(df, ["key"], ["v"], 3, names=["r"])
    assert values_of(out, "r") == [None, None, 2, None, None, None, 6]


def test_lags_and_delay(spark):
    df = series(spark, [float(i) for i in range(6)])
    out = windows.lag_features(df, ["key"], "v", (2,))
    assert values_of(out, "v_lag_2") == [None, None, 0, 1, 2, 3]
    assert values_of(windows.delay_signal(df, ["key"], "v", 3)) == [None, None, None, 0, 1, 2]


def test_hourly_means_keep_empty_hours(spark):
    rows = [("k", dt.datetime(2024, 1, 1, 0, 0), 10.0, "UTC"), ("k", dt.datetime(2024, 1, 1, 0, 15), 20.0, "UTC"),
            ("k", dt.datetime(2024, 1, 1, 2, 0), 40.0, "UTC")]
    df = spark.createDataFrame(rows, "key string, instant timestamp, v double, tz string")
    out = resample.hourly_means(df, ["key"], "instant", "tz", ["v"])
    assert values_of(out) == [15, None, 40]


def test_larger_tables_deal_their_series_to_more_tasks(spark, scratch, monkeypatch):
    path = str(scratch / "readings")
    rows = [(f"k{n % 40}", dt.datetime(2024, 1, 1 + n // 40, 0, 0), float(n), "UTC") for n in range(400)]
    spark.createDataFrame(rows, "key string, instant timestamp, v double, tz string").coalesce(1).write.parquet(path)
    few = session.series_tasks(spark, [path, str(scratch / "absent")])
    monkeypatch.setattr(session, "SERIES_BYTES", 50)
    many = session.series_tasks(spark, [path])
    assert few == spark.sparkContext.defaultParallelism and many > few
    df = spark.read.parquet(path)
    dealt = resample.hourly_means(df, ["key"], "instant", "tz", ["v"], tasks=many)
    assert dealt.rdd.getNumPartitions() == many
    assert sorted(map(str, dealt.collect())) == sorted(map(str, resample.hourly_means(df, ["key"], "instant", "tz", ["v"]).collect()))


def test_local_hour_start_in_half_hour_zone_and_fall_back(spark):
    rows = [(dt.datetime(2024, 7, 1, 3, 40), "Asia/Kolkata"), (dt.datetime(2024, 10, 27, 0, 10), "Europe/Helsinki"),
            (dt.datetime(2024, 10, 27, 1, 10), "Europe/Helsinki")]
    df = spark.createDataFrame(rows, "ts timestamp, tz string")
    got = [r.h for r in df.select(times.local_hour_start("ts", "tz").alias("h")).collect()]
    assert got == [dt.datetime(2024, 7, 1, 3, 30), dt.datetime(2024, 10, 27, 0, 0), dt.datetime(2024, 10, 27, 1, 0)]


def test_offsets_across_fall_back(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 27, 0),), (dt.datetime(2024, 10, 27, 1),)], "ts timestamp")
    got = [r.t for r in df.select(times.iso_local_text("ts", F.lit("Europe/Helsinki")).alias("t")).orderBy("ts").collect()]
    assert got == ["2024-10-27T03:00:00+03:00", "2024-10-27T03:00:00+02:00"]
    utc = df.select(times.iso_utc_text("ts").alias("t")).orderBy("t").first().t
    assert utc == "2024-10-27T00:00:00Z"


def test_calendar_features_are_local(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 22), "Europe/Helsinki")], "ts timestamp, tz string")
    r = features.calendar_features(df).first()
    assert (r.hour, r.day_of_week, r.month, r.is_weekend) == (0, 5, 1, 1)


def test_session_zone_does_not_change_local_fields(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 22), "Europe/Helsinki")], "ts timestamp, tz string")
    before = features.calendar_features(df).select("hour", "day_of_week", "month").first()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = features.calendar_features(df).select("hour", "day_of_week", "month").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_daylight_saving_days_have_23_and_25_hours(spark):
    start = dt.datetime(2024, 3, 30, 22)
    hours = [start + dt.timedelta(hours=i) for i in range(23)]
    start2 = dt.datetime(2024, 10, 26, 21)
    hours += [start2 + dt.timedelta(hours=i) for i in range(25)]
    df = spark.createDataFrame([("k", h, 1.0, "Europe/Helsinki") for h in hours], "key string, ts timestamp, v double, tz string")
    out = {r.day: r.hours for r in resample.daily_means(df, ["key"], "ts", "tz", "v").collect()}
    assert out[dt.date(2024, 3, 31)] == 23
    assert out[dt.date(2024, 10, 27)] == 25


def test_run_window_start_moves_across_spring_forward(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 2), "Europe/Helsinki")], "d date, tz string")
    m = times.local_midnight(F.col("d"), F.col("tz"))
    r = df.select(times.add_hours(m, -168).alias("s"), F.lit("Europe/Helsinki").alias("tz")).first()
    local = df.select(times.iso_local_text(times.add_hours(m, -168), F.col("tz")).alias("t")).first().t
    assert local == "2024-03-25T23:00:00+02:00"
    assert r.s == dt.datetime(2024, 3, 25, 21)


def test_decimal_text_parsing(spark):
    df = spark.createDataFrame([("-",), (" 1.5 ",), ("NaN",), ("1,5",), ("",), (None,), ("-0.4",), ("3",)], "s string")
    got = [r.x for r in df.select(numbers.parse_decimal_text("s").alias("x")).collect()]
    assert got == [None, 1.5, None, None, None, None, -0.4, 3.0]


def test_strict_instants(spark):
    texts = ["2024-07-01T00:00:00.000Z", "2024-07-01T03:00:00+03:00", "2024-07-01T00:00:00Z", "", "n/a", "NULL",
             "2024-02-30T00:00:00Z", "2024-07-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.x for r in df.select(times.parse_instant("s").alias("x")).collect()]
    assert got[:3] == [dt.datetime(2024, 7, 1)] * 3
    assert got[3:] == [None] * 5


def test_supply_demand(spark):
    df = spark.createDataFrame([(4.0, 3.0, 1.0, 15.0), (4.0, 3.0, 1.0, -1.0), (None, 3.0, 1.0, 15.0)],
                               "nuclear_mw double, wind_forecast_72h_mw double, solar_forecast_72h_mw double, "
                               "consumption_forecast_72h_mw double")
    rows = features.supply_demand_features(df).collect()
    assert (rows[0].total_cheap_supply, rows[0].residual_demand, rows[0].supply_demand_ratio) == (8, 7, 0.5)
    assert rows[1].supply_demand_ratio is None
    assert rows[2].total_cheap_supply is None and rows[2].residual_demand is None


def test_combine_first(spark):
    p = spark.createDataFrame([(1, None), (2, 2.0)], "t int, v double")
    f = spark.createDataFrame([(0, 7.0), (1, 8.0), (2, 9.0)], "t int, v double")
    got = [r.v for r in align.combine_first(p, f, ["t"]).orderBy("t").collect()]
    assert got == [7, 8, 2]


def test_describe_quartiles_and_box_whiskers(spark):
    df = spark.createDataFrame([("k", float(v)) for v in (1, 2, 3, 10)], "key string, v double")
    d = stats.describe_columns(df, ["key"], ["v"]).first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 4.75)
    long = spark.createDataFrame([("k", float(v)) for v in (1, 2, 3, 4, 100)], "key string, value double")
    b = stats.box_statistics(long, ["key"]).first()
    assert (b.q1, b.median, b.q3, b.whisker_low, b.whisker_high) == (2, 3, 4, 1, 4)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([("k", float(i), 1.0) for i in range(5)], "key string, a double, b double")
    m = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["key"], ["a", "b"]).collect()}
    assert m[("a", "a")] == pytest.approx(1.0)
    assert m[("a", "b")] is None and m[("b", "a")] is None and m[("b", "b")] is None


def test_histogram_edges_hold_every_value(spark):
    df = spark.createDataFrame([("k", float(v)) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "key string, r double")
    h = stats.equal_width_histogram(df, ["key"], "r", 10).orderBy("bin").collect()
    assert [x["count"] for x in h] == [1] * 9 + [2]
    same = spark.createDataFrame([("k", 3.0), ("k", 3.0)], "key string, r double")
    h2 = stats.equal_width_histogram(same, ["key"], "r", 10).orderBy("bin").collect()
    assert h2[0]["count"] == 2 and sum(x["count"] for x in h2) == 2


def test_density_integrates_to_about_one(spark):
    import random
    rnd = random.Random(7)
    df = spark.createDataFrame([("k", rnd.gauss(0, 1)) for _ in range(400)], "key string, r double")
    pts = stats.gaussian_density(df, ["key"], "r", 200).orderBy("point").collect()
    step = pts[1].x - pts[0].x
    assert 0.9 < sum(p.density for p in pts) * step < 1.05


def test_missing_summary_ranks_and_rounds_half_even(spark):
    rows = [("k", None if i < 1 else 1.0, None if i < 3 else 1.0) for i in range(8)]
    df = spark.createDataFrame(rows, "key string, a double, b double")
    got = {r.column_name: (r.missing, r.pct, r.rank) for r in stats.missing_summary(df, ["key"], ["a", "b"]).collect()}
    assert got == {"b": (3, 37.5, 1), "a": (1, 12.5, 2)}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("k", float("nan")), ("k", 1.0)], "key string, a double")
    r = stats.missing_summary(df, ["key"], ["a"]).first()
    assert r.missing == 1 and math.isclose(r.pct, 50.0)


def test_complete_hours_fills_gaps_per_key(spark):
    h = dt.datetime(2024, 3, 31, 0)
    rows = [("a", h, 1.0), ("a", h + dt.timedelta(hours=3), 4.0), ("a", h + dt.timedelta(hours=4), None),
            ("b", h, 7.0), ("c", h + dt.timedelta(hours=2), None)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, v double")
    got = sorted((r.key, r.ts, r.v) for r in resample.complete_hours(df, ["key"], "ts", ["v"]).collect())
    want = sorted([("a", h + dt.timedelta(hours=i), v) for i, v in enumerate([1.0, None, None, 4.0, None])]
                  + [("b", h, 7.0), ("c", h + dt.timedelta(hours=2), None)])
    assert got == want


def test_density_equals_the_sum_of_all_kernels(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0, 1, 700), rng.normal(9, 0.1, 300), [60.0]])
    df = spark.createDataFrame([("k", float(x)) for x in values], "key string, r double")
    found = stats.gaussian_density(df, ["key"], "r", 200).orderBy("point").toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    direct = np.exp(-((found.x.to_numpy()[:, None] - values) / h) ** 2 / 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert np.abs(found.density - direct).max() < 1e-9


def test_filling_many_columns_sorts_a_series_once_each_way(spark):
    cols = [f"c{n}" for n in range(9)]
    rows = spark.createDataFrame([("a", 1, *[None] * 9), ("a", 2, *[4.0] * 9), ("a", 3, *[None] * 9), ("a", 4, *[8.0] * 9)],
                                 "k string, t int, " + ", ".join(f"{c} double" for c in cols))
    filled = fill.impute_gaps(rows, ["k"], "t", cols)
    assert [tuple(r)[2:] for r in filled.orderBy("t").collect()] == [(v,) * 9 for v in (4.0, 4.0, 6.0, 8.0)]
    plan = filled._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") <= 3
