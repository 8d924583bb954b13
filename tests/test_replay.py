"""Replayed runs, their distance from the training rows, and monthly refits, on feeds made up for the test."""

import datetime as dt

import numpy as np
import pytest
from voltframe.plans import replay
from voltframe.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 1, 10, 8)  # 10:00 local time
START = dt.datetime(2025, 1, 8)
GRID = '{"data": [{"startTime": "2025-01-10T00:00:00Z", "endTime": "2025-01-10T01:00:00Z", "value": 7.0}]}'


def landed(spark, root, prices):
    """One run of one area; ``prices`` are (hour after START, price, publication text)."""
    spark.createDataFrame([("AA", "E1", "A", "Europe/Helsinki", "EUR", START)], SCHEMAS["areas"]).write.parquet(f"{root}/areas.parquet")
    spark.createDataFrame([("S", "AA", 1, 0.0, 0.0)], SCHEMAS["sites"]).write.parquet(f"{root}/sites.parquet")
    spark.createDataFrame([(188, "nuclear_mw", "MW", 3, "")], SCHEMAS["datasets"]).write.parquet(f"{root}/datasets.parquet")
    grid = [(1, "AA", 188, START, START, NOW, 200, GRID), (2, "AA", 188, START, START, NOW + dt.timedelta(hours=2), 500, None)]
    spark.createDataFrame(grid, SCHEMAS["grid_run_archive"]).write.parquet(f"{root}/grid_run_archive.parquet")
    spark.createDataFrame([], SCHEMAS["weather_run_archive"]).write.parquet(f"{root}/weather_run_archive.parquet")
    rows = [("p", (START + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S.000"), "PT60M", "E1", "A", "BZN", "AA", p, "EUR", seen)
            for h, p, seen in prices]
    spark.createDataFrame(rows, SCHEMAS["price_rows"]).write.parquet(f"{root}/price_rows.parquet")
    return str(root)


EARLY, LATE = "2025-01-09 12:00:00", "2025-01-11 00:00:00"
# Prices for every hour of three days; the hours a day before the forecast were revised, some of them too late to be known.
PRICES = [(h, float(h), EARLY) for h in range(72)] + [(34, 100.0, EARLY), (35, 500.0, LATE), (36, 900.0, "soon"), (60, 3.0, LATE)]


def test_a_run_sees_only_prices_published_before_it(spark, scratch):
    rows = {r.ts: r for r in replay.replay_runs_as_known(spark, landed(spark, scratch / "a", PRICES)).collect()}
    first = min(rows)
    assert first == NOW and len(rows) == 16  # hours from the run to the last priced one
    at = lambda hour: rows[START + dt.timedelta(hours=hour)]
    assert [at(h).lead_hours for h in (56, 57, 71)] == [0, 1, 15]
    assert at(58).price_lag_24 == (34 + 100) / 2  # both rows were known
    assert at(59).price_lag_24 == 35 and at(60).price_lag_24 == 36  # published later, or nobody knows when
    assert at(60).price == (60 + 3) / 2 and at(56).nuclear_mw == 7


def test_later_prices_change_the_label_and_no_feature(spark, scratch):
    changed = [(h, p * 2 if seen == LATE else p, seen) for h, p, seen in PRICES] + [(70, 1000.0, LATE)]
    a, b = (replay.replay_runs_as_known(spark, landed(spark, scratch / name, prices)).orderBy("ts")
            for name, prices in (("b", PRICES), ("c", changed)))
    assert a.drop("price").collect() == b.drop("price").collect()
    assert a.select("price").collect() != b.select("price").collect()


def test_a_run_without_known_prices_gives_no_rows(spark, scratch):
    folder = landed(spark, scratch / "d", [(h, 1.0, LATE) for h in range(72)])
    assert replay.replay_runs_as_known(spark, folder).count() == 0


def test_skew_counts_pairs_in_which_both_values_are_known(spark):
    day = dt.datetime(2025, 3, 1)
    known = spark.createDataFrame([("A", day, 3, 1.0, 5), ("A", day, 23, 2.0, 5), ("A", day, 24, None, 5), ("B", day, 1, 9.0, 5)],
                                  "area_code string, ts timestamp, lead_hours int, wind double, hour int")
    trained = spark.createDataFrame([("A", day, 4.0, 5)], "area_code string, ts timestamp, wind double, hour int")
    found = {(r.lead_day, r.feature): (r.pairs, r.mean_trained, r.mean_known, r.mae)
             for r in replay.feature_skew(known, trained, ("wind", "hour")).collect()}
    assert found == {(0, "wind"): (2, 4.0, 1.5, 2.5), (0, "hour"): (2, 5.0, 5.0, 0.0), (1, "hour"): (1, 5.0, 5.0, 0.0)}
