"""Export rows set aside, on rows made up for the test."""

import datetime as dt

from voltframe import session
from voltframe.plans import quality
from voltframe.sources.tables import SCHEMAS


def test_larger_export_tables_are_grouped_in_more_tasks(spark, scratch, monkeypatch):
    at = dt.datetime(2024, 1, 2)
    row = lambda n, area="A", value=1.0: ("f.csv", area, 1, f"2024-01-01T{n:02d}:00:00.000Z", "", value, at)
    held = {"areas": [("A", "e", "n", "UTC", "EUR", at)], "datasets": [(1, "wind", "MW", 60, "t")],
            "grid_export_rows": [row(n) for n in range(20)] + [row(3)] * 2 + [row(1, "B"), row(2, value=None)]}
    for name, rows in held.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(scratch / f"{name}.parquet"))
    seen, classify = [], quality.classify_rows
    monkeypatch.setattr(session, "SERIES_BYTES", 20)
    monkeypatch.setattr(quality, "classify_rows", lambda rows, *rest: seen.append(rows.rdd.getNumPartitions()) or classify(rows, *rest))
    got = {(r.reason, r.rows) for r in quality.quarantine_bad_export_rows(spark, str(scratch)).collect()}
    assert got == {("duplicate", 2), ("unknown_area", 1), ("null_value", 1)}
    assert seen[0] > spark.sparkContext.defaultParallelism
