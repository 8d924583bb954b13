"""Incremental and streaming jobs on small landed tables built here, including a stop and restart."""

import datetime as dt
from collections import defaultdict
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from voltframe.sources.tables import SCHEMAS
from voltframe.streaming import exports, payloads, upsert

UTC = dt.timezone.utc
TZ = "Europe/Helsinki"

# Export rows made up for the test: file, area, dataset, start text, value, exported_at.
ROWS = [
    ("f1", "AA", 1, "2024-01-01T00:00:00Z", 10.0, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ("f1", "AA", 1, "2024-01-01T00:15:00Z", 20.0, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ("f1", "AA", 1, "2024-01-01T01:00:00Z", None, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ("f1", "AA", 1, "2024-01-01T01:00:00Z", None, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ("f1", "AA", 2, "not a time", 5.0, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ("f1", "BB", 1, "2024-10-27T00:30:00+00:00", 7.0, dt.datetime(2024, 1, 5, tzinfo=UTC)),
    # a later file revises one reading and adds new ones
    ("f2", "AA", 1, "2024-01-01T00:15:00Z", 30.0, dt.datetime(2024, 5, 2, tzinfo=UTC)),
    ("f2", "AA", 1, "2024-01-01T02:00:00Z", 4.0, dt.datetime(2024, 5, 2, tzinfo=UTC)),
    ("f2", "AA", 1, "2024-01-01T02:00:00Z", 4.0, dt.datetime(2024, 5, 2, tzinfo=UTC)),
    ("f2", "BB", 1, "2024-10-27T01:30:00+00:00", 9.0, dt.datetime(2024, 5, 2, tzinfo=UTC)),
    # a third file, exported later still, revises the BB reading of f1
    ("f3", "BB", 1, "2024-10-27T00:30:00+00:00", 8.0, dt.datetime(2024, 9, 9, tzinfo=UTC)),
]


def landed(spark, root):
    areas = [("AA", "E1", "Area A", TZ, "EUR", dt.datetime(2020, 1, 1)),
             ("BB", "E2", "Area B", TZ, "EUR", dt.datetime(2020, 1, 1))]
    spark.createDataFrame(areas, SCHEMAS["areas"]).write.parquet(f"{root}/areas.parquet")
    rows = [(f, a, d, start, start, v, e) for f, a, d, start, v, e in ROWS]
    spark.createDataFrame(rows, SCHEMAS["grid_export_rows"]).write.parquet(f"{root}/grid_export_rows.parquet")
    return str(root)


def brute_force():
    """Latest export wins per reading, equal export times pooled, then means per local hour."""
    readings = defaultdict(list)
    for _, area, ds, start, value, exported in ROWS:
        try:
            instant = dt.datetime.fromisoformat(start.replace("Z", "+00:00"))
        except ValueError:
            continue
        readings[(area, ds, instant)].append((exported, value))
    hours = defaultdict(list)
    for (area, ds, instant), versions in readings.items():
        last = max(e for e, _ in versions)
        values = [v for e, v in versions if e == last and v is not None]
        local = instant.astimezone(ZoneInfo(TZ))
        start = local.replace(minute=0, second=0, microsecond=0).astimezone(UTC)
        hours[(area, ds, start.replace(tzinfo=None))].append((sum(values) / len(values) if values else None, last))
    out = {}
    for key, vs in hours.items():
        known = [v for v, _ in vs if v is not None]
        if known:
            out[key] = (sum(known) / len(known), len(known), max(e for _, e in vs).replace(tzinfo=None))
    return out


def result(df):
    return {(r.area_code, r.dataset_id, r.ts): (r.value, r.readings, r.last_exported_at) for r in df.collect()}


def assert_close(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1:] == want[k][1:], k


def test_incremental_upsert_matches_brute_force(spark, scratch):
    folder = landed(spark, scratch / "whole")
    assert_close(result(exports.incremental_export_upsert(spark, folder)), brute_force())


def test_incremental_upsert_resumes_after_a_stop(spark, scratch, monkeypatch):
    folder = landed(spark, scratch / "stopped")
    real = upsert.upsert
    calls = {"n": 0}

    def failing(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost")  # a failure in the middle of the run, made up for the test
        return real(*args, **kwargs)

    monkeypatch.setattr(upsert, "upsert", failing)
    with pytest.raises(RuntimeError):
        exports.incremental_export_upsert(spark, folder)
    monkeypatch.setattr(upsert, "upsert", real)
    assert_close(result(exports.incremental_export_upsert(spark, folder)), brute_force())


def test_stream_hourly_means_match_brute_force(spark, scratch):
    folder = landed(spark, scratch / "stream")
    got = {(r.area_code, r.dataset_id, r.ts): (r.value, r.readings)
           for r in exports.stream_export_hourly_means(spark, folder).collect()}
    # the stream pools every valid row of an hour, revisions included
    want = defaultdict(list)
    for _, area, ds, start, value, _ in ROWS:
        try:
            instant = dt.datetime.fromisoformat(start.replace("Z", "+00:00"))
        except ValueError:
            continue
        if value is not None:
            want[(area, ds, instant.replace(minute=0).astimezone(UTC).replace(tzinfo=None))].append(value)
    assert set(got) == set(want)
    for k, vs in want.items():
        assert got[k][0] == pytest.approx(sum(vs) / len(vs)) and got[k][1] == len(vs)


def test_a_late_file_is_merged_alone_and_equals_a_rebuild(spark, scratch, monkeypatch):
    whole = landed(spark, scratch / "rebuild")
    folder = str(scratch / "growing")
    spark.read.parquet(f"{whole}/areas.parquet").write.parquet(f"{folder}/areas.parquet")
    rows = spark.read.parquet(f"{whole}/grid_export_rows.parquet")
    rows.where("file_name <> 'f2'").write.parquet(f"{folder}/grid_export_rows.parquet")
    exports.incremental_export_upsert(spark, folder).collect()
    exports.stream_export_hourly_means(spark, folder).collect()
    # f2 belongs between the two files that are merged already; f1b to the very quarter of f1
    late = rows.where("file_name = 'f2'").unionByName(
        rows.where("file_name = 'f1' and dataset_id = 1 and area_code = 'BB'").selectExpr(
            "'f1b' as file_name", "area_code", "3 as dataset_id", "start_time", "end_time", "value", "exported_at"))
    late.write.mode("append").parquet(f"{folder}/grid_export_rows.parquet")

    merged = []
    real = exports.merge_new_files
    monkeypatch.setattr(exports, "merge_new_files", lambda *a: merged.extend(real(*a)))
    got = result(exports.incremental_export_upsert(spark, folder))
    assert len(merged) == 2  # one batch for each late file, none for those merged before
    extra = {k: v for k, v in got.items() if k[1] == 3}
    assert [v[:2] for v in extra.values()] == [(7.0, 1)]
    assert_close({k: v for k, v in got.items() if k[1] != 3}, brute_force())

    means = lambda f: {tuple(r) for r in exports.stream_export_hourly_means(spark, f).where("dataset_id <> 3").collect()}
    assert means(folder) == means(whole)


def document(doc_id, day, hours):
    """A forecast document made up for the test, published at noon."""
    rows = ",".join(f'{{"timestamp":"2024-03-0{day}T{h:02d}:00:00+02:00","pred_price":{doc_id}.0}}' for h in hours)
    return doc_id, "AA", dt.datetime(2024, 3, day, 12, doc_id, tzinfo=UTC), f'{{"history":[],"forecast":[{rows}]}}'


def test_the_newest_document_wins_even_without_rows_and_replays_change_nothing(spark, scratch):
    folder = landed(spark, scratch / "docs")
    docs = [document(1, 1, [13, 14]), document(2, 1, []), document(3, 2, [13])]
    land = lambda d: spark.createDataFrame(d, SCHEMAS["forecast_docs"]).coalesce(1).write.mode("append").parquet(
        f"{folder}/forecast_docs.parquet")
    shown = lambda: sorted((r.run_date.day, r.doc_id, r.pred_price)
                           for r in payloads.stream_latest_forecast_docs(spark, folder).collect())
    land(docs[:1])
    assert shown() == [(1, 1, 1.0), (1, 1, 1.0)]
    land(docs[1:])
    assert shown() == [(2, 3, 3.0)]
    land(docs)  # the same documents land again
    assert shown() == [(2, 3, 3.0)]


def response(payload_id, fetch_day, hours, value):
    """A grid response made up for the test: one record for each hour of the fifth of March."""
    records = ",".join(f'{{"startTime":"2024-03-05T{h:02d}:00:00Z","endTime":"","value":{value}}}' for h in hours)
    at = dt.datetime(2024, 3, fetch_day, 6, tzinfo=UTC)
    return payload_id, "AA", 1, at, at, at, 200, f'{{"data":[{records}]}}'


def test_the_latest_fetch_wins_and_nothing_piles_up(spark, scratch):
    folder = landed(spark, scratch / "responses")
    spark.createDataFrame([(1, "wind", "MW", 3, "")], SCHEMAS["datasets"]).write.mode("overwrite").parquet(f"{folder}/datasets.parquet")
    land = lambda rows: spark.createDataFrame(rows, SCHEMAS["grid_payloads"]).coalesce(1).write.mode("append").parquet(
        f"{folder}/grid_payloads.parquet")
    shown = lambda: {r.ts.hour: (r.value, r.fetched_at.day) for r in payloads.stream_grid_payload_ingest(spark, folder).collect()}
    land([response(1, 1, [1, 2, 3], 10.0), response(2, 1, [1], 20.0), response(9, 1, [], 0.0)])
    assert shown() == {1: (15.0, 1), 2: (10.0, 1), 3: (10.0, 1)}
    for day in range(2, 5):  # every fetch revises two of the hours
        land([response(10 * day, day, [1, 2], float(day))])
    land([response(1, 1, [1, 2, 3], 10.0)])  # an old response lands again
    assert shown() == {1: (4.0, 4), 2: (4.0, 4), 3: (10.0, 1)}
    base = payloads.session.state_path(spark, "stream_grid_payload_ingest", f"{folder}/grid_payloads.parquet", payloads.SIGNAL_SCHEMA)
    assert upsert.read_table(spark, f"{base}/table", payloads.SIGNAL_SCHEMA).count() == 3
    assert not (Path(base) / "checkpoint" / "signals" / "state").exists()


def test_a_replayed_batch_replaces_its_own_totals(spark, scratch):
    path = str(scratch / "table")
    batch = spark.createDataFrame([("AA", "2024-01", 1, dt.datetime(2024, 1, 1), 5.0, 2)], exports.MEANS_SCHEMA)
    for _ in range(2):
        upsert.upsert(spark, batch, path, exports.MEANS_SCHEMA, ["area_code", "month"], exports._replace_keys)
    other = batch.selectExpr("area_code", "'2024-02' as month", "dataset_id", "timestamp'2024-02-01' as ts", "total", "readings")
    before = {f: f.stat().st_mtime_ns for f in (scratch / "table").rglob("month=2024-01/*.parquet")}
    upsert.upsert(spark, other, path, exports.MEANS_SCHEMA, ["area_code", "month"], exports._replace_keys)
    assert before == {f: f.stat().st_mtime_ns for f in (scratch / "table").rglob("month=2024-01/*.parquet")}
    assert sorted(r.total for r in upsert.read_table(spark, path, exports.MEANS_SCHEMA).collect()) == [5.0, 5.0]


def test_a_partition_is_written_as_one_file(spark, scratch):
    path, hour = str(scratch / "table"), dt.datetime(2025, 1, 1)
    rows = [(area, "2025-01", n, hour, 1.0, 1) for area in ("A", "B") for n in range(40)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # few rows would end up in one task
    try:
        for _ in range(2):
            upsert.upsert(spark, spark.createDataFrame(rows, exports.MEANS_SCHEMA), path, exports.MEANS_SCHEMA,
                          ["area_code", "month"], exports._replace_keys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(f.parent.parent.name for f in (scratch / "table").rglob("*.parquet")) == ["area_code=A", "area_code=B"]
    assert upsert.read_table(spark, path, exports.MEANS_SCHEMA).count() == 80
