"""DuckDB statements that state the final tables of the streaming and incremental jobs.

Each equals the batch result over the whole landed table, whatever order
and batches the rows arrived in.
"""

from __future__ import annotations

from voltframe.plans.feeds_sql import DOC_ROWS
from voltframe.plans.hourly_sql import ISO_INSTANT, hour_start

STATEMENTS = {
    "stream_export_hourly_means": f"""
WITH r AS (
    SELECT g.area_code, g.dataset_id, g.value, a.tz, try_cast(g.start_time AS TIMESTAMPTZ) AS instant
    FROM grid_export_rows g JOIN areas a ON a.area_code = g.area_code
    WHERE regexp_full_match(g.start_time, {ISO_INSTANT}) AND g.value IS NOT NULL AND NOT isnan(g.value)
)
SELECT area_code, dataset_id, {hour_start('instant', 'tz')} AS ts, avg(value) AS value, count(*)::BIGINT AS readings
FROM r WHERE instant IS NOT NULL GROUP BY ALL""",
    "incremental_export_upsert": f"""
WITH r AS (
    SELECT g.area_code, g.dataset_id, g.exported_at, CASE WHEN isnan(g.value) THEN NULL ELSE g.value END AS value,
           try_cast(g.start_time AS TIMESTAMPTZ) AS instant
    FROM grid_export_rows g WHERE regexp_full_match(g.start_time, {ISO_INSTANT})
), latest AS (
    SELECT area_code, dataset_id, instant, max(exported_at) AS exported_at FROM r WHERE instant IS NOT NULL GROUP BY ALL
), reading AS (
    SELECT r.area_code, r.dataset_id, r.instant, l.exported_at, avg(r.value) AS v
    FROM r JOIN latest l ON l.area_code = r.area_code AND l.dataset_id = r.dataset_id AND l.instant = r.instant
                        AND l.exported_at = r.exported_at
    GROUP BY ALL
)
SELECT x.area_code, x.dataset_id, {hour_start('x.instant', 'a.tz')} AS ts, avg(x.v) AS value,
       count(x.v)::BIGINT AS readings, max(x.exported_at) AS last_exported_at
FROM reading x JOIN areas a ON a.area_code = x.area_code
GROUP BY ALL HAVING count(x.v) > 0""",
    "stream_grid_payload_ingest": f"""
WITH ok AS (
    SELECT area_code, dataset_id, fetched_at, body FROM grid_payloads
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), rec AS (
    SELECT area_code, dataset_id, fetched_at,
           unnest(from_json(json_extract(body, '$.data'), '[{{"startTime": "VARCHAR", "value": "DOUBLE"}}]')) AS r
    FROM ok
), v AS (
    SELECT rec.area_code, d.signal, rec.fetched_at, r.value,
           {hour_start('try_cast(r.startTime AS TIMESTAMPTZ)', 'a.tz')} AS ts
    FROM rec JOIN datasets d ON d.dataset_id = rec.dataset_id JOIN areas a ON a.area_code = rec.area_code
    WHERE regexp_full_match(r.startTime, {ISO_INSTANT}) AND try_cast(r.startTime AS TIMESTAMPTZ) IS NOT NULL
      AND r.value IS NOT NULL
), per_fetch AS (
    SELECT area_code, signal, ts, fetched_at, avg(value) AS value FROM v GROUP BY ALL
)
SELECT area_code, signal, ts, value, fetched_at FROM per_fetch
QUALIFY row_number() OVER (PARTITION BY area_code, signal, ts ORDER BY fetched_at DESC) = 1""",
    "stream_latest_forecast_docs": f"WITH {DOC_ROWS.strip()}" + """,
runs AS (
    SELECT r.*, CAST(timezone(a.tz, r.generated_at) AS DATE) AS run_date
    FROM rows_ok r JOIN areas a ON a.area_code = r.area_code
), best AS (
    SELECT area_code, run_date, arg_max(doc_id, (generated_at, doc_id)) AS doc_id FROM runs GROUP BY ALL
)
SELECT r.area_code, r.run_date, r.segment, r.ts, r.doc_id, r.real_price, r.pred_price
FROM runs r JOIN best b ON b.area_code = r.area_code AND b.run_date = r.run_date AND b.doc_id = r.doc_id""",
}
