"""DuckDB statements that state what the payload, inference-window, document and quality jobs return."""

from __future__ import annotations

from voltframe.plans.hourly_sql import ISO_INSTANT, UTC_TEXT, fill_select, hour_start

HISTORY_TYPE = '[{"timestamp": "VARCHAR", "real_price": "DOUBLE", "pred_price": "DOUBLE"}]'
FORECAST_TYPE = ('[{"timestamp": "VARCHAR", "pred_price": "DOUBLE", "real_price": "DOUBLE", "wind_forecast": "DOUBLE", '
                 '"consumption_forecast": "DOUBLE", "temp_helsinki": "DOUBLE", "residual_demand": "DOUBLE"}]')

DOC_ROWS = f"""
docs AS (
    SELECT doc_id, area_code, generated_at, body FROM forecast_docs
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), hist AS (
    SELECT doc_id, area_code, generated_at,
           unnest(from_json(json_extract(body, '$.history'), '{HISTORY_TYPE}')) AS e FROM docs
), fc AS (
    SELECT doc_id, area_code, generated_at,
           unnest(from_json(json_extract(body, '$.forecast'), '{FORECAST_TYPE}')) AS e FROM docs
), doc_rows AS (
    SELECT doc_id, area_code, generated_at, 'history' AS segment,
           CASE WHEN regexp_full_match(e.timestamp, {ISO_INSTANT}) THEN try_cast(e.timestamp AS TIMESTAMPTZ) END AS ts,
           e.real_price, e.pred_price, CAST(NULL AS DOUBLE) AS wind_forecast,
           CAST(NULL AS DOUBLE) AS consumption_forecast, CAST(NULL AS DOUBLE) AS temp_helsinki,
           CAST(NULL AS DOUBLE) AS residual_demand
    FROM hist
    UNION ALL
    SELECT doc_id, area_code, generated_at, 'forecast' AS segment,
           CASE WHEN regexp_full_match(e.timestamp, {ISO_INSTANT}) THEN try_cast(e.timestamp AS TIMESTAMPTZ) END AS ts,
           e.real_price, e.pred_price, e.wind_forecast, e.consumption_forecast, e.temp_helsinki, e.residual_demand
    FROM fc
), rows_ok AS (SELECT * FROM doc_rows WHERE ts IS NOT NULL),
merged AS (
    SELECT r.*, a.tz FROM rows_ok r LEFT JOIN areas a ON a.area_code = r.area_code
    QUALIFY row_number() OVER (PARTITION BY r.doc_id, r.ts ORDER BY (r.segment = 'forecast') DESC) = 1
)"""

DOC = f"WITH {DOC_ROWS.strip()}"

RUNS = """
fetches AS (
    SELECT area_code, fetched_at FROM grid_payloads UNION ALL SELECT area_code, fetched_at FROM weather_payloads
), runs AS (
    SELECT DISTINCT f.area_code, a.tz, CAST(timezone(a.tz, f.fetched_at) AS DATE) AS run_date
    FROM fetches f JOIN areas a ON a.area_code = f.area_code
), run_m AS (SELECT *, timezone(tz, CAST(run_date AS TIMESTAMP)) AS m FROM runs)"""

GRID_MODEL_SIGNALS = ["nuclear_mw", "wind_forecast_72h_mw", "consumption_forecast_72h_mw", "solar_forecast_72h_mw"]
WEATHER_SIGNALS = ["wind_site1", "temp_site1", "wind_site2", "temp_site2"]
TABLE_SIGNALS = WEATHER_SIGNALS + GRID_MODEL_SIGNALS


INFERENCE = f"WITH {RUNS.strip()}" + f""",
grid_rec AS (
    SELECT g.area_code, g.dataset_id, g.fetched_at,
           unnest(from_json(json_extract(g.body, '$.data'), '[{{"startTime": "VARCHAR", "value": "DOUBLE"}}]')) AS r
    FROM grid_payloads g WHERE g.http_status = 200 AND json_valid(g.body) AND json_type(g.body) = 'OBJECT'
), grid_m AS (
    SELECT gr.area_code, rm.run_date, rm.tz, rm.m, d.signal, try_cast(gr.r.startTime AS TIMESTAMPTZ) AS st, gr.r.value AS value
    FROM grid_rec gr JOIN datasets d ON d.dataset_id = gr.dataset_id
    JOIN run_m rm ON rm.area_code = gr.area_code
     AND rm.run_date = CAST(timezone(rm.tz, gr.fetched_at) AS DATE)
    WHERE regexp_full_match(gr.r.startTime, {ISO_INSTANT}) AND try_cast(gr.r.startTime AS TIMESTAMPTZ) IS NOT NULL
), grid_h AS (
    SELECT area_code, run_date, signal, {hour_start('st', 'tz')} AS ts, avg(value) AS value
    FROM grid_m WHERE st >= m - INTERVAL 192 HOUR AND signal IN ({', '.join(f"'{c}'" for c in GRID_MODEL_SIGNALS)})
    GROUP BY ALL
), grid_spine AS (
    SELECT area_code, run_date, signal, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts
    FROM (SELECT area_code, run_date, signal, min(ts) AS lo, max(ts) AS hi FROM grid_h GROUP BY ALL)
), grid_wide AS (
    SELECT s.area_code, s.run_date, s.ts,
           {', '.join(f"max(h.value) FILTER (WHERE s.signal = '{c}') AS {c}" for c in GRID_MODEL_SIGNALS)}
    FROM grid_spine s LEFT JOIN grid_h h
      ON h.area_code = s.area_code AND h.run_date = s.run_date AND h.signal = s.signal AND h.ts = s.ts
    GROUP BY ALL
), grid_n AS (SELECT *, row_number() OVER (PARTITION BY area_code, run_date ORDER BY ts) AS rn FROM grid_wide),
grid AS (
    SELECT area_code, run_date, ts, {fill_select(['nuclear_mw'], 'area_code, run_date', 'ts', 'forward')},
           {', '.join(GRID_MODEL_SIGNALS[1:])}
    FROM grid_n
), w_ok AS (
    SELECT area_code, fetched_at, body FROM weather_payloads
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), w_times AS (SELECT area_code, fetched_at, body, unnest(json_keys(body)) AS t FROM w_ok),
w_sites AS (
    SELECT area_code, fetched_at, t, json_extract(body, '$."' || t || '"') AS s FROM w_times
), w_per_site AS (SELECT area_code, fetched_at, t, s, unnest(json_keys(s)) AS site_name FROM w_sites),
w_rec AS (
    SELECT area_code, fetched_at, site_name, try_cast(t AS TIMESTAMPTZ) AS wt,
           CAST(json_extract(s, '$."' || site_name || '"."Air temperature".value') AS DOUBLE) AS temp,
           CAST(json_extract(s, '$."' || site_name || '"."Wind speed".value') AS DOUBLE) AS wind
    FROM w_per_site WHERE regexp_full_match(t, {ISO_INSTANT}) AND try_cast(t AS TIMESTAMPTZ) IS NOT NULL
), w_h AS (
    SELECT rm.area_code, rm.run_date, {hour_start('w.wt', 'rm.tz')} AS ts,
           avg(w.wind) FILTER (WHERE si.slot = 1) AS wind_site1, avg(w.temp) FILTER (WHERE si.slot = 1) AS temp_site1,
           avg(w.wind) FILTER (WHERE si.slot = 2) AS wind_site2, avg(w.temp) FILTER (WHERE si.slot = 2) AS temp_site2
    FROM w_rec w JOIN run_m rm ON rm.area_code = w.area_code
     AND rm.run_date = CAST(timezone(rm.tz, w.fetched_at) AS DATE)
    JOIN sites si ON si.site_name = w.site_name AND si.area_code = w.area_code
    GROUP BY ALL
), w_spine AS (
    SELECT area_code, run_date, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts
    FROM (SELECT area_code, run_date, min(ts) AS lo, max(ts) AS hi FROM w_h GROUP BY ALL)
), w_n AS (
    SELECT s.area_code, s.run_date, s.ts, {', '.join(f'h.{c}' for c in WEATHER_SIGNALS)},
           row_number() OVER (PARTITION BY s.area_code, s.run_date ORDER BY s.ts) AS rn
    FROM w_spine s LEFT JOIN w_h h ON h.area_code = s.area_code AND h.run_date = s.run_date AND h.ts = s.ts
), weather AS (
    SELECT area_code, run_date, ts, {fill_select(WEATHER_SIGNALS, 'area_code, run_date', 'ts', 'interpolate')}
    FROM w_n
), spine AS (
    SELECT area_code, run_date,
           unnest(generate_series(m - INTERVAL 168 HOUR, m + INTERVAL 95 HOUR, INTERVAL 1 HOUR)) AS ts
    FROM run_m
), spined AS (
    SELECT s.area_code, s.run_date, s.ts, {', '.join(f'w.{c}' for c in WEATHER_SIGNALS)},
           {', '.join(f'g.{c}' for c in GRID_MODEL_SIGNALS)}
    FROM spine s
    LEFT JOIN weather w ON w.area_code = s.area_code AND w.run_date = s.run_date AND w.ts = s.ts
    LEFT JOIN grid g ON g.area_code = s.area_code AND g.run_date = s.run_date AND g.ts = s.ts
), price_r AS (
    SELECT a.area_code, a.tz, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
           timezone('UTC', try_cast(trim(p.datetime_utc) AS TIMESTAMP)) AS instant
    FROM price_rows p JOIN areas a ON a.area_code = p.map_code
    WHERE regexp_full_match(trim(p.datetime_utc), {UTC_TEXT})
), price_h AS (
    SELECT area_code, {hour_start('instant', 'tz')} AS ts, avg(price) AS price
    FROM price_r WHERE instant IS NOT NULL GROUP BY ALL
), run_price AS (
    SELECT r.area_code, r.run_date, h.ts, h.price
    FROM run_m r JOIN price_h h ON h.area_code = r.area_code
     AND h.ts >= r.m + INTERVAL 95 HOUR - INTERVAL 408 HOUR AND h.ts <= r.m + INTERVAL 95 HOUR
), combined AS (
    SELECT coalesce(s.area_code, p.area_code) AS area_code, coalesce(s.run_date, p.run_date) AS run_date,
           coalesce(s.ts, p.ts) AS ts, p.price, {', '.join(f's.{c}' for c in TABLE_SIGNALS)}
    FROM spined s FULL JOIN run_price p ON p.area_code = s.area_code AND p.run_date = s.run_date AND p.ts = s.ts
), priced AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.area_code, c.run_date ORDER BY c.ts) AS rn FROM combined c
    WHERE (c.area_code, c.run_date) IN (SELECT (area_code, run_date) FROM run_price)
), inference AS (
    SELECT area_code, run_date, ts, price, {', '.join(WEATHER_SIGNALS)},
           {fill_select(['nuclear_mw'], 'area_code, run_date', 'ts', 'forward')}, {', '.join(GRID_MODEL_SIGNALS[1:])}
    FROM priced
)"""

INFERENCE_SELECT = f"SELECT area_code, run_date, ts, price, {', '.join(TABLE_SIGNALS)} FROM inference"

STATEMENTS = {
    "skipped_payload_report": """
WITH p AS (
    SELECT area_code, fetched_at, 'grid' AS feed,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                     OR json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                WHEN json_array_length(body, '$.data') = 0 THEN 'empty' END AS reason
    FROM grid_payloads
    UNION ALL
    SELECT area_code, fetched_at, 'weather' AS feed,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
                WHEN len(json_keys(body)) = 0 THEN 'empty' END AS reason
    FROM weather_payloads
)
SELECT p.area_code, CAST(timezone(a.tz, p.fetched_at) AS DATE) AS run_date, p.feed, p.reason, count(*)::BIGINT AS payloads
FROM p JOIN areas a ON a.area_code = p.area_code
WHERE p.reason IS NOT NULL GROUP BY ALL""",
    "failed_inference_runs": INFERENCE + """
SELECT r.area_code, r.run_date, r.m - INTERVAL 168 HOUR AS history_start, r.m + INTERVAL 95 HOUR AS horizon_end
FROM run_m r ANTI JOIN (SELECT DISTINCT area_code, run_date FROM run_price) p
  ON p.area_code = r.area_code AND p.run_date = r.run_date""",
    "forecast_error_by_horizon": DOC + f""",
price_r AS (
    SELECT a.area_code, a.tz, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
           timezone('UTC', try_cast(trim(p.datetime_utc) AS TIMESTAMP)) AS instant
    FROM price_rows p JOIN areas a ON a.area_code = p.map_code
    WHERE regexp_full_match(trim(p.datetime_utc), {UTC_TEXT})
), price_h AS (
    SELECT area_code, {hour_start('instant', 'tz')} AS ts, avg(price) AS price
    FROM price_r WHERE instant IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT r.area_code, r.doc_id,
           CAST(floor((epoch_us(r.ts) + 3600000000 - epoch_us(r.generated_at)) / 3600000000) AS INT) AS lead_hours,
           r.pred_price - h.price AS err
    FROM rows_ok r JOIN price_h h ON h.area_code = r.area_code AND h.ts = r.ts
    WHERE r.segment = 'forecast' AND r.pred_price IS NOT NULL AND h.price IS NOT NULL
)
SELECT area_code, lead_hours, count(DISTINCT doc_id)::BIGINT AS docs, count(*)::BIGINT AS pairs,
       avg(abs(err)) AS mae, avg(err) AS bias
FROM pairs GROUP BY ALL""",
    "build_inference_table": INFERENCE + "\n" + INFERENCE_SELECT,
    "build_serving_features": INFERENCE + f""",
f AS (
    SELECT i.*,
           CAST(hour(timezone(a.tz, i.ts)) AS INT) AS hour,
           CAST(isodow(timezone(a.tz, i.ts)) - 1 AS INT) AS day_of_week,
           CAST(month(timezone(a.tz, i.ts)) AS INT) AS month,
           lag(i.price, 24) OVER w AS price_lag_24, lag(i.price, 168) OVER w AS price_lag_168,
           CASE WHEN count(i.wind_forecast_72h_mw) OVER w6 = 6 THEN avg(i.wind_forecast_72h_mw) OVER w6 END
               AS wind_forecast_roll_6h,
           CASE WHEN count(i.consumption_forecast_72h_mw) OVER w6 = 6 THEN avg(i.consumption_forecast_72h_mw) OVER w6 END
               AS consumption_forecast_roll_6h
    FROM inference i JOIN areas a ON a.area_code = i.area_code
    WINDOW w AS (PARTITION BY i.area_code, i.run_date ORDER BY i.ts),
           w6 AS (PARTITION BY i.area_code, i.run_date ORDER BY i.ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT area_code, run_date, ts, price, {', '.join(TABLE_SIGNALS)}, hour, day_of_week, month,
       CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, price_lag_24, price_lag_168,
       nuclear_mw + wind_forecast_72h_mw + solar_forecast_72h_mw AS total_cheap_supply,
       consumption_forecast_72h_mw - (nuclear_mw + wind_forecast_72h_mw + solar_forecast_72h_mw) AS residual_demand,
       CASE WHEN consumption_forecast_72h_mw + 1 <> 0 THEN
           (nuclear_mw + wind_forecast_72h_mw + solar_forecast_72h_mw) / (consumption_forecast_72h_mw + 1) END
           AS supply_demand_ratio,
       wind_forecast_roll_6h, consumption_forecast_roll_6h
FROM f""",
    "format_forecast_times": INFERENCE + """,
o AS (
    SELECT i.area_code, i.run_date, i.ts, timezone(a.tz, i.ts) AS lt,
           CAST((epoch(timezone(a.tz, i.ts)) - epoch(timezone('UTC', i.ts))) / 60 AS BIGINT) AS off_min
    FROM inference i JOIN areas a ON a.area_code = i.area_code
)
SELECT area_code, run_date, ts,
       strftime(lt, '%Y-%m-%dT%H:%M:%S') || CASE WHEN off_min < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(off_min) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(off_min) % 60 AS VARCHAR), 2, '0')
           AS iso_local,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%SZ') AS iso_utc,
       strftime(lt, '%H:%M') AS hhmm
FROM o""",
    "read_forecast_documents": DOC + """
SELECT doc_id, area_code, segment, ts, real_price, pred_price, wind_forecast, consumption_forecast,
       temp_helsinki, residual_demand FROM rows_ok""",
    "latest_forecast_per_run": """
WITH d AS (
    SELECT f.doc_id, f.area_code, f.generated_at, CAST(timezone(a.tz, f.generated_at) AS DATE) AS run_date
    FROM forecast_docs f JOIN areas a ON a.area_code = f.area_code
)
SELECT area_code, run_date, arg_max(doc_id, (generated_at, doc_id)) AS doc_id, max(generated_at) AS generated_at,
       count(*)::BIGINT AS versions
FROM d GROUP BY ALL""",
    "merged_history_forecast": DOC + """
SELECT doc_id, area_code, ts, segment, real_price / 10 AS real_ckwh, pred_price / 10 AS pred_ckwh,
       wind_forecast, consumption_forecast, temp_helsinki, residual_demand FROM merged""",
    "price_outlook": DOC + """
SELECT doc_id, ts, real_price / 10 AS real_ckwh, pred_price / 10 AS pred_ckwh FROM merged
WHERE ts >= timezone(tz, CAST(CAST(timezone(tz, generated_at) AS DATE) AS TIMESTAMP)) + INTERVAL 12 HOUR""",
    "daily_price_snapshot": DOC + """,
today AS (
    SELECT doc_id, ts, tz, real_price / 10 AS r FROM merged
    WHERE CAST(timezone(tz, ts) AS DATE) = CAST(timezone(tz, generated_at) AS DATE) AND real_price IS NOT NULL
)
SELECT doc_id, avg(r) AS avg_ckwh, min(r) AS min_ckwh,
       strftime(timezone(arg_min(tz, (r, ts)), arg_min(ts, (r, ts))), '%H:%M') AS min_time,
       max(r) AS max_ckwh,
       strftime(timezone(arg_min(tz, (-r, ts)), arg_min(ts, (-r, ts))), '%H:%M') AS max_time
FROM today GROUP BY ALL""",
    "accuracy_series": DOC + """
SELECT doc_id, ts, real_price / 10 AS real_ckwh, pred_price / 10 AS pred_ckwh,
       abs(real_price / 10 - pred_price / 10) AS abs_error_ckwh
FROM rows_ok WHERE segment = 'history' AND ts < generated_at""",
    "driver_series": DOC + """
SELECT doc_id, ts, t.driver, t.driver_value, pred_price / 10 AS pred_ckwh
FROM rows_ok, LATERAL (VALUES ('residual_demand', residual_demand), ('wind_forecast', wind_forecast),
                              ('consumption_forecast', consumption_forecast), ('temp_helsinki', temp_helsinki))
     t(driver, driver_value)
WHERE segment = 'forecast'""",
    "forecast_accuracy_by_area": DOC + """
SELECT area_code, count(DISTINCT doc_id)::BIGINT AS docs, count(*)::BIGINT AS pairs,
       avg(abs(real_price - pred_price)) AS mae
FROM rows_ok WHERE segment = 'history' AND ts < generated_at AND real_price IS NOT NULL AND pred_price IS NOT NULL
GROUP BY ALL""",
    "run_window_bounds": f"WITH {RUNS.strip()}" + """
SELECT area_code, run_date, m AS midnight, m - INTERVAL 168 HOUR AS history_start, m + INTERVAL 71 HOUR AS forecast_end,
       m + INTERVAL 95 HOUR AS horizon_end, 264 AS spine_hours
FROM run_m""",
    "price_history_window": f"""
WITH grid_runs AS (
    SELECT DISTINCT g.area_code, CAST(timezone(a.tz, g.fetched_at) AS DATE) AS run_date, a.tz
    FROM grid_payloads g JOIN areas a ON a.area_code = g.area_code
), runs AS (SELECT *, timezone(tz, CAST(run_date AS TIMESTAMP)) + INTERVAL 95 HOUR AS e FROM grid_runs),
price_r AS (
    SELECT a.area_code, a.tz, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
           timezone('UTC', try_cast(trim(p.datetime_utc) AS TIMESTAMP)) AS instant
    FROM price_rows p JOIN areas a ON a.area_code = p.map_code
    WHERE regexp_full_match(trim(p.datetime_utc), {UTC_TEXT})
), price_h AS (
    SELECT area_code, {hour_start('instant', 'tz')} AS ts, avg(price) AS price
    FROM price_r WHERE instant IS NOT NULL GROUP BY ALL
)
SELECT r.area_code, r.run_date, h.ts, h.price
FROM runs r JOIN price_h h ON h.area_code = r.area_code AND h.ts >= r.e - INTERVAL 408 HOUR AND h.ts <= r.e""",
    "parse_grid_payloads": f"""
WITH ok AS (
    SELECT payload_id, area_code, dataset_id, body FROM grid_payloads
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), rec AS (
    SELECT payload_id, area_code, dataset_id,
           unnest(from_json(json_extract(body, '$.data'), '[{{"startTime": "VARCHAR", "value": "DOUBLE"}}]')) AS r
    FROM ok
)
SELECT payload_id, rec.area_code, d.signal,
       try_cast(r.startTime AS TIMESTAMPTZ) AS start_time, r.value
FROM rec JOIN datasets d ON d.dataset_id = rec.dataset_id
WHERE regexp_full_match(r.startTime, {ISO_INSTANT}) AND try_cast(r.startTime AS TIMESTAMPTZ) IS NOT NULL""",
    "parse_weather_payloads": f"""
WITH ok AS (
    SELECT payload_id, area_code, body FROM weather_payloads
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), times AS (
    SELECT payload_id, area_code, body, unnest(json_keys(body)) AS t FROM ok
), sites AS (
    SELECT payload_id, area_code, t, json_extract(body, '$."' || t || '"') AS s FROM times
), per_site AS (
    SELECT payload_id, area_code, t, s, unnest(json_keys(s)) AS site_name FROM sites
), params AS (
    SELECT payload_id, area_code, t, site_name, json_extract(s, '$."' || site_name || '"') AS p FROM per_site
)
SELECT payload_id, area_code, site_name, try_cast(t AS TIMESTAMPTZ) AS ts,
       CAST(json_extract(p, '$."Air temperature".value') AS DOUBLE) AS temp,
       CAST(json_extract(p, '$."Wind speed".value') AS DOUBLE) AS wind
FROM params WHERE regexp_full_match(t, {ISO_INSTANT}) AND try_cast(t AS TIMESTAMPTZ) IS NOT NULL""",
    "quarantine_bad_export_rows": f"""
WITH g AS (
    SELECT file_name, area_code, dataset_id, start_time, end_time, value, exported_at, count(*) AS copies
    FROM grid_export_rows GROUP BY ALL
), r AS (
    SELECT g.file_name, g.copies,
           CASE WHEN NOT regexp_full_match(g.start_time, {ISO_INSTANT}) OR try_cast(g.start_time AS TIMESTAMPTZ) IS NULL
                    THEN 'bad_time'
                WHEN g.area_code NOT IN (SELECT area_code FROM areas) THEN 'unknown_area'
                WHEN g.dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset'
                WHEN g.value IS NULL OR isnan(g.value) THEN 'null_value' END AS reason
    FROM g
)
SELECT file_name, coalesce(reason, 'duplicate') AS reason,
       sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END)::BIGINT AS rows
FROM r GROUP BY ALL HAVING sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END) > 0""",
}
