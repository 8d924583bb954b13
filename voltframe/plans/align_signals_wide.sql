-- Grid signals of each area side by side on the union of their hours.
WITH r AS (
    SELECT g.area_code, d.signal, g.value, a.tz, try_cast(g.start_time AS TIMESTAMPTZ) AS instant
    FROM grid_export_rows g JOIN areas a ON a.area_code = g.area_code JOIN datasets d ON d.dataset_id = g.dataset_id
    WHERE regexp_full_match(g.start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
      AND g.value IS NOT NULL AND NOT isnan(g.value)
), h AS (
    SELECT area_code, signal, instant - to_microseconds(epoch_us(timezone(tz, instant)) % 3600000000) AS ts,
           avg(value) AS value
    FROM r WHERE instant IS NOT NULL GROUP BY ALL
), b AS (SELECT area_code, signal, min(ts) lo, max(ts) hi FROM h GROUP BY ALL),
s AS (SELECT area_code, signal, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
hs AS (SELECT s.area_code, s.signal, s.ts, h.value FROM s LEFT JOIN h USING (area_code, signal, ts))
SELECT area_code, ts,
       max(value) FILTER (WHERE signal = 'nuclear_mw') AS nuclear_mw,
       max(value) FILTER (WHERE signal = 'wind_forecast_72h_mw') AS wind_forecast_72h_mw,
       max(value) FILTER (WHERE signal = 'consumption_forecast_72h_mw') AS consumption_forecast_72h_mw,
       max(value) FILTER (WHERE signal = 'solar_forecast_72h_mw') AS solar_forecast_72h_mw,
       max(value) FILTER (WHERE signal = 'total_production_forecast_72h_mw') AS total_production_forecast_72h_mw
FROM hs GROUP BY ALL
