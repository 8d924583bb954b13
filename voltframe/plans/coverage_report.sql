-- Raw row counts per feed and time coverage per area.
WITH g AS (
    SELECT area_code, count(*) AS n,
           min(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                    THEN try_cast(start_time AS TIMESTAMPTZ) END) AS lo,
           max(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                    THEN try_cast(start_time AS TIMESTAMPTZ) END) AS hi
    FROM grid_export_rows GROUP BY ALL
), w AS (
    SELECT s.area_code, count(*) AS n FROM weather_obs o JOIN sites s ON s.site_name = o.station GROUP BY ALL
), p AS (
    SELECT map_code AS area_code, count(*) AS n,
           max(CASE WHEN price IS NOT NULL
                     AND regexp_full_match(trim(datetime_utc), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                    THEN timezone('UTC', try_cast(trim(datetime_utc) AS TIMESTAMP)) END) AS latest
    FROM price_rows GROUP BY ALL
)
SELECT a.area_code, coalesce(g.n, 0)::BIGINT AS grid_rows, coalesce(w.n, 0)::BIGINT AS weather_rows,
       coalesce(p.n, 0)::BIGINT AS price_rows, g.lo AS first_grid_ts, g.hi AS last_grid_ts,
       p.latest AS latest_price_ts
FROM areas a LEFT JOIN g ON g.area_code = a.area_code LEFT JOIN w ON w.area_code = a.area_code
LEFT JOIN p ON p.area_code = a.area_code
