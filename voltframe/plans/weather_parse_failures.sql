-- Missing and unparseable text per station and measure column.
WITH m AS (
    SELECT station, c.column_name, c.v
    FROM weather_obs,
         LATERAL (VALUES ('wind_speed_ms', wind_speed_ms), ('avg_temp_c', avg_temp_c),
                         ('max_gust_ms', max_gust_ms), ('precipitation_mm', precipitation_mm)) c(column_name, v)
)
SELECT station, column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE v IS NULL OR trim(v) = '')::BIGINT AS missing,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> ''
                          AND NOT regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))::BIGINT AS unparseable
FROM m GROUP BY ALL
