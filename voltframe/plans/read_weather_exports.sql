-- Weather observations with UTC times and numbers parsed from text.
WITH o AS (
    SELECT station,
           CASE WHEN regexp_full_match(trim(time_utc), '[0-9]{1,2}:[0-9]{1,2}') THEN
               try_cast(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)
                        + to_minutes(try_cast(split_part(trim(time_utc), ':', 1) AS INT) * 60
                                     + try_cast(split_part(trim(time_utc), ':', 2) AS INT)) AS TIMESTAMP)
           END AS ts_naive,
           CASE WHEN regexp_full_match(trim(time_utc), '[0-9]{1,2}:[0-9]{1,2}')
                 AND try_cast(split_part(trim(time_utc), ':', 1) AS INT) BETWEEN 0 AND 23
                 AND try_cast(split_part(trim(time_utc), ':', 2) AS INT) BETWEEN 0 AND 59 THEN 1 END AS ok,
           CASE WHEN regexp_full_match(trim(wind_speed_ms), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trim(wind_speed_ms) AS DOUBLE) END AS wind_speed,
           CASE WHEN regexp_full_match(trim(avg_temp_c), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trim(avg_temp_c) AS DOUBLE) END AS temp
    FROM weather_obs
)
SELECT o.station, s.area_code, s.slot, timezone('UTC', o.ts_naive) AS ts, o.wind_speed, o.temp
FROM o LEFT JOIN sites s ON s.site_name = o.station
WHERE o.ok = 1 AND o.ts_naive IS NOT NULL
