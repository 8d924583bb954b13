-- One observation per station and time; each field its first non-null value by file name.
WITH o AS (
    SELECT file_name, station,
           timezone('UTC', try_cast(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)
                + to_minutes(try_cast(split_part(trim(time_utc), ':', 1) AS INT) * 60
                             + try_cast(split_part(trim(time_utc), ':', 2) AS INT)) AS TIMESTAMP)) AS ts,
           CASE WHEN regexp_full_match(trim(wind_speed_ms), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trim(wind_speed_ms) AS DOUBLE) END AS wind_speed,
           CASE WHEN regexp_full_match(trim(avg_temp_c), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trim(avg_temp_c) AS DOUBLE) END AS temp
    FROM weather_obs
    WHERE regexp_full_match(trim(time_utc), '[0-9]{1,2}:[0-9]{1,2}')
      AND try_cast(split_part(trim(time_utc), ':', 1) AS INT) BETWEEN 0 AND 23
      AND try_cast(split_part(trim(time_utc), ':', 2) AS INT) BETWEEN 0 AND 59
)
SELECT station, ts, arg_min(wind_speed, file_name) FILTER (WHERE wind_speed IS NOT NULL) AS wind_speed,
       arg_min(temp, file_name) FILTER (WHERE temp IS NOT NULL) AS temp, count(*)::BIGINT AS versions
FROM o WHERE ts IS NOT NULL GROUP BY ALL
