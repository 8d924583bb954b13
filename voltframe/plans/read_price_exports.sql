-- Hourly mean price per area on a complete hourly range.
WITH r AS (
    SELECT a.area_code, a.tz, p.price,
           timezone('UTC', try_cast(trim(p.datetime_utc) AS TIMESTAMP)) AS instant
    FROM price_rows p JOIN areas a ON a.area_code = p.map_code
    WHERE regexp_full_match(trim(p.datetime_utc), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
), h AS (
    SELECT area_code,
           instant - to_microseconds(epoch_us(timezone(tz, instant)) % 3600000000) AS ts,
           avg(price) AS price
    FROM r WHERE instant IS NOT NULL GROUP BY ALL
), b AS (
    SELECT area_code, min(ts) AS lo, max(ts) AS hi FROM h GROUP BY ALL
), s AS (
    SELECT area_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b
)
SELECT s.area_code, s.ts, h.price FROM s LEFT JOIN h ON h.area_code = s.area_code AND h.ts = s.ts
