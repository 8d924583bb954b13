-- Latest exported version of each grid reading.
WITH r AS (
    SELECT area_code, dataset_id, try_cast(start_time AS TIMESTAMPTZ) AS instant,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, exported_at, file_name
    FROM grid_export_rows
    WHERE regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
)
SELECT area_code, dataset_id, instant, value, exported_at, file_name
FROM r WHERE instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code, dataset_id, instant
                           ORDER BY exported_at DESC, file_name DESC, value DESC NULLS LAST) = 1
