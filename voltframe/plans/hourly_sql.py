"""DuckDB statements that state what the hourly-table, feature and statistics jobs return.

They are assembled from shared common-table expressions so that each
statement stands alone over the landed tables registered as views.
"""

from __future__ import annotations

ISO_INSTANT = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})'"
UTC_TEXT = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?'"
DECIMAL_TEXT = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
SIGNALS = ["wind_site1", "temp_site1", "wind_site2", "temp_site2", "nuclear_mw", "wind_forecast_72h_mw",
           "consumption_forecast_72h_mw", "solar_forecast_72h_mw"]
HOURLY = ["price"] + SIGNALS
FEATURES = SIGNALS + ["hour", "day_of_week", "month", "is_weekend", "price_lag_24", "price_lag_168",
                      "total_cheap_supply", "residual_demand", "supply_demand_ratio", "wind_forecast_roll_6h",
                      "consumption_forecast_roll_6h"]
PROFILE = ["price"] + FEATURES


def hour_start(x: str, tz: str) -> str:
    """Start of the local clock hour holding instant ``x``, as an instant."""
    return f"({x} - to_microseconds(epoch_us(timezone({tz}, {x})) % 3600000000))"


def fill_select(cols, keys: str, order: str, mode: str) -> str:
    """Select list filling ``cols`` along ``keys`` by row position; needs a row number ``rn``."""
    out = []
    for c in cols:
        run = f"OVER (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        rest = f"OVER (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        pv, pp = f"last_value({c} IGNORE NULLS) {run}", f"last_value(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) {run}"
        nv, np_ = f"first_value({c} IGNORE NULLS) {rest}", f"first_value(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) {rest}"
        line = f"{pv} + ({nv} - {pv}) * (rn - {pp}) / ({np_} - {pp})"
        expr = {"interpolate": f"coalesce({c}, {line}, {pv})", "forward": f"coalesce({c}, {pv})",
                "backward": f"coalesce({c}, {nv})", "impute": f"coalesce({c}, {line}, {pv}, {nv})"}[mode]
        out.append(f"{expr} AS {c}")
    return ", ".join(out)


GRID_HOURLY = f"""
grid_r AS (
    SELECT g.area_code, d.signal, g.value, a.tz, try_cast(g.start_time AS TIMESTAMPTZ) AS instant
    FROM grid_export_rows g JOIN areas a ON a.area_code = g.area_code JOIN datasets d ON d.dataset_id = g.dataset_id
    WHERE regexp_full_match(g.start_time, {ISO_INSTANT}) AND g.value IS NOT NULL AND NOT isnan(g.value)
), grid_h AS (
    SELECT area_code, signal, {hour_start('instant', 'tz')} AS ts, avg(value) AS value
    FROM grid_r WHERE instant IS NOT NULL GROUP BY ALL
), grid_b AS (SELECT area_code, signal, min(ts) AS lo, max(ts) AS hi FROM grid_h GROUP BY ALL),
grid_s AS (SELECT area_code, signal, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM grid_b),
grid_hourly AS (
    SELECT s.area_code, s.signal, s.ts, h.value FROM grid_s s
    LEFT JOIN grid_h h ON h.area_code = s.area_code AND h.signal = s.signal AND h.ts = s.ts
)"""

PRICE_HOURLY = f"""
price_r AS (
    SELECT a.area_code, a.tz, CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
           timezone('UTC', try_cast(trim(p.datetime_utc) AS TIMESTAMP)) AS instant
    FROM price_rows p JOIN areas a ON a.area_code = p.map_code
    WHERE regexp_full_match(trim(p.datetime_utc), {UTC_TEXT})
), price_h AS (
    SELECT area_code, {hour_start('instant', 'tz')} AS ts, avg(price) AS price
    FROM price_r WHERE instant IS NOT NULL GROUP BY ALL
), price_b AS (SELECT area_code, min(ts) AS lo, max(ts) AS hi FROM price_h GROUP BY ALL),
price_s AS (SELECT area_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM price_b),
price_hourly AS (SELECT s.area_code, s.ts, h.price FROM price_s s LEFT JOIN price_h h ON h.area_code = s.area_code AND h.ts = s.ts)"""

WEATHER_HOURLY = f"""
obs_r AS (
    SELECT station,
           timezone('UTC', try_cast(try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)
                + to_minutes(try_cast(split_part(trim(time_utc), ':', 1) AS INT) * 60
                             + try_cast(split_part(trim(time_utc), ':', 2) AS INT)) AS TIMESTAMP)) AS ts,
           CASE WHEN regexp_full_match(trim(wind_speed_ms), {DECIMAL_TEXT}) THEN try_cast(trim(wind_speed_ms) AS DOUBLE) END AS wind,
           CASE WHEN regexp_full_match(trim(avg_temp_c), {DECIMAL_TEXT}) THEN try_cast(trim(avg_temp_c) AS DOUBLE) END AS temp
    FROM weather_obs
    WHERE regexp_full_match(trim(time_utc), '[0-9]{{1,2}}:[0-9]{{1,2}}')
      AND try_cast(split_part(trim(time_utc), ':', 1) AS INT) BETWEEN 0 AND 23
      AND try_cast(split_part(trim(time_utc), ':', 2) AS INT) BETWEEN 0 AND 59
), weather_h AS (
    SELECT s.area_code, s.slot, {hour_start('o.ts', 'a.tz')} AS ts, avg(o.wind) AS wind, avg(o.temp) AS temp
    FROM obs_r o JOIN sites s ON s.site_name = o.station JOIN areas a ON a.area_code = s.area_code
    WHERE o.ts IS NOT NULL GROUP BY ALL
)"""

ALIGNED = f"""
grid_wide AS (
    SELECT area_code, ts,
           max(value) FILTER (WHERE signal = 'nuclear_mw') AS nuclear_mw,
           max(value) FILTER (WHERE signal = 'wind_forecast_72h_mw') AS wind_forecast_72h_mw,
           max(value) FILTER (WHERE signal = 'consumption_forecast_72h_mw') AS consumption_forecast_72h_mw,
           max(value) FILTER (WHERE signal = 'solar_forecast_72h_mw') AS solar_forecast_72h_mw
    FROM grid_hourly GROUP BY ALL
), aligned AS (
    SELECT p.area_code, p.ts, p.price, w1.wind AS wind_site1, w1.temp AS temp_site1, w2.wind AS wind_site2,
           w2.temp AS temp_site2, g.nuclear_mw, g.wind_forecast_72h_mw, g.consumption_forecast_72h_mw,
           g.solar_forecast_72h_mw
    FROM price_hourly p
    JOIN weather_h w1 ON w1.area_code = p.area_code AND w1.ts = p.ts AND w1.slot = 1
    JOIN weather_h w2 ON w2.area_code = p.area_code AND w2.ts = p.ts AND w2.slot = 2
    LEFT JOIN grid_wide g ON g.area_code = p.area_code AND g.ts = p.ts
), clean AS (
    SELECT area_code, ts, {fill_select(HOURLY, 'area_code', 'ts', 'impute')}
    FROM (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts) AS rn FROM aligned)
)"""

CLEAN_CTES = f"WITH {GRID_HOURLY.strip()}, {PRICE_HOURLY.strip()}, {WEATHER_HOURLY.strip()}, {ALIGNED.strip()}"

FEATURE_CTES = CLEAN_CTES + f""",
feat_raw AS (
    SELECT c.*,
           CAST(hour(timezone(a.tz, c.ts)) AS INT) AS hour,
           CAST(isodow(timezone(a.tz, c.ts)) - 1 AS INT) AS day_of_week,
           CAST(month(timezone(a.tz, c.ts)) AS INT) AS month,
           lag(c.price, 24) OVER w AS price_lag_24, lag(c.price, 168) OVER w AS price_lag_168,
           lag(c.nuclear_mw, 72) OVER w AS nuclear_delayed,
           CASE WHEN count(c.wind_forecast_72h_mw) OVER w6 = 6 THEN avg(c.wind_forecast_72h_mw) OVER w6 END
               AS wind_forecast_roll_6h,
           CASE WHEN count(c.consumption_forecast_72h_mw) OVER w6 = 6 THEN avg(c.consumption_forecast_72h_mw) OVER w6 END
               AS consumption_forecast_roll_6h
    FROM clean c JOIN areas a ON a.area_code = c.area_code
    WINDOW w AS (PARTITION BY c.area_code ORDER BY c.ts),
           w6 AS (PARTITION BY c.area_code ORDER BY c.ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), feat AS (
    SELECT area_code, ts, price, wind_site1, temp_site1, wind_site2, temp_site2, nuclear_delayed AS nuclear_mw,
           wind_forecast_72h_mw, consumption_forecast_72h_mw, solar_forecast_72h_mw, hour, day_of_week, month,
           CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, price_lag_24, price_lag_168,
           nuclear_delayed + wind_forecast_72h_mw + solar_forecast_72h_mw AS total_cheap_supply,
           consumption_forecast_72h_mw - (nuclear_delayed + wind_forecast_72h_mw + solar_forecast_72h_mw)
               AS residual_demand,
           CASE WHEN consumption_forecast_72h_mw + 1 <> 0 THEN
               (nuclear_delayed + wind_forecast_72h_mw + solar_forecast_72h_mw) / (consumption_forecast_72h_mw + 1)
           END AS supply_demand_ratio,
           wind_forecast_roll_6h, consumption_forecast_roll_6h
    FROM feat_raw
), features AS (
    SELECT * FROM feat WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['price'] + FEATURES)}
), split AS (
    SELECT f.*, CASE WHEN f.ts < timezone(a.tz, TIMESTAMP '2025-06-01 00:00:00') THEN 'train'
                     WHEN f.ts < timezone(a.tz, TIMESTAMP '2025-09-01 00:00:00') THEN 'validation'
                     ELSE 'test' END AS split
    FROM features f JOIN areas a ON a.area_code = f.area_code
)"""


def _stack(cols, alias: str = "v") -> str:
    return ", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in cols) + f") t(column_name, {alias})"


DAILY = FEATURE_CTES + """,
daily_g AS (
    SELECT f.area_code, CAST(timezone(a.tz, f.ts) AS DATE) AS day, count(*) AS hours, avg(f.price) AS price_mean
    FROM features f JOIN areas a ON a.area_code = f.area_code GROUP BY ALL
), daily_b AS (SELECT area_code, min(day) AS d0, max(day) AS d1 FROM daily_g GROUP BY ALL),
daily AS (
    SELECT s.area_code, CAST(s.day AS DATE) AS day, coalesce(g.hours, 0)::BIGINT AS hours, g.price_mean
    FROM (SELECT area_code, unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS day FROM daily_b) s
    LEFT JOIN daily_g g ON g.area_code = s.area_code AND g.day = CAST(s.day AS DATE)
)"""

STATEMENTS = {
    "build_clean_hourly_table": CLEAN_CTES + f"\nSELECT area_code, ts, {', '.join(HOURLY)} FROM clean",
    "hourly_table_freshness": CLEAN_CTES + f""",
last AS (
    SELECT area_code, {', '.join(f'max(ts) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in HOURLY)}
    FROM aligned GROUP BY ALL
)
SELECT area_code, t.column_name, t.last_ts, price AS last_price_ts,
       CAST((epoch_us(price) - epoch_us(t.last_ts)) / 3600000000 AS BIGINT) AS lag_hours
FROM last, LATERAL (VALUES {', '.join(f"('{c}', {c})" for c in HOURLY)}) t(column_name, last_ts)""",
    "build_training_features": FEATURE_CTES + "\nSELECT * FROM features",
    "chronological_split": FEATURE_CTES + "\nSELECT area_code, ts, split FROM split",
    "last_rows_per_area": FEATURE_CTES + """
SELECT area_code, ts, CAST(row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS INT) AS position, price
FROM features QUALIFY position <= 500""",
    "missing_value_summary": CLEAN_CTES + f""",
stages AS (
    SELECT 'before' AS stage, * FROM aligned UNION ALL SELECT 'after' AS stage, * FROM clean
), counted AS (
    SELECT area_code, stage, count(*) AS n, {', '.join(f'count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}' for c in HOURLY)}
    FROM stages GROUP BY ALL
), long AS (
    SELECT area_code, stage, n, t.column_name, t.missing
    FROM counted, LATERAL (VALUES {', '.join(f"('{c}', {c})" for c in HOURLY)}) t(column_name, missing)
)
SELECT area_code, stage, column_name, missing::BIGINT AS missing,
       round_even(100.0 * missing / n, 2) AS pct,
       CAST(row_number() OVER (PARTITION BY area_code, stage ORDER BY missing DESC, column_name) AS INT) AS rank
FROM long""",
    "baseline_mean_mae": FEATURE_CTES + """
SELECT t.area_code, m.train_mean, count(*)::BIGINT AS test_rows, avg(abs(t.price - m.train_mean)) AS mae
FROM split t JOIN (SELECT area_code, avg(price) AS train_mean FROM split WHERE split = 'train' GROUP BY ALL) m
  ON m.area_code = t.area_code
WHERE t.split = 'test' GROUP BY t.area_code, m.train_mean""",
    "persistence_mae": FEATURE_CTES + """
SELECT area_code, count(*)::BIGINT AS test_rows, avg(abs(price - price_lag_24)) AS mae
FROM split WHERE split = 'test' GROUP BY ALL""",
    "standardize_features": FEATURE_CTES + f""",
fit AS (
    SELECT {', '.join(f'coalesce(avg({c}), 0) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}' for c in FEATURES)}
    FROM split WHERE split <> 'test'
)
SELECT area_code, ts, {', '.join(f'({c} - m_{c}) / s_{c} AS z_{c}' for c in FEATURES)}
FROM split, fit""",
    "describe_signals": FEATURE_CTES + f""",
long AS (SELECT area_code, t.column_name, t.v FROM features, LATERAL (VALUES {_stack(PROFILE)})
SELECT area_code, column_name, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY ALL""",
    "signal_correlation_matrix": FEATURE_CTES + f""",
long AS (SELECT area_code, ts, t.column_name, t.v FROM features, LATERAL (VALUES {_stack(PROFILE)}),
pairs AS (
    SELECT a.area_code, a.column_name AS col_a, b.column_name AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.area_code = b.area_code AND a.ts = b.ts
)
SELECT area_code, col_a, col_b,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM pairs GROUP BY ALL""",
    "price_driver_correlations": FEATURE_CTES + f""",
long AS (SELECT area_code, price AS p, t.column_name, t.v FROM features, LATERAL (VALUES {_stack(PROFILE)}),
c AS (
    SELECT area_code, column_name,
           CASE WHEN regr_sxx(p, v) > 0 AND regr_syy(p, v) > 0 THEN regr_sxy(p, v) / sqrt(regr_sxx(p, v) * regr_syy(p, v)) END AS corr
    FROM long GROUP BY ALL
)
SELECT area_code, column_name, corr,
       CAST(row_number() OVER (PARTITION BY area_code ORDER BY corr DESC NULLS LAST, column_name) AS INT) AS rank
FROM c""",
    "seasonal_price_profile": FEATURE_CTES + """,
g AS (
    SELECT area_code, t.grouping, t.bucket, price FROM features,
    LATERAL (VALUES ('hour', hour), ('day_of_week', day_of_week), ('month', month)) t(grouping, bucket)
    WHERE price IS NOT NULL
), q AS (
    SELECT area_code, grouping, bucket, count(*) AS n, quantile_cont(price, 0.25) AS q1,
           quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
    FROM g GROUP BY ALL
)
SELECT q.area_code, q.grouping, CAST(q.bucket AS INT) AS bucket,
       CASE WHEN q.grouping = 'day_of_week' THEN
                ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][q.bucket + 1]
            WHEN q.grouping = 'month' THEN
                ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
                 'November', 'December'][q.bucket] END AS label,
       q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(g.price) FILTER (WHERE g.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(g.price) FILTER (WHERE g.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN g ON g.area_code = q.area_code AND g.grouping = q.grouping AND g.bucket = q.bucket
GROUP BY q.area_code, q.grouping, q.bucket, q.n, q.q1, q.median, q.q3""",
    "daily_local_means": DAILY + "\nSELECT area_code, day, hours, price_mean FROM daily",
    "daily_price_trend": DAILY + """
SELECT area_code, day, price_mean,
       CASE WHEN count(price_mean) OVER w = 7 THEN avg(price_mean) OVER w END AS trend_7d
FROM daily WINDOW w AS (PARTITION BY area_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""",
    "peak_price_day": DAILY + """
SELECT area_code, day, price_mean AS peak_mean FROM daily WHERE price_mean IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY price_mean DESC, day) = 1""",
    "residual_histogram": FEATURE_CTES + """,
r AS (SELECT area_code, price - price_lag_24 AS r FROM features),
b AS (SELECT area_code, min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 100 AS w FROM r GROUP BY ALL),
bins AS (SELECT area_code, lo, hi, w, unnest(range(1, 101)) AS bin FROM b),
edges AS (SELECT area_code, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, hi, w FROM bins)
SELECT e.area_code, CAST(e.bin AS INT) AS bin, e.lower, e.upper,
       count(r.r)::BIGINT AS count
FROM edges e LEFT JOIN r ON r.area_code = e.area_code
 AND ((e.w > 0 AND r.r >= e.lower AND (r.r < e.upper OR (e.bin = 100 AND r.r <= e.hi)))
      OR (e.w = 0 AND e.bin = 1))
GROUP BY ALL""",
    "residual_density": FEATURE_CTES + """,
r AS (SELECT area_code, price - price_lag_24 AS r FROM features),
s AS (
    SELECT area_code, count(r) AS n, stddev_samp(r) AS sd, min(r) AS lo, max(r) AS hi FROM r GROUP BY ALL
    HAVING count(r) >= 2 AND stddev_samp(r) > 0
), g AS (
    SELECT area_code, n, sd * pow(n, -0.2) AS h, unnest(range(1, 201)) AS point, lo, (hi - lo) / 199 AS step FROM s
)
SELECT g.area_code, CAST(g.point AS INT) AS point, g.lo + (g.point - 1) * g.step AS x,
       avg(exp(-pow((g.lo + (g.point - 1) * g.step - r.r) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) AS density
FROM g JOIN r ON r.area_code = g.area_code GROUP BY ALL""",
}

for _mode, _name in (("interpolate", "interpolate_signal_gaps"), ("forward", "forward_fill_signals"),
                     ("backward", "backward_fill_signals"), ("impute", "impute_signal_gaps")):
    STATEMENTS[_name] = f"WITH {GRID_HOURLY.strip()}\nSELECT area_code, signal, ts, " + \
        fill_select(["value"], "area_code, signal", "ts", _mode) + \
        "\nFROM (SELECT *, row_number() OVER (PARTITION BY area_code, signal ORDER BY ts) AS rn FROM grid_hourly)"
