"""SQL specifications for DuckDB, stating what several queries return.

Each constant is a complete query over the input tables registered as views
under their names (``bronze_readings``, ``stations``, ``live_observations``,
``layer_files``, ...).  Tests run them side by side with the Spark queries;
they are specifications, written for clarity rather than speed.
"""

# Bronze rows with the parsed timestamp (ISO date or date-time, spaces
# trimmed) and NaN shown as NULL.
_PARSED = r"""
parsed AS (
  SELECT station_id, batch_id, source_row, ingested_at,
         CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS ts,
         CASE WHEN isnan(meantemp) THEN NULL ELSE meantemp END AS meantemp,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN isnan(meanpressure) THEN NULL ELSE meanpressure END AS meanpressure,
         meantemp AS raw_meantemp, humidity AS raw_humidity, wind_speed AS raw_wind_speed,
         meanpressure AS raw_meanpressure
  FROM bronze_readings
)"""

_WINNERS = r"""
winners AS (
  SELECT *, count(*) OVER (PARTITION BY station_id, ts) AS rows_seen
  FROM parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY batch_id DESC, source_row DESC) = 1
)"""

_SILVER = r"""
bounds AS (SELECT station_id, min(ts) AS lo, max(ts) AS hi FROM winners GROUP BY station_id),
grid AS (
  SELECT station_id, lo, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS date FROM bounds
),
aligned AS (
  SELECT g.station_id, g.date, w.batch_id, w.source_row,
         datediff('day', g.lo, g.date) AS pos,
         CASE WHEN w.meantemp BETWEEN -10 AND 60 THEN w.meantemp END AS meantemp,
         CASE WHEN w.humidity BETWEEN 0 AND 100 THEN w.humidity END AS humidity,
         CASE WHEN w.wind_speed BETWEEN 0 AND 180 THEN w.wind_speed END AS wind_speed,
         CASE WHEN w.meanpressure BETWEEN 900 AND 1100 THEN w.meanpressure END AS meanpressure
  FROM grid g LEFT JOIN winners w ON w.station_id = g.station_id AND w.ts = g.date
),
nb AS (
  SELECT *,
    lag(meantemp IGNORE NULLS) OVER w AS t_py, lag(CASE WHEN meantemp IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS t_px,
    lead(meantemp IGNORE NULLS) OVER w AS t_ny, lead(CASE WHEN meantemp IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS t_nx,
    lag(humidity IGNORE NULLS) OVER w AS h_py, lag(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS h_px,
    lead(humidity IGNORE NULLS) OVER w AS h_ny, lead(CASE WHEN humidity IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS h_nx,
    lag(wind_speed IGNORE NULLS) OVER w AS w_py, lag(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS w_px,
    lead(wind_speed IGNORE NULLS) OVER w AS w_ny, lead(CASE WHEN wind_speed IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS w_nx,
    lag(meanpressure IGNORE NULLS) OVER w AS p_py, lag(CASE WHEN meanpressure IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS p_px,
    lead(meanpressure IGNORE NULLS) OVER w AS p_ny, lead(CASE WHEN meanpressure IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS p_nx
  FROM aligned WINDOW w AS (PARTITION BY station_id ORDER BY date)
),
filled AS (
  SELECT station_id, date,
    coalesce(meantemp, CASE WHEN t_py IS NOT NULL AND t_ny IS NOT NULL THEN (t_ny - t_py) / CAST(t_nx - t_px AS DOUBLE) * (CAST(pos AS DOUBLE) - CAST(t_px AS DOUBLE)) + t_py END, t_py, t_ny) AS meantemp,
    coalesce(humidity, CASE WHEN h_py IS NOT NULL AND h_ny IS NOT NULL THEN (h_ny - h_py) / CAST(h_nx - h_px AS DOUBLE) * (CAST(pos AS DOUBLE) - CAST(h_px AS DOUBLE)) + h_py END, h_py, h_ny) AS humidity,
    coalesce(wind_speed, CASE WHEN w_py IS NOT NULL AND w_ny IS NOT NULL THEN (w_ny - w_py) / CAST(w_nx - w_px AS DOUBLE) * (CAST(pos AS DOUBLE) - CAST(w_px AS DOUBLE)) + w_py END, w_py, w_ny) AS wind_speed,
    coalesce(meanpressure, CASE WHEN p_py IS NOT NULL AND p_ny IS NOT NULL THEN (p_ny - p_py) / CAST(p_nx - p_px AS DOUBLE) * (CAST(pos AS DOUBLE) - CAST(p_px AS DOUBLE)) + p_py END, p_py, p_ny) AS meanpressure
  FROM nb
),
silver AS (
  SELECT * FROM filled WHERE station_id NOT IN (
    SELECT station_id FROM filled
    WHERE meantemp IS NULL OR humidity IS NULL OR wind_speed IS NULL OR meanpressure IS NULL)
)"""

_GOLD = r"""
gold_wide AS (
  SELECT station_id, date,
    meantemp AS meantemp_today,
    lag(meantemp, 1) OVER w AS meantemp_lag_1,
    lag(meantemp, 7) OVER w AS meantemp_lag_7,
    CASE WHEN count(meantemp) OVER w7 = 7 THEN avg(meantemp) OVER w7 END AS meantemp_roll_7,
    humidity AS humidity_today,
    lag(humidity, 1) OVER w AS humidity_lag_1,
    CASE WHEN count(humidity) OVER w7 = 7 THEN avg(humidity) OVER w7 END AS humidity_roll_7,
    meanpressure AS meanpressure_today,
    lag(meanpressure, 1) OVER w AS meanpressure_lag_1,
    CASE WHEN count(meanpressure) OVER w7 = 7 THEN avg(meanpressure) OVER w7 END AS meanpressure_roll_7,
    lead(meantemp, 1) OVER w AS target,
    wind_speed
  FROM silver
  WINDOW w AS (PARTITION BY station_id ORDER BY date),
         w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
gold AS (
  SELECT station_id, date, meantemp_today, meantemp_lag_1, meantemp_lag_7, meantemp_roll_7,
         humidity_today, humidity_lag_1, humidity_roll_7,
         meanpressure_today, meanpressure_lag_1, meanpressure_roll_7, target
  FROM gold_wide
  WHERE meantemp_lag_7 IS NOT NULL AND meantemp_roll_7 IS NOT NULL AND humidity_roll_7 IS NOT NULL
    AND meanpressure_roll_7 IS NOT NULL AND meantemp_lag_1 IS NOT NULL AND humidity_lag_1 IS NOT NULL
    AND meanpressure_lag_1 IS NOT NULL AND target IS NOT NULL AND wind_speed IS NOT NULL
    AND meantemp_today IS NOT NULL AND humidity_today IS NOT NULL AND meanpressure_today IS NOT NULL
)"""

LATEST_READING_PER_DAY_SQL = f"""
WITH {_PARSED}, {_WINNERS}
SELECT station_id, ts AS date, batch_id, source_row, meantemp, humidity, wind_speed, meanpressure,
       CAST(rows_seen AS BIGINT) AS rows_seen
FROM winners
"""

SILVER_SERIES_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}
SELECT station_id, date, meantemp, humidity, wind_speed, meanpressure FROM silver
"""

GOLD_NEXT_DAY_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}, {_GOLD}
SELECT * FROM gold
"""

MONTHLY_STATION_CLIMATOLOGY_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}
SELECT station_id, date_trunc('month', date) AS month, CAST(count(*) AS BIGINT) AS days,
       avg(meantemp) AS meantemp_mean, min(meantemp) AS meantemp_min, max(meantemp) AS meantemp_max,
       avg(humidity) AS humidity_mean, min(humidity) AS humidity_min, max(humidity) AS humidity_max,
       avg(wind_speed) AS wind_speed_mean, min(wind_speed) AS wind_speed_min, max(wind_speed) AS wind_speed_max,
       avg(meanpressure) AS meanpressure_mean, min(meanpressure) AS meanpressure_min, max(meanpressure) AS meanpressure_max
FROM silver GROUP BY station_id, date_trunc('month', date)
"""

PERSISTENCE_BASELINE_ERROR_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}, {_GOLD}
SELECT station_id, CAST(count(*) AS BIGINT) AS rows,
       avg(abs(target - meantemp_today)) AS mae_today,
       avg(abs(target - meantemp_roll_7)) AS mae_roll_7,
       sqrt(avg((target - meantemp_today) * (target - meantemp_today))) AS rmse_today
FROM gold GROUP BY station_id
"""

GOLD_ROWS_PER_STATION_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}, {_GOLD},
s AS (SELECT station_id, count(*) AS silver_rows FROM silver GROUP BY station_id),
g AS (SELECT station_id, count(*) AS gold_rows, min(date) AS first_gold_date FROM gold GROUP BY station_id)
SELECT s.station_id, CAST(silver_rows AS BIGINT) AS silver_rows, CAST(coalesce(gold_rows, 0) AS BIGINT) AS gold_rows,
       CAST(greatest(silver_rows - 8, 0) AS BIGINT) AS expected,
       coalesce(gold_rows, 0) = greatest(silver_rows - 8, 0) AS holds, first_gold_date
FROM s LEFT JOIN g USING (station_id)
"""

BATCHES_BY_CODE_VERSION_SQL = """
SELECT git_commit_hash, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_readings GROUP BY git_commit_hash
"""

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT batch_id, source_row, CAST(count(*) AS BIGINT) AS copies
FROM bronze_readings
GROUP BY ALL_COLUMNS_PLACEHOLDER
HAVING count(*) > 1
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "batch_id, source_row, station_id, date, meantemp, humidity, wind_speed, meanpressure, "
    "source_path, source_sha, git_commit_hash, ingested_at",
)

LINEAGE_CONSISTENCY_SQL = """
WITH g AS (
  SELECT batch_id, count(*) AS rows, count(DISTINCT source_row) AS distinct_rows,
    count(DISTINCT station_id) + max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS n_station_id,
    count(DISTINCT source_path) + max(CASE WHEN source_path IS NULL THEN 1 ELSE 0 END) AS n_source_path,
    count(DISTINCT source_sha) + max(CASE WHEN source_sha IS NULL THEN 1 ELSE 0 END) AS n_source_sha,
    count(DISTINCT git_commit_hash) + max(CASE WHEN git_commit_hash IS NULL THEN 1 ELSE 0 END) AS n_git_commit_hash,
    count(DISTINCT ingested_at) + max(CASE WHEN ingested_at IS NULL THEN 1 ELSE 0 END) AS n_ingested_at
  FROM bronze_readings GROUP BY batch_id
)
SELECT batch_id, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(n_station_id AS BIGINT) AS n_station_id, CAST(n_source_path AS BIGINT) AS n_source_path,
       CAST(n_source_sha AS BIGINT) AS n_source_sha, CAST(n_git_commit_hash AS BIGINT) AS n_git_commit_hash,
       CAST(n_ingested_at AS BIGINT) AS n_ingested_at,
       n_station_id = 1 AND n_source_path = 1 AND n_source_sha = 1 AND n_git_commit_hash = 1 AND n_ingested_at = 1 AS consistent
FROM g
"""

LIVE_DEDUP_MESSAGES_SQL = """
SELECT msg_id, arg_min_null(station_id, received_at) AS station_id, arg_min_null(observed_at, received_at) AS observed_at,
       min(received_at) AS received_at, arg_min_null(temp, received_at) AS temp, arg_min_null(humidity, received_at) AS humidity,
       arg_min_null(wind_speed, received_at) AS wind_speed, arg_min_null(pressure, received_at) AS pressure,
       arg_min_null(firmware, received_at) AS firmware, CAST(count(*) AS BIGINT) AS deliveries
FROM live_observations GROUP BY msg_id
"""

LIVE_DAILY_MEANS_SQL = """
WITH r AS (
  SELECT msg_id, arg_min_null(station_id, received_at) AS station_id, arg_min_null(observed_at, received_at) AS observed_at,
         arg_min_null(temp, received_at) AS temp, arg_min_null(humidity, received_at) AS humidity,
         arg_min_null(wind_speed, received_at) AS wind_speed, arg_min_null(pressure, received_at) AS pressure
  FROM live_observations GROUP BY msg_id
)
SELECT station_id, CAST(CAST(observed_at AS DATE) AS TIMESTAMP) AS date,
       avg(CASE WHEN temp BETWEEN -10 AND 60 THEN temp END) AS meantemp,
       avg(CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END) AS humidity,
       avg(CASE WHEN wind_speed BETWEEN 0 AND 180 THEN wind_speed END) AS wind_speed,
       avg(CASE WHEN pressure BETWEEN 900 AND 1100 THEN pressure END) AS meanpressure,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS readings
FROM r GROUP BY station_id, CAST(observed_at AS DATE)
"""

LIVE_LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT msg_id, arg_min_null(station_id, received_at) AS station_id, arg_min_null(observed_at, received_at) AS observed_at,
         min(received_at) AS received_at
  FROM live_observations GROUP BY msg_id
), d AS (
  SELECT *, epoch(received_at) - epoch(observed_at) AS delay FROM r
)
SELECT station_id, CAST(observed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS very_late,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY station_id, CAST(observed_at AS DATE)
"""

STATION_NAME_REGISTRY_SQL = r"""
SELECT station_id, station_code,
       regexp_replace(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS name_clean,
       region,
       name IS NULL OR name <> regexp_replace(regexp_replace(name, '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS flag_name,
       region IS NULL AS flag_region,
       decommissioned_on IS NULL AS in_service
FROM stations
"""

CHANGED_FILES_SQL = """
WITH snaps AS (SELECT DISTINCT snapshot_at FROM layer_files ORDER BY snapshot_at DESC LIMIT 2),
old_snap AS (SELECT min(snapshot_at) AS s FROM snaps), new_snap AS (SELECT max(snapshot_at) AS s FROM snaps),
f AS (SELECT DISTINCT snapshot_at, path, size_bytes, md5 FROM layer_files),
o AS (SELECT path, size_bytes, md5 FROM f WHERE snapshot_at = (SELECT s FROM old_snap)),
n AS (SELECT path, size_bytes, md5 FROM f WHERE snapshot_at = (SELECT s FROM new_snap))
SELECT coalesce(o.path, n.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
            WHEN o.size_bytes = n.size_bytes AND coalesce(o.md5 = n.md5, false) THEN 'unchanged'
            ELSE 'modified' END AS status,
       o.size_bytes AS old_size_bytes, n.size_bytes AS new_size_bytes, o.md5 AS old_md5, n.md5 AS new_md5
FROM o FULL OUTER JOIN n ON o.path = n.path
"""

DATASET_FINGERPRINT_SQL = """
WITH f AS (SELECT DISTINCT snapshot_at, path, size_bytes, md5 FROM layer_files)
SELECT snapshot_at, split_part(path, '/', 1) AS layer, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       md5(string_agg(path || chr(9) || coalesce(md5, '') || chr(10), '' ORDER BY path)) AS digest
FROM f GROUP BY snapshot_at, split_part(path, '/', 1)
"""


_ALIGNED_RAW = r"""
on_grid AS (
  SELECT w.*, b.lo FROM winners w JOIN bounds b USING (station_id)
  WHERE datediff('microsecond', b.lo, w.ts) % 86400000000 = 0
)"""

CONTRACT_BRONZE_REPORT_SQL = r"""
WITH g AS (
  SELECT batch_id,
    count(*) FILTER (WHERE date IS NULL) AS d_null,
    count(*) FILTER (WHERE meantemp IS NULL OR isnan(meantemp)) AS t_null,
    count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)) AS h_null,
    count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed)) AS w_null,
    count(*) FILTER (WHERE meanpressure IS NULL OR isnan(meanpressure)) AS p_null,
    count(*) FILTER (WHERE station_id IS NULL) AS s_null,
    count(*) FILTER (WHERE source_path IS NULL) AS sp_null,
    count(*) FILTER (WHERE source_sha IS NULL) AS ss_null,
    count(*) FILTER (WHERE ingested_at IS NULL) AS i_null,
    count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(
        regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2}([ T]\d{2}:\d{2}:\d{2})?')
        AND TRY_CAST(trim(date) AS TIMESTAMP) IS NOT NULL, false)) AS d_bad
  FROM bronze_readings GROUP BY batch_id
),
u AS (
  SELECT batch_id, 'not_null' AS "check", 'date' AS column_name, d_null AS v FROM g
  UNION ALL SELECT batch_id, 'not_null', 'meantemp', t_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'humidity', h_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'wind_speed', w_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'meanpressure', p_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'station_id', s_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'source_path', sp_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'source_sha', ss_null FROM g
  UNION ALL SELECT batch_id, 'not_null', 'ingested_at', i_null FROM g
  UNION ALL SELECT batch_id, 'coercible', 'date', d_bad FROM g
  UNION ALL SELECT batch_id, 'columns', '*', 0 FROM g
)
SELECT batch_id, "check", column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM u
"""

BATCH_SUMMARY_SQL = f"""
WITH {_PARSED},
cells AS (
  SELECT batch_id,
    (CASE WHEN meantemp BETWEEN -10 AND 60 THEN 0 ELSE 1 END) + (CASE WHEN humidity BETWEEN 0 AND 100 THEN 0 ELSE 1 END)
    + (CASE WHEN wind_speed BETWEEN 0 AND 180 THEN 0 ELSE 1 END) + (CASE WHEN meanpressure BETWEEN 900 AND 1100 THEN 0 ELSE 1 END) AS bad
  FROM parsed
),
g AS (
  SELECT batch_id, min(station_id) AS station_id, count(*) AS rows, count(DISTINCT source_row) AS distinct_rows,
         min(ts) AS first_date, max(ts) AS last_date, count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
         max(ingested_at) AS ingested_at
  FROM parsed GROUP BY batch_id
),
c AS (SELECT batch_id, sum(bad) AS bad_cells FROM cells GROUP BY batch_id)
SELECT g.batch_id, station_id, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       first_date, last_date, CAST(bad_dates AS BIGINT) AS bad_dates, CAST(bad_cells AS BIGINT) AS bad_cells,
       ingested_at, (epoch(ingested_at) - epoch(last_date)) / 3600.0 AS lag_hours
FROM g JOIN c USING (batch_id)
"""

DATE_FORMAT_CENSUS_SQL = r"""
WITH f AS (
  SELECT station_id,
    CASE WHEN date IS NULL THEN 'null'
         WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(date AS TIMESTAMP) IS NOT NULL THEN 'iso_date'
         WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(date AS TIMESTAMP) IS NOT NULL THEN 'iso_datetime'
         WHEN trim(date) <> date AND (regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}') OR regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
              AND TRY_CAST(trim(date) AS TIMESTAMP) IS NOT NULL THEN 'padded'
         ELSE 'other' END AS format
  FROM bronze_readings
)
SELECT station_id, format, CAST(count(*) AS BIGINT) AS rows FROM f GROUP BY station_id, format
"""

RESEND_DEPTH_SQL = f"""
WITH {_PARSED},
once AS (SELECT DISTINCT ON (batch_id, source_row) station_id, ts FROM parsed WHERE ts IS NOT NULL),
per_ts AS (SELECT station_id, ts, count(*) AS c FROM once GROUP BY station_id, ts),
per_station AS (SELECT station_id, count(*) AS timestamps, sum(c) AS rows, max(c) AS max_copies FROM per_ts GROUP BY station_id)
SELECT station_id, CAST(timestamps AS BIGINT) AS timestamps, CAST(rows AS BIGINT) AS rows, CAST(max_copies AS BIGINT) AS max_copies,
       rows / (SELECT sum(rows) FROM per_station) AS share
FROM per_station
"""

DUPLICATE_CONFLICTS_SQL = f"""
WITH {_PARSED},
once AS (SELECT DISTINCT ON (batch_id, source_row) * FROM parsed WHERE ts IS NOT NULL),
g AS (
  SELECT station_id, ts, count(*) AS copies,
         count(DISTINCT (raw_meantemp, raw_humidity, raw_wind_speed, raw_meanpressure)) AS versions,
         count(DISTINCT batch_id) AS batches, max(batch_id) AS winning_batch_id,
         min(meantemp) AS meantemp_min, max(meantemp) AS meantemp_max
  FROM once GROUP BY station_id, ts
)
SELECT station_id, ts AS date, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
       CAST(batches AS BIGINT) AS batches, winning_batch_id, meantemp_min, meantemp_max
FROM g WHERE copies >= 2 AND versions >= 2
"""

LATE_CORRECTIONS_SQL = f"""
WITH {_PARSED},
firsts AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY ingested_at, batch_id, source_row) = 1
),
{_WINNERS}
SELECT f.station_id, f.ts AS date, f.batch_id AS first_batch_id, w.batch_id AS winning_batch_id,
       f.ingested_at AS first_ingested_at, w.ingested_at AS winning_ingested_at,
       f.meantemp AS first_meantemp, w.meantemp AS winning_meantemp,
       NOT (f.raw_meantemp IS NOT DISTINCT FROM w.raw_meantemp AND f.raw_humidity IS NOT DISTINCT FROM w.raw_humidity
            AND f.raw_wind_speed IS NOT DISTINCT FROM w.raw_wind_speed
            AND f.raw_meanpressure IS NOT DISTINCT FROM w.raw_meanpressure) AS changed
FROM firsts f JOIN winners w ON f.station_id = w.station_id AND f.ts = w.ts
WHERE f.batch_id <> w.batch_id
"""

CALENDAR_GAPS_SQL = f"""
WITH {_PARSED}, {_WINNERS},
bounds AS (SELECT station_id, min(ts) AS lo, max(ts) AS hi FROM winners GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS date FROM bounds),
missing AS (
  SELECT g.station_id, g.date FROM grid g LEFT JOIN winners w ON w.station_id = g.station_id AND w.ts = g.date
  WHERE w.ts IS NULL
),
runs AS (
  SELECT station_id, date,
         date - to_days(CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER)) AS run
  FROM missing
)
SELECT station_id, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS BIGINT) AS days
FROM runs GROUP BY station_id, run
"""

MASKED_CELL_COUNTS_SQL = f"""
WITH {_PARSED}, {_WINNERS},
bounds AS (SELECT station_id, min(ts) AS lo FROM winners GROUP BY station_id),
{_ALIGNED_RAW},
cells AS (
  SELECT station_id, 'meantemp' AS measure, meantemp AS v, -10.0 AS lo_v, 60.0 AS hi_v FROM on_grid
  UNION ALL SELECT station_id, 'humidity', humidity, 0.0, 100.0 FROM on_grid
  UNION ALL SELECT station_id, 'wind_speed', wind_speed, 0.0, 180.0 FROM on_grid
  UNION ALL SELECT station_id, 'meanpressure', meanpressure, 900.0, 1100.0 FROM on_grid
)
SELECT station_id, measure,
       CAST(count(*) FILTER (WHERE v BETWEEN lo_v AND hi_v) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT (v BETWEEN lo_v AND hi_v)) AS BIGINT) AS out_of_range
FROM cells GROUP BY station_id, measure
"""

DAILY_ANOMALY_SCORES_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER},
stats AS (SELECT station_id, month(date) AS m, avg(meantemp) AS mu, stddev_pop(meantemp) AS sigma FROM silver GROUP BY ALL)
SELECT s.station_id, s.date, s.meantemp, mu, sigma, CASE WHEN sigma <> 0 THEN (s.meantemp - mu) / sigma END AS z
FROM silver s JOIN stats t ON s.station_id = t.station_id AND month(s.date) = t.m
"""

REGIONAL_MONTHLY_ROLLUP_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER},
j AS (SELECT s.*, st.region, date_trunc('month', s.date) AS month FROM silver s JOIN stations st USING (station_id))
SELECT CASE grouping(region, month) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, month, CAST(count(*) AS BIGINT) AS station_days, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       avg(meantemp) AS mean_temp
FROM j GROUP BY ROLLUP (region, month)
"""

REGIONAL_DAILY_TOP_STATIONS_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER},
j AS (SELECT st.region, s.date, s.station_id, s.meantemp FROM silver s JOIN stations st USING (station_id) WHERE st.region IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY region, date ORDER BY meantemp DESC, station_id) AS rank FROM j)
SELECT region, date, CAST(rank AS INTEGER) AS rank, station_id, meantemp FROM r WHERE rank <= 3
"""

SILVER_AS_OF_SQL = SILVER_SERIES_SQL.replace(
    "  FROM bronze_readings\n)", "  FROM bronze_readings WHERE ingested_at <= TIMESTAMP '2024-01-01 00:00:00'\n)"
)

SILVER_SERIES_DAY_TRUNCATED_SQL = SILVER_SERIES_SQL.replace(
    "THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS ts",
    "THEN date_trunc('day', TRY_CAST(trim(date) AS TIMESTAMP)) END AS ts",
)

SHARED_SOURCE_DIGESTS_SQL = """
SELECT source_sha, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches, list_sort(list(DISTINCT batch_id)) AS batch_ids,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM bronze_readings GROUP BY source_sha HAVING count(DISTINCT batch_id) > 1
"""

ORPHAN_READINGS_SQL = """
SELECT 'bronze_readings' AS source_table, station_id, CAST(count(*) AS BIGINT) AS rows FROM bronze_readings
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) GROUP BY station_id
UNION ALL
SELECT 'inbox_files', station_id, CAST(count(*) AS BIGINT) FROM inbox_files
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) GROUP BY station_id
UNION ALL
SELECT 'live_observations', station_id, CAST(count(*) AS BIGINT) FROM live_observations
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) GROUP BY station_id
"""

READINGS_OUTSIDE_SERVICE_SQL = f"""
WITH {_PARSED}
SELECT p.batch_id, p.source_row, p.station_id, p.ts AS date, s.commissioned_on, s.decommissioned_on,
       CAST(CASE WHEN CAST(p.ts AS DATE) < s.commissioned_on THEN datediff('day', CAST(p.ts AS DATE), s.commissioned_on)
                 ELSE datediff('day', s.decommissioned_on, CAST(p.ts AS DATE)) END AS BIGINT) AS days_outside
FROM parsed p JOIN stations s USING (station_id)
WHERE p.ts IS NOT NULL AND (CAST(p.ts AS DATE) < s.commissioned_on
      OR (s.decommissioned_on IS NOT NULL AND CAST(p.ts AS DATE) > s.decommissioned_on))
"""

DUPLICATE_FILE_CONTENT_SQL = """
WITH f AS (SELECT DISTINCT ON (snapshot_at, path) snapshot_at, path, size_bytes, md5 FROM layer_files)
SELECT snapshot_at, md5, CAST(count(*) AS BIGINT) AS paths, list_sort(list(path)) AS path_list,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM f WHERE md5 IS NOT NULL GROUP BY snapshot_at, md5 HAVING count(*) >= 2
"""

_READINGS = """
r AS (
  SELECT msg_id, arg_min_null(station_id, received_at) AS station_id, arg_min_null(observed_at, received_at) AS observed_at,
         min(received_at) AS received_at, arg_min_null(temp, received_at) AS temp, arg_min_null(humidity, received_at) AS humidity,
         arg_min_null(wind_speed, received_at) AS wind_speed, arg_min_null(pressure, received_at) AS pressure,
         arg_min_null(firmware, received_at) AS firmware, count(*) AS deliveries
  FROM live_observations GROUP BY msg_id
)"""

LIVE_FIRMWARE_HEALTH_SQL = f"""
WITH {_READINGS}
SELECT firmware, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       CAST(sum((temp IS NULL)::INT + (humidity IS NULL)::INT + (wind_speed IS NULL)::INT + (pressure IS NULL)::INT) AS BIGINT) AS null_cells,
       CAST(sum(coalesce((temp = -999)::INT, 0) + coalesce((humidity = -999)::INT, 0) + coalesce((wind_speed = -999)::INT, 0)
                + coalesce((pressure = -999)::INT, 0)) AS BIGINT) AS sentinel_cells,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS redeliveries
FROM r GROUP BY firmware
"""

LIVE_DAILY_COMPLETENESS_SQL = f"""
WITH {_READINGS}
SELECT station_id, CAST(observed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT (hour(observed_at) * 60 + minute(observed_at)) // 10) AS BIGINT) AS slots,
       count(DISTINCT (hour(observed_at) * 60 + minute(observed_at)) // 10) / 144.0 AS completeness,
       CAST(count(*) FILTER (WHERE temp IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND pressure IS NOT NULL
             AND temp <> -999 AND humidity <> -999 AND wind_speed <> -999 AND pressure <> -999) AS BIGINT) AS usable
FROM r GROUP BY station_id, CAST(observed_at AS DATE)
"""

LIVE_RANGE_ALERTS_SQL = f"""
WITH {_READINGS},
c AS (
  SELECT msg_id, 'temp' AS measure, station_id, observed_at, temp AS value, -10.0 AS lo, 60.0 AS hi FROM r
  UNION ALL SELECT msg_id, 'humidity', station_id, observed_at, humidity, 0.0, 100.0 FROM r
  UNION ALL SELECT msg_id, 'wind_speed', station_id, observed_at, wind_speed, 0.0, 180.0 FROM r
  UNION ALL SELECT msg_id, 'pressure', station_id, observed_at, pressure, 900.0, 1100.0 FROM r
)
SELECT msg_id, measure, station_id, observed_at, value,
       CASE WHEN value = -999 THEN 'sensor_failure' ELSE 'out_of_range' END AS kind
FROM c WHERE value IS NOT NULL AND NOT (value BETWEEN lo AND hi)
"""

LIVE_LATEST_STATE_SQL = f"""
WITH {_READINGS}
SELECT station_id, msg_id, observed_at, received_at, temp, humidity, wind_speed, pressure, firmware
FROM r QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, msg_id DESC) = 1
"""

LIVE_HOURLY_SLIDING_SQL = f"""
WITH {_READINGS},
w AS (
  SELECT station_id, msg_id, temp,
         date_trunc('hour', observed_at) - to_hours(k) AS window_start
  FROM r, range(0, 6) AS t(k)
)
SELECT station_id, window_start, window_start + INTERVAL 6 HOUR AS window_end,
       avg(CASE WHEN temp BETWEEN -10 AND 60 THEN temp END) AS mean_temp, CAST(count(DISTINCT msg_id) AS BIGINT) AS readings
FROM w GROUP BY station_id, window_start
"""

LIVE_STATION_SESSIONS_SQL = f"""
WITH {_READINGS},
g AS (
  SELECT station_id, msg_id, observed_at, epoch(observed_at) AS t,
         epoch(observed_at) - lag(epoch(observed_at)) OVER (PARTITION BY station_id ORDER BY observed_at, msg_id) AS gap
  FROM r
),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY station_id ORDER BY observed_at, msg_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
),
agg AS (
  SELECT station_id, sid, min(observed_at) AS session_start, max(observed_at) AS session_last,
         count(DISTINCT msg_id) AS readings, min(t) AS t0, max(t) AS t1
  FROM s GROUP BY station_id, sid
)
SELECT station_id, session_start, session_last, CAST(readings AS BIGINT) AS readings,
       CAST(floor(lead(t0) OVER (PARTITION BY station_id ORDER BY sid) - t1) AS BIGINT) AS silence_after_s
FROM agg
"""

LAYER_REBUILD_DECISION_SQL = f"""
WITH c AS ({CHANGED_FILES_SQL}),
k AS (
  SELECT count(*) FILTER (WHERE starts_with(path, 'bronze/') AND status <> 'unchanged') AS s,
         count(*) FILTER (WHERE starts_with(path, 'silver/') AND status <> 'unchanged') AS g
  FROM c
)
SELECT 'silver' AS stage, CAST(s AS BIGINT) AS changed_inputs, s > 0 AS rebuild FROM k
UNION ALL SELECT 'gold', CAST(g AS BIGINT), g > 0 OR s > 0 FROM k
"""


LIVE_VS_BRONZE_RECONCILIATION_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_READINGS},
daily AS (
  SELECT station_id, CAST(CAST(observed_at AS DATE) AS TIMESTAMP) AS date,
         avg(CASE WHEN temp BETWEEN -10 AND 60 THEN temp END) AS meantemp,
         avg(CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END) AS humidity,
         avg(CASE WHEN wind_speed BETWEEN 0 AND 180 THEN wind_speed END) AS wind_speed,
         avg(CASE WHEN pressure BETWEEN 900 AND 1100 THEN pressure END) AS meanpressure
  FROM r GROUP BY station_id, CAST(observed_at AS DATE)
)
SELECT d.station_id, d.date,
       CASE WHEN w.meantemp BETWEEN -10 AND 60 THEN d.meantemp - w.meantemp END AS diff_meantemp,
       CASE WHEN w.humidity BETWEEN 0 AND 100 THEN d.humidity - w.humidity END AS diff_humidity,
       CASE WHEN w.wind_speed BETWEEN 0 AND 180 THEN d.wind_speed - w.wind_speed END AS diff_wind_speed,
       CASE WHEN w.meanpressure BETWEEN 900 AND 1100 THEN d.meanpressure - w.meanpressure END AS diff_meanpressure
FROM daily d JOIN winners w ON d.station_id = w.station_id AND d.date = w.ts
WHERE w.ts = date_trunc('day', w.ts)
"""

SILVER_CELL_PROVENANCE_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER},
o AS (
  SELECT n.station_id, n.date, n.batch_id, n.source_row,
    CASE WHEN n.meantemp IS NOT NULL THEN 'observed' WHEN t_py IS NOT NULL AND t_ny IS NOT NULL THEN 'interpolated' ELSE 'edge' END AS o_t,
    CASE WHEN n.humidity IS NOT NULL THEN 'observed' WHEN h_py IS NOT NULL AND h_ny IS NOT NULL THEN 'interpolated' ELSE 'edge' END AS o_h,
    CASE WHEN n.wind_speed IS NOT NULL THEN 'observed' WHEN w_py IS NOT NULL AND w_ny IS NOT NULL THEN 'interpolated' ELSE 'edge' END AS o_w,
    CASE WHEN n.meanpressure IS NOT NULL THEN 'observed' WHEN p_py IS NOT NULL AND p_ny IS NOT NULL THEN 'interpolated' ELSE 'edge' END AS o_p
  FROM nb n
),
j AS (SELECT s.*, o.batch_id, o.source_row, o_t, o_h, o_w, o_p FROM silver s JOIN o USING (station_id, date)),
u AS (
  SELECT station_id, date, 'meantemp' AS measure, o_t AS origin, batch_id, source_row, meantemp AS value FROM j
  UNION ALL SELECT station_id, date, 'humidity', o_h, batch_id, source_row, humidity FROM j
  UNION ALL SELECT station_id, date, 'wind_speed', o_w, batch_id, source_row, wind_speed FROM j
  UNION ALL SELECT station_id, date, 'meanpressure', o_p, batch_id, source_row, meanpressure FROM j
)
SELECT station_id, date, measure, origin,
       CASE WHEN origin = 'observed' THEN batch_id END AS batch_id,
       CASE WHEN origin = 'observed' THEN source_row END AS source_row, value
FROM u
"""

CONTRACT_SILVER_REPORT_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER},
c AS (
  SELECT *, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY station_id ORDER BY date) AS rn
  FROM filled
),
g AS (
  SELECT station_id,
    count(*) FILTER (WHERE date IS NULL) AS d_null,
    count(*) FILTER (WHERE meantemp IS NULL) AS t_null, count(*) FILTER (WHERE humidity IS NULL) AS h_null,
    count(*) FILTER (WHERE wind_speed IS NULL) AS w_null, count(*) FILTER (WHERE meanpressure IS NULL) AS p_null,
    count(*) FILTER (WHERE NOT (meantemp BETWEEN -10 AND 60)) AS t_rng,
    count(*) FILTER (WHERE NOT (humidity BETWEEN 0 AND 100)) AS h_rng,
    count(*) FILTER (WHERE NOT (wind_speed BETWEEN 0 AND 180)) AS w_rng,
    count(*) FILTER (WHERE NOT (meanpressure BETWEEN 900 AND 1100)) AS p_rng,
    count(*) - count(DISTINCT date) AS uniq,
    count(*) FILTER (WHERE date < prev) AS incr,
    count(*) FILTER (WHERE rn > 1 AND date IS DISTINCT FROM prev + INTERVAL 1 DAY) AS cont
  FROM c GROUP BY station_id
),
u AS (
  SELECT station_id, 'not_null' AS "check", 'date' AS column_name, d_null AS v FROM g
  UNION ALL SELECT station_id, 'not_null', 'meantemp', t_null FROM g
  UNION ALL SELECT station_id, 'not_null', 'humidity', h_null FROM g
  UNION ALL SELECT station_id, 'not_null', 'wind_speed', w_null FROM g
  UNION ALL SELECT station_id, 'not_null', 'meanpressure', p_null FROM g
  UNION ALL SELECT station_id, 'range', 'meantemp', t_rng FROM g
  UNION ALL SELECT station_id, 'range', 'humidity', h_rng FROM g
  UNION ALL SELECT station_id, 'range', 'wind_speed', w_rng FROM g
  UNION ALL SELECT station_id, 'range', 'meanpressure', p_rng FROM g
  UNION ALL SELECT station_id, 'unique', 'date', uniq FROM g
  UNION ALL SELECT station_id, 'increasing', 'date', incr FROM g
  UNION ALL SELECT station_id, 'continuity', 'date', cont FROM g
)
SELECT station_id, "check", column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM u
"""

GOLD_FEATURE_DRIFT_SQL = f"""
WITH {_PARSED}, {_WINNERS}, {_SILVER}, {_GOLD},
latest AS (SELECT max(ingested_at) AS as_of FROM bronze_readings),
cells AS (
  SELECT 'meantemp_today' AS feature, meantemp_today AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meantemp_lag_1' AS feature, meantemp_lag_1 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meantemp_lag_7' AS feature, meantemp_lag_7 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meantemp_roll_7' AS feature, meantemp_roll_7 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'humidity_today' AS feature, humidity_today AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'humidity_lag_1' AS feature, humidity_lag_1 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'humidity_roll_7' AS feature, humidity_roll_7 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meanpressure_today' AS feature, meanpressure_today AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meanpressure_lag_1' AS feature, meanpressure_lag_1 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'meanpressure_roll_7' AS feature, meanpressure_roll_7 AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
  UNION ALL SELECT 'target' AS feature, target AS value, date > as_of - INTERVAL 30 DAY AND date <= as_of AS recent, date > as_of AS later FROM gold, latest
),
g AS (
  SELECT feature,
    count(value) FILTER (WHERE NOT recent AND NOT later) AS ref_rows, count(value) FILTER (WHERE recent) AS recent_rows, count(*) FILTER (WHERE later) AS later_rows,
    avg(value) FILTER (WHERE NOT recent AND NOT later) AS ref_mean, stddev_pop(value) FILTER (WHERE NOT recent AND NOT later) AS ref_std,
    avg(value) FILTER (WHERE recent) AS recent_mean, stddev_pop(value) FILTER (WHERE recent) AS recent_std
  FROM cells GROUP BY feature
)
SELECT feature, CAST(ref_rows AS BIGINT) AS ref_rows, CAST(recent_rows AS BIGINT) AS recent_rows, CAST(later_rows AS BIGINT) AS later_rows,
       ref_mean, ref_std, recent_mean, recent_std,
       CASE WHEN ref_std <> 0 THEN (recent_mean - ref_mean) / ref_std END AS shift
FROM g
"""

SQL_SPECS = {
    "latest_reading_per_day": LATEST_READING_PER_DAY_SQL,
    "silver_series": SILVER_SERIES_SQL,
    "gold_next_day": GOLD_NEXT_DAY_SQL,
    "monthly_station_climatology": MONTHLY_STATION_CLIMATOLOGY_SQL,
    "persistence_baseline_error": PERSISTENCE_BASELINE_ERROR_SQL,
    "gold_rows_per_station": GOLD_ROWS_PER_STATION_SQL,
    "live_dedup_messages": LIVE_DEDUP_MESSAGES_SQL,
    "live_daily_means": LIVE_DAILY_MEANS_SQL,
    "live_late_arrivals": LIVE_LATE_ARRIVALS_SQL,
    "changed_files": CHANGED_FILES_SQL,
    "dataset_fingerprint": DATASET_FINGERPRINT_SQL,
    "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "calendar_gaps": CALENDAR_GAPS_SQL,
    "masked_cell_counts": MASKED_CELL_COUNTS_SQL,
    "daily_anomaly_scores": DAILY_ANOMALY_SCORES_SQL,
    "regional_monthly_rollup": REGIONAL_MONTHLY_ROLLUP_SQL,
    "regional_daily_top_stations": REGIONAL_DAILY_TOP_STATIONS_SQL,
    "silver_as_of": SILVER_AS_OF_SQL,
    "silver_series_day_truncated": SILVER_SERIES_DAY_TRUNCATED_SQL,
    "duplicate_file_content": DUPLICATE_FILE_CONTENT_SQL,
    "live_firmware_health": LIVE_FIRMWARE_HEALTH_SQL,
    "live_daily_completeness": LIVE_DAILY_COMPLETENESS_SQL,
    "live_range_alerts": LIVE_RANGE_ALERTS_SQL,
    "live_latest_state": LIVE_LATEST_STATE_SQL,
    "live_hourly_sliding": LIVE_HOURLY_SLIDING_SQL,
    "live_station_sessions": LIVE_STATION_SESSIONS_SQL,
    "layer_rebuild_decision": LAYER_REBUILD_DECISION_SQL,
    "live_vs_bronze_reconciliation": LIVE_VS_BRONZE_RECONCILIATION_SQL,
    "silver_cell_provenance": SILVER_CELL_PROVENANCE_SQL,
    "contract_silver_report": CONTRACT_SILVER_REPORT_SQL,
    "gold_feature_drift": GOLD_FEATURE_DRIFT_SQL,
}
