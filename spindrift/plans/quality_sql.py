"""DuckDB SQL equivalents of the data quality queries."""

from spindrift.measures import DESCRIPTIVE_NAMES, MEASURES, WAVE_MEASURES, WIND_MEASURES
from spindrift.sources.tables_sql import (
    READINGS,
    STATION_LINES,
    complete_rows_cte,
    render_each,
    split_fields,
    has,
    nullify_measure_codes,
)

MISSING_FILE_REPORT = """
WITH wanted AS (
    SELECT DISTINCT station_id, station_id || coalesce('h' || file_year, '') || '.txt' AS file_name,
        file_year
    FROM wanted_files)
SELECT station_id, file_name, file_year, count(DISTINCT file_path) AS deliveries,
    count(*) FILTER (line_no > 2) AS line_count,
    CASE WHEN deliveries = 0 THEN 'missing' WHEN line_count = 0 THEN 'empty'
        ELSE 'loaded' END AS status
FROM wanted LEFT JOIN history_lines ON string_split(file_path, '/')[-1] = file_name
GROUP BY station_id, file_name, file_year"""

STATION_FILE_QUALITY = f"""
WITH {STATION_LINES}
SELECT file_path, count(observed_at) AS accepted_count,
    count(*) FILTER (line_no > 2 AND len({split_fields("line_text")}) > 0) - count(observed_at)
        AS rejected_count,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM history_lines LEFT JOIN data_lines USING (file_path, line_no) GROUP BY file_path"""

READINGS_STANDARDIZE = f"""
WITH {READINGS}
SELECT reading_id, station_id, observed_at,
    {", ".join(f"{name} AS {DESCRIPTIVE_NAMES[name]}" for name in MEASURES)}
FROM erased"""

_RAW_VALUE_TEMPLATE = (
    "SELECT station_id, '{name}' AS measure, {name} AS value FROM readings"
)

MISSING_CODE_AUDIT = f"""
WITH cells AS ({render_each(_RAW_VALUE_TEMPLATE, MEASURES, " UNION ALL ")}),
judged AS (
    SELECT *,
        CASE WHEN measure = 'pres' THEN 9999
            WHEN measure IN ('wdir', 'mwd', 'atmp', 'wtmp', 'dewp') THEN 999 ELSE 99 END AS code,
        CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'blank'
            WHEN value = code THEN if(value IN (99, 999), 'caught', 'leaked')
            WHEN value IN (99, 999) THEN 'erased' ELSE 'good' END AS verdict
    FROM cells)
SELECT station_id, measure,
    count(*) FILTER (verdict = 'blank') AS blank_count,
    count(*) FILTER (verdict = 'caught') AS caught_count,
    count(*) FILTER (verdict = 'leaked') AS leaked_count,
    count(*) FILTER (verdict = 'erased') AS erased_count,
    count(*) FILTER (verdict = 'good') AS good_count
FROM judged GROUP BY station_id, measure"""

_PRESENT_COUNT_TEMPLATE = "SELECT '{name}' AS measure, count({name}) AS present, count(*) AS total FROM erased"

MISSING_VALUE_PROFILE = f"""
WITH {READINGS}
SELECT measure, total - present AS missing_count, present AS present_count,
    present / nullif(total, 0) AS present_share, 5 * present >= 3 * total AS kept
FROM ({render_each(_PRESENT_COUNT_TEMPLATE, MEASURES, " UNION ALL ")})"""

COMPLETE_READINGS = f"""
WITH {READINGS}, {complete_rows_cte("erased", MEASURES)}
SELECT reading_id, station_id, observed_at, {", ".join(MEASURES)} FROM complete"""

STATION_COVERAGE = f"""
WITH {READINGS}
SELECT station_id, count(*) AS reading_count, min(observed_at) AS first_at,
    max(observed_at) AS last_at, count(DISTINCT obs_date) AS day_count,
    count(observed_at) FILTER ({has(WIND_MEASURES)}) AS wind_count,
    count(observed_at) FILTER ({has(WAVE_MEASURES)}) AS wave_count
FROM erased GROUP BY station_id"""

STATION_OUTAGES = f"""
WITH {READINGS},
days AS (
    SELECT *, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS previous
    FROM (SELECT DISTINCT station_id, obs_date FROM timed))
SELECT station_id, previous + 1 AS first_date, obs_date - 1 AS last_date,
    (obs_date - previous - 1)::INTEGER AS day_count
FROM days WHERE obs_date - previous > 1"""

STUCK_SENSOR_DAYS = f"""
WITH {READINGS},
cells AS (
    UNPIVOT (SELECT station_id, obs_date, observed_at, {nullify_measure_codes(MEASURES)} FROM stamped)
    ON wspd, gst, wvht, pres, atmp INTO NAME measure VALUE value)
SELECT station_id, obs_date, measure, max(value) AS stuck_value, count(*) AS reading_count
FROM cells WHERE obs_date IS NOT NULL GROUP BY station_id, obs_date, measure
HAVING count(DISTINCT value) = 1 AND count(*) >= 4
    AND max(observed_at) >= min(observed_at) + INTERVAL 12 HOUR"""

FIRST_READINGS = f"""
WITH {READINGS}
SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY observed_at, reading_id)::INTEGER AS row_no,
    reading_id, observed_at, wdir, wspd, gst, pres, atmp
FROM timed QUALIFY row_no <= 5"""

WATCHED_STATION_SERIES = f"""
WITH {READINGS}
SELECT reading_id, station_id, observed_at, wspd, gst, pres FROM timed
WHERE {has(("wspd", "gst", "pres"))} AND station_id IN (SELECT station_id FROM watch_stations)"""

# The exact counts that network_coverage_approx estimates.
EXACT_NETWORK_COVERAGE = f"""
WITH {READINGS}
SELECT date_trunc('month', obs_date)::DATE AS month_start, count(*) AS reading_count,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT (station_id, obs_date, obs_hour)) AS station_hour_count
FROM timed GROUP BY month_start"""
