"""DuckDB reference SQL for the storm queries."""

from spindrift.plans.trends_sql import DAILY_WIND
from spindrift.sources.tables_sql import (
    READINGS,
    STORMS,
    rolling_band_cte,
    parse_storm_time,
    nullify_measure_codes,
)

STORM_HOURS = f"""
WITH {STORMS}
SELECT storm_hour, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
    count(event_type) AS typed_count, list_sort(list_distinct(list(event_type))) AS event_types
FROM storms WHERE storm_hour IS NOT NULL GROUP BY storm_hour"""

STORM_READING_MATCHES = f"""
WITH {READINGS}, {STORMS}
SELECT event_id, event_type, storm_hour, reading_id, station_id, wspd, gst
FROM timed RIGHT JOIN storms ON observed_at = storm_hour"""

READING_EVENT_TYPES = f"""
WITH {READINGS}, {STORMS}
SELECT reading_id, station_id, observed_at, event_id, coalesce(event_type, 'no') AS event_type
FROM timed LEFT JOIN storms ON observed_at = storm_hour"""

HOURLY_STORM_LABELS = f"""
WITH {READINGS}, {STORMS}
SELECT reading_id, station_id, date_trunc('hour', observed_at) AS hour_start,
    count(DISTINCT event_id) AS event_count, if(event_count > 0, 'yes', 'no') AS label
FROM timed LEFT JOIN typed ON date_trunc('hour', observed_at) = storm_hour
GROUP BY reading_id, station_id, observed_at"""

NEAREST_STORM_HOURS = f"""
WITH {READINGS}, {STORMS}
SELECT reading_id, observed_at, earlier.storm_hour AS previous_hour, later.storm_hour AS next_hour,
    date_diff('minute', previous_hour, observed_at) AS minutes_since,
    date_diff('minute', observed_at, next_hour) AS minutes_until
FROM timed
ASOF LEFT JOIN typed AS earlier ON observed_at >= earlier.storm_hour
ASOF LEFT JOIN typed AS later ON observed_at < later.storm_hour"""

STORM_PEAK_CONDITIONS = f"""
WITH {READINGS},
periods AS (
    SELECT DISTINCT event_id, event_type,
        {parse_storm_time("begin_date", "begin_time", "begin_time % 100")} AS began_at,
        {parse_storm_time("end_date", "end_time", "end_time % 100")} AS ended_at
    FROM storm_events),
measured AS (SELECT observed_at, {nullify_measure_codes(("gst", "wvht", "pres", "wspd"))} FROM stamped)
SELECT periods.*, count(observed_at) AS reading_count, max(gst) AS max_gst, max(wvht) AS max_wvht,
    min(pres) AS min_pres, avg(wspd) AS mean_wspd
FROM periods LEFT JOIN measured ON observed_at BETWEEN began_at AND ended_at
WHERE began_at <= ended_at GROUP BY ALL"""

ANOMALY_STORM_AGREEMENT = f"""
WITH {READINGS}, {STORMS}, {DAILY_WIND}, {rolling_band_cte("daily", "wspd")},
judged AS (
    SELECT station_id, anomaly AND wspd > band_mean AS windy,
        obs_date IN (SELECT storm_hour::DATE FROM typed) AS stormy
    FROM banded WHERE band_mean IS NOT NULL)
SELECT station_id, count(*) AS judged_days, count(*) FILTER (windy AND stormy) AS both_days,
    count(*) FILTER (windy AND NOT stormy) AS windy_only_days,
    count(*) FILTER (stormy AND NOT windy) AS stormy_only_days,
    count(*) FILTER (NOT windy AND NOT stormy) AS neither_days
FROM judged GROUP BY station_id"""
