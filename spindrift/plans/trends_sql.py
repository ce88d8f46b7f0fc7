"""DuckDB reference SQL for the trend queries."""

from spindrift.measures import MEASURES, WAVE_MEASURES
from spindrift.sources.tables_sql import (
    READINGS,
    WEEKLY_DECOMPOSITION,
    centred_window_agg,
    rolling_band_cte,
    calendar_cte,
    complete_rows_cte,
    decomposition_cte,
    has,
    interpolation_cte,
    zero_noise,
)

DAILY_WIND = """
daily AS (
    SELECT station_id, obs_date, count(*) AS reading_count, avg(wspd) AS wspd
    FROM timed WHERE wspd IS NOT NULL GROUP BY station_id, obs_date)"""

_WIND_AND_WAVES = """
cells AS (UNPIVOT timed ON wspd, wvht INTO NAME measure VALUE value),
daily AS (SELECT station_id, measure, obs_date, avg(value) AS daily_mean FROM cells GROUP BY ALL)"""

_DECOMPOSITION_COLUMNS = f"if(abs(filled) < 1e-9, 0, filled) AS observed, {zero_noise('trend', 'seasonal', 'residual')}"

DAILY_STATION_MEANS = f"""
WITH {READINGS}, {complete_rows_cte("erased", MEASURES)}
SELECT station_id, obs_date, measure, count(*) AS reading_count,
    if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean_value
FROM (UNPIVOT complete ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
GROUP BY station_id, obs_date, measure"""

DAILY_WAVE_CALENDAR = f"""
WITH {READINGS},
waves AS (SELECT * FROM timed WHERE {has(WAVE_MEASURES)}), {calendar_cte("waves")}
SELECT station_id, obs_date, count(wvht) AS reading_count, avg(wvht) AS wvht, avg(dpd) AS dpd,
    avg(apd) AS apd
FROM calendar GROUP BY station_id, obs_date"""

HOUR_DAY_MATRIX = f"""
WITH {READINGS}, {_WIND_AND_WAVES}
SELECT station_id, measure, obs_date,
    {", ".join(f"avg(value) FILTER (obs_hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM cells GROUP BY station_id, measure, obs_date"""

DAILY_ANOMALIES = f"""
WITH {READINGS}, {_WIND_AND_WAVES}, {rolling_band_cte("daily", "daily_mean", "station_id, measure")}
SELECT * EXCLUDE (anomaly), if(daily_mean > band_mean, 'high', 'low') AS side
FROM banded WHERE anomaly"""

PRIOR_WEEK_WIND_BANDS = f"""
WITH {READINGS}, {DAILY_WIND}, {rolling_band_cte("daily", "wspd", lag=1)}
SELECT station_id, obs_date, {zero_noise("wspd", "band_mean", "band_std", "band_low", "band_high")},
    anomaly
FROM (
    SELECT *, band_mean - 2 * band_std AS band_low, band_mean + 2 * band_std AS band_high
    FROM banded)"""

DAILY_INTERPOLATION = f"""
WITH {READINGS}, {_WIND_AND_WAVES}, {calendar_cte("timed")},
gapped AS (
    SELECT * FROM steps JOIN (SELECT DISTINCT station_id, measure FROM daily) USING (station_id)
    LEFT JOIN daily USING (station_id, measure, obs_date)),
{interpolation_cte("gapped", "daily_mean", "station_id, measure")}
SELECT station_id, measure, obs_date, daily_mean, filled,
    CASE WHEN daily_mean IS NOT NULL THEN 'observed' WHEN v0 IS NULL THEN 'unfilled'
        WHEN v1 IS NULL THEN 'carried' ELSE 'interpolated' END AS origin
FROM interpolated"""

WIND_SEASONAL_DECOMPOSITION = f"""
WITH {READINGS}, {DAILY_WIND}, {calendar_cte("daily")}, {interpolation_cte("calendar", "wspd")},
{WEEKLY_DECOMPOSITION}
SELECT station_id, obs_date, {_DECOMPOSITION_COLUMNS} FROM decomposed WHERE seasonal IS NOT NULL"""

_MOVING_AVERAGE_24H = f"if({centred_window_agg('count', 12)} = 25, ({centred_window_agg('sum', 12)} + {centred_window_agg('sum', 11)}) / 48, NULL)"

HOURLY_WIND_DECOMPOSITION = f"""
WITH {READINGS},
hourly AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, avg(wspd) AS wspd
    FROM timed WHERE wspd IS NOT NULL GROUP BY station_id, hour_start),
{calendar_cte("hourly", "hour_start", "HOUR")},
{interpolation_cte("calendar", "wspd", column="hour_start")},
{decomposition_cte(_MOVING_AVERAGE_24H, "hour(hour_start)", 48, "hour_start")}
SELECT station_id, hour_start, {_DECOMPOSITION_COLUMNS} FROM decomposed WHERE seasonal IS NOT NULL"""
