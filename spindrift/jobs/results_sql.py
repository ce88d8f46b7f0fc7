"""DuckDB SQL equivalents of the batch jobs' main output tables."""

from spindrift.measures import (
    FEATURES,
    FILE_MEASURES,
    MEASURES,
    WAVE_MEASURES,
    WIND_MEASURES,
)
from spindrift.sources.tables_sql import (
    EXAMPLES,
    EXPORTED_STORMS,
    PAYLOAD,
    READINGS,
    REPORTS,
    STATION_LINES,
    WEEKLY_DECOMPOSITION,
    rolling_band_cte,
    calendar_cte,
    complete_rows_cte,
    render_each,
    has,
    interpolation_cte,
    scoring_cte,
    zero_noise,
)

HISTORY_FILE_LOAD = f"WITH {STATION_LINES} SELECT * FROM data_lines"

STORM_EXPORT_LOAD = f"WITH {EXPORTED_STORMS} SELECT * FROM storms"

SNAPSHOT_REPORTS = f"WITH {REPORTS} SELECT * FROM reports"

HISTORY_UPSERT = f"""
WITH {READINGS}, {STATION_LINES},
target AS (
    SELECT * FROM stamped WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observed_at ORDER BY loaded_at DESC, reading_id DESC) = 1),
source AS (
    SELECT * FROM data_lines
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observed_at ORDER BY file_path DESC, line_no DESC) = 1),
merged AS (
    SELECT station_id, observed_at,
        {render_each("if(file_path IS NULL, target.{name}, source.{name}) AS {name}", MEASURES)},
        CASE WHEN file_path IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
    FROM target FULL JOIN source USING (station_id, observed_at))
SELECT * REPLACE ({render_each("if(isfinite({name}), {name}, NULL) AS {name}", MEASURES)}) FROM merged"""

WIND_ANALYSIS = f"""
WITH {STATION_LINES}, {complete_rows_cte("erased_lines", FILE_MEASURES)},
daily AS (
    SELECT station_id, obs_date, avg(wspd) AS wspd, avg(gst) AS gst
    FROM complete WHERE {has(WIND_MEASURES)} GROUP BY station_id, obs_date),
{calendar_cte("daily")}, {rolling_band_cte("calendar", "wspd")}, {interpolation_cte("banded", "wspd")},
{WEEKLY_DECOMPOSITION}
SELECT station_id, obs_date, {zero_noise("wspd", "gst", "band_mean", "band_std")}, anomaly,
    {zero_noise("filled", "trend", "seasonal", "residual")}
FROM decomposed"""

WAVE_ANALYSIS = f"""
WITH {STATION_LINES},
waves AS (SELECT * FROM erased_lines WHERE {has(WAVE_MEASURES)}), {calendar_cte("waves")},
daily AS (
    SELECT station_id, obs_date, count(wvht) AS line_count, avg(wvht) AS wvht, avg(dpd) AS dpd,
        avg(apd) AS apd
    FROM calendar GROUP BY station_id, obs_date),
{rolling_band_cte("daily", "wvht")}
SELECT * REPLACE ({zero_noise("band_std")}) FROM banded"""

TRAINING_SET = f"""
WITH {STATION_LINES}, {EXPORTED_STORMS}, {complete_rows_cte("erased_lines", FILE_MEASURES)}, {EXAMPLES}
SELECT file_path, line_no, wdir, wspd, gst, pres, atmp, label,
    (label = 'yes')::DOUBLE AS label_index
FROM examples"""

READINGS_JSON_REPLAY = f"""
WITH {READINGS}
SELECT reading_id, observed_at, wdir, wspd, gst, pres, atmp, {PAYLOAD} FROM timed"""

REPLAY_SCORES = f"""
WITH RECURSIVE {READINGS},
sent AS (SELECT {render_each("{name}::FLOAT AS {name}", FEATURES)} FROM timed WHERE {has(FEATURES)}),
{scoring_cte("sent")}
SELECT wdir, wspd, gst, pres, atmp, probability, prediction FROM scored"""
