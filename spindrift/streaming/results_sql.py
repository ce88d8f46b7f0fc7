"""DuckDB SQL for the expected output of each stream once all input has been processed."""

from spindrift.measures import FEATURES
from spindrift.plans.trends_sql import DAILY_WIND
from spindrift.sources.tables_sql import (
    MESSAGES,
    PAYLOAD,
    READINGS,
    REPORTS,
    rolling_band_cte,
    render_each,
    has,
    scoring_cte,
    zero_noise,
)

_MEDIAN_FILL_TEMPLATE = (
    "coalesce({name}, median({name}) OVER (PARTITION BY snapshot_id)) AS {name}"
)
_IMPUTED_CTE = f"filled AS (SELECT * REPLACE ({render_each(_MEDIAN_FILL_TEMPLATE, FEATURES)}) FROM watched)"
_SCORABLE_CONDITION = f"observed_at IS NOT NULL AND {has(FEATURES)}"

PUBLISHED_MESSAGES = f"""
WITH {REPORTS}, {_IMPUTED_CTE}
SELECT snapshot_id, line_no, wdir, wspd, gst, pres, atmp, {PAYLOAD} FROM filled"""

POLL_LOG = f"""
WITH {REPORTS}
SELECT snapshot_id, fetched_at, status_code,
    CASE WHEN count(line_no) > 0 THEN 'published'
        WHEN status_code = 200 AND count(body_text) > 0 THEN 'empty' ELSE 'failed' END AS outcome,
    count(line_no) AS message_count
FROM feed_snapshots LEFT JOIN watched USING (snapshot_id, fetched_at)
GROUP BY snapshot_id, fetched_at, status_code"""

_MEDIAN_TEMPLATE = """
SELECT snapshot_id, '{name}' AS feature, count({name}) AS present_count,
    count(*) - count({name}) AS gap_count, median({name}) AS median_value
FROM watched GROUP BY snapshot_id"""

SNAPSHOT_MEDIANS = (
    f"WITH {REPORTS} {render_each(_MEDIAN_TEMPLATE, FEATURES, ' UNION ALL ')}"
)

DECODED_MESSAGES = f"WITH {MESSAGES} SELECT * FROM messages"

SCORED_MESSAGES = f"""
WITH RECURSIVE {MESSAGES}, {scoring_cte("usable")}
SELECT message_id, wdir, wspd, gst, pres, atmp, probability, prediction FROM scored"""

SCORE_WINDOWS = f"""
WITH RECURSIVE {MESSAGES}, {scoring_cte("usable")}
SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, count(*) AS message_count,
    count(*) - count(probability) AS rejected_count,
    count(*) FILTER (probability > 0.5) AS storm_count, avg(probability) AS mean_probability,
    max(probability) AS max_probability
FROM feed_messages LEFT JOIN scored USING (message_id, sent_at) GROUP BY window_start"""

DISTINCT_REPORTS = f"""
WITH {REPORTS}
SELECT station_id, observed_at, fetched_at AS first_fetched_at, wdir, wspd, gst, pres, atmp,
    count(*) OVER report AS sighting_count
FROM reports WHERE observed_at IS NOT NULL
WINDOW report AS (PARTITION BY station_id, observed_at)
QUALIFY row_number() OVER (report ORDER BY fetched_at, snapshot_id, line_no) = 1"""

LATEST_CONDITIONS = f"""
WITH {REPORTS}
SELECT station_id, observed_at, snapshot_id, lat, lon, wdir, wspd, gst, pres, atmp
FROM reports WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id
    ORDER BY observed_at DESC, fetched_at DESC, snapshot_id DESC, line_no DESC) = 1"""

STORM_ALERTS = f"""
WITH RECURSIVE {REPORTS}, {_IMPUTED_CTE},
scorable AS (SELECT * FROM filled WHERE {_SCORABLE_CONDITION}), {scoring_cte("scorable")}
SELECT station_id, observed_at, min(fetched_at) AS raised_at, max(probability) AS max_probability
FROM scored WHERE probability > 0.5 GROUP BY station_id, observed_at"""

ALERT_PERIODS = f"""
WITH RECURSIVE {REPORTS},
scorable AS (SELECT * FROM reports WHERE {_SCORABLE_CONDITION}), {scoring_cte("scorable")},
alerts AS (
    SELECT station_id, observed_at, max(probability) AS peak,
        lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS previous
    FROM scored WHERE probability > 0.5 GROUP BY station_id, observed_at),
numbered AS (
    SELECT *, sum(if(observed_at <= previous + INTERVAL 60 MINUTE, 0, 1))
        OVER (PARTITION BY station_id ORDER BY observed_at) AS period
    FROM alerts)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS alert_count, max(peak) AS max_probability
FROM numbered GROUP BY station_id, period"""

DAILY_WIND_ANOMALIES = f"""
WITH {READINGS}, {DAILY_WIND}, {rolling_band_cte("daily", "wspd")}
SELECT * REPLACE ({zero_noise("band_std")}) FROM banded"""
