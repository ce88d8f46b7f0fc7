"""DuckDB SQL queries for the archived feed analyses."""

from spindrift.measures import FEATURES
from spindrift.sources.tables_sql import (
    REPORTS,
    render_each,
    has,
    scoring_cte,
    zero_noise,
)

_IMPUTATION_TRIAL_TEMPLATE = """
SELECT *, '{name}' AS hidden, {name} AS known, (
    SELECT median(peer.{name}) FROM watched AS peer
    WHERE peer.snapshot_id = own.snapshot_id AND peer.station_id <> own.station_id) AS fill
FROM whole AS own"""

_IMPUTED_FEATURES = render_each(
    "if(replaced AND hidden = '{name}', fill, {name}) AS {name}", FEATURES
)

MEDIAN_FILL_VALIDATION = f"""
WITH RECURSIVE {REPORTS},
whole AS (SELECT * FROM watched WHERE {has(FEATURES)}),
variants AS (
    SELECT * REPLACE ({_IMPUTED_FEATURES})
    FROM ({render_each(_IMPUTATION_TRIAL_TEMPLATE, FEATURES, " UNION ALL ")}), (VALUES (true), (false)) AS sides(replaced)
    WHERE fill IS NOT NULL),
{scoring_cte("variants")},
trials AS (
    SELECT snapshot_id, line_no, station_id, hidden AS feature, abs(known - fill) AS error,
        bool_or(probability > 0.5 AND NOT replaced) AS alerted,
        bool_or(probability > 0.5 AND replaced) AS alerts
    FROM scored GROUP BY ALL),
outcomes AS (
    SELECT station_id, feature, count(*) AS trial_count,
        avg(if(feature = 'wdir', 180 - abs(180 - error % 360), error)) AS mean_error,
        count(*) FILTER (alerted) AS alert_count,
        count(*) FILTER (alerted AND NOT alerts) AS lost_count,
        count(*) FILTER (alerts AND NOT alerted) AS invented_count
    FROM trials GROUP BY ALL)
SELECT * REPLACE ({zero_noise("mean_error")}) FROM outcomes"""

# The alerts that regional_storm_systems clusters.
LOCATED_ALERTS = f"""
WITH RECURSIVE {REPORTS},
located AS (
    SELECT * FROM reports
    WHERE observed_at IS NOT NULL AND {has(FEATURES)} AND abs(lat) <= 90 AND abs(lon) <= 180),
{scoring_cte("located")}
SELECT DISTINCT observed_at, station_id, lat, lon, probability, gst, pres
FROM scored WHERE probability > 0.5"""
