"""DuckDB reference SQL for the climate queries."""

from itertools import combinations

from spindrift.measures import DIRECTIONS, MEASURES
from spindrift.sources.tables_sql import (
    READINGS,
    STORMS,
    complete_rows_cte,
    render_each,
    nullify_measure_codes,
    zero_noise,
)

_SUMMARY_TEMPLATE = """
SELECT '{name}' AS measure, count(*) AS value_count, avg({name}) AS mean_value,
    stddev_samp({name}) AS std_value, min({name}) AS min_value, quantile_cont({name}, 0.25) AS p25,
    quantile_cont({name}, 0.5) AS p50, quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value
FROM complete HAVING (SELECT keeps_{name} FROM dense)"""

SUMMARY_STATISTICS = f"""
WITH {READINGS}, {complete_rows_cte("erased", MEASURES)}
{render_each(_SUMMARY_TEMPLATE, MEASURES, " UNION ALL ")}"""

_SCALAR_MEASURES = [measure for measure in MEASURES if measure not in DIRECTIONS]

MONTHLY_CLIMATOLOGY = f"""
WITH {READINGS},
cells AS (
    UNPIVOT (SELECT station_id, obs_date, {nullify_measure_codes(_SCALAR_MEASURES)} FROM stamped)
    ON {", ".join(_SCALAR_MEASURES)} INTO NAME measure VALUE value),
days AS (
    SELECT station_id, obs_date, measure, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM cells WHERE obs_date IS NOT NULL GROUP BY ALL),
months AS (
    SELECT station_id, month(obs_date)::INTEGER AS month_no, measure, count(*) AS day_count,
        avg(mean) AS normal_value, min(low) AS min_value, max(high) AS max_value
    FROM days GROUP BY ALL)
SELECT * REPLACE ({zero_noise("normal_value", "min_value", "max_value")}) FROM months"""

HIGH_WAVE_SPELLS = f"""
WITH {READINGS},
moments AS (
    SELECT station_id, observed_at, max(wvht) AS height FROM timed WHERE wvht IS NOT NULL
    GROUP BY ALL),
marked AS (
    SELECT *, lag(height) OVER series >= 4
        AND observed_at <= lag(observed_at) OVER series + INTERVAL 6 HOUR AS continues
    FROM moments WINDOW series AS (PARTITION BY station_id ORDER BY observed_at)),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY station_id ORDER BY observed_at) AS spell
    FROM marked WHERE height >= 4)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS time_count, max(height) AS peak_wvht,
    first(observed_at ORDER BY height DESC, observed_at) AS peak_at
FROM numbered GROUP BY station_id, spell"""

WIND_CLIPPED_BASELINE = f"""
WITH RECURSIVE {READINGS},
passes AS (
    SELECT station_id, count(*) AS value_count, list(wspd) AS kept, 0 AS round_count
    FROM erased WHERE wspd IS NOT NULL GROUP BY station_id
    UNION ALL
    SELECT station_id, value_count, rest, round_count + 1
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 2 * deviation + 1e-9) AS rest
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes))
    WHERE len(kept) > 1 AND len(rest) < len(kept))
SELECT station_id, value_count, len(kept) AS kept_count, round_count,
    list_avg(kept) AS baseline_mean,
    if(list_stddev_samp(kept) < 1e-9, 0, list_stddev_samp(kept)) AS baseline_std
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY station_id)"""

WIND_ROSE = f"""
WITH {READINGS},
winds AS (
    SELECT station_id,
        if(wspd = 0, 'calm', string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N',
            ' ')[floor((wdir + 11.25) / 22.5)::INTEGER + 1]) AS sector,
        list_max(list_filter([0, 5, 10, 15, 20], lambda low: low <= wspd)) AS speed_from
    FROM stamped
    WHERE observed_at IS NOT NULL AND wdir BETWEEN 0 AND 360
        AND isfinite(wspd) AND wspd >= 0 AND wspd NOT IN (99, 999))
SELECT station_id, sector, speed_from, count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS station_share
FROM winds GROUP BY station_id, sector, speed_from"""

_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS pair_count,
    if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
FROM variables WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted([*_SCALAR_MEASURES, "storm"]), 2)
)

MEASURE_CORRELATIONS = f"""
WITH {READINGS}, {STORMS},
variables AS MATERIALIZED (
    SELECT {nullify_measure_codes(_SCALAR_MEASURES)},
        (observed_at IN (SELECT storm_hour FROM typed))::DOUBLE AS storm
    FROM stamped WHERE observed_at IS NOT NULL)
SELECT * REPLACE ({zero_noise("correlation")}) FROM ({_CORRELATIONS})"""

# Input values for the approximate quantile queries.
TIMED_VALUES = f"""
WITH {READINGS}
SELECT station_id, obs_year, obs_date, measure, value
FROM (UNPIVOT timed ON {", ".join(MEASURES)} INTO NAME measure VALUE value)"""
