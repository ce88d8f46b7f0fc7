"""DuckDB SQL queries for the saved forest's scores and evaluation metrics."""

from spindrift.measures import FEATURES
from spindrift.sources.tables_sql import (
    MESSAGES,
    READINGS,
    STORMS,
    render_each,
    has,
    scoring_cte,
)

_COMPLETE_FEATURE_CTES = (
    f"{READINGS}, featured AS (SELECT * FROM timed WHERE {has(FEATURES)})"
)

_LABELLED_SCORE_CTES = f"""
RECURSIVE {_COMPLETE_FEATURE_CTES}, {STORMS}, {scoring_cte("featured")},
judged AS (
    SELECT *, observed_at IN (SELECT storm_hour FROM typed) AS storm, probability > 0.5 AS alert
    FROM scored)"""


def _rank_sum_auc(group_col: str, scores_sql: str) -> str:
    """Build a ROC AUC query using the Mann-Whitney formula on the positive examples' mid-ranks."""
    return f"""
SELECT {group_col}, count(*) FILTER (storm) AS yes_count, count(*) FILTER (NOT storm) AS no_count,
    (sum(mid_rank) FILTER (storm) - yes_count * (yes_count + 1) / 2)
        / nullif(yes_count * no_count, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
        + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mid_rank
    FROM ({scores_sql}))
GROUP BY {group_col}"""


SAVED_FOREST_SCORES = f"""
WITH RECURSIVE {_COMPLETE_FEATURE_CTES}, {scoring_cte("featured")}
SELECT reading_id, station_id, observed_at, raw_score, probability, prediction FROM scored"""

STATION_CONFUSION_COUNTS = f"""
WITH {_LABELLED_SCORE_CTES}
SELECT station_id, count(*) FILTER (storm AND alert) AS true_yes,
    count(*) FILTER (NOT storm AND alert) AS false_yes,
    count(*) FILTER (storm AND NOT alert) AS false_no,
    count(*) FILTER (NOT storm AND NOT alert) AS true_no,
    avg(storm::INTEGER) FILTER (alert) AS yes_precision,
    avg(alert::INTEGER) FILTER (storm) AS yes_recall
FROM judged GROUP BY station_id"""

WEIGHTED_METRICS = f"""
WITH {_LABELLED_SCORE_CTES},
labels AS (
    SELECT count(*) FILTER (storm = label) AS size,
        count(*) FILTER (storm = label AND alert = label) AS hits,
        coalesce(hits / nullif(count(*) FILTER (alert = label), 0), 0) AS p,
        coalesce(hits / nullif(size, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM judged, (VALUES (true), (false)) AS both_labels(label) GROUP BY label)
SELECT coalesce(sum(size), 0)::BIGINT AS example_count, sum(hits) / sum(size) AS accuracy,
    sum(p * size) / sum(size) AS weighted_precision, sum(r * size) / sum(size) AS weighted_recall,
    sum(f1 * size) / sum(size) AS weighted_f1, 1 - weighted_f1 AS test_error
FROM labels"""

# The null placeholder rows do not affect the metrics. They keep both scorers in the output when
# there are no examples.
_FOREST_AND_GUST_SCORES = """
SELECT 'forest' AS scorer, round(probability, 9) AS score, storm FROM judged
UNION ALL SELECT 'gst', gst, storm FROM judged
UNION ALL SELECT unnest(['forest', 'gst']), NULL, NULL"""

ROC_AUC = (
    f"WITH {_LABELLED_SCORE_CTES} {_rank_sum_auc('scorer', _FOREST_AND_GUST_SCORES)}"
)

_MONTHLY_SCORES = """
SELECT date_trunc('month', obs_date)::DATE AS month_start, probability AS score, storm
FROM judged"""

# The exact AUC values that monthly_auc_approx estimates.
EXACT_MONTHLY_AUC = (
    f"WITH {_LABELLED_SCORE_CTES} {_rank_sum_auc('month_start', _MONTHLY_SCORES)}"
)

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORE_CTES}
SELECT pct::INTEGER AS threshold_pct, count(*) FILTER (storm) AS true_yes,
    count(*) FILTER (NOT storm) AS false_yes,
    true_yes / (SELECT nullif(count(*), 0) FROM judged WHERE storm) AS yes_recall,
    false_yes / (SELECT nullif(count(*), 0) FROM judged WHERE NOT storm) AS false_alarm_rate,
    true_yes / nullif(true_yes + false_yes, 0) AS yes_precision
FROM range(101) AS thresholds(pct) LEFT JOIN judged ON round(probability, 9) > pct / 100
GROUP BY pct"""

STORM_DETECTION_BY_TYPE = f"""
WITH {_LABELLED_SCORE_CTES},
events AS (
    SELECT event_id, event_type, avg(prediction) AS alert_share
    FROM typed LEFT JOIN scored ON date_trunc('hour', observed_at) = storm_hour GROUP BY ALL)
SELECT event_type, count(*) AS event_count, count(alert_share) AS observed_count,
    count(*) FILTER (alert_share > 0.5) AS detected_count,
    detected_count / nullif(observed_count, 0) AS detection_rate
FROM events GROUP BY event_type"""

STORM_WARNING_LEAD = f"""
WITH {_LABELLED_SCORE_CTES},
hourly AS (SELECT date_trunc('hour', observed_at) AS hour_start, alert FROM judged)
SELECT date_diff('hour', hour_start, storm_hour)::INTEGER AS lead_hours,
    count(*) AS reading_count, count(*) FILTER (alert) AS alert_count,
    avg(alert::INTEGER) AS alert_share
FROM hourly ASOF JOIN typed ON hour_start <= storm_hour GROUP BY lead_hours"""

_DRIFT_TEMPLATE = """
SELECT '{name}' AS feature, *, (live_mean - history_mean) / nullif(history_std, 0) AS mean_shift
FROM (
    SELECT count(*) AS history_count, avg({name}) AS history_mean,
        stddev_samp({name}) AS history_std
    FROM featured), (
    SELECT count(*) AS live_count, avg({name}::DOUBLE) AS live_mean,
        stddev_samp({name}::DOUBLE) AS live_std
    FROM usable)"""

TRAINING_SERVING_DRIFT = f"WITH {_COMPLETE_FEATURE_CTES}, {MESSAGES} {render_each(_DRIFT_TEMPLATE, FEATURES, ' UNION ALL ')}"
