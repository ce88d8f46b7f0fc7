"""Map each query that has an exact expected result to its reference SQL."""

from spindrift.jobs import analysis, history, loading, replay
from spindrift.jobs import results_sql as jobs_sql
from spindrift.plans import (
    climate,
    climate_sql,
    examples,
    examples_sql,
    feed,
    feed_sql,
    quality,
    quality_sql,
    skill,
    skill_sql,
    storms,
    storms_sql,
)
from spindrift.streaming import alerts, publisher, reports
from spindrift.streaming import results_sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    analysis.wind_analysis_job: jobs_sql.WIND_ANALYSIS,
    analysis.wave_analysis_job: jobs_sql.WAVE_ANALYSIS,
    history.history_upsert: jobs_sql.HISTORY_UPSERT,
    loading.history_file_load: jobs_sql.HISTORY_FILE_LOAD,
    loading.storm_export_load: jobs_sql.STORM_EXPORT_LOAD,
    loading.snapshot_reports: jobs_sql.SNAPSHOT_REPORTS,
    replay.readings_json_replay: jobs_sql.READINGS_JSON_REPLAY,
    replay.replay_scoring_job: jobs_sql.REPLAY_SCORES,
    climate.summary_statistics: climate_sql.SUMMARY_STATISTICS,
    climate.monthly_climatology: climate_sql.MONTHLY_CLIMATOLOGY,
    climate.high_wave_spells: climate_sql.HIGH_WAVE_SPELLS,
    climate.wind_clipped_baseline: climate_sql.WIND_CLIPPED_BASELINE,
    climate.wind_rose: climate_sql.WIND_ROSE,
    climate.measure_correlations: climate_sql.MEASURE_CORRELATIONS,
    feed.median_fill_validation: feed_sql.MEDIAN_FILL_VALIDATION,
    examples.storm_label_set: examples_sql.STORM_LABEL_SET,
    examples.label_balance: examples_sql.LABEL_BALANCE,
    quality.missing_file_report: quality_sql.MISSING_FILE_REPORT,
    quality.station_file_quality: quality_sql.STATION_FILE_QUALITY,
    quality.readings_standardize: quality_sql.READINGS_STANDARDIZE,
    quality.missing_code_audit: quality_sql.MISSING_CODE_AUDIT,
    quality.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    quality.complete_readings: quality_sql.COMPLETE_READINGS,
    quality.station_coverage: quality_sql.STATION_COVERAGE,
    quality.station_outages: quality_sql.STATION_OUTAGES,
    quality.stuck_sensor_days: quality_sql.STUCK_SENSOR_DAYS,
    quality.first_readings: quality_sql.FIRST_READINGS,
    quality.watched_station_series: quality_sql.WATCHED_STATION_SERIES,
    skill.saved_forest_scores: skill_sql.SAVED_FOREST_SCORES,
    skill.station_confusion_counts: skill_sql.STATION_CONFUSION_COUNTS,
    skill.weighted_metrics: skill_sql.WEIGHTED_METRICS,
    skill.roc_auc: skill_sql.ROC_AUC,
    skill.threshold_sweep: skill_sql.THRESHOLD_SWEEP,
    skill.storm_detection_by_type: skill_sql.STORM_DETECTION_BY_TYPE,
    skill.storm_warning_lead: skill_sql.STORM_WARNING_LEAD,
    skill.training_serving_drift: skill_sql.TRAINING_SERVING_DRIFT,
    storms.storm_hours: storms_sql.STORM_HOURS,
    storms.storm_reading_matches: storms_sql.STORM_READING_MATCHES,
    storms.reading_event_types: storms_sql.READING_EVENT_TYPES,
    storms.hourly_storm_labels: storms_sql.HOURLY_STORM_LABELS,
    storms.nearest_storm_hours: storms_sql.NEAREST_STORM_HOURS,
    storms.storm_peak_conditions: storms_sql.STORM_PEAK_CONDITIONS,
    storms.anomaly_storm_agreement: storms_sql.ANOMALY_STORM_AGREEMENT,
    alerts.stream_storm_alerts: streaming_sql.STORM_ALERTS,
    alerts.stream_alert_periods: streaming_sql.ALERT_PERIODS,
    publisher.snapshot_publish_job: streaming_sql.PUBLISHED_MESSAGES,
    publisher.snapshot_poll_log: streaming_sql.POLL_LOG,
    publisher.snapshot_medians: streaming_sql.SNAPSHOT_MEDIANS,
    reports.stream_distinct_reports: streaming_sql.DISTINCT_REPORTS,
    reports.stream_latest_conditions: streaming_sql.LATEST_CONDITIONS,
}
