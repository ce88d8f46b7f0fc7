"""Query registry by topic and name. Each query takes a SparkSession and the data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spindrift.jobs import analysis, history, loading, replay, storm_ahead, training
from spindrift.plans import (
    climate,
    examples,
    feed,
    learning,
    quality,
    skill,
    storms,
    trends,
)
from spindrift.streaming import alerts, daily_wind, forecast, publisher, reports, scorer

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_TOPIC: dict[str, tuple[QueryFunction, ...]] = {
    "Loading": (
        loading.history_file_load,
        loading.storm_export_load,
        loading.snapshot_reports,
        history.history_upsert,
    ),
    "Data quality": (
        quality.missing_file_report,
        quality.station_file_quality,
        quality.readings_standardize,
        quality.missing_code_audit,
        quality.missing_value_profile,
        quality.complete_readings,
        quality.station_coverage,
        quality.station_outages,
        quality.stuck_sensor_days,
        quality.network_coverage_approx,
        quality.first_readings,
        quality.watched_station_series,
    ),
    "Trends and anomalies": (
        analysis.wind_analysis_job,
        analysis.wave_analysis_job,
        trends.daily_station_means,
        trends.daily_wave_calendar,
        trends.hour_day_matrix,
        trends.daily_anomalies,
        trends.prior_week_wind_bands,
        trends.daily_interpolation,
        trends.wind_seasonal_decomposition,
        trends.hourly_wind_decomposition,
    ),
    "Normals and extremes": (
        climate.summary_statistics,
        climate.yearly_quartiles_approx,
        climate.station_extremes_approx,
        climate.monthly_climatology,
        climate.high_wave_spells,
        climate.wind_clipped_baseline,
        climate.wind_rose,
        climate.measure_correlations,
    ),
    "Storms": (
        storms.storm_hours,
        storms.storm_reading_matches,
        storms.reading_event_types,
        storms.hourly_storm_labels,
        storms.nearest_storm_hours,
        storms.storm_peak_conditions,
        storms.anomaly_storm_agreement,
    ),
    "Labelled examples": (
        training.training_set_job,
        examples.storm_label_set,
        examples.label_balance,
        examples.stratified_split,
        examples.balanced_training_sample,
    ),
    "Training": (
        training.model_training_job,
        learning.random_forest_predictions,
        learning.boosted_trees_predictions,
        learning.zero_missing_boosting_predictions,
        learning.model_save_reload,
        learning.forest_node_export,
        learning.forest_tuning,
        learning.forest_feature_importance,
        learning.boosting_round_curve,
        learning.yearly_backtest,
        learning.logistic_baseline,
        storm_ahead.storm_ahead_forecast_job,
    ),
    "Skill of the saved forest": (
        skill.saved_forest_scores,
        skill.station_confusion_counts,
        skill.weighted_metrics,
        skill.roc_auc,
        skill.monthly_auc_approx,
        skill.threshold_sweep,
        skill.forest_calibration,
        skill.storm_detection_by_type,
        skill.storm_warning_lead,
        skill.training_serving_drift,
    ),
    "Live feed": (
        publisher.snapshot_publish_job,
        publisher.snapshot_poll_log,
        publisher.snapshot_medians,
        replay.readings_json_replay,
        scorer.stream_message_decode,
        scorer.stream_scoring_job,
        scorer.stream_score_windows,
        reports.stream_distinct_reports,
        reports.stream_latest_conditions,
        alerts.stream_storm_alerts,
        alerts.stream_alert_periods,
        daily_wind.stream_daily_wind_anomalies,
        forecast.live_forecast_job,
        forecast.plain_forest_scoring_job,
        replay.replay_scoring_job,
        feed.regional_storm_systems,
        feed.median_fill_validation,
    ),
}

QUERIES: dict[str, QueryFunction] = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a query's or command's docstring."""
    return func.__doc__.splitlines()[0]
