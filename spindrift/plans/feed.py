"""Storm system clustering and median imputation validation on the archived live feed."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindrift.functions.times import hour_number, minutes_between
from spindrift.measures import FEATURES
from spindrift.models.saved_forest import SavedForest
from spindrift.models.scoring import predicts_storm
from spindrift.operators.components import connected_components
from spindrift.operators.frames import zero_rounding_noise
from spindrift.session import session_setting
from spindrift.sources.snapshots import parse_reports
from spindrift.sources.tables import read_table
from spindrift.storage.scratch import Workspace

EARTH_RADIUS_KM = 6371.0
SYSTEM_MAX_DISTANCE_KM = 500.0
SYSTEM_GAP_MINUTES = 60
# Cell edge length as a fraction of the maximum distance. One cell's diagonal is just under that
# distance, while the span of two adjacent cells exceeds it.
_GRID_CELL_SIZE = 0.57
_SEARCH_RADIUS_CELLS = 2
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def regional_storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's alerts into storm systems.

    Alerts at most an hour apart are linked if they are within 500 km or from the same station.
    """
    reports = parse_reports(read_table(spark, data_dir, "feed_snapshots"))
    complete_reports = reports.select(
        "station_id", "observed_at", "lat", "lon", *FEATURES
    ).dropna()
    valid_reports = complete_reports.filter("abs(lat) <= 90 AND abs(lon) <= 180")
    return cluster_storm_systems(
        SavedForest.load(spark, data_dir).score(valid_reports).filter(predicts_storm())
    )


def cluster_storm_systems(alerts: DataFrame) -> DataFrame:
    """Return one summary row per connected component of alerts.

    Alerts from the same station and clock hour are always connected, so they share one graph node
    regardless of polling frequency. Broadcast joins are disabled because both sides of every join
    grow with the alert count and are far larger than their Parquet file sizes suggest.
    """
    spark = alerts.sparkSession
    node = F.struct(
        hour_number(F.col("observed_at")).alias("hour"), "station_id"
    ).alias("node")
    with Workspace(spark) as workspace, session_setting(spark, BROADCAST_SETTING, "-1"):
        deduplicated_alerts = workspace.stage(
            alerts.groupBy(node, "station_id", "observed_at", "lat", "lon").agg(
                F.max("probability").alias("probability"),
                F.max("gst").alias("gst"),
                F.min("pres").alias("pres"),
            )
        )
        roots = connected_components(workspace, _build_edges(deduplicated_alerts))
        clustered_alerts = deduplicated_alerts.join(roots, "node", "left")
        summary = clustered_alerts.groupBy(F.coalesce("root", "node").alias("id")).agg(
            F.min("observed_at").alias("started_at"),
            F.min(F.struct("observed_at", "station_id"))["station_id"].alias(
                "first_station"
            ),
            F.max("observed_at").alias("ended_at"),
            F.count_distinct("station_id").alias("station_count"),
            F.count_distinct("station_id", "observed_at").alias("alert_count"),
            F.max("probability").alias("max_probability"),
            F.max("gst").alias("max_gst"),
            F.min("pres").alias("min_pres"),
        )
        return workspace.result(summary.drop("id"))


def _build_edges(alerts: DataFrame) -> DataFrame:
    """Build an edge list that gives exact components, with a bounded count per node location."""
    max_chord = 2 * math.sin(SYSTEM_MAX_DISTANCE_KM / EARTH_RADIUS_KM / 2)
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    point = F.array(*(coord / max_chord for coord in unit_vector)).alias("point")
    time_bounds = F.min("observed_at").alias("first_at"), F.max("observed_at").alias(
        "last_at"
    )
    within_time_gap = (
        minutes_between(F.col("last_at"), F.col("other_at")) <= SYSTEM_GAP_MINUTES
    )

    nodes = alerts.groupBy("node").agg(*time_bounds)
    is_next_station_hour = F.expr(
        "other.station_id = node.station_id AND other.hour = node.hour + 1"
    )
    station_edges = nodes.join(
        nodes.selectExpr("node AS other", "first_at AS other_at"),
        is_next_station_hour & within_time_gap,
    )
    spatial_edges = _find_neighbour_cells(
        alerts.groupBy("node", point).agg(*time_bounds), within_time_gap
    )
    endpoints = "greatest(node, other) AS node", "least(node, other) AS root"
    return spatial_edges.selectExpr(*endpoints).union(
        station_edges.selectExpr(*endpoints)
    )


def _find_neighbour_cells(locations: DataFrame, within_time_gap: Column) -> DataFrame:
    """Match each location to every cell with a location within the distance and time limits.

    The "other" column holds the smallest node in the matched cell. A cell is a clock hour plus a
    cube of a 3D grid, which needs no special handling at the poles or the antimeridian. All
    locations in a cell are connected, so one edge into it is enough regardless of station density.
    The join key uses blocks of cubes, sized so that a cell's search range spans two per axis.
    """
    point, hour = F.col("point"), F.col("hour")
    grid_coords = {
        axis: F.floor(point[i] / _GRID_CELL_SIZE) for i, axis in enumerate("xyz")
    }
    cell_key = ["hour", *grid_coords]
    locations = locations.withColumns({"hour": F.col("node.hour"), **grid_coords})

    def to_block_index(grid_coord: Column) -> Column:
        return F.floor(grid_coord / (2 * _SEARCH_RADIUS_CELLS))

    cell_lookup = locations.groupBy(cell_key).agg(F.min("node").alias("other"))
    cell_lookup = cell_lookup.withColumn("wanted", F.struct(cell_key))
    cell_lookup = cell_lookup.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    for axis in grid_coords:
        search_bounds = (
            F.col(axis) - _SEARCH_RADIUS_CELLS,
            F.col(axis) + _SEARCH_RADIUS_CELLS,
        )
        cell_lookup = cell_lookup.withColumn(
            axis, F.explode(F.array(*map(to_block_index, search_bounds)))
        )
    locations_by_block = locations.withColumns(
        {axis: to_block_index(F.col(axis)) for axis in grid_coords}
    )
    cell_distance = F.greatest(
        *(F.abs(F.col("wanted")[axis] - grid_coords[axis]) for axis in grid_coords)
    )
    candidates = locations_by_block.join(cell_lookup, cell_key).filter(
        cell_distance <= _SEARCH_RADIUS_CELLS
    )

    cell_points = locations.select(F.struct(cell_key), "point", "first_at").toDF(
        "cell", "there", "other_at"
    )
    within_distance = sum(F.pow(point[i] - F.col("there")[i], 2) for i in range(3)) <= 1
    join_condition = (
        (F.col("wanted") == F.col("cell")) & within_distance & within_time_gap
    )
    return candidates.join(cell_points, join_condition, "left_semi")


def median_fill_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure median imputation error and its effect on alerts, per watched station and feature.

    Each feature of a complete report is masked in turn and imputed with the median of the other
    stations in its snapshot. A snapshot is a single input row, which bounds the window size.
    """
    forest = SavedForest.load(spark, data_dir)
    stations = read_table(spark, data_dir, "watch_stations")
    reports = parse_reports(read_table(spark, data_dir, "feed_snapshots"), stations)
    snapshot_window = Window.partitionBy("snapshot_id")
    peers = F.collect_list(F.struct("station_id", *FEATURES)).over(snapshot_window)
    complete_reports = reports.select(
        "station_id", *FEATURES, peers.alias("peers")
    ).dropna()
    other_stations = F.filter(
        "peers", lambda peer: peer.station_id != F.col("station_id")
    )

    def build_trial(feature: str) -> Column:
        median = _median_of_sorted(
            F.sort_array(F.array_compact(F.col("peers")[feature]))
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).alias("known"),
            median.alias("median"),
        )

    imputed_cols = {
        name: F.expr(f"if(feature = '{name}', median, {name})") for name in FEATURES
    }
    trials = (
        forest.score(complete_reports)
        .select(
            "station_id",
            *FEATURES,
            other_stations.alias("peers"),
            predicts_storm().alias("alerted"),
        )
        .select("*", F.inline(F.array(*map(build_trial, FEATURES))))
        .dropna(subset="median")
        .withColumns(imputed_cols)
    )
    abs_error = F.abs(F.col("known") - F.col("median"))
    baseline_alert = F.col("alerted")
    angular_error = F.least(abs_error % 360, 360 - abs_error % 360)
    summary = (
        forest.score(trials)
        .groupBy("station_id", "feature")
        .agg(
            F.count("*").alias("trial_count"),
            F.avg(
                F.when(F.col("feature") == "wdir", angular_error).otherwise(abs_error)
            ).alias("mean_error"),
            F.count_if(baseline_alert).alias("alert_count"),
            F.count_if(baseline_alert & ~predicts_storm()).alias("lost_count"),
            F.count_if(~baseline_alert & predicts_storm()).alias("invented_count"),
        )
    )
    return zero_rounding_noise(summary, "mean_error")


def _median_of_sorted(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
