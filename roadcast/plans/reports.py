"""Report jobs over the zone point tables (and the catalog, topics and responses where needed).

Each job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame. Jobs that keep a table write it to
a new run folder under the shared checkpoint folder and return it as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timeutil import utc_date, utc_instant
from roadcast.operators import analytics, dashboard, geometry, grid, incidents, line_shares, models, quality, timeline
from roadcast.operators.decode import message_incidents, topic_points
from roadcast.session import read_table, run_dir, stored
from roadcast.sources.catalog import TABLE_SUFFIX
from roadcast.sources.versions import VersionedTable


DEFAULT_CUT = "2026-03-15 00:00:00"


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def _kept_table(rows: DataFrame, label: str, partitions: dict[str, Column] | None = None) -> DataFrame:
    """Write a job's table and read it back."""
    return VersionedTable(run_dir(rows.sparkSession, label), rows.schema).replace(rows, partitions)


def run_category_filter(spark, data_dir, categories=None):
    return geometry.category_filter(_points(spark, data_dir), categories)


def run_validity_filter(spark, data_dir, validities=None):
    return geometry.validity_filter(_points(spark, data_dir), validities)


def run_filtered_points(spark, data_dir):
    return geometry.filtered_points(_points(spark, data_dir), _zones(spark, data_dir))


def run_bbox_match(spark, data_dir):
    return geometry.bbox_match(_points(spark, data_dir), _zones(spark, data_dir))


def run_cross_zone_incidents(spark, data_dir):
    return geometry.cross_zone_incidents(_points(spark, data_dir), _zones(spark, data_dir))


def run_zone_overlap_pairs(spark, data_dir):
    return geometry.zone_overlap_pairs(_zones(spark, data_dir))


def run_geometry_rebuild(spark, data_dir):
    return geometry.geometry_rebuild(_points(spark, data_dir))


def run_incident_extent(spark, data_dir):
    return geometry.incident_extent(_points(spark, data_dir))


def run_line_length_check(spark, data_dir):
    return geometry.line_length_check(_points(spark, data_dir))


def run_vertex_validation(spark, data_dir, margin: float = 0.1):
    return geometry.vertex_validation(_points(spark, data_dir), _zones(spark, data_dir), margin)


def run_grid_density(spark, data_dir, cell: float = grid.DEFAULT_CELL):
    return grid.grid_density(_points(spark, data_dir), cell)


def run_congestion_hotspots(spark, data_dir, cell_degrees: float = grid.DEFAULT_CELL, k: int = 10):
    return grid.congestion_hotspots(_points(spark, data_dir), cell_degrees, k)


def run_approx_heavy_cells(spark, data_dir, cell: float = grid.DEFAULT_CELL, phi: float = 0.001):
    return grid.approx_heavy_cells(_points(spark, data_dir), cell, phi)


def run_incident_clusters(spark, data_dir, cell: float = grid.DEFAULT_CELL):
    return grid.incident_clusters(_points(spark, data_dir), cell)


def run_hotspot_kmeans(spark, data_dir, k: int = 5):
    return grid.hotspot_kmeans(_points(spark, data_dir), k)


def run_current_conditions(spark, data_dir, as_of=None):
    return incidents.current_conditions(_points(spark, data_dir), as_of)


def run_incident_history(spark, data_dir):
    return incidents.incident_history(_points(spark, data_dir))


def run_incident_scd2(spark, data_dir, cut: str = DEFAULT_CUT):
    """Build the dimension table from the polls before ``cut`` and merge the later ones into it."""
    points = _points(spark, data_dir)
    later = F.col("polled_at") >= utc_instant(cut)
    first = incidents.incident_scd2(points.where(~later))
    table = VersionedTable(run_dir(spark, "incident_scd2"), first.schema)
    merged = table.replace(incidents.merge_scd2(table.replace(first), points.where(later)))
    return merged.select(*incidents.VERSION_COLUMNS)


def run_poll_diff(spark, data_dir):
    return incidents.poll_diff(_points(spark, data_dir))


def run_incident_episodes(spark, data_dir, gap_seconds: int = 6 * 3600):
    return incidents.incident_episodes(_points(spark, data_dir), gap_seconds)


def run_planned_works_calendar(spark, data_dir):
    return incidents.planned_works_calendar(_points(spark, data_dir))


def run_duplicate_items(spark, data_dir):
    return incidents.duplicate_items(_points(spark, data_dir))


def run_incident_duration_stats(spark, data_dir):
    return incidents.incident_duration_stats(_points(spark, data_dir))


def run_points_dedup(spark, data_dir):
    """Rewrite each zone's table without repeated rows; return the rows of all tables."""
    return _kept_table(quality.points_dedup(_points(spark, data_dir)), "points_dedup",
                       {"table_name": F.concat("zone", F.lit(TABLE_SUFFIX))})


def run_sink_reconciliation(spark, data_dir):
    expected = topic_points(read_table(spark, data_dir, "messages"), _zones(spark, data_dir))
    return quality.sink_reconciliation(expected, _points(spark, data_dir))


def run_poll_gaps(spark, data_dir, max_gap_seconds: int = 24 * 3600):
    return quality.poll_gaps(read_table(spark, data_dir, "responses"), max_gap_seconds)


def run_late_arrivals(spark, data_dir, lateness_seconds: int = 6 * 3600):
    return quality.late_arrivals(read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "messages"),
                                 _zones(spark, data_dir), lateness_seconds)


def run_topic_coverage(spark, data_dir):
    return quality.topic_coverage(read_table(spark, data_dir, "messages"), _zones(spark, data_dir))


def run_qa_sample(spark, data_dir, fraction: float = 0.01, seed: int = 7):
    return quality.qa_sample(_points(spark, data_dir), fraction, seed)


def run_zone_summary(spark, data_dir, window: str = "1 day"):
    """Write the dashboard's summary table, partitioned by window day."""
    return _kept_table(analytics.zone_summary(_points(spark, data_dir), window), "zone_summary",
                       {"window_day": utc_date(F.col("window_start"))})


def run_dashboard_tables(spark, data_dir):
    """Write the dashboard's fact table, by poll day, and the summary made from it; return the facts."""
    facts = _kept_table(dashboard.incident_facts(_points(spark, data_dir)), "incident_facts",
                        {"facts_day": F.col("poll_day")})
    _kept_table(analytics.zone_summary(facts), "dashboard_summary", {"window_day": utc_date(F.col("window_start"))})
    return facts


def run_incident_map_export(spark, data_dir, as_of=None):
    """Write the map features in effect at ``as_of`` (the latest poll by default) as text files, apart by zone."""
    points = _points(spark, data_dir)
    at = points.select(F.max("polled_at")).scalar() if as_of is None else utc_instant(as_of)
    features = stored(dashboard.map_features(points, at), "map_features")
    (features.select("feature", F.col("zone").alias("map")).repartition("map").write.partitionBy("map")
     .text(os.path.join(run_dir(spark, "incident_map_export"), "features")))
    return features


def run_peak_active_incidents(spark, data_dir):
    return dashboard.peak_active_incidents(_points(spark, data_dir))


def run_conditions_timeline(spark, data_dir, step_seconds: int = 3600):
    return timeline.conditions_timeline(_points(spark, data_dir), step_seconds)


def run_zone_line_shares(spark, data_dir):
    return line_shares.zone_line_shares(_points(spark, data_dir), _zones(spark, data_dir))


def run_zone_daily_rank(spark, data_dir):
    return analytics.zone_daily_rank(_points(spark, data_dir))


def run_delay_by_hour(spark, data_dir):
    return analytics.delay_by_hour(_points(spark, data_dir))


def run_top_delays(spark, data_dir, k: int = 5):
    return analytics.top_delays(_points(spark, data_dir), k)


def run_delay_percentiles(spark, data_dir):
    return analytics.delay_percentiles(_points(spark, data_dir))


def run_approx_delay_quantiles(spark, data_dir):
    return analytics.approx_delay_quantiles(_points(spark, data_dir))


def run_approx_distinct_incidents(spark, data_dir):
    return analytics.approx_distinct_incidents(_points(spark, data_dir))


def run_category_cube(spark, data_dir):
    return analytics.category_cube(_points(spark, data_dir))


def run_location_pairs_top(spark, data_dir, k: int = 20):
    return analytics.location_pairs_top(_points(spark, data_dir), k)


def run_stretch_delay_per_km(spark, data_dir):
    return analytics.stretch_delay_per_km(_points(spark, data_dir))


def run_incident_reopen_rate(spark, data_dir, gap_seconds: int = 24 * 3600):
    return incidents.incident_reopen_rate(_points(spark, data_dir), gap_seconds)


def run_magnitude_mix(spark, data_dir):
    return analytics.magnitude_mix(_points(spark, data_dir))


def run_zone_anomalies(spark, data_dir):
    return analytics.zone_anomalies(_points(spark, data_dir))


def run_delay_model(spark, data_dir, cutoff=models.DEFAULT_CUTOFF):
    return models.delay_model(_points(spark, data_dir), cutoff)


def run_magnitude_model(spark, data_dir, cutoff=models.DEFAULT_CUTOFF):
    return models.magnitude_model(_points(spark, data_dir), cutoff)


def run_clearance_model(spark, data_dir, cutoff=models.DEFAULT_CUTOFF):
    return models.clearance_model(_points(spark, data_dir), cutoff)


def run_delay_forecast(spark, data_dir, horizon_days: int = 7):
    return models.delay_forecast(_points(spark, data_dir), horizon_days)


def run_incident_latest_merge(spark, data_dir, cut: str = DEFAULT_CUT):
    """Upsert the topic observations into a current-incident table in two merges.

    Observations polled from ``cut`` on are merged first and the older ones
    after them, so older observations reach the table last and must not
    overwrite newer ones; the result equals a single merge of everything.
    """
    obs = message_incidents(read_table(spark, data_dir, "messages"), _zones(spark, data_dir))
    obs = stored(obs.where(F.col("incident_id").isNotNull()).select(
        "zone", "incident_id", "polled_at", "item_pos", "partition", "offset", "icon_category",
        "magnitude_of_delay", "start_time", "end_time", "delay_seconds", "length_meters", "time_validity"),
        "topic_observations")
    newer = F.col("polled_at") >= utc_instant(cut)
    table = VersionedTable(run_dir(spark, "incident_latest"), obs.schema)
    current = table.replace(incidents.merge_latest(None, obs.where(newer)))
    return table.replace(incidents.merge_latest(current, obs.where(~newer))).drop("partition", "offset")
