"""Streaming jobs over a data folder: the landed tables are read as streams.

Each job runs its streaming queries with the ``availableNow`` trigger and returns the
resulting table as a DataFrame. Tables and checkpoints go to a fresh run folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``). Jobs that stop part way land
their input there in two portions.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timeutil import utc_date, utc_instant
from roadcast.session import read_table, read_table_stream, run_dir
from roadcast.sources.topics import TOPIC_SCHEMA, mirror_table, read_topic_stream
from roadcast.streaming import ingest as SI
from roadcast.streaming import monitors as M
from roadcast.streaming import zone_tables as Z
from roadcast.streaming.window_feed import WindowFeed, observation_parts, observation_totals

DEFAULT_CUT = "2026-03-15 00:00:00"


class RunFolders:
    """Folder layout of one job run."""

    def __init__(self, spark: SparkSession, label: str):
        self.root = run_dir(spark, label)
        self.topics = os.path.join(self.root, "topics")
        self.tables = os.path.join(self.root, "tables")
        self.checkpoints = os.path.join(self.root, "checkpoints")
        self.landing = os.path.join(self.root, "landing")
        self.out = os.path.join(self.root, "out")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.checkpoints, name)


def _zones(spark, data_dir):
    return read_table(spark, data_dir, "zones")


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "messages")


def _records_stream(spark, data_dir) -> DataFrame:
    return read_table_stream(spark, data_dir, "messages", TOPIC_SCHEMA)


def land_topics(spark, data_dir, run: RunFolders, where) -> None:
    """Let the topic records that meet a condition arrive."""
    mirror_table(_messages(spark, data_dir).where(where), run.topics)


def run_topic_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every catalog topic into its zone table; return all zone tables together."""
    run = RunFolders(spark, "topic_to_points")
    zones = _zones(spark, data_dir)
    Z.run_zone_streams(_records_stream(spark, data_dir), zones, run.tables, run.checkpoints)
    return Z.read_zone_tables(spark, run.tables, zones, run.checkpoints)


def run_points_resume(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Stop the zone streams at ``cut``, restart on the same checkpoints with everything, then once more."""
    run = RunFolders(spark, "points_resume")
    zones = _zones(spark, data_dir)
    at = utc_instant(cut)
    land_topics(spark, data_dir, run, F.col("timestamp") < at)
    Z.run_zone_streams(read_topic_stream(spark, run.topics), zones, run.tables, run.checkpoints)
    land_topics(spark, data_dir, run, ~(F.col("timestamp") < at))
    Z.run_zone_streams(read_topic_stream(spark, run.topics), zones, run.tables, run.checkpoints)
    Z.run_zone_streams(read_topic_stream(spark, run.topics), zones, run.tables, run.checkpoints)
    return Z.read_zone_tables(spark, run.tables, zones, run.checkpoints)


def run_points_backfill(spark: SparkSession, data_dir: str, day_from: str = "2026-03-01",
                        day_to: str = "2026-03-07") -> DataFrame:
    """Fill the zone tables by stream, then backfill a day range twice; return the range's rows."""
    run = RunFolders(spark, "points_backfill")
    zones = _zones(spark, data_dir)
    Z.run_zone_streams(_records_stream(spark, data_dir), zones, run.tables, run.checkpoints)
    for _ in range(2):
        Z.backfill_days(_messages(spark, data_dir), zones, run.tables, run.checkpoints, day_from, day_to)
    rows = Z.read_zone_tables(spark, run.tables, zones, run.checkpoints)
    day = utc_date(F.col("polled_at"))
    return rows.where(day.between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date")))


def run_scheduled_run(spark: SparkSession, data_dir: str, day: str = "2026-03-02") -> DataFrame:
    """One scheduled run for a poll day (run twice; the second adds nothing); return the appended rows."""
    run = RunFolders(spark, "scheduled_run")
    zones = _zones(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    todays = responses.where(utc_date(F.col("polled_at")) == F.lit(day).cast("date"))
    for _ in range(2):
        SI.publish_new_fetches(spark, todays, zones, run.topics)
        Z.run_zone_streams(read_topic_stream(spark, run.topics), zones, run.tables, run.checkpoints)
    return Z.read_zone_tables(spark, run.tables, zones, run.checkpoints)


def _land_responses(spark, data_dir, run: RunFolders, where) -> None:
    r = read_table(spark, data_dir, "responses").where(where)
    r.write.mode("append").parquet(run.landing)


def run_ingest_resume(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Ingest landed responses as a stream, stopped at ``cut`` and restarted; return all published messages."""
    run = RunFolders(spark, "ingest_resume")
    zones = _zones(spark, data_dir)
    at = utc_instant(cut)
    _land_responses(spark, data_dir, run, F.col("landed_at") < at)
    SI.start_ingest_stream(spark, run.landing, zones, run.topics, run.checkpoint("ingest")).awaitTermination()
    _land_responses(spark, data_dir, run, ~(F.col("landed_at") < at))
    SI.start_ingest_stream(spark, run.landing, zones, run.topics, run.checkpoint("ingest")).awaitTermination()
    return SI.ingested_messages(spark.read.parquet(run.topics))


def upserted(spark, run: RunFolders, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
    """Run a stream of changed rows into a table by key; return the table."""
    table = M.UpsertTable(os.path.join(run.out, name), keys)
    M.start_query(stream, name, run.checkpoint(name), "update", sink=table).awaitTermination()
    out = table.read(spark)
    if out is None:
        return spark.createDataFrame([], stream.schema)
    return out


def run_stream_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "stream_point_counts")
    stream = M.point_counts_stream(_records_stream(spark, data_dir), _zones(spark, data_dir))
    return M.point_counts_table(upserted(spark, run, "point_counts", stream, ["zone", "polled_at", "item_pos"]))


def run_stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "stream_current_conditions")
    stream = M.current_conditions_stream(_records_stream(spark, data_dir), _zones(spark, data_dir))
    return M.current_conditions_table(upserted(spark, run, "current", stream, ["zone", "incident_id"]))


def run_stream_zone_summary(spark: SparkSession, data_dir: str, window: str = "1 hour",
                            lateness_seconds: int = 6 * 3600) -> DataFrame:
    """Hourly zone totals on the topic stream, late records routed aside.

    The feed under ``out/final`` publishes each window once it can no longer change and lists the excluded late
    records; the returned table is the live summary, which also covers windows still open when the input ends.
    """
    run = RunFolders(spark, "stream_zone_summary")
    zones = _zones(spark, data_dir)
    records = _records_stream(spark, data_dir)
    feed = WindowFeed(os.path.join(run.out, "final"), zones, _messages(spark, data_dir).select("topic", "partition"),
                      observation_parts, observation_totals, lateness_seconds, int(pd.Timedelta(window).total_seconds()))
    final = feed.start(records, "zone_summary", run.checkpoint("summary"))
    live = upserted(spark, run, "live", M.zone_summary_stream(records, zones, window, lateness_seconds),
                    ["zone", "window_start"])
    final.awaitTermination()
    return live.select("zone", "window_start", "window_end", "n_observations", "total_delay", "max_magnitude")


def run_stream_outcome_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "stream_outcome_monitor")
    stream = M.outcome_monitor_stream(read_table_stream(spark, data_dir, "responses", SI.RESPONSE_SCHEMA))
    return upserted(spark, run, "outcomes", stream, ["zone", "window_start", "outcome"])


def run_stream_severe_alerts(spark: SparkSession, data_dir: str, min_magnitude: int = 3,
                             min_delay: float = 600.0) -> DataFrame:
    """Send each incident's alert once (``out/sent``); return every incident's earliest severe sighting."""
    run = RunFolders(spark, "stream_severe_alerts")
    severe = M.severe_sightings(_records_stream(spark, data_dir), _zones(spark, data_dir), min_magnitude, min_delay)
    sent = M.start_query(M.new_alerts_stream(severe), "new_alerts", run.checkpoint("sent"), "append",
                         path=os.path.join(run.out, "sent"))
    first = upserted(spark, run, "alerts", M.first_severe_stream(severe), ["zone", "incident_id"])
    sent.awaitTermination()
    return first


def run_stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "stream_message_dedup")
    stream = M.message_dedup_stream(_records_stream(spark, data_dir))
    path = os.path.join(run.out, "landing")
    M.start_query(stream, "message_dedup", run.checkpoint("dedup"), "append", path=path).awaitTermination()
    return spark.read.parquet(path)


def run_stream_hotspots_hourly(spark: SparkSession, data_dir: str, cell_degrees: float = 0.01,
                               k: int = 3) -> DataFrame:
    run = RunFolders(spark, "stream_hotspots_hourly")
    stream = M.hotspot_cells_stream(_records_stream(spark, data_dir), _zones(spark, data_dir), cell_degrees)
    cells = upserted(spark, run, "cells", stream, ["zone", "window_start", "cell_x", "cell_y"])
    return M.hotspots_table(cells, k)


def run_stream_poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolders(spark, "stream_poll_freshness")
    stream = M.poll_freshness_stream(_records_stream(spark, data_dir), _zones(spark, data_dir))
    return upserted(spark, run, "freshness", stream, ["zone"])
