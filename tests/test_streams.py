"""Streaming jobs end as their batch definitions say, and restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadcast.functions.timeutil import utc_date
from roadcast.operators import decode, ingest
from roadcast.plans import streams
from tests.compare import assert_same


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def tables(spark, d):
    return (spark.read.parquet(f"{d}/zones.parquet"), spark.read.parquet(f"{d}/messages.parquet"),
            spark.read.parquet(f"{d}/responses.parquet"))


def test_topic_stream_equals_batch_decode(spark, sf0001):
    zones, messages, _ = tables(spark, sf0001)
    got = streams.run_topic_to_points(spark, sf0001)
    assert_same(got, decode.topic_points(messages, zones).toPandas())


def test_points_resume_job(spark, sf0001):
    zones, messages, _ = tables(spark, sf0001)
    got = streams.run_points_resume(spark, sf0001, cut="2026-03-20 00:00:00")
    assert_same(got, decode.topic_points(messages, zones).toPandas())


def test_scheduled_run_is_idempotent(spark, sf001):
    day = "2026-03-02"
    got = streams.run_scheduled_run(spark, sf001, day=day)
    zones, _, responses = tables(spark, sf001)
    todays = responses.where(utc_date(F.col("polled_at")) == F.lit(day).cast("date"))
    expected = decode.explode_points(ingest.responses_to_incidents_for_points(todays, zones))
    assert_same(got, expected.toPandas())


def test_backfill_replaces_range_idempotently(spark, sf001):
    zones, messages, _ = tables(spark, sf001)
    got = streams.run_points_backfill(spark, sf001, day_from="2026-03-01", day_to="2026-03-07")
    day = utc_date(F.col("polled_at"))
    expected = decode.topic_points(messages, zones).where(
        day.between(F.lit("2026-03-01").cast("date"), F.lit("2026-03-07").cast("date")))
    assert_same(got, expected.toPandas())


def _observations(spark, d):
    zones, messages, _ = tables(spark, d)
    return decode.message_incidents(messages, zones)


def test_stream_point_counts(spark, sf001):
    zones, messages, _ = tables(spark, sf001)
    pts = decode.topic_points(messages, zones)
    expected = pts.groupBy("zone").agg(
        F.countDistinct("polled_at", "item_pos").alias("n_observations"), F.count(F.lit(1)).alias("n_points"),
        F.max("polled_at").alias("last_polled_at"))
    assert_same(streams.run_stream_point_counts(spark, sf001), expected.toPandas())


def test_stream_current_conditions(spark, sf001):
    obs = _observations(spark, sf001).where(F.col("incident_id").isNotNull())
    w = Window.partitionBy("zone", "incident_id").orderBy(
        F.desc("polled_at"), F.desc("item_pos"), F.desc("partition"), F.desc("offset"))
    latest = obs.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    active = latest.where(F.col("start_time").isNotNull() & (F.col("start_time") <= F.col("polled_at"))
                          & (F.col("end_time").isNull() | (F.col("end_time") > F.col("polled_at"))))
    cols = ["zone", "incident_id", "polled_at", "icon_category", "magnitude_of_delay", "start_time", "end_time",
            "delay_seconds"]
    assert_same(streams.run_stream_current_conditions(spark, sf001).select(*cols), active.select(*cols).toPandas())


def test_stream_zone_summary(spark, sf001):
    zones, messages, _ = tables(spark, sf001)
    recs = decode.catalog_records(messages, zones)
    lag = F.unix_micros("timestamp") - F.unix_micros("polled_at")
    obs = decode.decode_records(recs.where(lag <= F.lit(6 * 3600 * 1_000_000)))
    expected = obs.groupBy("zone", F.window("polled_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_observations"), F.coalesce(F.sum("delay_seconds"), F.lit(0.0)).alias("total_delay"),
        F.max("magnitude_of_delay").alias("max_magnitude")).select(
        "zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_observations",
        "total_delay", "max_magnitude")
    assert_same(streams.run_stream_zone_summary(spark, sf001), expected.toPandas())


def test_stream_outcome_monitor(spark, sf001):
    out = ingest.poll_outcomes(spark.read.parquet(f"{sf001}/responses.parquet"))
    expected = out.groupBy("zone", F.window("polled_at", "1 hour").alias("w"), "outcome").agg(
        F.count(F.lit(1)).alias("n_polls")).select("zone", F.col("w.start").alias("window_start"), "outcome", "n_polls")
    assert_same(streams.run_stream_outcome_monitor(spark, sf001), expected.toPandas())


def test_stream_severe_alerts(spark, sf001):
    obs = _observations(spark, sf001).where(
        F.col("incident_id").isNotNull() & (F.col("magnitude_of_delay") >= 3) & (F.col("delay_seconds") >= 600))
    w = Window.partitionBy("zone", "incident_id").orderBy("polled_at", "item_pos", "partition", "offset")
    first = obs.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "zone", "incident_id", "polled_at", "item_pos", "magnitude_of_delay", "delay_seconds", "from_location",
        "to_location")
    assert_same(streams.run_stream_severe_alerts(spark, sf001), first.toPandas())


def test_stream_message_dedup(spark, sf001):
    _, messages, _ = tables(spark, sf001)
    expected = decode.distinct_records(messages).select(
        "topic", "partition", "offset", "value", "timestamp",
        decode.header_polled_at(F.col("headers")).alias("polled_at"))
    assert_same(streams.run_stream_message_dedup(spark, sf001), expected.toPandas())


def test_stream_poll_freshness(spark, sf001):
    zones, messages, _ = tables(spark, sf001)
    recs = decode.catalog_records(messages, zones)
    expected = recs.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("polled_at").alias("last_polled_at"),
        F.max("timestamp").alias("last_record_at"),
        F.max(F.floor((F.unix_micros("timestamp") - F.unix_micros("polled_at")) / 1e6).cast("bigint")).alias(
            "max_lag_s"))
    assert_same(streams.run_stream_poll_freshness(spark, sf001), expected.toPandas())


def test_stream_hotspots_hourly(spark, sf001):
    zones, messages, _ = tables(spark, sf001)
    inc = decode.message_incidents(messages, zones)
    pts = decode.explode_points(inc, keep=("topic", "partition", "offset")).where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    oc = pts.select("zone", "topic", "partition", "offset", "item_pos", "delay_seconds",
                    F.window("polled_at", "1 hour").start.alias("window_start"),
                    F.floor(F.col("longitude") / 0.01).alias("cell_x"),
                    F.floor(F.col("latitude") / 0.01).alias("cell_y")).distinct()
    cells = oc.groupBy("zone", "window_start", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_observations"), F.coalesce(F.sum("delay_seconds"), F.lit(0.0)).alias("total_delay"))
    w = Window.partitionBy("zone", "window_start").orderBy(F.desc("total_delay"), "cell_x", "cell_y")
    expected = cells.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select(
        "zone", "window_start", "rank", "cell_x", "cell_y", "n_observations", "total_delay")
    assert_same(streams.run_stream_hotspots_hourly(spark, sf001), expected.toPandas())
