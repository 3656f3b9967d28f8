"""Request building, the partitioned fetch and the polling stream source, without network access."""

import os
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import functions as F

from roadcast.operators import ingest
from roadcast.plans import http as http_plans
from roadcast.sources import http as H
from roadcast.sources.catalog import zone_catalog_load


def test_bbox_validation(spark):
    rows = [("ok", " 6.75, 43.28 ,7.47,43.9 ", "t"), ("typo", "4-2.5,46.8,-0.5,48.2", "t"), ("three", "1,2,3", "t"),
            ("flip", "3,48,1,49", "t"), ("lat", "1,91,2,92", "t"), ("empty", "", "t"), ("null", None, None),
            ("word", "abc,44.1,1.0,44.6", "t"), ("dots", "1.2.5,45.0,1.9,45.5", "t")]
    zones = spark.createDataFrame(rows, "zone string, bbox string, topic string")
    got = {r.zone: r for r in zone_catalog_load(zones, "/base").collect()}
    assert got["ok"].is_valid and (got["ok"].lon_min, got["ok"].lat_max) == (6.75, 43.9)
    assert [z for z, r in got.items() if not r.is_valid] == [z for z, _, _ in rows[1:]]
    assert got["typo"].lon_min is None
    assert got["ok"].table_name == "ok_trafic_table" and got["ok"].checkpoint == "/base/ok_trafic_table"


def test_request_url(spark):
    zones = spark.createDataFrame([("z", " 1.5, 2.5 ,3,4 ", "t"), ("bad", "1,2", "t")],
                                  "zone string, bbox string, topic string")
    polls = spark.createDataFrame([("z", "2026-03-01 00:00:00"), ("z", "2026-03-01 00:00:00"),
                                   ("bad", "2026-03-01 00:00:00")], "zone string, polled_at string").withColumn(
        "polled_at", F.col("polled_at").cast("timestamp"))
    urls = ingest.request_build(polls, zones, "host.example").collect()
    assert len(urls) == 1
    assert urls[0].url == (
        "https://host.example/traffic/services/5/incidentDetails?bbox=1.5,2.5,3,4"
        "&fields={incidents{type,geometry{type,coordinates},properties{id,iconCategory,magnitudeOfDelay,"
        "startTime,endTime,from,to,length,delay,timeValidity}}}&language=fr-FR&t=1772323200"
        "&categoryFilter=0,1,2,3,4,5,6,7,8,9,10,11,14&timeValidityFilter=present,future")


def test_fetch_never_raises_and_keeps_each_request(spark):
    reqs = spark.createDataFrame([("z", "2026-03-01 00:00:00", f"https://h/{i}") for i in range(20)],
                                 "zone string, polled_at string, url string").withColumn(
        "polled_at", F.col("polled_at").cast("timestamp"))

    def flaky(row):
        if row["url"].endswith("3"):
            raise TimeoutError("made-up failure for the test")
        return 200, "[]", None

    out = H.http_fetch(reqs, flaky, concurrency=4).collect()
    assert len(out) == 20
    failed = [r for r in out if r.status is None]
    assert len(failed) == 2 and all(r.error == "TimeoutError" for r in failed)


def test_answers_are_passed_on_while_requests_remain():
    sent = []

    def transport(row):
        sent.append(row["url"])
        return 200, "[]", None

    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    requests = pa.RecordBatch.from_pylist([{"fetch_id": i, "zone": "z", "polled_at": at, "url": f"u{i}"} for i in range(1000)])
    answers = H._fetch_batches(transport)(iter([requests]))
    first = next(answers)
    assert len(sent) == first.num_rows <= H.ANSWERS_AT_ONCE
    rows = first.to_pylist() + [row for part in answers for row in part.to_pylist()]
    assert [row["fetch_id"] for row in rows] == list(range(1000)) and len(sent) == 1000


def test_replayed_fetch_matches_recorded_outcomes(spark, sf001):
    landed = http_plans.run_http_fetch(spark, sf001)
    responses = spark.read.parquet(os.path.join(sf001, "responses.parquet"))
    zones = spark.read.parquet(os.path.join(sf001, "zones.parquet"))
    expected = ingest.request_build(responses, zones, http_plans.DEFAULT_HOST).count()
    assert landed.count() == expected
    assert landed.select("fetch_id").distinct().count() == expected


def test_poll_stream_polls_every_valid_zone_per_tick(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    polled = http_plans.run_poll_stream(spark, d, interval_seconds=7 * 86400)
    zones = spark.read.parquet(os.path.join(d, "zones.parquet"))
    n_valid = zone_catalog_load(zones).where("is_valid").count()
    ticks = polled.select("polled_at").distinct().count()
    assert polled.count() == n_valid * ticks
    assert polled.groupBy("zone", "polled_at").count().where("count > 1").count() == 0


def test_zone_file_loads_as_rows(spark, tmp_path):
    # a made-up zone file for the test
    path = tmp_path / "zones.json"
    path.write_text('{"harbour": {"bbox": "10.25,59.5,11.0,60.125", "topic": "harbour_incidents"},\n'
                    ' "valley": {"bbox": "7-1.5,45.0,8.5,46.0", "topic": "valley_incidents"}}')
    from roadcast.sources.catalog import load_catalog_json
    rows = {r.zone: r for r in zone_catalog_load(load_catalog_json(spark, str(path))).collect()}
    assert set(rows) == {"harbour", "valley"}
    assert rows["harbour"].is_valid and not rows["valley"].is_valid
    assert rows["valley"].topic == "valley_incidents"
