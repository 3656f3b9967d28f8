"""Ingest and decode rules on hand-built responses and topic records, including malformed ones.

All incident values below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadcast.operators import decode, ingest
from roadcast.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
COMPLETE = {"type": "Feature",
            "geometry": {"type": "LineString", "coordinates": [[2.35, 48.85], [2.36, 48.86], [2.37, 48.87]]},
            "properties": {"id": "a1", "iconCategory": 6, "magnitudeOfDelay": 3,
                           "startTime": "2024-09-12T08:00:00Z", "endTime": None, "from": "Évry",
                           "to": "Porte d'Italie", "length": 1250.5, "delay": 420, "timeValidity": "present"}}

ITEMS = [
    ("{}", True, 0),
    ('{"geometry":{"coordinates":[[1,2],[3,4]]}}', True, 2),
    ('{"properties":{"id":"a","extra":1}}', True, 0),
    ('{"properties":null}', False, 0),
    ('{"geometry":null}', False, 0),
    ('{"properties":[1]}', False, 0),
    ("7", False, 0),
    ("null", False, 0),
    ('"{}"', False, 0),
    ('{"geometry":{"coordinates":[]}}', True, 0),
    ('{"geometry":{"type":"Point","coordinates":[2.3,48.8]}}', True, 0),
    ('{"geometry":{"coordinates":[[2.3],null,[1,2,3]]}}', True, 3),
    ('{"properties":{"iconCategory":"6"},"geometry":{"coordinates":[[1,2]]}}', True, 1),
    ('{"properties":{"iconCategory":6.5}}', True, 0),
    ('{"properties":{"startTime":"2024-09-12T10:00:00+02:00"}}', True, 0),
    ('{"properties":{"startTime":"soon"},"geometry":{"coordinates":[[1,2]]}}', True, 1),
]


def zones(spark):
    return spark.createDataFrame([("north", "1.9,48.6,3.2,49.4", "users_north_created")], "zone string, bbox string, topic string")


def _header(ts):
    return [("polled_at", ts.encode())] if ts else None


def records(spark, rows):
    hdr = _header
    data = [(None, v, 0, i, T0 + dt.timedelta(seconds=30), hdr(h), topic) for i, (topic, v, h) in enumerate(rows)]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def test_message_decode_shapes(spark):
    flat = {"type": "Feature", "incident_id": "a", "icon_category": 3, "coordinates": [[1, 2]]}
    rows = [
        ("users_north_created", json.dumps([flat, flat]).encode(), "2026-03-01T08:00:00Z"),
        ("users_north_created", json.dumps(flat).encode(), None),
        ("users_north_created", b"[]", "2026-03-01T08:00:00Z"),
        ("users_north_created", None, "2026-03-01T08:00:00Z"),
        ("users_north_created", b'[{"incident_id":"a"', "2026-03-01T08:00:00Z"),
        ("users_north_created", b"[\xff\xfe]", "2026-03-01T08:00:00Z"),
        ("users_north_created", json.dumps([{"incident_id": "x"}, 7, {"incident_id": "y"}]).encode(), "bad"),
        ("elsewhere", json.dumps([flat]).encode(), "2026-03-01T08:00:00Z"),
    ]
    recs = records(spark, rows)
    inc = decode.message_incidents(recs, zones(spark)).collect()
    got = sorted((r.offset, r.item_pos, r.incident_id) for r in inc)
    assert got == [(0, 0, "a"), (0, 1, "a"), (1, 0, "a"), (6, 0, "x"), (6, 2, "y")]
    by_offset = {r.offset: r for r in inc}
    # header gives the poll instant; without a readable header the record timestamp is used
    assert by_offset[0].polled_at == dt.datetime(2026, 3, 1, 8, 0)
    assert by_offset[1].polled_at == dt.datetime(2026, 3, 1, 8, 0, 30)
    assert by_offset[6].polled_at == dt.datetime(2026, 3, 1, 8, 0, 30)
    reasons = {r.offset: r.reason for r in decode.message_quarantine(recs, zones(spark)).collect()}
    assert reasons == {2: "empty", 3: "null_value", 4: "invalid_json", 5: "invalid_utf8", 7: "unknown_topic"}
    sizes = {r.offset: (r.n_bytes, r.n_elements) for r in decode.message_size_report(recs).collect()}
    assert sizes[1] == (len(json.dumps(flat).encode()), 1) and sizes[3] == (0, None) and sizes[4][1] is None


def test_repeated_record_counts_once(spark):
    rows = [("users_north_created", json.dumps([{"incident_id": "a", "coordinates": [[1, 2], [3, 4]]}]).encode(),
             "2026-03-01T08:00:00Z")]
    recs = records(spark, rows)
    assert decode.topic_points(recs.unionByName(recs), zones(spark)).count() == 2


def test_message_round_trip_equals_response_typing(spark, sf001):
    """Decoding the published messages gives the typed incidents of the responses, item for item."""
    r = spark.read.parquet(f"{sf001}/responses.parquet")
    z = spark.read.parquet(f"{sf001}/zones.parquet")
    msgs = ingest.poll_ingest(r, z).where(F.col("topic").isNotNull())
    recs = msgs.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                       F.lit(0).alias("partition"), F.col("fetch_id").alias("offset"),
                       F.col("polled_at").alias("timestamp"), F.lit(None).alias("headers").cast(TOPIC_SCHEMA["headers"].dataType),
                       "topic")
    decoded = decode.message_incidents(recs, z).drop("topic", "partition").withColumnRenamed("offset", "fetch_id")
    typed = ingest.responses_to_incidents_for_points(r, z)
    # positions differ (messages count kept items only), so compare per fetch in order
    cols = [c for c in typed.columns if c not in ("item_pos",)]
    a = decoded.select(*cols).groupBy(*[c for c in cols if c != "coordinates"]).count()
    b = typed.select(*cols).groupBy(*[c for c in cols if c != "coordinates"]).count()
    assert a.count() == b.count()
    assert a.join(b, [a[c].eqNullSafe(b[c]) for c in a.columns]).count() == a.count()
