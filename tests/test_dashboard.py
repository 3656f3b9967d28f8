"""Dashboard tables, the map export, daily peaks, due polls and replaced tables. All rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadcast.operators import dashboard, incidents
from roadcast.operators.decode import POINT_SCHEMA
from tests.compare import assert_same


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "points.parquet"))


def point(zone="a", polled=1, pos=0, id="i", start=None, end=None, index=0, lon=1.0, lat=2.0):
    day = lambda d: None if d is None else dt.datetime(2026, 3, 1) + dt.timedelta(days=d - 1)
    return (zone, day(polled), pos, "Feature", id, 6, 2, day(start), day(end), "from", "to", 10.0, 60.0, "present",
            "LineString", index, lon, lat)


def test_facts_hold_each_observation_once(spark, odd):
    facts = dashboard.incident_facts(odd)
    keys = odd.select("zone", "polled_at", "item_pos").distinct()
    assert facts.count() == keys.count()
    assert_same(dashboard.incident_facts(odd.unionAll(odd)), facts.toPandas())


def test_fact_place_and_sightings(spark):
    rows = [point(polled=1, index=0, lon=None), point(polled=1, index=1, lon=5.0), point(polled=2), point(id=None, pos=3)]
    got = {(r.polled_at.day, r.item_pos): r for r in
           dashboard.incident_facts(spark.createDataFrame(rows, POINT_SCHEMA)).collect()}
    assert (got[1, 0].map_lon, got[1, 0].is_latest, got[2, 0].is_latest) == (5.0, False, True)
    assert got[1, 0].last_seen.day == 2 and got[1, 3].first_seen is None and got[1, 3].is_latest is None


def test_peaks_equal_a_count_at_every_moment(odd):
    latest = {}
    for r in odd.where("incident_id is not null").collect():
        latest.setdefault((r.zone, r.incident_id), {}).setdefault((r.polled_at, r.item_pos), []).append(r)
    spans = {}
    for (zone, _), polls in latest.items():
        rows = polls[max(polls)]
        starts = [r.start_time for r in rows if r.start_time]
        ends = [r.end_time for r in rows]
        end = None if None in ends else max(ends)
        if starts and (end is None or end > min(starts)):
            spans.setdefault(zone, []).append((min(starts), end or dt.datetime.max))
    want = set()
    for zone, day in {(r.zone, r.polled_at.date()) for r in odd.select("zone", "polled_at").distinct().collect()}:
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        active = [(s, e) for s, e in spans.get(zone, []) if s < hi and e > lo]
        counts = [(sum(s <= at < e for s, e in active), at) for at in {lo, *[s for s, _ in active if s >= lo]}]
        peak = max(n for n, _ in counts)
        want.add((zone, day, len(active), peak, min(at for n, at in counts if n == peak) if peak else None))
    assert {tuple(r) for r in dashboard.peak_active_incidents(odd).collect()} == want


def test_map_features(spark):
    rows = [point(id="line", start=1, index=1, lon=3.0), point(id="line", start=1), point(id="line", start=1),
            point(id="dot", pos=1, start=1), point(id="none", pos=2, start=1, lat=None),
            point(id="over", pos=3, start=1, end=1), point(id="later", polled=3, start=1)]
    at = F.lit(dt.datetime(2026, 3, 2))
    got = {r.incident_id: json.loads(r.feature)
           for r in dashboard.map_features(spark.createDataFrame(rows, POINT_SCHEMA), at).collect()}
    assert {k: v["geometry"] for k, v in got.items()} == {
        "line": {"type": "LineString", "coordinates": [[1.0, 2.0], [3.0, 2.0]]},
        "dot": {"type": "Point", "coordinates": [1.0, 2.0]}, "none": None}
    assert got["dot"]["id"] == "dot" and got["dot"]["properties"]["delay_seconds"] == 60


def test_later_item_of_a_poll_opens_a_version(spark):
    rows = spark.createDataFrame([point(start=1), point(pos=1, start=2)], POINT_SCHEMA)
    merged = incidents.merge_scd2(incidents.incident_scd2(rows.where("item_pos = 0")), rows)
    assert_same(merged, incidents.incident_scd2(rows).toPandas())
