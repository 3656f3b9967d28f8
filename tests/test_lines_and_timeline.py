"""Field profiles, shares of lines in boxes and conditions over time, against plain Python or one job per instant."""

import json
import math
import random

from pyspark.sql import functions as F

from roadcast.operators import incidents, line_shares, timeline
from tests.compare import assert_same

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _sampled_length(line, box, steps=4000):
    """Metres of a line inside a box, by testing many points of every segment."""
    total = 0.0
    for (x1, y1), (x2, y2) in zip(line, line[1:]):
        p1, p2, dl = math.radians(y1), math.radians(y2), math.radians(x2 - x1)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        metres = 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))
        hits = sum(box[0] <= x1 + (x2 - x1) * t <= box[2] and box[1] <= y1 + (y2 - y1) * t <= box[3]
                   for t in ((k + 0.5) / steps for k in range(steps)))
        total += metres * hits / steps
    return total


def test_line_shares_agree_with_sampled_lines(spark):
    rng = random.Random(7)
    boxes = {"a": (1.5, 1.2, 3.5, 2.9), "b": (3.0, 2.0, 4.0, 4.0), "c": (-1.0, -1.0, 0.0, 0.0)}
    zones = spark.createDataFrame([(z, ",".join(map(str, b)), z) for z, b in boxes.items()] + [("bad", "1,2", None)],
                                  "zone string, bbox string, topic string")
    lines = [[(rng.uniform(-2, 6), rng.uniform(-2, 6)) for _ in range(rng.choice([1, 2, 5]))] for _ in range(60)]
    lines += [[(0.0, 3.0), (5.0, 3.0)], [(2.0, 0.0), (2.0, 5.0)], [(2.0, 2.0), (2.0, 2.0)], [(1e9, 2.0), (2.0, 2.0)]]
    rows = [("z", i, k, x, y, float(i) if i % 2 else None) for i, line in enumerate(lines) for k, (x, y) in enumerate(line)]
    rows += [rows[0], ("z", 3, 99, None, 1.0, 3.0)]
    points = spark.createDataFrame(rows, "zone string, item_pos int, point_index int, longitude double, latitude double, "
                                         "delay_seconds double").withColumn("polled_at", F.lit("2026-03-01").cast("timestamp"))
    got = {(r.item_pos, r.matched_zone): r for r in line_shares.zone_line_shares(points, zones).collect()}
    for i, line in enumerate(lines[:-1]):
        whole = _sampled_length(line, (-999, -999, 999, 999), 10)
        for zone, box in boxes.items():
            want = _sampled_length(line, box)
            found = got[i, zone].inside_m if (i, zone) in got else 0.0
            assert abs(found - want) <= whole * 2e-3 + 1e-3
            if (i, zone) in got:
                assert math.isclose(got[i, zone].share, found / whole, rel_tol=1e-9)
                assert (got[i, zone].delay_inside is None) == (i % 2 == 0)
    back = points.withColumn("point_index", 100 - F.col("point_index"))
    reverse = {(r.item_pos, r.matched_zone): r.inside_m for r in line_shares.zone_line_shares(back, zones).collect()}
    assert set(reverse) == set(got) and all(math.isclose(v, got[k].inside_m, rel_tol=1e-6) for k, v in reverse.items())


def test_timeline_equals_single_instants(spark, sf001):
    points = spark.read.parquet(f"{sf001}/points.parquet")
    got = timeline.conditions_timeline(points, 7200).cache()
    first, last, n = got.agg(F.min("as_of"), F.max("as_of"), F.countDistinct("as_of")).first()
    ends = points.agg(F.min("polled_at"), F.max("polled_at")).first()
    assert first >= ends[0] and last <= ends[1] and n == (last - first).total_seconds() / 7200 + 1
    for hours in (0, 31 * 24, 50 * 24 + 6, 70 * 24):
        at = F.lit(first) + F.make_interval(hours=F.lit(hours))
        known = points.where(F.col("polled_at") <= at)
        now = incidents.current_conditions(points, at).groupBy("zone").agg(
            F.count(F.lit(1)).alias("n_active"), F.coalesce(F.sum("delay_seconds"), F.lit(0.0)).alias("total_delay"),
            F.max("magnitude_of_delay").alias("max_magnitude"))
        want = known.groupBy("zone").agg(F.max("polled_at").alias("last_polled_at")).join(now, "zone", "left").fillna(
            0, ["n_active", "total_delay"])
        columns = ["zone", "n_active", "total_delay", "max_magnitude", "last_polled_at"]
        assert_same(got.where(F.col("as_of") == at).select(*columns), want.select(*columns).toPandas())
