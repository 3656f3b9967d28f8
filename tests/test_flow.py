"""Jobs around the whole flow: starts from the latest record, merged files, accounts, final windows, live lines."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from roadcast.operators import decode
from roadcast.streaming import lines


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# --- starting from the latest record -------------------------------------------------------------


# --- merged files --------------------------------------------------------------------------------


# --- accounts of the flow --------------------------------------------------------------------------


# --- final windows -----------------------------------------------------------------------------------

def _trend(messages, zones):
    recs = decode.catalog_records(messages, zones)
    recs = recs.where(F.unix_micros("timestamp") - F.unix_micros("polled_at") <= 6 * 3600 * 1_000_000)
    obs = decode.decode_records(recs).withColumn("window_start", F.date_trunc("hour", "polled_at"))
    w = Window.partitionBy("zone", "window_start", "incident_id").orderBy(
        *[F.desc(c) for c in ("polled_at", "partition", "offset", "item_pos")])
    kept = obs.withColumn("r", F.row_number().over(w)).where("r = 1 or incident_id is null")
    out = kept.groupBy("zone", "window_start").agg(F.count(F.lit(1)).alias("n_incidents"), F.coalesce(
        F.sum("delay_seconds"), F.lit(0.0)).alias("total_delay"))
    before = Window.partitionBy("zone").orderBy("window_start")
    return out.withColumn("prev_window_start", F.lag("window_start").over(before)).withColumn(
        "delay_change", F.col("total_delay") - F.lag("total_delay").over(before))


# --- live lines ------------------------------------------------------------------------------------------


def test_lines_with_gaps_and_disagreeing_rows(spark):
    rows = [("z", 0, 2, 1.0, 2.0, "b"), ("z", 0, 2, 0.5, None, "a"), ("z", 0, 0, None, None, None),
            ("z", 0, 0, 3.0, None, None), ("z", 1, 0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "zone string, item_pos int, point_index int, longitude double, latitude double, "
                                     "incident_id string").selectExpr(
        "*", "timestamp '2026-03-01' polled_at", "1 icon_category", "cast(null as int) magnitude_of_delay",
        "cast(null as double) delay_seconds")
    got = {r.item_pos: r for r in lines.incident_lines(lines.line_vertices_stream(df)).collect()}
    assert got[0].coordinates == [[3.0, None], [1.0, 2.0]] and got[0].n_missing == 1 and got[0].incident_id == "a"
    assert got[1].coordinates == [[1.0, 1.0]] and got[1].n_missing == 0


# --- backfills and item positions -----------------------------------------------------------------------
