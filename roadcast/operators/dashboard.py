"""Tables behind the live dashboard: incident facts, map features and daily peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.incident_json import SCALAR_NAMES
from roadcast.functions.timeutil import date_start, utc_date
from roadcast.operators.incidents import INCIDENT_KEY, active_at
from roadcast.operators.observations import OBS_KEY, latest_by

FEATURE_PROPERTIES = ["zone", "icon_category", "magnitude_of_delay", "delay_seconds", "length_meters",
                      "from_location", "to_location"]


def _located():
    return F.col("longitude").isNotNull() & F.col("latitude").isNotNull()


def observed_incidents(points: DataFrame) -> DataFrame:
    """One row per observation, with its first usable vertex as ``map_lon`` and ``map_lat``.

    Where the rows of an observation disagree, each column takes its least value.
    """
    place = F.min(F.when(_located(), F.struct("point_index", "longitude", "latitude"))).alias("_p")
    rows = points.groupBy(*OBS_KEY).agg(*[F.min(c).alias(c) for c in SCALAR_NAMES], place)
    return rows.select(*OBS_KEY, *SCALAR_NAMES, F.col("_p.longitude").alias("map_lon"),
                       F.col("_p.latitude").alias("map_lat"))


def incident_facts(points: DataFrame) -> DataFrame:
    """Observed incidents with their poll day and the first and last poll that saw the same incident."""
    rows = observed_incidents(points)
    seen = rows.where(F.col("incident_id").isNotNull()).groupBy(*INCIDENT_KEY).agg(
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"))
    return rows.join(seen, INCIDENT_KEY, "left").select(
        *OBS_KEY, *SCALAR_NAMES, utc_date(F.col("polled_at")).alias("poll_day"), "map_lon", "map_lat",
        "first_seen", "last_seen", (F.col("polled_at") == F.col("last_seen")).alias("is_latest"))


def map_features(points: DataFrame, as_of) -> DataFrame:
    """The incidents in effect at the instant ``as_of`` (a column), each as the text of a GeoJSON feature.

    An incident drawn by one vertex is a point, one without usable vertices has a null geometry.
    """
    rows = observed_incidents(points.where(F.col("polled_at") <= as_of)).where(F.col("incident_id").isNotNull())
    kept = ["start_time", "end_time", *FEATURE_PROPERTIES[1:]]
    current = latest_by(rows, INCIDENT_KEY, ["polled_at", "item_pos"], kept)
    current = current.where(active_at(F.col("start_time"), F.col("end_time"), as_of))
    vertices = F.array_sort(F.collect_set(F.struct("point_index", "longitude", "latitude")))
    lines = (points.where(_located()).join(current.select(*OBS_KEY), OBS_KEY, "left_semi")
             .groupBy(*OBS_KEY).agg(F.transform(vertices, lambda v: F.array(v["longitude"], v["latitude"])).alias("_v")))

    def shape(name: str, coordinates):
        return F.struct(F.lit(name).alias("type"), coordinates.cast("variant").alias("coordinates"))

    geometry = (F.when(F.size("_v") > 1, shape("LineString", F.col("_v")))
                .when(F.size("_v") == 1, shape("Point", F.get("_v", F.lit(0)))))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("incident_id").alias("id"), geometry.alias("geometry"),
        F.struct(*FEATURE_PROPERTIES).alias("properties")), {"ignoreNullFields": "false"})
    return current.join(lines, OBS_KEY, "left").select(*INCIDENT_KEY, feature.alias("feature"))


def peak_active_incidents(points: DataFrame) -> DataFrame:
    """Per zone and polled day: incidents in effect, the most at one moment, and when that was first reached.

    An incident counts from its start up to, not including, its end, as its latest observation states them.
    Starts and ends are counted per moment; a day begins with the balance of all days before, so no incident
    is repeated for each day that it lasts.
    """
    latest = (points.where(F.col("incident_id").isNotNull()).groupBy(*INCIDENT_KEY, "polled_at", "item_pos")
              .agg(F.min("start_time").alias("s"), F.max("end_time").alias("e"),
                   F.bool_or(F.col("end_time").isNull()).alias("endless"))
              .groupBy(*INCIDENT_KEY).agg(F.max(F.struct("polled_at", "item_pos", "s", "e", "endless")).alias("o")))
    spans = latest.select("zone", F.col("o.s").alias("s"), F.when(~F.col("o.endless"), F.col("o.e")).alias("e"))
    spans = spans.where(F.col("s").isNotNull() & (F.col("e").isNull() | (F.col("e") > F.col("s"))))
    # an end at midnight belongs to the day before: the incident is over when the new day starts
    last = F.timestamp_micros(F.unix_micros("e") - F.lit(1))
    changes = spans.select("zone", utc_date(F.col("s")).alias("day"), F.col("s").alias("at"),
                           F.lit(1).alias("change"), F.lit(1).alias("started")).unionByName(
        spans.where(F.col("e").isNotNull()).select("zone", utc_date(last).alias("day"), F.col("e").alias("at"),
                                                   F.lit(-1).alias("change"), F.lit(0).alias("started")))
    polled = points.select("zone", utc_date(F.col("polled_at")).alias("day")).distinct()
    midnights = polled.select("zone", "day", date_start(F.col("day")).alias("at"), F.lit(0).alias("change"),
                              F.lit(0).alias("started"))
    moments = changes.unionByName(midnights).groupBy("zone", "day", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))

    before = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("zone", "day").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    days = days.select("zone", "day", "started", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("zone", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (moments.withColumn("n", F.sum("change").over(so_far)).groupBy("zone", "day")
             .agg(F.max(F.struct("n", (-F.unix_micros("at")).alias("at"))).alias("p")))
    peak = F.col("carried") + F.col("p.n")
    return polled.join(days, ["zone", "day"]).join(peaks, ["zone", "day"]).select(
        "zone", "day", (F.col("carried") + F.col("started")).alias("n_active"), peak.alias("n_peak"),
        F.when(peak > 0, F.timestamp_micros(-F.col("p.at"))).alias("peak_at"))
