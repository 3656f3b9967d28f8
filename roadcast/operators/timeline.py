"""Conditions at many past instants in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.operators.dashboard import observed_incidents
from roadcast.operators.incidents import INCIDENT_KEY
from roadcast.operators.observations import latest_by


def _first_instant(at: Column, step: int) -> Column:
    """The number of the first instant at or after ``at``; instants are multiples of ``step`` microseconds."""
    micros = F.unix_micros(at)
    return ((micros + F.pmod(-micros, F.lit(step))) / step).cast("long")


def conditions_timeline(points: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Per zone and instant: the incidents in effect and their delay, as known then.

    Instants are the multiples of ``step_seconds`` between the first and the last poll; a zone starts with its first
    poll. An observation speaks for its incident until the next one of that incident, while the incident lasts. So it
    opens at one instant and closes at another, and running totals of these changes give every instant's figures:
    no incident is repeated for each hour that it lasts.
    """
    step = step_seconds * 1_000_000
    polls = points.groupBy("zone", _first_instant(F.col("polled_at"), step).alias("k")).agg(
        F.max("polled_at").alias("polled"))
    # the last instant is not after the last poll
    ends = points.select(F.floor(F.unix_micros(F.max("polled_at")) / step).alias("last"))
    last = ends.scalar()

    seen = observed_incidents(points).where(F.col("incident_id").isNotNull())
    seen = latest_by(seen, [*INCIDENT_KEY, "polled_at"], ["item_pos"],
                     ["start_time", "end_time", "delay_seconds", "magnitude_of_delay"])
    following = F.lead("polled_at").over(Window.partitionBy(*INCIDENT_KEY).orderBy("polled_at"))
    spans = seen.withColumn("next", following).where(F.col("start_time").isNotNull()).select(
        "zone", "magnitude_of_delay", "delay_seconds",
        _first_instant(F.greatest("polled_at", "start_time"), step).alias("opens"),
        _first_instant(F.least("next", "end_time"), step).alias("closes"))
    spans = spans.where(F.col("closes").isNull() | (F.col("opens") < F.col("closes")))

    changes = spans.select("zone", "magnitude_of_delay", F.inline(F.array(
        F.struct(F.col("opens").alias("k"), F.lit(1).alias("n"), F.coalesce("delay_seconds", F.lit(0.0)).alias("delay")),
        F.struct(F.col("closes").alias("k"), F.lit(-1).alias("n"),
                 (-F.coalesce("delay_seconds", F.lit(0.0))).alias("delay"))))).where(F.col("k") <= last)
    changes = changes.groupBy("zone", "magnitude_of_delay", "k").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    by_magnitude = Window.partitionBy("zone", "magnitude_of_delay").orderBy("k")
    states = changes.select("zone", "magnitude_of_delay", "k", F.sum("n").over(by_magnitude).alias("n"),
                            F.sum("delay").over(by_magnitude).alias("delay"),
                            F.coalesce(F.lead("k").over(by_magnitude) - 1, last).alias("until"))
    states = states.where((F.col("n") > 0) & (F.col("k") <= F.col("until")))
    figures = (states.withColumn("k", F.explode(F.sequence("k", "until"))).groupBy("zone", "k")
               .agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"), F.max("magnitude_of_delay").alias("magnitude")))

    instants = polls.groupBy("zone").agg(F.min("k").alias("first")).where(F.col("first") <= last).select(
        "zone", F.explode(F.sequence("first", last)).alias("k"))
    so_far = Window.partitionBy("zone").orderBy("k")
    return (instants.join(polls, ["zone", "k"], "left").withColumn("last_polled_at", F.max("polled").over(so_far))
            .join(figures, ["zone", "k"], "left").select(
                "zone", F.timestamp_micros(F.col("k") * step).alias("as_of"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n_active"),
                F.coalesce("delay", F.lit(0.0)).alias("total_delay"), F.col("magnitude").alias("max_magnitude"),
                "last_polled_at"))
