"""Incident-level views: current state, history, versions, episodes and poll changes.

Per-incident "latest" and "earliest" picks are grouped aggregates over structs
(``latest_by`` / ``earliest_by``), which combine map-side, so an incident seen in
thousands of polls never gathers its rows in one task. Windows are used only for
sequence logic (versions, episodes, consecutive polls) and then only over
de-duplicated observation or poll rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.timeutil import seconds_between, utc_date, utc_instant
from roadcast.operators.observations import OBS_KEY, latest_by, observations

INCIDENT_KEY = ["zone", "incident_id"]
CURRENT_COLUMNS = ["icon_category", "magnitude_of_delay", "start_time", "end_time", "delay_seconds",
                   "length_meters", "from_location", "to_location"]
TRACKED = ["icon_category", "magnitude_of_delay", "start_time", "end_time", "delay_seconds", "time_validity"]
# Category code of road closures.
CLOSURE_CATEGORY = 8


def _with_id(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("incident_id").isNotNull())


def active_at(start: Column, end: Column, at: Column) -> Column:
    """Started at ``at`` (non-null start at or before it) and not yet ended."""
    return start.isNotNull() & (start <= at) & (end.isNull() | (end > at))


def latest_state(points: DataFrame, as_of: Column | None = None, columns=CURRENT_COLUMNS) -> DataFrame:
    """Each incident's latest observation (greatest polled_at, then item_pos), optionally up to ``as_of``."""
    df = points.where(F.col("incident_id").isNotNull())
    if as_of is not None:
        df = df.where(F.col("polled_at") <= as_of)
    return latest_by(df, INCIDENT_KEY, ["polled_at", "item_pos"], list(columns))


def current_conditions(points: DataFrame, as_of) -> DataFrame:
    """Incidents in effect at ``as_of``: their latest observation up to then, if started and not ended.

    ``as_of`` may be a timestamp literal/string or a Column; when it is None the
    latest poll instant in the table is used ("now" for the data).
    """
    if as_of is None:
        at = points.select(F.max("polled_at")).scalar()
    else:
        at = utc_instant(as_of)
    latest = latest_state(points, at)
    kept = latest.where(active_at(F.col("start_time"), F.col("end_time"), at))
    return kept.select("zone", "incident_id", "polled_at", "item_pos", *CURRENT_COLUMNS)


def incident_history(points: DataFrame) -> DataFrame:
    """One row per incident: first and last sighting, polls, worst delay and magnitude, report lag."""
    df = points.where(F.col("incident_id").isNotNull())
    agg = df.groupBy(*INCIDENT_KEY).agg(
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"),
        F.countDistinct("polled_at").alias("n_polls"), F.max("delay_seconds").alias("max_delay"),
        F.max("magnitude_of_delay").alias("max_magnitude"),
        # earliest observation: least polled_at, greatest item_pos among ties
        F.min(F.struct(F.col("polled_at"), (-F.col("item_pos")).alias("neg_pos"),
                       F.col("start_time"))).alias("_first"))
    return agg.select(*INCIDENT_KEY, "first_seen", "last_seen", "n_polls", "max_delay", "max_magnitude",
                      F.col("_first.start_time").alias("first_start"),
                      seconds_between(F.col("first_seen"), F.col("_first.start_time")).alias("report_lag_s"))


VERSION_COLUMNS = [*INCIDENT_KEY, "version", "valid_from", "valid_to", "is_current", *TRACKED]


def incident_scd2(points: DataFrame) -> DataFrame:
    """Versioned incident dimension: a new version whenever tracked attributes change.

    ``opened_pos`` is the item position of the observation that opened the version; merging needs it to tell
    later items of the same poll.
    """
    obs = _with_id(observations(points, ["incident_id", *TRACKED]))
    w = Window.partitionBy(*INCIDENT_KEY).orderBy("polled_at", "item_pos")
    prev = [F.lag(c).over(w) for c in TRACKED]
    first = F.row_number().over(w) == 1
    same = F.lit(True)
    for c, p in zip(TRACKED, prev):
        same = same & F.col(c).eqNullSafe(p)
    obs = obs.withColumn("_new", first | ~same)
    starts = obs.where("_new").withColumn(
        "version", F.row_number().over(w).cast("int"))
    wv = Window.partitionBy(*INCIDENT_KEY).orderBy("version")
    out = starts.select(
        *INCIDENT_KEY, "version", F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(wv).alias("valid_to"), *TRACKED, F.col("item_pos").alias("opened_pos"))
    out = out.withColumn("is_current", F.col("valid_to").isNull())
    return out.select(*VERSION_COLUMNS, "opened_pos")


def merge_scd2(dimension: DataFrame, points: DataFrame) -> DataFrame:
    """Merge newer observations into an existing versioned dimension, closing superseded versions.

    Each incident's current version seeds the change detection over its new
    observations (those after the one that opened it); new versions continue
    its numbering and the old current version gets ``valid_to`` and loses
    ``is_current``. Untouched incidents and closed history pass through. An
    observation older than an incident's current version cannot be merged this
    way; rebuild with ``incident_scd2`` for back-dated data.
    """
    cur = dimension.where(F.col("is_current"))
    obs = _with_id(observations(points, ["incident_id", *TRACKED]))
    opened = F.struct(F.col("valid_from").alias("polled_at"), F.col("opened_pos").alias("item_pos"))
    obs = obs.join(cur.select(*INCIDENT_KEY, opened.alias("_opened")), INCIDENT_KEY, "left")
    obs = obs.where(F.col("_opened").isNull() | (F.struct("polled_at", "item_pos") > F.col("_opened"))).drop("_opened")
    seeds = cur.select(*INCIDENT_KEY, F.col("valid_from").alias("polled_at"), F.col("opened_pos").alias("item_pos"),
                       *TRACKED, F.col("version").alias("_base"), F.lit(True).alias("_seed"))
    rows = obs.withColumn("_base", F.lit(0)).withColumn("_seed", F.lit(False)).unionByName(seeds)
    w = Window.partitionBy(*INCIDENT_KEY).orderBy("polled_at", "item_pos")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    rows = rows.withColumn("_new", (F.row_number().over(w) == 1) | ~same)
    rows = rows.withColumn("_base", F.max("_base").over(Window.partitionBy(*INCIDENT_KEY)))
    starts = rows.where(F.col("_new") | F.col("_seed"))
    starts = starts.withColumn("_k", F.sum(F.when(F.col("_new") & ~F.col("_seed"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = starts.withColumn("version", (F.col("_base") + F.col("_k")).cast("int"))
    wv = Window.partitionBy(*INCIDENT_KEY).orderBy("version")
    fresh = starts.select(*INCIDENT_KEY, "version", F.col("polled_at").alias("valid_from"),
                          F.lead("polled_at").over(wv).alias("valid_to"), *TRACKED, F.col("item_pos").alias("opened_pos"))
    fresh = fresh.withColumn("is_current", F.col("valid_to").isNull())
    cols = [*VERSION_COLUMNS, "opened_pos"]
    return dimension.where(~F.col("is_current")).select(*cols).unionByName(fresh.select(*cols))


def poll_diff(points: DataFrame) -> DataFrame:
    """Per poll of each zone, incidents new, cleared and continuing since the previous poll.

    Everything derives from one distinct (zone, poll, incident) table, so the
    point rows are scanned and shuffled once. Each incident's previous and next
    sighting (a window over that incident's polls) is compared with the zone's
    previous and next poll: a sighting continues when the incident was also in
    the previous poll, and it is cleared at the next poll when it is not there.
    """
    sightings = points.select("zone", "polled_at", "incident_id").distinct()
    polls = sightings.select("zone", "polled_at").distinct()
    wz = Window.partitionBy("zone").orderBy("polled_at")
    polls = polls.select("zone", "polled_at", F.lag("polled_at").over(wz).alias("prev_polled_at"),
                         F.lead("polled_at").over(wz).alias("_next_poll"))
    ids = sightings.where(F.col("incident_id").isNotNull())
    wi = Window.partitionBy("zone", "incident_id").orderBy("polled_at")
    ids = ids.select("zone", "polled_at", "incident_id", F.lag("polled_at").over(wi).alias("_prev_seen"),
                     F.lead("polled_at").over(wi).alias("_next_seen"))
    ids = ids.join(polls, ["zone", "polled_at"])
    continuing = F.col("_prev_seen").isNotNull() & (F.col("_prev_seen") == F.col("prev_polled_at"))
    gone = F.col("_next_poll").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_poll")))
    per_poll = ids.groupBy("zone", "polled_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(continuing, 1)).alias("n_continuing"))
    cleared = (ids.where(gone).groupBy("zone", F.col("_next_poll").alias("polled_at"))
               .agg(F.count(F.lit(1)).alias("n_cleared")))
    out = polls.join(per_poll, ["zone", "polled_at"], "left").join(cleared, ["zone", "polled_at"], "left")
    return out.select(
        "zone", "polled_at", "prev_polled_at",
        (F.coalesce(F.col("_n"), F.lit(0)) - F.coalesce(F.col("n_continuing"), F.lit(0))).cast("bigint").alias("n_new"),
        F.coalesce(F.col("n_cleared"), F.lit(0)).cast("bigint").alias("n_cleared"),
        F.coalesce(F.col("n_continuing"), F.lit(0)).cast("bigint").alias("n_continuing"))


def incident_episodes(points: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Split each incident's distinct poll instants into episodes separated by gaps over ``gap_seconds``."""
    polls = points.where(F.col("incident_id").isNotNull()).select(*INCIDENT_KEY, "polled_at").distinct()
    w = Window.partitionBy(*INCIDENT_KEY).orderBy("polled_at")
    gap = F.unix_micros("polled_at") - F.unix_micros(F.lag("polled_at").over(w))
    polls = polls.withColumn("_start", F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    polls = polls.withColumn("episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return polls.groupBy(*INCIDENT_KEY, "episode").agg(
        F.min("polled_at").alias("first_polled"), F.max("polled_at").alias("last_polled"),
        F.count(F.lit(1)).alias("n_polls"))


def incident_reopen_rate(points: DataFrame, gap_seconds: int = 24 * 3600) -> DataFrame:
    """Per zone, how many incidents reappear after being unseen for more than ``gap_seconds``.

    Built on ``incident_episodes``: an incident with two or more episodes was
    cleared and reported again. One row per zone with incidents, the number that
    reopened and their share.
    """
    eps = incident_episodes(points, gap_seconds).groupBy(*INCIDENT_KEY).agg(F.max("episode").alias("_e"))
    return eps.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.count(F.when(F.col("_e") >= 2, 1)).alias("n_reopened")).withColumn(
        "reopen_share", F.col("n_reopened") / F.col("n_incidents"))


def planned_works_calendar(points: DataFrame) -> DataFrame:
    """Announced future incidents per zone and UTC start day, from each incident's latest announcement."""
    df = points.where(F.col("incident_id").isNotNull() & (F.col("time_validity") == "future")
                      & F.col("start_time").isNotNull())
    latest = latest_by(df, INCIDENT_KEY, ["polled_at", "item_pos"], ["start_time", "length_meters", "icon_category"])
    latest = latest.withColumn("start_day", utc_date(F.col("start_time")))
    return latest.groupBy("zone", "start_day").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.coalesce(F.sum("length_meters"), F.lit(0.0)).alias("total_length_m"),
        F.count(F.when(F.col("icon_category") == CLOSURE_CATEGORY, 1)).alias("n_closures"))


def duplicate_items(points: DataFrame) -> DataFrame:
    """Incidents reported at two or more item positions of the same poll."""
    obs = points.where(F.col("incident_id").isNotNull()).select(*OBS_KEY, "incident_id").distinct()
    out = obs.groupBy("zone", "polled_at", "incident_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items"), F.sort_array(F.collect_list("item_pos")).alias("positions"))
    return out.where(F.col("n_items") >= 2)


def incident_duration_stats(points: DataFrame) -> DataFrame:
    """Duration in hours of incidents by category, from each incident's latest start and end times."""
    latest = latest_state(points, None, ["start_time", "end_time", "icon_category"])
    kept = latest.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                        & (F.col("end_time") >= F.col("start_time")))
    kept = kept.withColumn("duration_h", (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(3.6e9))
    counts = kept.groupBy("icon_category", "duration_h").agg(F.count(F.lit(1)).alias("_n"))
    w_run = Window.partitionBy("icon_category").orderBy("duration_h").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("icon_category")
    c = counts.withColumn("_cum", F.sum("_n").over(w_run)).withColumn("_tot", F.sum("_n").over(w_all))
    return c.groupBy("icon_category").agg(
        F.sum("_n").alias("n_incidents"),
        (F.sum(F.col("_n") * F.col("duration_h")) / F.sum("_n")).alias("mean_h"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_tot") / F.lit(2)), F.col("duration_h"))).alias("median_h"),
        F.max("duration_h").alias("max_h"))


def merge_latest(current: DataFrame | None, updates: DataFrame, keys=INCIDENT_KEY,
                 order=("polled_at", "item_pos", "partition", "offset")) -> DataFrame:
    """Upsert ``updates`` into ``current`` so that an older observation never replaces a newer one.

    The result is the per-key maximum over both inputs by ``order`` (remaining
    columns break ties), so it is independent of merge order and idempotent.
    """
    both = updates if current is None else current.unionByName(updates)
    cols = [c for c in both.columns if c not in keys]
    return latest_by(both, list(keys), list(order), cols)
