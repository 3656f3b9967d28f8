"""Learned models over observations: delay, magnitude, long closures, and a delay forecast.

Training and scoring are Spark ML pipelines (distributed tree ensembles over
assembled feature vectors); features are built with DataFrame expressions. The
split is by time: observations before ``cutoff`` train, the rest are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timeutil import utc_date, utc_hour, utc_instant
from roadcast.operators.incidents import INCIDENT_KEY
from roadcast.operators.observations import OBS_KEY, earliest_by, latest_by, nonnull_sum

DEFAULT_CUTOFF = "2026-04-06 00:00:00"
LONG_HOURS = 6
SEED = 17


def _cutoff(cutoff) -> Column:
    return utc_instant(cutoff)


def _observation_features(points: DataFrame) -> DataFrame:
    """One row per observation with model-ready numeric features (nulls imputed plus indicators)."""
    obs = points.groupBy(*OBS_KEY).agg(
        F.min(F.struct("incident_id", "icon_category", "magnitude_of_delay", "delay_seconds", "length_meters",
                       "start_time", "end_time", "time_validity")).alias("_o"),
        F.countDistinct("point_index").alias("n_vertices"))
    o = obs.select(*OBS_KEY, "_o.*", "n_vertices")
    age_h = (F.unix_seconds("polled_at") - F.unix_seconds("start_time")) / F.lit(3600.0)
    left_h = (F.unix_seconds("end_time") - F.unix_seconds("polled_at")) / F.lit(3600.0)
    return (o.withColumn("f_category", F.coalesce(F.col("icon_category").cast("double"), F.lit(-1.0)))
            .withColumn("f_magnitude", F.coalesce(F.col("magnitude_of_delay").cast("double"), F.lit(-1.0)))
            .withColumn("f_length", F.coalesce(F.col("length_meters"), F.lit(-1.0)))
            .withColumn("f_log_length", F.log1p(F.greatest(F.coalesce(F.col("length_meters"), F.lit(0.0)), F.lit(0.0))))
            .withColumn("f_delay", F.coalesce(F.col("delay_seconds"), F.lit(-1.0)))
            .withColumn("f_hour", utc_hour(F.col("polled_at")).cast("double"))
            .withColumn("f_vertices", F.col("n_vertices").cast("double"))
            .withColumn("f_age_h", F.coalesce(age_h, F.lit(-1e6)))
            .withColumn("f_left_h", F.coalesce(left_h, F.lit(-1e6)))
            .withColumn("f_validity", F.when(F.col("time_validity") == "present", 0.0)
                        .when(F.col("time_validity") == "future", 1.0)
                        .when(F.col("time_validity") == "past", 2.0).otherwise(3.0)))


def _zone_indexer(out: str = "f_zone") -> StringIndexer:
    return StringIndexer(inputCol="zone", outputCol=out, handleInvalid="keep", stringOrderType="alphabetAsc")


def delay_model(points: DataFrame, cutoff=DEFAULT_CUTOFF, prior: int = 20) -> DataFrame:
    """Predict an observation's delay from its length, magnitude and category.

    Reported delay grows with the incident's length at a rate set mostly by its
    magnitude, so the model learns median delay-per-metre rates from the
    training period per (magnitude, category), per magnitude and overall. A
    group's rate is blended with the wider group's, which weighs as much as
    ``prior`` observations, so that small groups lean on it. The prediction is
    length times rate. Observations without a usable length fall back to the
    median delay of their (category, magnitude) group. Rates are learned with
    ``percentile_approx`` (a mergeable sketch, so a large group never has to fit
    in one task); the rate tables are bounded by the code domains. Scores every observation at or after
    ``cutoff`` that has a delay.
    """
    obs = points.groupBy(*OBS_KEY).agg(
        F.min(F.struct("icon_category", "magnitude_of_delay", "delay_seconds", "length_meters")).alias("_o"))
    obs = obs.select(*OBS_KEY, "_o.*").where(F.col("delay_seconds").isNotNull())
    c = _cutoff(cutoff)
    train = obs.where(F.col("polled_at") < c)
    test = obs.where(F.col("polled_at") >= c)
    has_len = F.col("length_meters") > 0
    rated = train.where(has_len).withColumn("_rate", F.col("delay_seconds") / F.col("length_meters"))

    def med(col):
        return F.percentile_approx(col, 0.5, 10_000)

    m, cat = F.col("magnitude_of_delay"), F.col("icon_category")
    by_mc = (rated.groupBy(m.alias("_m"), cat.alias("_c"))
             .agg(med("_rate").alias("r_mc"), F.count(F.lit(1)).alias("n_mc")))
    by_m = rated.groupBy(m.alias("_m")).agg(med("_rate").alias("r_m"), F.count(F.lit(1)).alias("n_m"))
    by_cm_delay = train.groupBy(m.alias("_m"), cat.alias("_c")).agg(med("delay_seconds").alias("d_cm"))
    r_all = rated.select(med("_rate")).scalar()
    d_all = train.select(med("delay_seconds")).scalar()
    same_mc = m.eqNullSafe(F.col("_m")) & cat.eqNullSafe(F.col("_c"))
    scored = (test
              .join(by_mc, same_mc, "left").drop("_m", "_c")
              .join(by_m, m.eqNullSafe(F.col("_m")), "left").drop("_m")
              .join(by_cm_delay, same_mc, "left").drop("_m", "_c"))

    def blend(rate: str, n: str, wider: Column) -> Column:
        weight = F.col(n) / (F.col(n) + F.lit(prior))
        return F.coalesce(F.col(rate) * weight + wider * (F.lit(1.0) - weight), wider)

    rate = blend("r_mc", "n_mc", blend("r_m", "n_m", r_all))
    pred = F.when(has_len, F.col("length_meters") * rate).otherwise(F.coalesce(F.col("d_cm"), d_all))
    return scored.select(*OBS_KEY, F.greatest(pred, F.lit(0.0)).alias("pred_delay"))


def magnitude_model(points: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Classify an observation's delay magnitude (0-4) from delay, length, category and zone."""
    feats = _observation_features(points).where(F.col("magnitude_of_delay").isNotNull())
    c = _cutoff(cutoff)
    train = feats.where(F.col("polled_at") < c).withColumn("label", F.col("magnitude_of_delay").cast("double"))
    test = feats.where(F.col("polled_at") >= c)
    cols = ["f_delay", "f_length", "f_log_length", "f_category", "f_zone"]
    # zone is a categorical feature: trees need at least one bin per zone seen in training
    n_zones = train.select("zone").distinct().count()
    pipe = Pipeline(stages=[
        _zone_indexer(),
        VectorAssembler(inputCols=cols, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8,
                               seed=SEED, maxBins=max(256, n_zones + 2))])
    model = pipe.fit(train)
    pred = F.least(F.greatest(F.col("prediction").cast("int"), F.lit(0)), F.lit(4))
    return model.transform(test).select(*OBS_KEY, pred.alias("pred_magnitude"))


def clearance_model(points: DataFrame, cutoff=DEFAULT_CUTOFF, long_hours: int = LONG_HOURS) -> DataFrame:
    """Probability that an incident lasts more than ``long_hours``, from its first observation.

    Labels come from each incident's latest observation (end - start); features
    only from the first observation, without its end time or validity.
    """
    feats = _observation_features(points).where(F.col("incident_id").isNotNull())
    cols_first = ["f_category", "f_magnitude", "f_length", "f_log_length", "f_delay", "f_hour", "f_vertices",
                  "f_age_h"]
    first = earliest_by(feats, INCIDENT_KEY, ["polled_at", "item_pos"], cols_first)
    latest = latest_by(feats, INCIDENT_KEY, ["polled_at", "item_pos"], ["start_time", "end_time"])
    dur = F.unix_micros("end_time") - F.unix_micros("start_time")
    labels = latest.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        *INCIDENT_KEY, F.when(dur > F.lit(long_hours * 3600 * 1_000_000), 1.0).otherwise(0.0).alias("label"))
    data = first.join(labels, INCIDENT_KEY)
    c = _cutoff(cutoff)
    train = data.where(F.col("polled_at") < c)
    test = data.where(F.col("polled_at") >= c)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols_first, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.1,
                      seed=SEED, maxBins=256)])
    model = pipe.fit(train)
    return model.transform(test).select(*INCIDENT_KEY, vector_to_array("probability")[1].alias("p_long"))


def delay_forecast(points: DataFrame, horizon_days: int = 7, level_days: int = 14,
                   season_weeks: int = 8) -> DataFrame:
    """Forecast each zone's daily total delay for the next ``horizon_days`` days.

    Level: mean zero-filled daily total of the zone's last ``level_days`` days.
    Season: the zone's mean total on that weekday over the last ``season_weeks``
    weeks relative to its overall mean in that span (1 when undefined). The
    forecast is level times season. Everything is grouped aggregates over the
    small (zone, day) table.
    """
    obs = points.groupBy(*OBS_KEY).agg(F.min("delay_seconds").alias("delay_seconds"))
    daily = obs.withColumn("day", utc_date(F.col("polled_at"))).groupBy("zone", "day").agg(
        nonnull_sum("delay_seconds").alias("total_delay"))
    last = daily.select(F.max("day")).scalar()
    lo = daily.select(F.min("day")).scalar()
    calendar = daily.select("zone").distinct().select(
        "zone", F.explode(F.sequence(F.greatest(lo, F.date_sub(last, season_weeks * 7 - 1)), last)).alias("day"))
    full = calendar.join(daily, ["zone", "day"], "left").withColumn(
        "total", F.coalesce("total_delay", F.lit(0.0))).withColumn("dow", F.dayofweek("day"))
    age = F.datediff(last, F.col("day"))
    level = full.where(age < level_days).groupBy("zone").agg(F.avg("total").alias("level"))
    overall = full.groupBy("zone").agg(F.avg("total").alias("_mean"))
    season = full.groupBy("zone", "dow").agg(F.avg("total").alias("_dow_mean")).join(overall, "zone").select(
        "zone", "dow", F.when(F.col("_mean") > 0, F.col("_dow_mean") / F.col("_mean")).otherwise(1.0).alias("season"))
    days = level.select("zone", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead"))
    days = days.withColumn("day", F.date_add(last, F.col("ahead"))).withColumn("dow", F.dayofweek("day"))
    out = days.join(season, ["zone", "dow"], "left").select(
        "zone", "day", F.col("ahead").cast("int").alias("days_ahead"),
        (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_delay"),
        "level", F.coalesce("season", F.lit(1.0)).alias("weekday_factor"))
    return out
