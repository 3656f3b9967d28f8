"""Polling jobs: build the requests for a catalog and fetch them.

Without network access these jobs replay recorded responses (``http_fetch``) or
use the offline transport (``poll_stream``); with a key and network, pass
``service_transport(api_key)`` / ``transport="service"`` instead.
"""

from __future__ import annotations

import os

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timeutil import epoch_seconds
from roadcast.operators.ingest import (DEFAULT_CATEGORIES, DEFAULT_HOST, DEFAULT_LANGUAGE, DEFAULT_VALIDITIES,
                                      FIELDS_SELECTOR, URL_PATH, request_build)
from roadcast.session import read_table, run_dir, ship_package
from roadcast.sources import http as H
from roadcast.sources.catalog import parse_bbox

def run_http_fetch(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST, transport=None,
                   concurrency: int = 8) -> DataFrame:
    """Fetch every zone poll found in the landed responses and land the results.

    With the default replay transport each request is answered from its
    recorded response (the latest landing of that zone and poll), so the job
    re-runs the whole fetch path - request URLs, partitioned calls, failure
    capture and landing - over recorded data.
    """
    zones = read_table(spark, data_dir, "zones")
    responses = read_table(spark, data_dir, "responses")
    reqs = request_build(responses, zones, host, DEFAULT_LANGUAGE)
    if transport is None:
        transport = H.replay_transport
        recorded = (responses.groupBy("zone", "polled_at")
                    .agg(F.max_by(F.struct("status", "body", "error"), F.struct("landed_at", "fetch_id")).alias("r"))
                    .select("zone", "polled_at", F.col("r.status").alias("rec_status"),
                            F.col("r.body").alias("rec_body"), F.col("r.error").alias("rec_error"),
                            F.lit(False).alias("rec_missing")))
        reqs = reqs.join(recorded, ["zone", "polled_at"], "left")
    landing = os.path.join(run_dir(spark, "http_fetch"), "landing")
    H.land(H.http_fetch(reqs, transport, concurrency), landing)
    return spark.read.parquet(landing)


def run_poll_stream(spark: SparkSession, data_dir: str, interval_seconds: int = 86400, host: str = DEFAULT_HOST,
                    transport: str = "offline", api_key: str = "") -> DataFrame:
    """Poll every valid zone once per interval across the landed poll span, as a stream.

    The ticks run from the first to the last poll day of the landed responses;
    the stream is drained with a processing-time trigger and its rows landed.
    """
    zones = parse_bbox(read_table(spark, data_dir, "zones")).where(F.col("is_valid"))
    # the catalog is configuration: its zones become source options
    zone_list = [(r["zone"], r["bbox"].replace(" ", "")) for r in zones.select("zone", "bbox").collect()]
    span = read_table(spark, data_dir, "responses").agg(
        F.min(epoch_seconds(F.col("polled_at"))).alias("lo"), F.max(epoch_seconds(F.col("polled_at"))).alias("hi"))
    lo, hi = span.first()
    ship_package(spark)
    # the planner process of a Python stream source does not see shipped files,
    # so the source module travels by value
    cloudpickle.register_pickle_by_value(H)
    spark.dataSource.register(H.PollSource)
    root = run_dir(spark, "poll_stream")
    out = os.path.join(root, "landing")
    stream = (spark.readStream.format("incident_poll")
              .option("interval_seconds", str(interval_seconds))
              .option("start_epoch", str(int(lo) // interval_seconds * interval_seconds))
              .option("end_epoch", str(int(hi))).option("catch_up", "true")
              .option("zones", ";".join(f"{z}|{b}" for z, b in zone_list))
              .option("host", host).option("transport", transport).option("api_key", api_key)
              .option("url_path", URL_PATH).option("fields", FIELDS_SELECTOR)
              .option("filters", "&categoryFilter=" + ",".join(str(c) for c in DEFAULT_CATEGORIES)
                      + "&timeValidityFilter=" + ",".join(DEFAULT_VALIDITIES))
              .load())
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(processingTime="1 second").start())
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(out)
