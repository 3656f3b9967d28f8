"""HTTP polling of the incident service, distributed over Spark tasks.

``http_fetch`` sends one GET per request row from inside ``mapInArrow``: the
requests are spread over ``concurrency`` partitions, each partition opens one
session, and every failure becomes a row (status, body, error) instead of an
exception, so one zone's outage never fails the job. The transport is an
argument: ``service_transport`` talks to the real service (it needs the
``requests`` package and network access); ``replay_transport`` answers from
recorded columns carried on the request rows, which re-runs a landing from
recorded responses. The API key is added by the transport and never appears in
URLs, columns or error text.

Responses of a live service cannot be replayed by a retried task, so callers
land the fetched rows durably (``land``) before anything else reads them.

``poll_stream`` is a Python streaming data source: its offset is the poll tick,
and each micro-batch polls every valid zone once per elapsed tick, with the
zones spread over input partitions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from roadcast.session import ship_package

RESPONSE_FIELDS = StructType([
    StructField("fetch_id", LongType()),
    StructField("zone", StringType()),
    StructField("polled_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("landed_at", TimestampType()),
])

Transport = Callable[[dict], tuple]

# Requests that a task sends before it passes their answers on; it holds no more answers than these.
ANSWERS_AT_ONCE = 64


class ServiceTransport:
    """GET against the live service with a timeout; the key is appended here only."""

    def __init__(self, api_key: str, timeout_s: float = 30.0, retries: int = 1):
        self.api_key = api_key
        self.timeout_s = timeout_s
        self.retries = retries
        self._session = None

    def __call__(self, row: dict) -> tuple:
        try:
            import requests
        except ImportError:
            return None, None, "requests package not installed"
        if self._session is None:
            self._session = requests.Session()
        last_error = None
        for _ in range(self.retries + 1):
            try:
                resp = self._session.get(row["url"], params={"key": self.api_key}, timeout=self.timeout_s)
                error = None if resp.status_code < 400 else f"HTTP {resp.status_code}"
                return resp.status_code, resp.text, error
            except Exception as exc:
                # keep the key out of the stored error text
                last_error = type(exc).__name__
        return None, None, last_error


def service_transport(api_key: str, timeout_s: float = 30.0) -> Transport:
    return ServiceTransport(api_key, timeout_s)


def replay_transport(row: dict) -> tuple:
    """Answer a request from the recorded ``rec_status``, ``rec_body`` and ``rec_error`` columns."""
    if row.get("rec_missing") is True:
        return None, None, "no recorded response"
    return row.get("rec_status"), row.get("rec_body"), row.get("rec_error")


def offline_transport(row: dict) -> tuple:
    """A transport for environments without network access: every call fails as a transport error."""
    return None, None, "network access disabled"


def _missing(value) -> bool:
    return value is None or (isinstance(value, float) and value != value)


def _fetch_batches(transport: Transport) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(row: dict) -> dict:
        try:
            status, body, error = transport(row)
        except Exception as exc:
            status, body, error = None, None, type(exc).__name__
        return {"status": None if _missing(status) else int(status), "body": None if _missing(body) else body,
                "error": None if _missing(error) else error, "landed_at": pd.Timestamp.now(tz="UTC").to_pydatetime()}

    answers = pa.schema([("status", pa.int32()), ("body", pa.string()), ("error", pa.string()),
                         ("landed_at", pa.timestamp("us", tz="UTC"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANSWERS_AT_ONCE):
                sent = batch.slice(start, ANSWERS_AT_ONCE)
                got = pa.RecordBatch.from_pylist([answer(row) for row in sent.to_pylist()], schema=answers)
                yield pa.RecordBatch.from_arrays(
                    [*(sent.column(name) for name in ("fetch_id", "zone", "polled_at")), *got.columns],
                    names=RESPONSE_FIELDS.fieldNames())
    return run


def http_fetch(requests: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One call per request row (``zone, polled_at, url`` plus anything the transport reads).

    ``fetch_id`` is a hash of (zone, polled_at, url), so a re-sent request keeps its id.
    """
    ship_package(requests.sparkSession)
    reqs = requests.withColumn("fetch_id", F.xxhash64("zone", "polled_at", "url"))
    reqs = reqs.repartition(concurrency)
    return reqs.mapInArrow(_fetch_batches(transport), RESPONSE_FIELDS)


def land(responses: DataFrame, landing_dir: str) -> None:
    """Append fetched responses to the landing folder; the rest of the flow reads from there."""
    responses.write.mode("append").parquet(landing_dir)


# --- streaming poller -----------------------------------------------------------------------------

class _ZoneSlice(InputPartition):
    def __init__(self, zones: list[tuple[str, str]], start_tick: int, end_tick: int):
        self.zones = zones
        self.start_tick = start_tick
        self.end_tick = end_tick


class PollStreamReader(DataSourceStreamReader):
    """Offsets are poll ticks; each batch polls every zone for the latest tick.

    Ticks missed during an outage are skipped, unless ``catch_up`` is set to replay a recorded span.
    """

    def __init__(self, options: dict, schema: StructType):
        self.interval_s = int(options.get("interval_seconds", "86400"))
        self.first_tick = int(options.get("start_epoch", str(int(time.time()) // self.interval_s * self.interval_s)))
        self.last_epoch = int(options["end_epoch"]) if "end_epoch" in options else None
        self.catch_up = str(options.get("catch_up", "false")).lower() == "true"
        self.partitions_n = int(options.get("partitions", "4"))
        self.host = options["host"]
        self.language = options.get("language", "fr-FR")
        self.zones = [tuple(z.split("|", 1)) for z in options.get("zones", "").split(";") if z]
        self.transport = options.get("transport", "offline")
        self.api_key = options.get("api_key", "")
        self.url_path = options.get("url_path", "")
        self.fields = options.get("fields", "")
        self.filters = options.get("filters", "")

    def initialOffset(self) -> dict:
        return {"tick": self.first_tick - self.interval_s}

    def latestOffset(self) -> dict:
        now = int(time.time()) if self.last_epoch is None else self.last_epoch
        return {"tick": now // self.interval_s * self.interval_s}

    def partitions(self, start: dict, end: dict):
        n = max(1, self.partitions_n)
        first = start["tick"] + self.interval_s if self.catch_up else end["tick"]
        return [_ZoneSlice(self.zones[i::n], first, end["tick"]) for i in range(n)]

    def read(self, partition: _ZoneSlice):
        transport = (ServiceTransport(self.api_key) if self.transport == "service" else offline_transport)
        for tick in range(partition.start_tick, partition.end_tick + 1, self.interval_s):
            polled = pd.Timestamp(tick, unit="s", tz="UTC").to_pydatetime()
            for zone, bbox in partition.zones:
                url = (f"https://{self.host}{self.url_path}?bbox={bbox}&fields={self.fields}"
                       f"&language={self.language}&t={tick}{self.filters}")
                status, body, error = transport({"url": url, "zone": zone})
                yield (zone, polled, url, status, body, error)

    def commit(self, end: dict) -> None:
        return None


class PollSource(DataSource):
    """``spark.readStream.format("incident_poll")``: poll every listed zone once per interval.

    The reader is self-contained (it is shipped to the planner process by value),
    so URL parts come in as options: ``url_path``, ``fields`` and ``filters``.
    """

    @classmethod
    def name(cls) -> str:
        return "incident_poll"

    def schema(self) -> str:
        return "zone string, polled_at timestamp, url string, status int, body string, error string"

    def streamReader(self, schema: StructType) -> PollStreamReader:
        return PollStreamReader(self.options, schema)
