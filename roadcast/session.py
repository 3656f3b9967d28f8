"""Session settings and shared locations for road-incident jobs.

All jobs work in UTC instants. Date, hour and week buckets are computed from epoch
seconds (see ``roadcast.functions.timeutil``) so results never depend on the session
time zone, but sessions built here also pin the zone to UTC for readable output.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = ("zones", "responses", "messages", "points")


def build_session(master: str | None = None, app_name: str = "roadcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at
    run time; the number of shuffle partitions should be sized to the data on a
    cluster (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables (``zones``, ``responses``, ``messages``, ``points``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream a landed table, whether it is one file or a folder of files.

    A file source takes single files only by pattern, hence the bracketed last letter.
    """
    return spark.readStream.schema(schema).parquet(os.path.join(data_dir, f"{name}.parque[t]"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when the
    cluster names one. Only a local-mode session without either gets a fresh
    temporary folder, which is then registered as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="roadcast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "roadcast", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't compute it again.

    Each compressed file takes native buffers that stay until the next garbage collection, so small tables
    that are written again and again are better left uncompressed (``none``).
    """
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers (pandas UDFs, mapInPandas, data sources).

    On a cluster the package is deployed with the application (``--py-files`` or
    an installed wheel), so nothing is done. In local mode it is zipped once per
    application into the shared folder and added with ``addPyFile``.
    """
    master = spark.sparkContext.master or ""
    app = spark.sparkContext.applicationId
    if not master.startswith("local") or app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = run_dir(spark, "pyfiles")
    os.makedirs(staging, exist_ok=True)
    archive = shutil.make_archive(os.path.join(staging, "roadcast"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
