"""Topic sources and sinks.

Records have the Kafka source's shape (``key, value, topic, partition, offset,
timestamp, headers``). Where a Kafka connector is installed, ``kafka_reader`` and
``kafka_writer`` use it; otherwise a topic is a parquet folder partitioned by
``topic``, written in append mode and read as a file stream; a zone's stream
filters on the partition column, so its scans read only its own topic folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from roadcast.sources.day_tables import gathered
from roadcast.sources.versions import VersionedTable

TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("headers", ArrayType(StructType([StructField("key", StringType()),
                                                 StructField("value", BinaryType())]))),
    StructField("topic", StringType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def iso_z(ts) -> F.Column:
    """An instant as ISO-8601 text in UTC ending in Z."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def publish_records(records: DataFrame, topics_dir: str) -> None:
    """Append records (Kafka-shaped columns) to a file-backed topic folder, one partition per topic."""
    gathered(records.select(*TOPIC_COLUMNS), "topic").write.mode("append").partitionBy("topic").parquet(topics_dir)


def append_side_table(rows: DataFrame, path: str) -> None:
    """Append rows (quarantined items or records, late records) to a side table folder."""
    rows.write.mode("append").parquet(path)


def mirror_table(messages: DataFrame, topics_dir: str) -> None:
    """Land an existing table of topic records into a file-backed topic folder."""
    publish_records(messages, topics_dir)


def read_topic_stream(spark: SparkSession, topics_dir: str, topic: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file-backed topic (or all topics) from its earliest record."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(topics_dir)
    # a filter on the partition column prunes each micro-batch's scan to the topic's folder
    return records.where(F.col("topic") == topic) if topic else records


def topic_ends(spark: SparkSession, topics_dir: str, saved: str) -> DataFrame:
    """Where each topic partition ended when this was first called for the folder ``saved``.

    Later calls return the same ends, so a stream that skips what came before them keeps its start over restarts.
    Topics without records then have no end: they are read from their first record on.
    """
    schema = StructType([TOPIC_SCHEMA["topic"], TOPIC_SCHEMA["partition"], StructField("end_offset", LongType())])
    ends = VersionedTable(saved, schema)
    if ends.exists(spark):
        return ends.read(spark)
    try:
        records = spark.read.schema(TOPIC_SCHEMA).parquet(topics_dir)
    except AnalysisException:
        records = spark.createDataFrame([], TOPIC_SCHEMA)
    return ends.replace(records.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset")))


def skip_earlier(records: DataFrame, ends: DataFrame) -> DataFrame:
    """The records after the ends that ``topic_ends`` saved, for a stream or a table."""
    later = records.join(ends, ["topic", "partition"], "left").where(
        F.col("end_offset").isNull() | (F.col("offset") > F.col("end_offset")))
    return later.select(*records.columns)


def kafka_reader(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath)."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", starting_offsets)
               .option("includeHeaders", "true")
               .load())
    return records.select(*TOPIC_COLUMNS)


def kafka_writer(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish records to Kafka in batch (each row's ``topic`` column names its topic)."""
    (records.select("topic", "key", "value", "headers").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


RECORD_SCHEMA = StructType([f for f in TOPIC_SCHEMA.fields if f.name != "topic"])


def read_topic_folder_stream(spark: SparkSession, topics_dir: str, topic: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic's partition folder only (its listing and scans never touch other topics).

    The folder is given as a pattern: that needs no folder yet, so a topic without data is followed from its
    first record on.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(topics_dir, f"topic={topic[:-1]}[{topic[-1]}]")).withColumn("topic", F.lit(topic))
