"""Streaming sources of topic records.

Both deliver the record columns the order job expects:
``kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp_ntz,
value string``. Offsets are tracked in the query's checkpoint, so a restart
delivers only records not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import TOPIC_RECORD_DDL


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  max_offsets_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Records of a Kafka topic from the earliest offset.

    Without ``max_offsets_per_trigger`` the first micro-batch takes the whole
    backlog. Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_timestamp"),
        F.col("value").cast("string").alias("value"))


def record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files (a folder or a glob), oldest file first.

    ``max_files_per_trigger`` bounds each micro-batch; without it the first
    batch takes every file present.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_DDL).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def topic_dump_glob(root: str) -> str:
    """Glob addressing the topic dump ``order_events.parquet`` under ``root``,
    whether it is one file or a folder of files."""
    return f"{root.rstrip('/')}/order_events.parquet*"
