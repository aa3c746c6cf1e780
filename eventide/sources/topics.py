"""Message topics.

With the Kafka connector on the classpath, :func:`read_topic` subscribes to
a broker.  Without it, a topic is a folder of Parquet files in Kafka's
record layout (``key`` and ``value`` as bytes, ``topic``, ``partition``,
``offset``, ``timestamp``), which is what :mod:`eventide.sinks.topics`
writes; the same reader reads both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with ``key`` and ``value`` decoded as UTF-8 strings (null stays null)."""
    return records.select(
        "offset",
        "partition",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    streaming: bool = True,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Subscribe to a topic and return its messages as strings with their positions.

    From a broker the subscription starts at ``starting_offsets`` when the
    checkpoint holds no position, and the consumed offsets are kept in the
    streaming checkpoint.  From a topic folder, a stream reads every file
    that appears after the query starts to track it, and its checkpoint
    records which files were read.
    """
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        records = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
        return decode_records(records)
    if path is None:
        raise ValueError("either a topic folder or bootstrap servers is needed")
    reader = spark.readStream if streaming else spark.read
    records = reader.schema(RECORD_SCHEMA).parquet(path)
    return decode_records(records)
