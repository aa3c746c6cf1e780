"""Publish rows as topic messages.

Messages are ``(key, value)`` pairs of bytes.  With bootstrap servers they
go to a broker through Spark's Kafka writer; otherwise they are appended to
a topic folder in Kafka's record layout, which
:func:`eventide.sources.topics.read_topic` reads back.  Delivery is
at least once: a retried task or batch may publish its messages again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Rows as messages: ``key`` (null when not given) and ``value`` as bytes."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"))


def write_topic(records: DataFrame, topic: str, path: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Publish ``(key, value)`` records to ``topic``."""
    if bootstrap_servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("either a topic folder or bootstrap servers is needed")
    laid_out = records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    laid_out.write.mode("append").parquet(path)
