"""Window and running aggregates on streams, sharing their expressions with the batch jobs.

* :func:`tumbling_device_stream`: the first, last or hottest reading per
  device and tumbling window, emitted once when the watermark closes the
  window (``append`` mode).
* :func:`distinct_users_stream`: the exact number of distinct users seen so
  far.  Streams reject ``count_distinct``, so repeated users are dropped
  first (one state entry per user) and the remaining rows counted.
* :func:`word_counts_stream`: occurrences per token so far, for ``update``
  mode, which emits only the words a micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.logs import log_records
from eventide.plans.sensors import window_reduction
from eventide.plans.text import count_words


def tumbling_device_stream(readings: DataFrame, kind: str, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Per device and tumbling window, the reading :func:`window_reduction` keeps."""
    timed = readings.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    out = timed.groupBy(F.window("event_time", size).alias("w"), "device_id").agg(window_reduction(kind).alias("r"))
    return out.select("device_id", F.col("w.start").alias("window_start"), "r.temperature", "r.ts")


def distinct_users_stream(lines: DataFrame) -> DataFrame:
    """Distinct non-null uids among log lines with a complete payload, kept current."""
    good, _ = log_records(lines, require_end=True)
    users = good.where(F.col("uid").isNotNull()).select("uid").dropDuplicates(["uid"])
    return users.agg(F.count(F.lit(1)).alias("distinct_uids"))


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token so far."""
    return count_words(lines)
