"""Jobs over session open/close signals ``session_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import arrival_watermark, block_width, position_blocks, running_aggregate
from eventide.operators.windows import accepted_by_watermark, event_time, with_tumbling_window
from eventide.sources.tables import read_table

SCAN_BUCKET_MS = 3_600_000


def floored_running_sum(df: DataFrame, key: str, order: list, delta: str, bucket, name: str) -> DataFrame:
    """Per-key running sum of ``delta`` floored at zero after every row.

    ``f_t = max(0, f_(t-1) + d_t)`` equals ``S_t - min(0, min_(u<=t) S_u)`` for
    the plain running sum ``S``, so two bucketed scans (a sum, then a
    minimum) give the floored count with no sequential loop.
    """
    s = running_aggregate(df, [key], order, bucket, {"_s": ("sum", F.col(delta))})
    m = running_aggregate(s, [key], order, bucket, {"_m": ("min", F.col("_s"))})
    return m.withColumn(name, F.col("_s") - F.least(F.lit(0), F.col("_m"))).drop("_s", "_m")


def open_sessions(events: DataFrame, size_ms: int = 5_000, delay_ms: int = 10) -> DataFrame:
    """Open sessions per key at the end of each window with events, floored and carried over.

    ``open`` adds one and any other signal removes one.  Rows that arrive
    after their window closed (``delay_ms`` of disorder) are dropped.
    """
    e = events.where(F.col("ts").isNotNull() & F.col("session_key").isNotNull()).select(
        "seq", "session_key", "ts", "type"
    )
    e = arrival_watermark(e, "ts", ["seq"], position_blocks("seq", block_width(e, "seq")), delay_ms)
    e = with_tumbling_window(e, "ts", size_ms)
    kept = e.where(accepted_by_watermark("wm", "window_end_ms"))
    counts = count_windows(kept)
    return counts.select("session_key", event_time("window_end_ms").alias("window_end"), "open_count")


def count_windows(kept: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``session_key``, ``window_end_ms`` and the open sessions after each window's last signal.

    ``before`` has the ``open_count`` of keys at the start, 0 for others.
    """
    rows = kept.select("session_key", "window_end_ms", "ts", "seq",
                       F.when(F.col("type") == "open", F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("delta"))
    if before is not None:
        # The count so far is one more step, before all signals of the key.
        first = rows.groupBy("session_key").agg(F.min("ts").alias("ts")).join(before, "session_key")
        rows = rows.unionByName(first.select("session_key", F.lit(None).cast("bigint").alias("window_end_ms"), "ts",
                                             F.lit(-2**63).cast("bigint").alias("seq"), F.col("open_count").alias("delta")))
    bucket = F.floor(F.col("ts") / SCAN_BUCKET_MS)
    counted = floored_running_sum(rows, "session_key", ["ts", "seq"], "delta", bucket, "open_count")
    return counted.where(F.col("window_end_ms").isNotNull()).groupBy("session_key", "window_end_ms").agg(
        F.max_by("open_count", F.struct("ts", "seq")).alias("open_count"))


def open_session_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per key at the end of each five-second window that has events."""
    return open_sessions(read_table(spark, data_dir, "session_events"))


OPEN_SESSION_GAUGE_SQL = """
WITH a AS (SELECT * FROM session_events WHERE ts IS NOT NULL AND session_key IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
             ts - (ts % 5000 + 5000) % 5000 + 5000 AS wend FROM a),
k AS (SELECT * FROM w WHERE wm IS NULL OR wm < wend - 1),
s AS (SELECT *, sum(CASE WHEN type = 'open' THEN 1 ELSE -1 END)
                OVER (PARTITION BY session_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
      FROM k),
m AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY session_key ORDER BY ts, seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS f,
             row_number() OVER (PARTITION BY session_key, wend ORDER BY ts DESC, seq DESC) AS rn FROM s)
SELECT session_key, epoch_ms(wend) AS window_end, f::BIGINT AS open_count FROM m WHERE rn = 1
"""
