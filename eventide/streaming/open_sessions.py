"""The open-session gauge as a stream whose counts outlive a restart.

A window's signals can come in any order until the watermark over all keys passes its end.
So each micro-batch applies only the signals of windows that have closed, in event order,
to the counts of earlier batches, and hands the others on to the next batch.  The results
equal :func:`eventide.plans.sessions.open_sessions` over the same signals in arrival order.

``work_dir`` holds counts, waiting signals and the largest event time, by batch id; gauge rows go to
``out_dir/batch_id=<id>``.  A batch replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import arrival_watermark, block_width, position_blocks
from eventide.operators.windows import FIRST_MS, accepted_by_watermark, with_tumbling_window
from eventide.plans.sessions import count_windows
from eventide.streaming.batch_state import state_before, write_state

SIGNALS = "seq long, session_key long, ts long, type string, window_start_ms long, window_end_ms long"


def gauge_batch(signals: DataFrame, batch_id: int, out_dir: str, work_dir: str, last: bool = False,
                size_ms: int = 5_000, delay_ms: int = 10) -> None:
    """Write the gauge rows of all windows that close with this micro-batch; ``last`` closes all windows.

    The signals of a batch arrived after those of earlier batches, in the order of ``seq``.
    """
    spark = signals.sparkSession
    timed = signals.where(F.col("ts").isNotNull() & F.col("session_key").isNotNull()).select("seq", "session_key", "ts", "type")
    marks = state_before(spark, f"{work_dir}/marks", batch_id, ["id"], "id int, max_ts long")
    known = marks.first()
    before_ms = known["max_ts"] if known else None
    counts = state_before(spark, f"{work_dir}/counts", batch_id, ["session_key"], "session_key long, open_count long")
    waiting = (spark.read.schema(SIGNALS).parquet(f"{work_dir}/waiting/batch_id={batch_id - 1}") if batch_id
               else spark.createDataFrame([], SIGNALS))

    marked = arrival_watermark(timed, "ts", ["seq"], position_blocks("seq", block_width(timed, "seq")), delay_ms)
    if before_ms is not None:
        marked = marked.withColumn("wm", F.greatest("wm", F.lit(before_ms - delay_ms)))
    kept = with_tumbling_window(marked, "ts", size_ms).where(accepted_by_watermark("wm", "window_end_ms"))
    newest = timed.agg(F.max("ts").alias("m")).first()["m"]
    max_ts = max((m for m in (before_ms, newest) if m is not None), default=FIRST_MS)
    pending = waiting.unionByName(kept.select(*waiting.columns)).persist()
    closed = F.lit(True) if last else F.col("window_end_ms") - 1 <= max_ts - delay_ms
    try:
        gauge = count_windows(pending.where(closed), counts).persist()
        gauge.select("session_key", F.timestamp_millis("window_end_ms").alias("window_end"), "open_count").write.mode(
            "overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        after = gauge.groupBy("session_key").agg(F.max_by("open_count", "window_end_ms").alias("open_count"))
        write_state(after, counts, f"{work_dir}/counts", batch_id, ["session_key"])
        gauge.unpersist()
        pending.where(~closed).write.mode("overwrite").parquet(f"{work_dir}/waiting/batch_id={batch_id}")
        mark = spark.createDataFrame([(0, max_ts)], "id int, max_ts long")
        write_state(mark, marks, f"{work_dir}/marks", batch_id, ["id"])
    finally:
        pending.unpersist()


def start_open_sessions(signals: DataFrame, out_dir: str, work_dir: str, available_now: bool = True):
    """Start the gauge over a stream of session signals; started again, it goes on from where it stopped."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        gauge_batch(batch, batch_id, out_dir, work_dir)

    writer = signals.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
