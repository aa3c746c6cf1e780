"""Late actions routed to a side output, on a stream.

Each micro-batch is labelled with the same per-row watermark as the batch
job :func:`eventide.plans.actions.late_action_routing`: the largest event
time among rows that arrived earlier, here the earlier rows of the batch
together with every earlier batch.  The largest event time after each batch
is stored by batch id in ``marks_dir``.  A batch reads only the marks of the
batches before it, and its rows and mark are written to folders named by its
id, so a batch replayed after a failure writes the same files again.

Outputs land in ``out_dir/status=<on_time|late_accepted|too_late>/``; the
``too_late`` folder is the side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventide.operators.windows import event_time
from eventide.plans.actions import label_lateness


def _prior_mark(batch: DataFrame, marks_dir: str, batch_id: int) -> int | None:
    spark = batch.sparkSession
    try:
        marks = spark.read.parquet(marks_dir)
    except AnalysisException:
        return None
    row = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_ts").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def route_late_batch(batch: DataFrame, batch_id: int, out_dir: str, marks_dir: str,
                     size_ms: int = 5_000, delay_ms: int = 10, lateness_ms: int = 5_000) -> None:
    """Label and write one micro-batch of actions, then store its high-water mark."""
    rows = batch.select("seq", "ts").where(F.col("ts").isNotNull())
    prior = _prior_mark(batch, marks_dir, batch_id)
    labelled = label_lateness(rows, size_ms, delay_ms, lateness_ms, prior_max_ts=prior)
    out = labelled.select("seq", event_time("window_end_ms").alias("window_end"), "status")
    out.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/batch_id={batch_id}")
    mark = rows.agg(F.max("ts").alias("m")).first()["m"]
    marks = [m for m in (prior, mark) if m is not None]
    if marks:
        spark = batch.sparkSession
        spark.createDataFrame([(max(marks),)], "max_ts long").write.mode("overwrite").parquet(
            f"{marks_dir}/batch_id={batch_id}")


def start_late_routing(actions: DataFrame, out_dir: str, marks_dir: str, checkpoint: str,
                       available_now: bool = True, **params):
    """Start routing the action stream ``actions``; returns the streaming query."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        route_late_batch(batch, batch_id, out_dir, marks_dir, **params)

    writer = actions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
