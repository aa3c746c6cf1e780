"""Warnings about repeated login failures, written as soon as both attempts are certain to be neighbours.

An attempt that arrives late can still fall between two others, so attempts wait until
the watermark passes them and are then compared in the order of their times.  Each user's last attempt
is kept for the next micro-batch.  The warnings equal those of
:func:`eventide.plans.logins.failure_pairs` over all attempts that come in time.

``work_dir`` holds waiting and last attempts by batch id; warnings go to ``out_dir/batch_id=<id>``.
A batch replayed after a failure writes the same warnings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.logins import failure_pairs, warnings_of
from eventide.streaming.batch_state import hold_back, state_before, write_state

LAST = "user_id string, seq long, ip string, type string, ts long"


def warn_batch(logins: DataFrame, batch_id: int, out_dir: str, work_dir: str, last: bool = False, delay_ms: int = 10_000) -> None:
    """Write the warnings that one micro-batch of attempts completes; ``last`` waits for no further attempts."""
    columns = ["user_id", "seq", "ip", "type", "ts"]
    attempts = logins.where(F.col("user_id").isNotNull()).select(*columns)
    ready = hold_back(attempts, "ts", batch_id, work_dir, delay_ms, last).persist()
    before = state_before(logins.sparkSession, f"{work_dir}/last", batch_id, ["user_id"], LAST)
    try:
        active = before.join(ready.select("user_id").distinct(), "user_id", "left_semi")
        warnings_of(failure_pairs(active.unionByName(ready))).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        newest = ready.groupBy("user_id").agg(F.max_by(F.struct(*columns[1:]), F.struct("ts", "seq")).alias("_a"))
        write_state(newest.select("user_id", "_a.*"), before, f"{work_dir}/last", batch_id, ["user_id"])
    finally:
        ready.unpersist()


def start_login_warnings(logins: DataFrame, out_dir: str, work_dir: str, available_now: bool = True):
    """Start the warnings over a stream of login attempts; started again, they go on from where they stopped."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        warn_batch(batch, batch_id, out_dir, work_dir)

    writer = logins.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
