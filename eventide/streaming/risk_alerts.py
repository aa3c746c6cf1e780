"""Risk alerts on a payment stream whose rules change while it runs.

Every micro-batch reads the rule messages anew, so a rule written during the run applies
from the next batch on, to payments timed after its arrival.  Running totals per rule group are Spark window
sums over the batch, added to the totals of earlier batches.  On payments ordered by event time
this equals :func:`eventide.plans.payments.risk_alerts`.

``work_dir`` holds the rules each batch saw and the group totals, by batch id; alerts go to
``out_dir/batch_id=<id>``.  A batch replayed after a failure writes the same alerts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.payments import alerts_over_limit, rule_table, rules_in_force, running_group_totals
from eventide.streaming.batch_state import state_before, write_once, write_state

TOTALS = "group_key string, total long, payments long"


def alert_batch(pays: DataFrame, batch_id: int, control: DataFrame, out_dir: str, work_dir: str) -> None:
    """Write the alerts of one micro-batch of typed payments, then the totals after it.

    ``control`` is the control topic as it is now.
    """
    spark = pays.sparkSession
    rules = rule_table(write_once(control, f"{work_dir}/control", batch_id))
    before = state_before(spark, f"{work_dir}/totals", batch_id, ["group_key"], TOTALS)
    scored = running_group_totals(rules_in_force(pays, rules)).join(before, "group_key", "left")
    scored = scored.withColumns({
        "_sum": F.col("_sum") + F.coalesce("total", F.lit(0)), "_cnt": F.col("_cnt") + F.coalesce("payments", F.lit(0)),
    }).drop("total", "payments").persist()
    try:
        alerts_over_limit(scored).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        newest = F.struct("event_ms", "offset")
        after = scored.groupBy("group_key").agg(F.max_by("_sum", newest).alias("total"), F.max_by("_cnt", newest).alias("payments"))
        write_state(after, before, f"{work_dir}/totals", batch_id, ["group_key"])
    finally:
        scored.unpersist()


def start_risk_alerts(pays: DataFrame, read_control: Callable[[], DataFrame], out_dir: str, work_dir: str,
                      available_now: bool = True):
    """Start the alert stream over typed payments; ``read_control`` reads the control topic as it is at the time."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        alert_batch(batch, batch_id, read_control(), out_dir, work_dir)

    writer = pays.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
