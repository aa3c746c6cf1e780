"""Payment and receipt reconciliation as a stream-stream join.

Both inputs carry event time and a watermark; the full outer join on the
transaction id with the time range emits matches as they happen and each
unmatched payment or receipt once the watermark shows no partner can still
arrive.  Join state is bounded by the watermark and the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.orders import RECEIPT_EARLY_SEC, RECEIPT_LATE_SEC, counted_pays


def reconcile_stream(events: DataFrame, receipts: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Matched pairs and leftovers of both sides from two streams."""
    p = (
        counted_pays(events)
        .select("tx_id", F.timestamp_seconds("ts_sec").alias("pay_ts"))
        .withWatermark("pay_ts", delay)
        .dropDuplicates(["tx_id", "pay_ts"])
    )
    r = (
        receipts.where(F.col("ts_sec").isNotNull())
        .select(F.col("tx_id").alias("r_tx"), F.timestamp_seconds("ts_sec").alias("receipt_ts"))
        .withWatermark("receipt_ts", delay)
        .dropDuplicates(["r_tx", "receipt_ts"])
    )
    cond = (
        (p["tx_id"] == r["r_tx"])
        & (r["receipt_ts"] >= p["pay_ts"] - F.expr(f"INTERVAL {RECEIPT_EARLY_SEC} SECONDS"))
        & (r["receipt_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {RECEIPT_LATE_SEC} SECONDS"))
    )
    j = p.join(r, cond, "full_outer")
    status = (
        F.when(F.col("pay_ts").isNull(), F.lit("receipt_only"))
        .when(F.col("receipt_ts").isNull(), F.lit("pay_only"))
        .otherwise(F.lit("matched"))
    )
    return j.select(F.coalesce("tx_id", "r_tx").alias("tx_id"), status.alias("status"), "pay_ts", "receipt_ts")
