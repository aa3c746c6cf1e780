"""Per-payer running totals reported a fixed delay after each payment, on a stream.

Keyed state per payer holds the settled total and the payments and reports
not yet settled.  A report for a payment at ``t`` is due at ``t + delay``;
once the watermark passes that instant every payment up to it has arrived
(later ones would be dropped as late), so the report is emitted with the
settled total plus the pending payments up to ``t + delay``.  One event-time
timer waits for the earliest pending report.  The rows equal
:func:`eventide.plans.payments.delayed_totals` for every report the
watermark has passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "offset long, payer string, report_time timestamp, total long"
STATE_SCHEMA = "settled long, pay_ms array<long>, pay_amount array<long>, due_ms array<long>, due_offset array<long>"


def _update(delay_ms: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        settled, pay_ms, pay_amount, due_ms, due_offset = (
            state.get if state.exists else (0, [], [], [], []))
        pay_ms, pay_amount = list(pay_ms or []), list(pay_amount or [])
        due_ms, due_offset = list(due_ms or []), list(due_offset or [])
        if not state.hasTimedOut:
            for b in batches:
                pay_ms += b["event_ms"].astype("int64").tolist()
                pay_amount += b["amount"].astype("int64").tolist()
                due_ms += (b["event_ms"].astype("int64") + delay_ms).tolist()
                due_offset += b["offset"].astype("int64").tolist()
        watermark = state.getCurrentWatermarkMs()
        pays = np.array(pay_ms, dtype="int64")
        amounts = np.array(pay_amount, dtype="int64")
        dues = np.array(due_ms, dtype="int64")
        offsets = np.array(due_offset, dtype="int64")
        ready = dues <= watermark
        out = None
        if ready.any():
            order = np.lexsort((offsets[ready], dues[ready]))
            fire_ms, fire_off = dues[ready][order], offsets[ready][order]
            by_time = np.argsort(pays, kind="stable")
            cumulative = np.concatenate([[0], np.cumsum(amounts[by_time])])
            included = np.searchsorted(pays[by_time], fire_ms, side="right")
            out = pd.DataFrame({
                "offset": fire_off,
                "payer": [key[0]] * len(fire_ms),
                "report_time": pd.to_datetime(fire_ms, unit="ms"),
                "total": settled + cumulative[included],
            })
            # payments at or before the last report fired are settled for good
            upto = fire_ms.max()
            done = pays <= upto
            settled += int(amounts[done].sum())
            pays, amounts = pays[~done], amounts[~done]
            dues, offsets = dues[~ready], offsets[~ready]
        state.update((settled, pays.tolist(), amounts.tolist(), dues.tolist(), offsets.tolist()))
        if len(dues):
            state.setTimeoutTimestamp(int(max(dues.min(), watermark)))
        if out is not None:
            yield out

    return update


def delayed_totals_stream(pays: DataFrame, delay_ms: int = 1_000, delay: str = "10 seconds") -> DataFrame:
    """Running total per payer, reported ``delay_ms`` after each payment (``append`` output)."""
    base = pays.select(
        "offset", F.col("from_uid").alias("payer"), "event_ms", F.col("amount").cast("bigint").alias("amount")
    ).withColumn("event_time", F.timestamp_millis("event_ms")).withWatermark("event_time", delay)
    return base.groupBy("payer").applyInPandasWithState(
        _update(delay_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
