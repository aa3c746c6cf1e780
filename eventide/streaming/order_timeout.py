"""Order payment timeouts on a stream, with keyed state and event-time timers.

Per order the state holds the earliest create and payment seen and the last
status emitted.  A payment emits its status as soon as it is known; an
order with a create and no payment gets an event-time timer at the
deadline and emits ``timeout`` when the watermark passes it.  The state is
kept for ``retention`` after that, so a payment arriving late corrects the
order to ``paid_late``; within the retention the last row per order equals
the batch report of :func:`eventide.plans.orders.order_status`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "order_id long, status string, create_ts timestamp, pay_ts timestamp"
STATE_SCHEMA = "c long, p long, emitted string, expires long"


def _status(c, p, deadline_sec):
    if p is None:
        return None
    if c is None or p < c:
        return "pay_without_create"
    return "paid" if p < c + deadline_sec else "paid_late"


def _update(deadline_sec: int, retention_sec: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order_id = int(key[0])
        watermark_ms = state.getCurrentWatermarkMs()
        c = p = emitted = None
        if state.exists:
            c, p, emitted, _ = state.get

        def keep(until_sec):
            # hold the state for late corrections, or drop it once the watermark is past
            if until_sec * 1000 < watermark_ms:
                state.remove()
            else:
                state.update((c, p, emitted, None))
                state.setTimeoutTimestamp(until_sec * 1000)

        if state.hasTimedOut:
            if p is None and emitted is None and c is not None:
                emitted = "timeout"
                keep(c + deadline_sec + retention_sec)
                yield _row(order_id, emitted, c, p)
            else:
                state.remove()
            return
        for pdf in batches:
            creates = pdf.loc[pdf["event_type"] == "create", "ts_sec"]
            pays = pdf.loc[pdf["event_type"] == "pay", "ts_sec"]
            if len(creates):
                c = int(creates.min()) if c is None else min(c, int(creates.min()))
            if len(pays):
                p = int(pays.min()) if p is None else min(p, int(pays.min()))
        status = _status(c, p, deadline_sec)
        if status is None and c is not None and emitted is None:
            if (c + deadline_sec) * 1000 >= watermark_ms:
                state.update((c, p, emitted, None))
                state.setTimeoutTimestamp((c + deadline_sec) * 1000)
                return
            # the create arrived after the watermark passed its deadline
            status = "timeout"
        if status is not None and status != emitted:
            emitted = status
            keep((c if p is None else p if c is None else max(c, p)) + deadline_sec + retention_sec)
            yield _row(order_id, emitted, c, p)
            return
        keep((c if c is not None else p) + deadline_sec + retention_sec)

    return update


def _row(order_id, status, c, p):
    return pd.DataFrame(
        {
            "order_id": [order_id],
            "status": [status],
            "create_ts": [pd.Timestamp(c, unit="s") if c is not None else pd.NaT],
            "pay_ts": [pd.Timestamp(p, unit="s") if p is not None else pd.NaT],
        }
    )


def order_status_stream(
    events: DataFrame, deadline_sec: int = 60, retention_sec: int = 3600, delay: str = "10 seconds"
) -> DataFrame:
    """Status changes of orders from a stream of order events (``append`` output)."""
    counted = events.where(F.col("event_type").isin("create", "pay") & F.col("ts_sec").isNotNull())
    timed = counted.withColumn("event_time", F.timestamp_seconds("ts_sec")).withWatermark("event_time", delay)
    return timed.groupBy("order_id").applyInPandasWithState(
        _update(deadline_sec, retention_sec),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
