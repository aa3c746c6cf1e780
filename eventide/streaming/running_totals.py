"""Per-payer running payment totals on a stream, optionally forgotten after a quiet spell.

Keyed state per payer holds ``(total, last event time)``.  Each micro-batch's
payments of a payer are applied in ``(event time, offset)`` order and one row
is emitted per payment with the total after it; with ``ttl_ms`` the total
restarts when a payment comes at least ``ttl_ms`` after the previous one, and
an event-time timer drops the state once the watermark passes that point, so
state holds only payers active within the TTL.  On input ordered by event
time this equals :func:`eventide.plans.payments.expiring_totals` (with a TTL)
or a plain per-payer running sum (without).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "offset long, payer string, event_time timestamp, total long"
STATE_SCHEMA = "total long, last_ms long"


def _update(ttl_ms: int | None):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        total, last_ms = state.get if state.exists else (0, None)
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["event_ms", "offset"], kind="stable")
        totals = []
        for amount, event_ms in zip(rows["amount"].tolist(), rows["event_ms"].tolist()):
            if ttl_ms is not None and last_ms is not None and event_ms - last_ms >= ttl_ms:
                total = 0
            total += int(amount)
            last_ms = event_ms if last_ms is None else max(last_ms, event_ms)
            totals.append(total)
        state.update((total, last_ms))
        if ttl_ms is not None:
            expiry = last_ms + ttl_ms
            if expiry < state.getCurrentWatermarkMs():
                state.remove()
            else:
                state.setTimeoutTimestamp(expiry)
        yield pd.DataFrame({
            "offset": rows["offset"].astype("int64").to_numpy(),
            "payer": [key[0]] * len(rows),
            "event_time": pd.to_datetime(rows["event_ms"], unit="ms").to_numpy(),
            "total": pd.Series(totals, dtype="int64").to_numpy(),
        })

    return update


def running_totals_stream(pays: DataFrame, ttl_ms: int | None = 5_000, delay: str = "10 seconds") -> DataFrame:
    """Running total per payer after each payment, from a stream of typed payments."""
    base = pays.select(
        "offset", F.col("from_uid").alias("payer"), "event_ms", F.col("amount").cast("bigint").alias("amount")
    ).withColumn("event_time", F.timestamp_millis("event_ms")).withWatermark("event_time", delay)
    timeout = GroupStateTimeout.EventTimeTimeout if ttl_ms is not None else GroupStateTimeout.NoTimeout
    return base.groupBy("payer").applyInPandasWithState(
        _update(ttl_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout
    )
