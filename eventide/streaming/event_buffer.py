"""Per-device reading buffers flushed by event-time timers, on a stream.

Each reading sets a timer ``delay_ms`` after its own time.  When the
watermark passes a timer, the device's buffered readings up to that instant
are emitted as one row, in time order, and leave the buffer; a timer that
finds nothing to emit emits nothing.  Keyed state holds the buffer and the
pending timer instants; one event-time timeout waits for the earliest.  The
rows equal :func:`eventide.plans.sensors.keyed_event_buffer` for every timer
the watermark has passed; a buffer holds at most ``delay_ms`` of one
device's readings plus the watermark delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = (
    "device_id string, fire_time timestamp, "
    "readings array<struct<ts:bigint,temperature:int,file_name:string,line_no:int>>"
)
STATE_SCHEMA = "ts array<long>, temperature array<int>, file_name array<string>, line_no array<int>, due array<long>"
FIELDS = ["ts", "temperature", "file_name", "line_no"]


def _update(delay_ms: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = dict(zip([*FIELDS, "due"], state.get)) if state.exists else {f: [] for f in [*FIELDS, "due"]}
        buf = pd.DataFrame({f: list(held[f] or []) for f in FIELDS})
        due = list(held["due"] or [])
        if not state.hasTimedOut:
            for b in batches:
                buf = pd.concat([buf, b[FIELDS]], ignore_index=True)
                due += (b["ts"].astype("int64") + delay_ms).tolist()
        watermark = state.getCurrentWatermarkMs()
        buf = buf.sort_values(["ts", "temperature", "file_name", "line_no"], kind="stable", ignore_index=True)
        fired, rows = sorted({d for d in due if d <= watermark}), []
        for t in fired:
            take = buf["ts"].to_numpy(dtype="int64") <= t
            if take.any():
                rows.append((key[0], pd.Timestamp(t, unit="ms"), buf[take].to_dict("records")))
                buf = buf[~take].reset_index(drop=True)
        due = [d for d in due if d > watermark]
        # plain Python values: the state store does not take numpy scalars
        state.update((
            buf["ts"].astype("int64").tolist(),
            buf["temperature"].astype("int64").tolist(),
            buf["file_name"].astype(str).tolist(),
            buf["line_no"].astype("int64").tolist(),
            [int(d) for d in due],
        ))
        if due:
            state.setTimeoutTimestamp(int(min(due)))
        if rows:
            yield pd.DataFrame(rows, columns=["device_id", "fire_time", "readings"])

    return update


def event_buffer_stream(readings: DataFrame, delay_ms: int = 1_000, delay: str = "10 seconds") -> DataFrame:
    """Buffered readings per device, emitted ``delay_ms`` after each reading (``append`` output)."""
    timed = readings.select("device_id", *FIELDS).withColumn("event_time", F.timestamp_millis("ts"))
    return timed.withWatermark("event_time", delay).groupBy("device_id").applyInPandasWithState(
        _update(delay_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
