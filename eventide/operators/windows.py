"""Event-time windows: assignment, per-window reductions and early firings.

Windows are epoch-aligned and half-open ``[start, end)``, as in Spark's
``window`` function.  Event times in the tables are epoch milliseconds;
``event_time`` converts them to timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Epoch milliseconds of the years 1 to 9999, the range of Spark's timestamps.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def in_calendar(ms) -> Column:
    """True when epoch milliseconds fall within the years 1 to 9999."""
    return (F.col(ms) if isinstance(ms, str) else ms).between(FIRST_MS, LAST_MS)


def event_time(ms) -> Column:
    """Epoch milliseconds as a UTC timestamp; null outside the years 1 to 9999."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.when(in_calendar(c), c))


def ms_of(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def tumbling_start_ms(ts_ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return c - F.pmod(c, F.lit(size_ms))


def with_tumbling_window(df: DataFrame, ts_ms: str, size_ms: int, prefix: str = "window") -> DataFrame:
    """Add ``<prefix>_start_ms`` and ``<prefix>_end_ms`` of the tumbling window of each row.

    Rows timed outside the years 1 to 9999 belong to no window and are left out.
    """
    df = df.where(F.col(ts_ms).isNull() | in_calendar(ts_ms))
    start = tumbling_start_ms(ts_ms, size_ms)
    return df.withColumns({f"{prefix}_start_ms": start, f"{prefix}_end_ms": start + F.lit(size_ms)})


def with_sliding_windows(
    df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int, prefix: str = "window"
) -> DataFrame:
    """One row per (row, sliding window containing it), with window start and end in ms.

    A row belongs to ``size / slide`` windows.  The windows are generated
    with ``sequence`` and ``explode`` so each row is expanded in place, with
    no shuffle.  Rows without a time, or timed outside the years 1 to 9999, belong to no window.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    c = F.when(in_calendar(ts_ms), F.col(ts_ms))
    last_start = c - F.pmod(c, F.lit(slide_ms))
    first_start = last_start - F.lit(size_ms - slide_ms)
    starts = F.sequence(first_start, last_start, F.lit(slide_ms))
    out = df.withColumn(f"{prefix}_start_ms", F.explode(starts))
    return out.withColumn(f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(size_ms))


def accepted_by_watermark(wm: str, window_end_ms: str, lateness_ms: int = 0) -> Column:
    """True when a window still accepts a row that arrives at watermark ``wm``.

    A window closes when the watermark reaches its last instant
    (``end - 1 ms``); with allowed lateness it keeps accepting rows until the
    watermark reaches ``end - 1 ms + lateness``.
    """
    last = F.col(window_end_ms) - F.lit(1)
    return F.col(wm).isNull() | (F.col(wm) < last + F.lit(lateness_ms))


def late_status(wm: str, window_end_ms: str, lateness_ms: int) -> Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row arriving at watermark ``wm``."""
    last = F.col(window_end_ms) - F.lit(1)
    w = F.col(wm)
    return (
        F.when(w.isNull() | (w < last), F.lit("on_time"))
        .when(w < last + F.lit(lateness_ms), F.lit("late_accepted"))
        .otherwise(F.lit("too_late"))
    )
