"""Order-dependent scans that stay parallel when one key is huge.

Running totals, event ordinals and "largest time seen so far" are prefix
scans.  A window partitioned only by the key would send every row of a hot
key (a gateway, a crawler, a shared login) to one task, and a window with no
partition at all sends the whole table to one task.  Every scan here is
split in two levels instead:

1. rows are cut into buckets that are ranges of the order (a time range of
   one key, or a block of arrival positions), and each bucket is scanned by
   its own task;
2. each bucket is reduced to one summary row, the summaries are scanned per
   key (their number is bounded by time span / bucket width, not by row
   count), and the carry from earlier buckets is joined back.

The join back is on the bucket columns the window already partitioned by,
so the large side is shuffled once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def block_width(df: DataFrame, position: str, minimum: int = 4096) -> int:
    """Width of arrival-position blocks: about the square root of the span.

    With ``n`` positions this gives about ``sqrt(n)`` blocks of ``sqrt(n)``
    rows, so both the per-block scans and the scan over block summaries stay
    small as the table grows.  Reads only the min and max of one column.
    """
    row = df.agg(F.min(position).alias("lo"), F.max(position).alias("hi")).first()
    if row is None or row["lo"] is None:
        return minimum
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(minimum, math.isqrt(span) + 1)


def position_blocks(position: str, width: int) -> list[Column]:
    """Block columns for a single numeric arrival position."""
    return [F.expr(f"`{position}` div {int(width)}")]


def file_blocks(file_col: str, line_col: str, width: int = 4096) -> list[Column]:
    """Block columns for arrival order ``(file, line)``: a file is cut into blocks of lines."""
    return [F.col(file_col), F.expr(f"`{line_col}` div {int(width)}")]


def earlier_max(
    df: DataFrame,
    value: str,
    order: list,
    blocks: list[Column],
    name: str = "earlier_max",
) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly earlier in ``order``.

    Null for the first row.  ``blocks`` are columns whose lexicographic order
    agrees with ``order`` (see :func:`position_blocks`, :func:`file_blocks`);
    the scan runs per block, and only one summary row per block is scanned
    in sequence.
    """
    names = [f"_blk{i}" for i in range(len(blocks))]
    b = df.withColumns(dict(zip(names, blocks)))
    in_block = Window.partitionBy(*names).orderBy(*_cols(order)).rowsBetween(UNBOUNDED, -1)
    b = b.withColumn("_in_blk", F.max(value).over(in_block))
    summary = b.groupBy(*names).agg(F.max(value).alias("_blk_max"))
    # One row per block: this scan covers the block summaries only.
    before = Window.orderBy(*names).rowsBetween(UNBOUNDED, -1)
    summary = summary.select(*names, F.max("_blk_max").over(before).alias("_before_blk"))
    out = b.join(summary, names, "left")
    return out.withColumn(name, F.greatest("_before_blk", "_in_blk")).drop(
        "_before_blk", "_in_blk", *names
    )


def arrival_watermark(
    df: DataFrame,
    ts: str,
    order: list,
    blocks: list[Column],
    delay_ms: int,
    name: str = "wm",
) -> DataFrame:
    """Bounded-disorder watermark at each row's arrival, in epoch ms.

    ``wm`` is the largest event time among rows that arrived earlier, minus
    ``delay_ms``; null (minus infinity) for the first row.  This is the
    watermark a stream with bounded out-of-orderness has when the row comes
    in, computed for a whole table at once.
    """
    out = earlier_max(df, ts, order, blocks, "_earlier_ts")
    return out.withColumn(name, F.col("_earlier_ts") - F.lit(delay_ms)).drop("_earlier_ts")


_LOCAL = {
    "sum": lambda c, w: F.sum(c).over(w),
    "count": lambda c, w: F.count(c).over(w),
    "max": lambda c, w: F.max(c).over(w),
    "min": lambda c, w: F.min(c).over(w),
    "last": lambda c, w: F.last(c, ignorenulls=True).over(w),
}

_CARRY = {
    "sum": lambda c, w: F.sum(c).over(w),
    "count": lambda c, w: F.sum(c).over(w),
    "max": lambda c, w: F.max(c).over(w),
    "min": lambda c, w: F.min(c).over(w),
    "last": lambda c, w: F.last(c, ignorenulls=True).over(w),
}


def _bucket_total(kind, c, order):
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    # last non-null value of the bucket in scan order
    return F.max_by(c, F.when(c.isNotNull(), F.struct(*_cols(order))))


def _combine(kind, local, carry):
    if kind in ("sum", "count"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list,
    bucket: Column,
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Per-key running aggregates in ``order``, split into buckets of the order.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``count``, ``max``, ``min`` or ``last`` (last non-null value).
    With ``inclusive`` the current row is included, otherwise only earlier
    rows.  ``bucket`` must be non-decreasing along ``order`` within a key
    (for example the event time divided by a width, or a block of arrival
    positions), so that a hot key is scanned by many tasks at once.  Keys
    must not be null.
    """
    b = df.withColumn("_bkt", bucket)
    end = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(*_cols(order)).rowsBetween(UNBOUNDED, end)
    b = b.withColumns({f"_l_{n}": _LOCAL[k](c, in_bucket) for n, (k, c) in aggs.items()})
    summary = b.groupBy(*keys, "_bkt").agg(
        *[_bucket_total(k, c, order).alias(f"_t_{n}") for n, (k, c) in aggs.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(UNBOUNDED, -1)
    summary = summary.select(
        *keys, "_bkt", *[_CARRY[k](F.col(f"_t_{n}"), earlier).alias(f"_c_{n}") for n, (k, _) in aggs.items()]
    )
    out = b.join(summary, [*keys, "_bkt"], "left")
    out = out.withColumns(
        {n: _combine(k, F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n, (k, _) in aggs.items()}
    )
    return out.drop("_bkt", *[f"_l_{n}" for n in aggs], *[f"_c_{n}" for n in aggs])


def with_ordinal(df: DataFrame, keys: list[str], order: list, bucket: Column, name: str = "ord") -> DataFrame:
    """Number the rows of each key from 1 in ``order`` (a bucketed running count)."""
    out = running_aggregate(df, keys, order, bucket, {name: ("count", F.lit(1))})
    return out.withColumn(name, F.col(name).cast("bigint"))
