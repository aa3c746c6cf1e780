"""Joins: size-checked broadcasts, versioned (as-of) lookups and time-bounded matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventide.operators.ordering import running_aggregate

# A dimension or control table is broadcast only up to this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows.

    Above the limit the hint is left off and the planner picks a shuffled
    join (and adaptive execution may still broadcast it at run time).  Use it
    for control and dimension tables whose size does not grow with the
    event stream but is not guaranteed either.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def versions(df: DataFrame, key: str, since: str, order: list, until: str = "valid_to") -> DataFrame:
    """Add ``until``: when the next version of the same key takes over.

    Versions are ordered by ``order`` (for example arrival time, then a
    sequence number for ties); a version is in force from ``since`` until the
    next version's ``since``.  Of two versions with the same ``since`` only
    the later one is ever in force.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(until, F.lead(since).over(w))


def as_of_join(
    events: DataFrame,
    table: DataFrame,
    key: str,
    time: Column,
    since: str,
    until: str = "valid_to",
    how: str = "inner",
    method: str = "auto",
    bucket_ms: int = 60_000,
    max_versions_per_key: int = 64,
) -> DataFrame:
    """Join each event to the version of ``table`` in force at ``time``.

    ``table`` comes from :func:`versions`; a version is in force from
    ``since`` until ``until``.  Two plans give the same rows:

    * ``broadcast``: a hash join on ``key`` with the range condition, the
      versioned table broadcast.  Each event is compared with the versions
      of its key, so it suits a small table with few versions per key.
    * ``scan``: events and versions are unioned and ordered by
      ``(key, time)``; each event takes the last version seen before it.
      The scan runs per ``(key, bucket_ms)`` time bucket with the carry
      between buckets joined back, so a key shared by most events (or by
      all of them) is still spread over many tasks, and no event is
      compared with more than one version.

    ``auto`` takes ``broadcast`` only after checking that the table has at
    most :data:`BROADCAST_ROW_LIMIT` rows and at most
    ``max_versions_per_key`` versions per key.  ``how`` is ``inner`` or
    ``left``.  The table's columns other than ``key`` are added to the
    events; they must not share names with event columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    if method == "auto":
        row = table.groupBy(key).count().agg(F.sum("count").alias("n"), F.max("count").alias("m")).first()
        small = row is None or row["n"] is None or (
            row["n"] <= BROADCAST_ROW_LIMIT and row["m"] <= max_versions_per_key)
        method = "broadcast" if small else "scan"
    if method == "broadcast":
        t = F.broadcast(table)
        cond = (events[key] == t[key]) & (t[since] <= time) & (t[until].isNull() | (time < t[until]))
        return events.join(t, cond, how).drop(t[key])
    return _as_of_scan(events, table, key, time, since, until, how, bucket_ms)


def _as_of_scan(events, table, key, time, since, until, how, bucket_ms):
    fields = [c for c in table.columns if c != key]
    # a version whose successor starts at the same instant is never in force
    live = table.where(F.col(key).isNotNull() & F.col(since).isNotNull()).where(
        F.col(until).isNull() | (F.col(until) > F.col(since)))
    version = F.struct(*[F.col(c) for c in fields])
    ver_rows = live.select(
        F.col(key),
        F.unix_micros(F.col(since)).alias("_asof_us"),
        F.lit(0).alias("_asof_ev"),
        version.alias("_asof_ver"),
    )
    ev = events.withColumn("_asof_us", F.unix_micros(time)).withColumn("_asof_ev", F.lit(1))
    matchable = ev.where(F.col(key).isNotNull() & F.col("_asof_us").isNotNull())
    both = matchable.withColumn("_asof_ver", F.lit(None).cast(_struct_type(live, fields))).unionByName(
        ver_rows, allowMissingColumns=True)
    scanned = running_aggregate(
        both,
        [key],
        ["_asof_us", "_asof_ev"],
        F.floor(F.col("_asof_us") / F.lit(bucket_ms * 1000)),
        {"_asof_cur": ("last", F.col("_asof_ver"))},
    )
    hits = scanned.where(F.col("_asof_ev") == 1)
    if how == "inner":
        hits = hits.where(F.col("_asof_cur").isNotNull())
    out = hits.select(*events.columns, *[F.col(f"_asof_cur.`{c}`").alias(c) for c in fields])
    if how == "left":
        unmatched = ev.where(F.col(key).isNull() | F.col("_asof_us").isNull()).select(
            *events.columns, *[F.lit(None).cast(live.schema[c].dataType).alias(c) for c in fields])
        out = out.unionByName(unmatched)
    return out


def _struct_type(df: DataFrame, fields: list[str]) -> StructType:
    """The struct type of ``fields`` of ``df``."""
    return StructType([StructField(c, df.schema[c].dataType, True) for c in fields])
