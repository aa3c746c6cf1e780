"""Event-sequence patterns per key, as joins over ranked events.

A pattern is described by row predicates (Boolean columns) over one key's
events in ``(time, seq)`` order.  Every match is emitted, overlapping ones
included, and "followed by" skips rows that are not part of the pattern.

Instead of an automaton, each pattern becomes joins on ranks:
:func:`pattern_frame` numbers every event within its key (``ord``) and counts,
for every predicate ``p``, the ``p`` events at or before it (``n_p``).  Then

* the next event is the one with ``ord + 1``;
* the first ``p`` event after a row is the ``p`` event with ``n_p = row.n_p + 1``;
* no ``c`` between two rows means both have the same ``n_c``.

These are equi-joins that include a rank, so one hot key spreads over all
partitions.  The ranks come from bucketed running counts
(:func:`eventide.operators.ordering.running_aggregate`).  Patterns with
``within`` pair rows through a join on time buckets of the ``within`` width,
so their state and output stay bounded by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import running_aggregate

DEFAULT_BUCKET_MS = 3_600_000


def pattern_frame(
    events: DataFrame,
    key: str,
    ts: str,
    seq: str,
    predicates: dict[str, Column],
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``ord``, and ``is_<p>`` and ``n_<p>`` for every named predicate.

    Rows with a null key or time take no part in patterns and are dropped.
    """
    base = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    base = base.withColumns({f"is_{n}": F.coalesce(p, F.lit(False)) for n, p in predicates.items()})
    aggs = {"ord": ("count", F.lit(1))}
    aggs.update({f"n_{n}": ("sum", F.col(f"is_{n}").cast("bigint")) for n in predicates})
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms))
    return running_aggregate(base, [key], [ts, seq], bucket, aggs)


def _side(frame: DataFrame, key: str, prefix: str, cols: list[str], where: Column | None = None) -> DataFrame:
    df = frame if where is None else frame.where(where)
    return df.select(F.col(key).alias(f"{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def attach(left: DataFrame, key: str, rank: Column, right: DataFrame, prefix: str, right_rank: str, how="inner"):
    """Join ``left`` rows to the ``right`` row of the same key with ``right_rank == rank``."""
    l = left.withColumn("_want", rank)
    cond = (l[key] == right[f"{prefix}_key"]) & (l["_want"] == right[f"{prefix}_{right_rank}"])
    return l.join(right, cond, how).drop("_want", f"{prefix}_key")


def next_rows(frame: DataFrame, key: str, cols: list[str], how: str = "inner") -> DataFrame:
    """Each row with the columns of the next row of its key, prefixed ``next_``."""
    right = _side(frame, key, "next", ["ord", *cols])
    return attach(frame, key, F.col("ord") + 1, right, "next", "ord", how)


def first_after(frame: DataFrame, rows: DataFrame, key: str, pred: str, cols: list[str], prefix: str, how="inner"):
    """Each of ``rows`` with the first ``pred`` event after it (``n_<pred> + 1``)."""
    right = _side(frame, key, prefix, [f"n_{pred}", *cols], F.col(f"is_{pred}"))
    return attach(rows, key, F.col(f"n_{pred}") + 1, right, prefix, f"n_{pred}", how)


def within_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    within_ms: int,
    condition: Column,
) -> DataFrame:
    """Pairs of a left row and a later right row of the same key less than ``within_ms`` apart.

    A range join: rows are bucketed by time in ``within_ms`` steps and each
    left row is matched against its own and the next bucket, so the join key
    includes time and a hot key is spread over its buckets.  ``condition``
    adds the ordering and other constraints.
    """
    lb = left.withColumn("_bkt", F.explode(F.array(
        F.floor(F.col(left_ts) / within_ms), F.floor(F.col(left_ts) / within_ms) + 1)))
    rb = right.withColumn("_rbkt", F.floor(F.col(right_ts) / within_ms))
    cond = (
        (lb[key] == rb[right_key])
        & (lb["_bkt"] == rb["_rbkt"])
        & (rb[right_ts] - lb[left_ts] < within_ms)
        & (rb[right_ts] >= lb[left_ts])
        & condition
    )
    return lb.join(rb, cond).drop("_bkt", "_rbkt")


def prefixes(pairs: DataFrame, group: list[str], order: str, items: list[str], name: str = "prefix") -> DataFrame:
    """For each group, one row per prefix of its items sorted by ``order``.

    ``name`` holds the prefix as an array of structs of ``items``;
    ``<name>_last`` is its last element.  A group here is one pattern start
    with the rows that may follow it, bounded by the pattern's time limit.
    """
    lst = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(i) for i in items])))
    grouped = pairs.groupBy(*group).agg(lst.alias("_lst"))
    exploded = grouped.select(*group, "_lst", F.posexplode("_lst").alias("_k", f"{name}_last"))
    return exploded.withColumn(name, F.slice("_lst", 1, F.col("_k") + 1)).drop("_lst", "_k")
