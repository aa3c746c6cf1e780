"""Top-N per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition: list[str], order: list, n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order``, numbered 1..n in ``rank``.

    ``row_number() <= n`` is planned as a window group limit, so every task
    keeps at most ``n`` rows per group before the shuffle and a hot group
    does not move all its rows.  Put a unique column last in ``order`` to
    make ties deterministic.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
