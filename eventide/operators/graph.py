"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which ends its lineage.

    Spark drops the shuffle files of finished steps when the driver collects garbage, which a
    driver with little to do seldom does by itself.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of an undirected link table.

    Each round hangs all larger neighbours of a node, then all smaller ones, on the
    smallest neighbour; the number of rounds grows with the logarithm of the longest
    chain.  A node with very many links costs no more than its rows, as only minima
    are grouped.  Links may repeat; null ends are ignored; a node linked only to itself
    is its own component.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    edges = saved(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        # Large star: a node's larger neighbours hang on the smallest of its neighbours and itself.
        best = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), "m")
        large = edges.join(best, "v", "left").select("u", F.least("v", "m").alias("v")).distinct()
        # Small star: a node and its smaller neighbours hang on the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").distinct()
        edges = saved(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        state = now
