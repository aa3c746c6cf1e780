"""Top-N bought items per sliding window, on a stream.

The windowed count runs in ``append`` mode, so each window's counts are
emitted exactly once, in the micro-batch where the watermark passes the
window's end; all items of a closed window arrive in that batch, and the
batch is ranked with the batch top-N operator.  Ranking needs no state of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.topn import top_n


def windowed_buy_counts(
    actions: DataFrame, size: str = "60 minutes", slide: str = "5 minutes", delay: str = "10 seconds"
) -> DataFrame:
    """Buys per item and sliding window of a stream of user actions.

    Every row with an event time moves the watermark, buys or not: the buy
    test refers to the event-time column, which keeps the optimizer from
    pushing it below the watermark.
    """
    timed = actions.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis("ts"))
    timed = timed.withWatermark("event_time", delay)
    is_buy = F.col("behavior").contains("buy") & F.col("item_id").isNotNull()
    buys = timed.where(F.when(F.col("event_time").isNotNull(), is_buy).otherwise(F.lit(False)))
    return buys.groupBy(F.window("event_time", size, slide), "item_id").agg(F.count(F.lit(1)).alias("buy_count"))


def rank_closed_windows(counts: DataFrame, n: int = 3) -> DataFrame:
    """Rank one batch of closed windows: top ``n`` items by count, then item id."""
    flat = counts.select(F.col("window.end").alias("window_end"), "item_id", "buy_count")
    ranked = top_n(flat, ["window_end"], [F.desc("buy_count"), F.asc("item_id")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "buy_count")


def start_hot_items(actions: DataFrame, sink_path: str, checkpoint: str, n: int = 3, available_now: bool = False):
    """Start the stream; every closed window's ranking is appended to the Parquet folder ``sink_path``.

    Each batch writes its own folder ``batch_id=<id>`` with overwrite, so a
    batch replayed after a failure replaces its earlier output instead of
    adding to it.
    """
    counts = windowed_buy_counts(actions)

    def write(batch: DataFrame, batch_id: int) -> None:
        rank_closed_windows(batch, n).write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
