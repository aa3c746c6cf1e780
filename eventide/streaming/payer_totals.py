"""Per-payer totals from the payment topic that survive stops and restarts.

The stream reads the topic, keeps ``(count, sum)`` per payer in the state
store, and writes each micro-batch's changed payers to a table keyed by
payer with an upsert.  Input positions and state live in the checkpoint, so
after a stop the query resumes where it left off; a batch that is replayed
after a failure upserts the same totals again, leaving the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.payments import payer_totals, payments
from eventide.sinks.files import upsert_files
from eventide.sinks.jdbc import write_jdbc_upsert


def payer_totals_query(messages: DataFrame, url: str | None, table: str, checkpoint: str, available_now: bool = True):
    """Start the streaming aggregate over topic ``messages`` into the keyed table ``table``.

    Without a database at ``url``, ``table`` is the folder of a table kept in files; it belongs to one checkpoint.
    """
    totals = payer_totals(payments(messages))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if url:
            write_jdbc_upsert(batch, url, table, ["payer"])
        else:
            upsert_files(batch, table, batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_payer_totals(spark: SparkSession, messages: DataFrame, url: str | None, table: str, checkpoint: str) -> None:
    """Process everything available, then stop; calling it again resumes from the checkpoint."""
    q = payer_totals_query(messages, url, table, checkpoint)
    q.awaitTermination()
    q.stop()
