"""Keyed values that a stream keeps between micro-batches, as a table with one version per batch.

Each batch writes the new values of the keys it changed to a folder named by its id, and
reads only what batches before it wrote.  So a batch that is replayed after a failure
finds the state it found the first time and writes the same folder again.  Every
``SPAN`` batches all keys are written anew, which bounds how many folders a batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import FIRST_MS

SPAN = 32


def state_before(spark: SparkSession, folder: str, batch_id: int, keys: list[str], schema: str) -> DataFrame:
    """The newest values of every key written by batches before ``batch_id``; none for the first batch.

    ``schema`` names the keys and the values.
    """
    empty = spark.createDataFrame([], schema)
    first = max(0, (batch_id - 1) // SPAN * SPAN)
    versions = [f"{folder}/batch_id={i}" for i in range(first, batch_id)]
    if not versions:
        return empty
    rows = spark.read.schema(f"{schema}, batch_id long").option("basePath", folder).parquet(*versions)
    values = [c for c in empty.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, "_v.*")


def write_state(changed: DataFrame, before: DataFrame, folder: str, batch_id: int, keys: list[str]) -> None:
    """Write the values that ``batch_id`` changed; ``before`` is the state it started from."""
    if batch_id % SPAN == 0:
        changed = changed.unionByName(before.join(changed, keys, "left_anti"))
    changed.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def write_once(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Keep a small table as the batch first saw it: a replay gets the stored rows, not newer ones."""
    from pyspark.errors import AnalysisException

    path = f"{folder}/batch_id={batch_id}"
    try:
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException:  # no such folder yet
        rows.coalesce(1).write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hold_back(rows: DataFrame, ts: str, batch_id: int, folder: str, delay_ms: int, last: bool = False) -> DataFrame:
    """The rows whose turn has come, so that batches see them in the order of their times ``ts`` (epoch ms).

    A row waits until a row timed more than ``delay_ms`` later has arrived; rows that come after their
    turn, or have no time, are left out.  ``last`` lets all waiting rows through.
    """
    spark = rows.sparkSession
    marks = state_before(spark, f"{folder}/marks", batch_id, ["id"], "id int, max_ts long")
    known = marks.first()
    timed = rows.where(F.col(ts).isNotNull())
    if known:
        waiting = spark.read.schema(rows.schema).parquet(f"{folder}/waiting/batch_id={batch_id - 1}")
        timed = timed.where(F.col(ts) >= known["max_ts"] - delay_ms).unionByName(waiting)
    newest = timed.agg(F.max(ts).alias("m")).first()["m"]
    max_ts = max((m for m in (known and known["max_ts"], newest) if m is not None), default=FIRST_MS)
    ready = F.lit(True) if last else F.col(ts) < max_ts - delay_ms
    timed.where(~ready).write.mode("overwrite").parquet(f"{folder}/waiting/batch_id={batch_id}")
    write_state(spark.createDataFrame([(0, max_ts)], "id int, max_ts long"), marks, f"{folder}/marks", batch_id, ["id"])
    return timed.where(ready)
