"""Key-value store sinks: hashes and lists.

The writers take a ``client_factory`` that each task calls once to get a
client with ``hset(name, field, value)``, ``lpush(key, value)`` and
``close()``, such as a Redis client.  :class:`DirectoryKeyValueClient` is a
client that records the commands as JSON lines in a shared folder, for
local runs and tests where no store is reachable; :func:`read_hashes` and
:func:`read_lists` replay those commands into the store's content.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import ship_package


class DirectoryKeyValueClient:
    """Records key-value commands in one new JSON-lines file per client under ``root``."""

    def __init__(self, root: str):
        os.makedirs(root, exist_ok=True)
        self._file = open(os.path.join(root, f"part-{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")
        self._n = 0

    def _put(self, **cmd):
        cmd["n"] = self._n
        self._n += 1
        self._file.write(json.dumps(cmd, ensure_ascii=False) + "\n")

    def hset(self, name: str, field: str, value: str) -> None:
        self._put(op="hset", key=name, field=field, value=value)

    def lpush(self, key: str, value: str) -> None:
        self._put(op="lpush", key=key, field=None, value=value)

    def close(self) -> None:
        self._file.close()


def directory_client_factory(root: str) -> Callable[[], DirectoryKeyValueClient]:
    return lambda: DirectoryKeyValueClient(root)


def write_kv_hash(
    df: DataFrame,
    field: str,
    value: str,
    hash_name: str,
    client_factory: Callable,
    order: list[str] | None = None,
) -> None:
    """``HSET hash_name field value`` for every row; the last write per field wins.

    Rows are reduced to the last value per field (by ``order``) before any
    write, so a field is written once per run and a replay writes the same
    value again: the hash ends the same either way.
    """
    last = F.max_by(value, F.struct(*order)) if order else F.max(value)
    latest = df.groupBy(field).agg(last.alias("_v"))

    def send(rows):
        client = client_factory()
        try:
            for r in rows:
                client.hset(hash_name, r[0], r[1])
        finally:
            client.close()

    ship_package(df.sparkSession)
    latest.select(field, "_v").foreachPartition(send)


def write_kv_list(df: DataFrame, key: str, value: str, order: list[str], client_factory: Callable) -> None:
    """``LPUSH key value`` for every row, in ``order`` within each key, so the newest is first.

    Each list is pushed by one task in order (rows are partitioned by key and
    sorted within partitions, never collected).  A retried task may push
    its rows again.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order).select(key, value)

    def send(rows):
        client = client_factory()
        try:
            for r in rows:
                client.lpush(r[0], r[1])
        finally:
            client.close()

    ship_package(df.sparkSession)
    ordered.foreachPartition(send)


COMMAND_SCHEMA = "op STRING, key STRING, field STRING, value STRING, n BIGINT"


def _commands(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COMMAND_SCHEMA).json(root).withColumn("_file", F.col("_metadata.file_name"))


def read_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Content of the hashes recorded under ``root``: ``hash_name, field, value``."""
    c = _commands(spark, root).where(F.col("op") == "hset")
    last = c.groupBy("key", "field").agg(F.max_by("value", F.struct("_file", "n")).alias("value"))
    return last.select(F.col("key").alias("hash_name"), "field", "value")


def read_lists(spark: SparkSession, root: str) -> DataFrame:
    """Content of the lists recorded under ``root``: ``list_key, position, value``, position 0 first."""
    c = _commands(spark, root).where(F.col("op") == "lpush")
    w = Window.partitionBy("key").orderBy(F.desc("_file"), F.desc("n"))
    return c.select(
        F.col("key").alias("list_key"),
        (F.row_number().over(w) - 1).cast("bigint").alias("position"),
        "value",
    )
