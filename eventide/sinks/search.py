"""Search index sink: one document per row, indexed in bulk.

The writer takes a ``client_factory`` that each task calls once to get a
client with ``bulk(index, docs)`` (``docs`` a list of ``(id, source_json)``)
and ``close()``, such as an Elasticsearch bulk helper.  Each task sends its
documents in batches and flushes before it ends; a failed request raises,
which fails the task and so the job.  Documents are keyed by id, so a
replay overwrites them with the same content.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package


class DirectoryIndexClient:
    """Records bulk index requests as JSON lines under ``root``, for local runs and tests."""

    def __init__(self, root: str):
        os.makedirs(root, exist_ok=True)
        self._file = open(os.path.join(root, f"bulk-{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")

    def bulk(self, index: str, docs: list[tuple[str, str]]) -> None:
        for doc_id, source in docs:
            self._file.write(json.dumps({"index": index, "id": doc_id, "source": source}, ensure_ascii=False) + "\n")
        self._file.flush()

    def close(self) -> None:
        self._file.close()


def write_search_index(
    docs: DataFrame, index: str, client_factory: Callable, id_col: str = "doc_id",
    source_col: str = "source", batch_size: int = 500,
) -> None:
    """Index every row of ``docs`` as a document; one id is written once per run."""
    unique = docs.dropDuplicates([id_col]).select(id_col, source_col)

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r[0], r[1]))
                if len(batch) >= batch_size:
                    client.bulk(index, batch)
                    batch = []
            if batch:
                client.bulk(index, batch)
        finally:
            client.close()

    ship_package(docs.sparkSession)
    unique.foreachPartition(send)


def read_index(spark: SparkSession, root: str, index: str) -> DataFrame:
    """Documents recorded under ``root`` for ``index``: one row per id."""
    reqs = spark.read.schema("index STRING, id STRING, source STRING").json(root)
    docs = reqs.where(F.col("index") == index)
    return docs.groupBy("id").agg(F.max("source").alias("source")).select(F.col("id").alias("doc_id"), "source")
