"""Several outputs from one pass over the rows: a main output and its side outputs.

A column names each row's output.  All rows of a batch are written by one job, which
commits the files of all outputs together, to ``<folder>/batch_id=<id>/output=<name>``.
A batch written again replaces its folder, so a replay after a failure doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT = "output"


def write_outputs(rows: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Write each row of a batch to the output that its column ``output`` names."""
    rows.write.mode("overwrite").partitionBy(OUTPUT).parquet(f"{folder}/batch_id={batch_id}")


def read_outputs(spark: SparkSession, folder: str, schema: StructType, name: str | None = None) -> DataFrame:
    """All rows written to the output ``name``, or to any, with the columns of ``schema``."""
    found = spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*schema.fieldNames())
    return found if name is None else found.where(F.col(OUTPUT) == name).drop(OUTPUT)


def start_outputs(rows: DataFrame, route: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str, available_now: bool = True):
    """Start a stream that routes each micro-batch; ``route`` adds the column ``output`` to its rows."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_outputs(route(batch), folder, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
