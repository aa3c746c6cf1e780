"""Run a Python function over Arrow batches and append what it returns as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import ship_package


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def append_columns(
    df: DataFrame,
    inputs: list[str],
    added: str,
    compute: Callable[..., list],
    rows: int | None = None,
) -> DataFrame:
    """Append the columns ``added`` (a DDL schema) to every row of ``df``.

    ``compute`` gets one Arrow array for each name in ``inputs`` and returns
    one list or array for each added column, for at most ``rows`` rows at a
    time, which bounds its memory where it adds much to a row.  Rows are neither moved nor
    dropped.  An input column whose name clashes with an added one (in any
    case) is replaced by it, as ``withColumn`` would do.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.fieldNames()}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    at = [next(i for i, name in enumerate(df.columns) if name.lower() == wanted.lower()) for wanted in inputs]
    schema = StructType([df.schema.fields[i] for i in kept] + new.fields)
    types = [field.type for field in to_arrow_schema(new)]
    names = schema.fieldNames()

    def run(batches):
        parts = batches if rows is None else (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))
        for batch in parts:
            made = compute(*[batch.column(i) for i in at])
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + arrays, names=names)

    return df.mapInArrow(run, schema)
