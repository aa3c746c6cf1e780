"""File sinks: CSV, and tables whose rows are replaced by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Numbers the upserts into a keyed table.
UPSERT = "_upsert"


def write_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to the CSV folder ``path``: no header, columns in order.

    White space is written as is; a field is quoted only when it needs it.
    """
    (
        df.write.mode("append")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )


def upsert_files(df: DataFrame, path: str, number: int | None = None) -> None:
    """Insert or replace rows by key in the table kept at ``path``; rows of ``df`` must be unique by key.

    The rows are added under a number, the next free one by default, and
    :func:`read_upserted` takes the newest row of each key.  A stream passes
    the id of its batch, so a batch that is replayed leaves the table unchanged.
    """
    if number is None:
        number = _next_number(df.sparkSession, path)
    df.withColumn(UPSERT, F.lit(number).cast("long")).write.mode("append").parquet(path)


def _next_number(spark: SparkSession, path: str) -> int:
    try:
        table = spark.read.parquet(path)
    except AnalysisException:  # no such table yet
        return 0
    newest = table.agg(F.max(UPSERT)).first()[0]
    return 0 if newest is None else newest + 1


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of the table kept at ``path``, one per key; null keys are equal."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != UPSERT]
    values = F.struct(*[c for c in columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, UPSERT).alias("_values")).select(*keys, "_values.*").select(*columns)
