"""Text and CSV files as tables or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import csv_record


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``).

    Lines end at ``\\n`` only, so a carriage return inside a line is kept.
    With ``streaming`` the folder is watched and files added later are read
    as they arrive.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").option("wholetext", False).text(path).withColumnRenamed("value", "line")


def read_directory_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file directly in the folder ``path``, with its file's base name.

    Subfolders are not read: only the folder's own files are listed.
    """
    # File names come URL-encoded, but for the plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.option("lineSep", "\n").text(path).select(name.alias("file_name"), F.col("value").alias("line"))


SENSOR_CSV_NAMES = ["device_id", "temperature", "ts"]
SENSOR_CSV_TYPES = ["string", "int", "bigint"]


def read_csv_table(
    spark: SparkSession,
    path: str,
    names: list[str] = SENSOR_CSV_NAMES,
    types: list[str] = SENSOR_CSV_TYPES,
    streaming: bool = False,
) -> DataFrame:
    """CSV files under ``path`` read by position with a fixed schema, in permissive mode.

    Strings are kept as written.  Padded numbers are accepted and malformed ones
    become null instead of failing the row.  Empty lines give no row; missing
    fields are null and extra fields are dropped.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return ingest_csv(lines.where("value <> ''"), "value", names, types)


def ingest_csv(messages: DataFrame, value: str = "value",
               names: list[str] = SENSOR_CSV_NAMES, types: list[str] = SENSOR_CSV_TYPES) -> DataFrame:
    """Turn CSV message values into a typed table by position (batch or streaming)."""
    fields = csv_record(F.col(value), names, types)
    return messages.select(*[fields[n].alias(n) for n in names])
