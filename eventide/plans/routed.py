"""Jobs with more than one output: results on one side, rejects, leftovers or alerts on others.

Each job labels its rows in one pass (``..._routes``), writes all outputs
(:mod:`eventide.sinks.outputs`) and returns what a reader of its main output finds there.
When no folder is given, the outputs lie in a fresh one below the session's checkpoint root.
The labelling functions also work on each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import LOG_FIELDS, with_log_payload, with_payment_fields, with_sensor_fields
from eventide.operators.windows import event_time
from eventide.plans.logs import EXTRACT_LOG_PAYLOAD_SQL
from eventide.plans.orders import (
    ORDER_TIMEOUT_REPORT_SQL,
    PAYMENT_RECEIPT_RECONCILIATION_SQL,
    counted_pays,
    order_status,
    reconcile,
)
from eventide.plans.payments import INGEST_PAYMENT_JSON_SQL
from eventide.plans.sensors import ARRIVAL, INGEST_SENSOR_DELIMITED_SQL, ROUTE_OUTPUTS_SQL, route_column
from eventide.session import scratch_path
from eventide.sinks.outputs import OUTPUT, read_outputs, write_outputs
from eventide.sources.tables import read_table


def deliver(rows: DataFrame, folder: str | None, name: str | None = None) -> DataFrame:
    """Write labelled rows and read one output back, or all of them."""
    folder = folder or scratch_path(rows.sparkSession, "outputs")
    write_outputs(rows, folder)
    return read_outputs(rows.sparkSession, folder, rows.schema, name)


def _parsed_or_rejected(parsed: DataFrame, ok: str, keep: list[str], fields: list[str], raw: str) -> DataFrame:
    """Rows that parse, with their fields, to ``main``; the others, as they came, to ``rejects``."""
    good = F.col(ok)
    return parsed.select(
        F.when(good, "main").otherwise("rejects").alias(OUTPUT), *keep,
        *[F.when(good, F.col(f)).alias(f) for f in fields], F.when(~good, F.col(raw)).alias(raw))


def payment_routes(messages: DataFrame) -> DataFrame:
    """Typed payments, and messages that are none with their offset and value."""
    typed = with_payment_fields(messages.select("offset", "value")).withColumn("event_time", event_time("event_ms"))
    return _parsed_or_rejected(typed, "is_payment", ["offset"], ["from_uid", "to_uid", "amount", "rule_id", "event_time"], "value")


def payments_and_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """JSON payment messages as a typed table; other messages go to the rejects."""
    return deliver(payment_routes(read_table(spark, data_dir, "payment_messages")), folder, "main").drop("value")


def reading_routes(lines: DataFrame) -> DataFrame:
    """Typed sensor readings, and lines that are none."""
    return _parsed_or_rejected(with_sensor_fields(lines), "is_reading", ARRIVAL, ["device_id", "temperature", "ts"], "line")


def readings_and_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Sensor lines loaded by position into typed readings; other lines go to the rejects."""
    return deliver(reading_routes(read_table(spark, data_dir, "sensor_lines")), folder, "main").drop("line")


def log_routes(lines: DataFrame) -> DataFrame:
    """Typed log records, and lines that yield none."""
    parsed = with_log_payload(lines, "line", require_end=False)
    return _parsed_or_rejected(parsed, "payload_ok", ["received_at", "host"], [name for _, name in LOG_FIELDS], "line")


def log_records_and_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The request payload of every log line as a typed record; other lines go to the rejects."""
    return deliver(log_routes(read_table(spark, data_dir, "log_lines")), folder, "main").drop("line")


def temperature_routes(lines: DataFrame) -> DataFrame:
    """Every sensor line to ``reject``, ``hot`` or ``normal``."""
    return with_sensor_fields(lines).select(*ARRIVAL, "line", route_column().alias(OUTPUT))


def lines_by_temperature(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each sensor line written to the output for rejects, hot or normal readings; returns where each line went."""
    found = deliver(temperature_routes(read_table(spark, data_dir, "sensor_lines")), folder)
    return found.select(*ARRIVAL, F.col(OUTPUT).alias("route"))


def matches_and_leftovers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Payments matched to provider receipts; unmatched rows of either side go to outputs of their own.

    Returns the rows of all three outputs.
    """
    pays = counted_pays(read_table(spark, data_dir, "order_events"))
    matched = reconcile(pays, read_table(spark, data_dir, "receipts")).withColumnRenamed("status", OUTPUT)
    return deliver(matched, folder).select("tx_id", F.col(OUTPUT).alias("status"), "pay_ts", "receipt_ts")


def orders_and_timeouts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The payment status of every order, each status written to an output of its own; returns all of them."""
    status = order_status(read_table(spark, data_dir, "order_events")).withColumnRenamed("status", OUTPUT)
    return deliver(status, folder).select("order_id", F.col(OUTPUT).alias("status"), "create_ts", "pay_ts")


PAYMENTS_AND_REJECTS_SQL = INGEST_PAYMENT_JSON_SQL
READINGS_AND_REJECTS_SQL = INGEST_SENSOR_DELIMITED_SQL
LOG_RECORDS_AND_REJECTS_SQL = EXTRACT_LOG_PAYLOAD_SQL
LINES_BY_TEMPERATURE_SQL = ROUTE_OUTPUTS_SQL
MATCHES_AND_LEFTOVERS_SQL = PAYMENT_RECEIPT_RECONCILIATION_SQL
ORDERS_AND_TIMEOUTS_SQL = ORDER_TIMEOUT_REPORT_SQL
