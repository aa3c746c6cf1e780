"""The event tables of the shop, read with fixed schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading with
a declared schema keeps the plan independent of file footers and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc

SCHEMAS = {
    "user_actions": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "payment_messages": "offset BIGINT, partition INT, timestamp TIMESTAMP, key STRING, value STRING",
    "control_messages": "seq BIGINT, received_at TIMESTAMP, topic STRING, body STRING",
    "sensor_lines": "file_name STRING, line_no INT, line STRING",
    "order_events": "order_id BIGINT, event_type STRING, tx_id STRING, ts_sec BIGINT",
    "receipts": "tx_id STRING, pay_channel STRING, ts_sec BIGINT",
    "session_events": "seq BIGINT, session_key BIGINT, ts BIGINT, type STRING",
    "login_events": "seq BIGINT, user_id STRING, ip STRING, type STRING, ts BIGINT",
    "log_lines": "received_at TIMESTAMP, host STRING, line STRING",
    "text_lines": "file_name STRING, line_no INT, line STRING",
    "shop_orders": "id BIGINT, shop_id BIGINT, ts BIGINT",
    "shops": "shop_id BIGINT, shop_name STRING",
}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than there are task slots.

    A small table stored as one Parquet row group is read by a single task,
    which then also runs all per-row parsing.  Only in that case the rows are
    dealt round-robin over the slots; a large input already has at least as
    many splits as slots and is left alone.  Filters and column pruning still
    reach the scan below the repartition.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table from ``data_dir`` with its declared schema."""
    use_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spread(spark.read.schema(SCHEMAS[name]).parquet(path))
