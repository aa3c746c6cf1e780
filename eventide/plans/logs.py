"""Jobs over application log lines ``log_lines``.

Each line is a JSON object whose string ``content`` carries a request
payload between ``requestParam :`` and ``, response :``; the payload is a
JSON object with the client's fields (:func:`eventide.functions.parsing.with_log_payload`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import LOG_FIELDS, rows_where, with_log_payload
from eventide.sources.tables import read_table

_OUT = [name for _, name in LOG_FIELDS]


def log_records(lines: DataFrame, require_end: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed log records and the lines that do not yield one (rejects)."""
    parsed = with_log_payload(lines, "line", require_end)
    good = rows_where(parsed, "payload_ok", ["received_at", "host", *_OUT])
    bad = rows_where(parsed, ~F.col("payload_ok"), ["received_at", "host", "line"])
    return good, bad


def extract_log_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request payload of every log line as a typed record (rejects in :func:`log_records`)."""
    good, _ = log_records(read_table(spark, data_dir, "log_lines"))
    return good


def _payload_sql(require_end: bool) -> str:
    tail = "substr(content, instr(content, 'requestParam :') + 14)"
    if require_end:
        payload = f"CASE WHEN instr({tail}, ', response :') > 0 THEN substr({tail}, 1, instr({tail}, ', response :') - 1) END"
    else:
        payload = (f"CASE WHEN instr({tail}, ', response :') > 0 THEN substr({tail}, 1, instr({tail}, ', response :') - 1) "
                   f"ELSE {tail} END")
    fields = ",\n".join(
        f"CASE WHEN json_type(payload, '$.{j}') = 'VARCHAR' THEN json_extract_string(payload, '$.{j}') END AS {o}"
        for j, o in LOG_FIELDS
    )
    return f"""
l0 AS (SELECT received_at, host, line FROM log_lines WHERE json_valid(line)),
l1 AS (SELECT received_at, host, CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.content') = 'VARCHAR'
              THEN json_extract_string(line, '$.content') END AS content FROM l0),
l2 AS (SELECT received_at, host, {payload} AS payload FROM l1 WHERE instr(content, 'requestParam :') > 0),
l3 AS (SELECT * FROM l2 WHERE json_valid(payload)),
recs AS (SELECT received_at, host, {fields} FROM l3 WHERE json_type(payload) = 'OBJECT')
"""


EXTRACT_LOG_PAYLOAD_SQL = "WITH " + _payload_sql(False) + """
SELECT timezone('UTC', received_at) AS received_at, host, app_id, app_version, channel_id, uid, device_id,
       device_info, client_ip, rn_state, skin_id FROM recs
"""


def uid_counts(lines: DataFrame, require_end: bool = True) -> DataFrame:
    """Requests per uid; a null uid is its own row.  ``require_end`` leaves out payloads without their end marker."""
    good, _ = log_records(lines, require_end)
    return good.groupBy("uid").agg(F.count(F.lit(1)).alias("cnt"))


def log_uid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log requests per uid over all lines that :func:`extract_log_payload` reads."""
    return uid_counts(read_table(spark, data_dir, "log_lines"), require_end=False)


_UID_COUNTS = "SELECT uid, count(*) AS cnt FROM recs GROUP BY uid"
LOG_UID_COUNTS_SQL = "WITH " + _payload_sql(False) + _UID_COUNTS
COMPLETE_UID_COUNTS_SQL = "WITH " + _payload_sql(True) + _UID_COUNTS


def distinct_uids(lines: DataFrame) -> DataFrame:
    """Exact number of distinct non-null uids in lines with a complete payload."""
    good, _ = log_records(lines, require_end=True)
    return good.agg(F.count_distinct("uid").alias("distinct_uids"))


def distinct_log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct user ids in the log payloads."""
    return distinct_uids(read_table(spark, data_dir, "log_lines"))


DISTINCT_LOG_USERS_SQL = "WITH " + _payload_sql(True) + "SELECT count(DISTINCT uid) AS distinct_uids FROM recs"
