"""Jobs over the order lifecycle ``order_events`` and provider ``receipts``.

Times are epoch seconds (``ts_sec``).  Event types compare exactly, so
``PAY`` or ``Create`` are not payments or creates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

# A payment is on time when it comes strictly before create + this many seconds.
PAYMENT_DEADLINE_SEC = 60
# A receipt matches a payment when receipt time - payment time lies in this range.
RECEIPT_EARLY_SEC = 3
RECEIPT_LATE_SEC = 5


def order_status(events: DataFrame, deadline_sec: int = PAYMENT_DEADLINE_SEC) -> DataFrame:
    """Classify each order: ``paid``, ``paid_late``, ``timeout`` or ``pay_without_create``.

    Uses each order's earliest ``create`` ``c`` and earliest ``pay`` ``p``:
    ``paid`` if ``c <= p < c + deadline``, ``paid_late`` if ``p >= c +
    deadline``, ``timeout`` with no payment, ``pay_without_create`` when the
    payment has no create or precedes it.  One partial-then-final aggregate,
    so exact repeats and a hot order cost nothing extra.
    """
    counted = events.where(F.col("event_type").isin("create", "pay") & F.col("ts_sec").isNotNull())
    per_order = counted.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts_sec"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts_sec"))).alias("p"),
    )
    c, p = F.col("c"), F.col("p")
    status = (
        F.when(p.isNull(), F.lit("timeout"))
        .when(c.isNull() | (p < c), F.lit("pay_without_create"))
        .when(p < c + F.lit(deadline_sec), F.lit("paid"))
        .otherwise(F.lit("paid_late"))
    )
    return per_order.select(
        "order_id",
        status.alias("status"),
        F.timestamp_seconds(c).alias("create_ts"),
        F.timestamp_seconds(p).alias("pay_ts"),
    )


def order_timeout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-timeout status of every order with a 60-second deadline."""
    return order_status(read_table(spark, data_dir, "order_events"))


ORDER_STATUS_SQL = """
o AS (SELECT order_id,
        min(ts_sec) FILTER (WHERE event_type = 'create') AS c,
        min(ts_sec) FILTER (WHERE event_type = 'pay') AS p
      FROM order_events WHERE event_type IN ('create', 'pay') AND ts_sec IS NOT NULL GROUP BY order_id),
st AS (SELECT order_id,
        CASE WHEN p IS NULL THEN 'timeout' WHEN c IS NULL OR p < c THEN 'pay_without_create'
             WHEN p < c + 60 THEN 'paid' ELSE 'paid_late' END AS status,
        make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
      FROM o)
"""

ORDER_TIMEOUT_REPORT_SQL = "WITH " + ORDER_STATUS_SQL + "SELECT * FROM st"


def status_changes(events: DataFrame, deadline_sec: int = PAYMENT_DEADLINE_SEC) -> DataFrame:
    """Every status an order takes as time goes by, with the moment of the change.

    An order without a payment is timed out at its deadline; a payment after that corrects it to
    ``paid_late``.  The last change of an order is its status in :func:`order_status`.
    """
    orders = order_status(events, deadline_sec)
    deadline = F.col("create_ts") + F.make_interval(secs=F.lit(deadline_sec))
    late = F.col("status").isin("timeout", "paid_late") & (F.col("pay_ts").isNull() | (F.col("pay_ts") > deadline))
    changes = F.array_compact(F.array(
        F.when(late, F.struct(F.lit("timeout").alias("status"), deadline.alias("changed_at"))),
        F.when(F.col("status") != "timeout", F.struct("status", F.col("pay_ts").alias("changed_at"))),
    ))
    return orders.select("order_id", F.inline(changes))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of every order's payment status."""
    return status_changes(read_table(spark, data_dir, "order_events"))


ORDER_STATUS_CHANGES_SQL = "WITH " + ORDER_STATUS_SQL + """
SELECT order_id, 'timeout' AS status, create_ts + INTERVAL 60 SECOND AS changed_at FROM st
WHERE status = 'timeout' OR (status = 'paid_late' AND pay_ts > create_ts + INTERVAL 60 SECOND)
UNION ALL SELECT order_id, status, pay_ts FROM st WHERE status <> 'timeout'
"""


def counted_pays(events: DataFrame) -> DataFrame:
    """Payment rows that can be reconciled: type ``pay``, a transaction id and a time."""
    return events.where(
        (F.col("event_type") == "pay")
        & F.col("tx_id").isNotNull()
        & (F.col("tx_id") != "")
        & F.col("ts_sec").isNotNull()
    )


def receipt_matches(pay_ts: Column, receipt_ts: Column) -> Column:
    d = receipt_ts - pay_ts
    return (d >= -RECEIPT_EARLY_SEC) & (d <= RECEIPT_LATE_SEC)


def receipt_pairs(p: DataFrame, r: DataFrame) -> DataFrame:
    """Every matching ``(tx_id, pay_sec, receipt_sec)`` of distinct pays ``p`` and receipts ``r``.

    ``p`` has ``tx_id, pay_sec`` and ``r`` has ``r_tx, receipt_sec``, each
    without repeated rows.  The join key is the id together with a time
    bucket as wide as the match span: a receipt falls in one bucket and a
    pay reaches at most two, so one busy id is spread over its buckets, and
    a bucket holds at most a few distinct seconds of each side.
    """
    width = RECEIPT_EARLY_SEC + RECEIPT_LATE_SEC + 1
    first = F.floor((F.col("pay_sec") - F.lit(RECEIPT_EARLY_SEC)) / F.lit(width))
    last = F.floor((F.col("pay_sec") + F.lit(RECEIPT_LATE_SEC)) / F.lit(width))
    pb = p.withColumn("_bkt", F.explode(F.sequence(first, last)))
    rb = r.withColumn("_rbkt", F.floor(F.col("receipt_sec") / F.lit(width)))
    cond = (
        (pb["tx_id"] == rb["r_tx"])
        & (pb["_bkt"] == rb["_rbkt"])
        & receipt_matches(pb["pay_sec"], rb["receipt_sec"])
    )
    return pb.join(rb, cond).select("tx_id", "pay_sec", "receipt_sec")


def _distinct_sides(pays: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    p = pays.select("tx_id", F.col("ts_sec").alias("pay_sec")).dropDuplicates()
    r = (
        receipts.where(F.col("ts_sec").isNotNull())
        .select(F.col("tx_id").alias("r_tx"), F.col("ts_sec").alias("receipt_sec"))
        .dropDuplicates()
    )
    return p, r


def reconcile(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match payments to receipts by transaction id within -3 s..+5 s.

    Rows equal in ``(tx_id, ts_sec)`` count once per side.  Every matching
    pair is ``matched`` (:func:`receipt_pairs`); a row of either side that
    matched nothing is ``pay_only`` or ``receipt_only``, found by an anti
    join on ``(tx_id, second)``.  No join is keyed on the id alone, so an
    id shared by a large share of the rows does not gather them in one task.
    """
    p, r = _distinct_sides(pays, receipts)
    pairs = receipt_pairs(p, r)
    matched = pairs.select(
        "tx_id",
        F.lit("matched").alias("status"),
        F.timestamp_seconds("pay_sec").alias("pay_ts"),
        F.timestamp_seconds("receipt_sec").alias("receipt_ts"),
    )
    pay_only = p.join(pairs.select("tx_id", "pay_sec"), ["tx_id", "pay_sec"], "left_anti").select(
        "tx_id",
        F.lit("pay_only").alias("status"),
        F.timestamp_seconds("pay_sec").alias("pay_ts"),
        F.lit(None).cast("timestamp").alias("receipt_ts"),
    )
    seen = pairs.select(F.col("tx_id").alias("r_tx"), "receipt_sec")
    receipt_only = r.join(seen, ["r_tx", "receipt_sec"], "left_anti").select(
        F.col("r_tx").alias("tx_id"),
        F.lit("receipt_only").alias("status"),
        F.lit(None).cast("timestamp").alias("pay_ts"),
        F.timestamp_seconds("receipt_sec").alias("receipt_ts"),
    )
    return matched.unionByName(pay_only).unionByName(receipt_only)


def payment_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments matched to provider receipts, with unmatched rows of both sides."""
    pays = counted_pays(read_table(spark, data_dir, "order_events"))
    return reconcile(pays, read_table(spark, data_dir, "receipts"))


PAYMENT_RECEIPT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT tx_id, ts_sec FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND ts_sec IS NOT NULL),
r AS (SELECT DISTINCT tx_id, ts_sec FROM receipts WHERE ts_sec IS NOT NULL),
m AS (SELECT p.tx_id, p.ts_sec AS ps, r.ts_sec AS rs FROM p JOIN r
      ON p.tx_id = r.tx_id AND r.ts_sec - p.ts_sec BETWEEN -3 AND 5)
SELECT tx_id, 'matched' AS status, make_timestamp(ps * 1000000) AS pay_ts, make_timestamp(rs * 1000000) AS receipt_ts FROM m
UNION ALL
SELECT tx_id, 'pay_only', make_timestamp(ts_sec * 1000000), NULL FROM p
 WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.tx_id = p.tx_id AND m.ps = p.ts_sec)
UNION ALL
SELECT tx_id, 'receipt_only', NULL, make_timestamp(ts_sec * 1000000) FROM r
 WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.tx_id = r.tx_id AND m.rs = r.ts_sec)
"""


def payment_audit(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Order status with whether any of the order's payments was confirmed by a receipt.

    ``receipt_confirmed`` is null for orders with no reconcilable payment.
    """
    status = order_status(events)
    pays = counted_pays(events).select("order_id", "tx_id", F.col("ts_sec").alias("pay_sec"))
    p, r = _distinct_sides(counted_pays(events), receipts)
    confirmed = receipt_pairs(p, r).select("tx_id", "pay_sec").dropDuplicates().withColumn("_hit", F.lit(True))
    flagged = pays.join(confirmed, ["tx_id", "pay_sec"], "left").groupBy("order_id").agg(
        F.max(F.coalesce(F.col("_hit"), F.lit(False))).alias("receipt_confirmed")
    )
    return status.join(flagged, "order_id", "left")


def order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: timeout status and whether a provider receipt confirmed a payment."""
    return payment_audit(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "receipts"))


ORDER_PAYMENT_AUDIT_SQL = "WITH " + ORDER_STATUS_SQL + """,
pp AS (SELECT order_id, tx_id, ts_sec FROM order_events
       WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND ts_sec IS NOT NULL),
r AS (SELECT DISTINCT tx_id, ts_sec FROM receipts WHERE ts_sec IS NOT NULL),
f AS (SELECT pp.order_id, bool_or(r.tx_id IS NOT NULL) AS receipt_confirmed
      FROM pp LEFT JOIN r ON r.tx_id = pp.tx_id AND r.ts_sec - pp.ts_sec BETWEEN -3 AND 5 GROUP BY pp.order_id)
SELECT st.order_id, st.status, st.create_ts, st.pay_ts, f.receipt_confirmed FROM st LEFT JOIN f USING (order_id)
"""


# ------------------------------------------------------ projection, routing

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events with renamed and computed columns."""
    e = read_table(spark, data_dir, "order_events")
    return e.select(
        "order_id",
        F.col("event_type").alias("action"),
        F.timestamp_seconds("ts_sec").alias("event_time"),
        F.coalesce(F.col("event_type") == "pay", F.lit(False)).alias("is_pay"),
    )


PROJECT_COLUMNS_SQL = """
SELECT order_id, event_type AS action, make_timestamp(ts_sec * 1000000) AS event_time,
       coalesce(event_type = 'pay', false) AS is_pay FROM order_events
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events whose type is exactly ``pay``."""
    return read_table(spark, data_dir, "order_events").where(F.col("event_type") == "pay")


FILTER_EQUALS_SQL = "SELECT * FROM order_events WHERE event_type = 'pay'"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events and receipts as one stream of ``(tx_id, ts_sec)``, duplicates kept."""
    pays = read_table(spark, data_dir, "order_events").where(F.col("event_type") == "pay").select("tx_id", "ts_sec")
    receipts = read_table(spark, data_dir, "receipts").select("tx_id", "ts_sec")
    return pays.unionByName(receipts)


UNION_ALL_SQL = """
SELECT tx_id, ts_sec FROM order_events WHERE event_type = 'pay'
UNION ALL
SELECT tx_id, ts_sec FROM receipts
"""


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and receipts mapped separately into one tagged stream."""
    orders = read_table(spark, data_dir, "order_events").select(
        F.lit("order").alias("kind"), "order_id", "event_type", "tx_id", "ts_sec"
    )
    receipts = read_table(spark, data_dir, "receipts").select(
        F.lit("receipt").alias("kind"), "tx_id", "pay_channel", "ts_sec"
    )
    out = orders.unionByName(receipts, allowMissingColumns=True)
    return out.select("kind", "order_id", "event_type", "tx_id", "pay_channel", "ts_sec")


CONNECT_MAP_SQL = """
SELECT 'order' AS kind, order_id, event_type, tx_id, NULL::VARCHAR AS pay_channel, ts_sec FROM order_events
UNION ALL
SELECT 'receipt', NULL::BIGINT, NULL::VARCHAR, tx_id, pay_channel, ts_sec FROM receipts
"""
