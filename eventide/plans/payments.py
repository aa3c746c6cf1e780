"""Jobs over the payment topic ``payment_messages`` and the rule topic ``control_messages``.

A payment is a message whose value is a JSON object with integer
``amount``, ``ruleId``, ``eventTime`` and string ``fromUid``, ``toUid``
(:func:`eventide.functions.parsing.payment_fields`).  Re-sent messages have
new offsets and count again.  Risk rules are versioned: each version is in
force from its arrival until the next version of the same rule id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import group_key, rows_where, rule_fields, with_payment_fields
from eventide.operators.joins import as_of_join, broadcast_if_small, versions
from eventide.operators.ordering import running_aggregate
from eventide.operators.windows import LAST_MS, event_time, in_calendar
from eventide.sources.tables import read_table

# Payer running totals are scanned in buckets of this much event time.
SCAN_BUCKET_MS = 3_600_000

PAYMENTS_SQL = r"""
p0 AS (SELECT "offset" AS off, value FROM payment_messages WHERE json_valid(value)),
p1 AS (SELECT off, value FROM p0 WHERE json_type(value) = 'OBJECT'),
p2 AS (SELECT off,
  CASE WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.amount') AS INTEGER) END AS amount,
  CASE WHEN json_type(value, '$.ruleId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.ruleId') AS INTEGER) END AS rule_id,
  CASE WHEN json_type(value, '$.eventTime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.eventTime') AS BIGINT) END AS event_ms,
  CASE WHEN json_type(value, '$.fromUid') = 'VARCHAR' THEN json_extract_string(value, '$.fromUid') END AS from_uid,
  CASE WHEN json_type(value, '$.toUid') = 'VARCHAR' THEN json_extract_string(value, '$.toUid') END AS to_uid
  FROM p1),
payments AS (SELECT * FROM p2 WHERE amount IS NOT NULL AND rule_id IS NOT NULL AND event_ms IS NOT NULL
             AND from_uid IS NOT NULL AND to_uid IS NOT NULL)
"""

RULES_SQL = r"""
r0 AS (SELECT seq, received_at,
       string_split_regex(trim(body, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '\s+') AS t
       FROM control_messages WHERE topic = 'risk_rules'),
r1 AS (SELECT seq, received_at,
       CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS rule_id,
       t[2] AS key_fields,
       CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS lim,
       CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS window_sec,
       t[5] AS function FROM r0),
rules AS (SELECT * FROM r1 WHERE rule_id IS NOT NULL AND lim IS NOT NULL AND window_sec IS NOT NULL AND function IS NOT NULL),
ver AS (SELECT *, lead(received_at) OVER (PARTITION BY rule_id ORDER BY received_at, seq) AS valid_to FROM rules)
"""

GROUP_KEY_SQL = """(rule_id::VARCHAR || '##' || array_to_string(list_transform(string_split(key_fields, '_'),
  lambda f: CASE f WHEN 'fromUid' THEN from_uid WHEN 'toUid' THEN to_uid ELSE '' END), '_'))"""


def payments(messages: DataFrame) -> DataFrame:
    """Typed payments: ``offset, from_uid, to_uid, amount, rule_id, event_ms, event_time``.

    A payment timed outside the years 1 to 9999 has a null ``event_time``; jobs that go by time leave it out.
    """
    typed = with_payment_fields(messages.select("offset", "value"))
    kept = rows_where(typed, "is_payment", ["offset", "from_uid", "to_uid", "amount", "rule_id", "event_ms"])
    return kept.withColumn("event_time", event_time("event_ms"))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(read_table(spark, data_dir, "payment_messages"))


# ------------------------------------------------------------------ ingest

def ingest_payment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payment messages as a typed table."""
    p = read_payments(spark, data_dir)
    return p.select("offset", "from_uid", "to_uid", "amount", "rule_id", "event_time")


INGEST_PAYMENT_JSON_SQL = "WITH " + PAYMENTS_SQL + """
SELECT off AS "offset", from_uid, to_uid, amount, rule_id, epoch_ms(event_ms) AS event_time FROM payments
"""


# ------------------------------------------------------------------- rules

def rule_table(control: DataFrame) -> DataFrame:
    """Valid risk-rule versions with ``received_at`` and ``valid_to``.

    Malformed rule lines are skipped.  Versions of one rule id are ordered
    by arrival time, then ``seq``.
    """
    parsed = control.where(F.col("topic") == "risk_rules").withColumns(rule_fields("body"))
    rules = rows_where(
        parsed, "is_rule", ["seq", "received_at", "rule_id", "key_fields", "limit", "window_sec", "function"]
    )
    return versions(rules, "rule_id", "received_at", ["received_at", "seq"])


def payment_group_key(rule_id="rule_id", key_fields="key_fields") -> Column:
    """The grouping key a rule names for a payment: ``ruleId##fromUid_toUid``-style."""
    return group_key(F.col(rule_id), F.col(key_fields), {"fromUid": F.col("from_uid"), "toUid": F.col("to_uid")})


def rules_in_force(pays: DataFrame, rules: DataFrame) -> DataFrame:
    """Each payment joined to the rule version in force at its event time, with its group key."""
    joined = as_of_join(pays, rules, "rule_id", pays["event_time"], "received_at")
    return joined.withColumn("group_key", payment_group_key())


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment joined to the current version of its rule, with the rule's group key."""
    rules = rule_table(read_table(spark, data_dir, "control_messages"))
    current = rules.where(F.col("valid_to").isNull()).select("rule_id", "key_fields")
    pays = read_payments(spark, data_dir)
    joined = pays.join(broadcast_if_small(current), "rule_id")
    return joined.select("offset", "rule_id", payment_group_key().alias("group_key"))


RULE_LOOKUP_SQL = "WITH " + PAYMENTS_SQL + "," + RULES_SQL + """,
cur AS (SELECT rule_id, key_fields FROM ver WHERE valid_to IS NULL)
SELECT p.off AS "offset", p.rule_id, """ + GROUP_KEY_SQL.replace("rule_id::", "p.rule_id::") + """ AS group_key
FROM payments p JOIN cur USING (rule_id)
"""


def alert_value(function: str, total: str, count: str) -> Column:
    """Sum for ``sum``, the sum divided by the count truncated toward zero for ``avg``."""
    return (
        F.when(F.col(function) == "sum", F.col(total).cast("bigint"))
        .when(F.col(function) == "avg", F.expr(f"CAST({total} AS BIGINT) div CAST({count} AS BIGINT)"))
    )


def alerts_over_limit(scored: DataFrame) -> DataFrame:
    """The payments whose group's sum or average, from ``_sum`` and ``_cnt``, exceeds their rule's limit."""
    v = alert_value("function", "_sum", "_cnt")
    out = scored.withColumn("value", v).where(F.col("value") > F.col("limit"))
    return out.select("offset", "rule_id", "group_key", "function", "limit", "value", "event_time")


def running_group_totals(keyed: DataFrame) -> DataFrame:
    """Add ``_sum`` and ``_cnt``: each group's amount and number of payments up to and with this one.

    The scan is split into hourly buckets per group, so a hot payer's group is summed by many tasks.
    """
    bucket = F.floor(F.col("event_ms") / SCAN_BUCKET_MS)
    return running_aggregate(
        keyed, ["group_key"], ["event_ms", "offset"], bucket,
        {"_sum": ("sum", F.col("amount").cast("bigint")), "_cnt": ("count", F.lit(1))},
    )


def risk_alerts(pays: DataFrame, rules: DataFrame) -> DataFrame:
    """Payments whose group's running sum or average exceeds the limit of their rule version.

    The running total covers every earlier payment of the group in
    ``(event time, offset)`` order, across rule versions, plus this one.
    """
    return alerts_over_limit(running_group_totals(rules_in_force(pays, rules)))


def payment_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from all-time running sums or averages per rule group, under versioned rules."""
    rules = rule_table(read_table(spark, data_dir, "control_messages"))
    return risk_alerts(read_payments(spark, data_dir), rules)


_KEYED_SQL = "WITH " + PAYMENTS_SQL + "," + RULES_SQL + """,
k AS (SELECT p.off, p.amount, p.event_ms, p.from_uid, p.to_uid, v.rule_id, v.key_fields, v.lim, v.window_sec, v.function
      FROM payments p JOIN ver v ON v.rule_id = p.rule_id AND v.received_at <= epoch_ms(p.event_ms)
      AND (v.valid_to IS NULL OR epoch_ms(p.event_ms) < v.valid_to)),
g AS (SELECT *, """ + GROUP_KEY_SQL + """ AS group_key FROM k)"""

PAYMENT_RISK_ALERTS_SQL = _KEYED_SQL + """,
s AS (SELECT *, sum(amount) OVER w AS total, count(*) OVER w AS cnt FROM g
      WINDOW w AS (PARTITION BY group_key ORDER BY event_ms, off ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT *, CASE WHEN function = 'sum' THEN total::BIGINT
                     WHEN function = 'avg' THEN (CASE WHEN total >= 0 THEN total // cnt ELSE -((-total) // cnt) END)::BIGINT END AS value
      FROM s)
SELECT off AS "offset", rule_id, group_key, function, lim AS "limit", value, epoch_ms(event_ms) AS event_time
FROM v WHERE value > lim
"""


def trailing_risk_alerts(pays: DataFrame, rules: DataFrame) -> DataFrame:
    """Risk alerts over each rule's trailing window of seconds.

    Each payment adds its amount at its event time and withdraws it when
    the window of its own rule version has passed; a withdrawal sorts after
    payments at the same instant, so a payment expiring exactly at another's
    time still counts for it.  One running sum over the signed rows per
    group then gives every payment's window total, with no per-payment
    rescan of history.
    """
    keyed = rules_in_force(pays, rules)
    cols = ["offset", "group_key", "rule_id", "function", "limit", "event_ms", "event_time"]
    # A payment under a rule with a negative window is never in force, not even at its own time.
    counts = F.when(F.col("window_sec") >= 0, 1).otherwise(0)
    amount = F.col("amount").cast("bigint") * counts
    adds = keyed.select(
        *cols, amount.alias("delta"), counts.alias("dcount"),
        F.col("event_ms").alias("at_ms"), F.lit(0).alias("kind"),
    )
    # A window longer than all recorded time never ends, and must not overflow.
    expiry = F.col("event_ms") + F.greatest(F.lit(-1), F.least(F.col("window_sec"), F.lit(LAST_MS // 1000))) * F.lit(1000)
    drops = keyed.select(
        *cols, (-amount).alias("delta"), (-counts).alias("dcount"),
        expiry.alias("at_ms"), F.lit(1).alias("kind"),
    )
    signed = adds.unionByName(drops)
    bucket = F.floor(F.col("at_ms") / SCAN_BUCKET_MS)
    scored = running_aggregate(
        signed, ["group_key"], ["at_ms", "kind", "offset"], bucket,
        {"_sum": ("sum", F.col("delta")), "_cnt": ("sum", F.col("dcount"))},
    )
    scored = scored.withColumn("_cnt", F.nullif(F.col("_cnt"), F.lit(0)))  # no average of nothing
    return alerts_over_limit(scored.where(F.col("kind") == 0))


def rule_alert_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts where sums and averages cover only the rule's trailing window of seconds."""
    rules = rule_table(read_table(spark, data_dir, "control_messages"))
    return trailing_risk_alerts(read_payments(spark, data_dir), rules)


RULE_ALERT_TRAILING_SQL = _KEYED_SQL + """,
s AS (SELECT p.off, p.rule_id, p.group_key, p.function, p.lim, p.event_ms,
             sum(q.amount) AS total, count(*) AS cnt
      FROM g p JOIN g q ON q.group_key = p.group_key
       AND (q.event_ms < p.event_ms OR (q.event_ms = p.event_ms AND q.off <= p.off))
       AND q.event_ms + 1000 * q.window_sec >= p.event_ms
      GROUP BY ALL),
v AS (SELECT *, CASE WHEN function = 'sum' THEN total::BIGINT
                     WHEN function = 'avg' THEN (CASE WHEN total >= 0 THEN total // cnt ELSE -((-total) // cnt) END)::BIGINT END AS value
      FROM s)
SELECT off AS "offset", rule_id, group_key, function, lim AS "limit", value, epoch_ms(event_ms) AS event_time
FROM v WHERE value > lim
"""


# ---------------------------------------------------------- payer totals

def delayed_totals(pays: DataFrame, delay_ms: int = 1_000) -> DataFrame:
    """Per payer, the running total reported ``delay_ms`` after each payment.

    The report at ``t + delay`` includes every payment of the payer up to
    that instant, also those that came after the reported one.  Report rows
    are merged into the payment rows and one running sum per payer answers
    all of them; report rows sort after payments at the same instant.
    """
    base = pays.where(in_calendar("event_ms")).select("offset", F.col("from_uid").alias("payer"), "event_ms", "amount")
    adds = base.select("offset", "payer", F.col("event_ms").alias("at_ms"), F.lit(0).alias("kind"),
                       F.col("amount").cast("bigint").alias("delta"))
    reports = base.select("offset", "payer", (F.col("event_ms") + delay_ms).alias("at_ms"), F.lit(1).alias("kind"),
                          F.lit(0).cast("bigint").alias("delta"))
    both = adds.unionByName(reports)
    bucket = F.floor(F.col("at_ms") / SCAN_BUCKET_MS)
    summed = running_aggregate(both, ["payer"], ["at_ms", "kind", "offset"], bucket, {"total": ("sum", F.col("delta"))})
    out = summed.where(F.col("kind") == 1)
    return out.select("offset", "payer", event_time("at_ms").alias("report_time"), F.col("total").cast("bigint"))


def delayed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer running payment total, reported one second after each payment."""
    return delayed_totals(read_payments(spark, data_dir))


DELAYED_RUNNING_SUM_SQL = "WITH " + PAYMENTS_SQL + """
SELECT p.off AS "offset", p.from_uid AS payer, epoch_ms(p.event_ms + 1000) AS report_time,
       (SELECT sum(q.amount) FROM payments q WHERE q.from_uid = p.from_uid AND q.event_ms <= p.event_ms + 1000)::BIGINT AS total
FROM payments p
"""


def expiring_totals(pays: DataFrame, ttl_ms: int = 5_000) -> DataFrame:
    """Per payer running total that is forgotten after ``ttl_ms`` without a payment.

    A payment starts a new segment when it is the payer's first or comes at
    least ``ttl_ms`` after the previous one; the total runs from the
    segment's start.  Both scans (previous time, then segment base) are
    bucketed per payer.
    """
    base = pays.where(in_calendar("event_ms")).select("offset", F.col("from_uid").alias("payer"), "event_ms", "event_time",
                       F.col("amount").cast("bigint").alias("amount"))
    order = ["event_ms", "offset"]
    bucket = F.floor(F.col("event_ms") / SCAN_BUCKET_MS)
    prev = running_aggregate(base, ["payer"], order, bucket, {"prev_ms": ("max", F.col("event_ms"))}, inclusive=False)
    prev = running_aggregate(prev, ["payer"], order, bucket, {"running": ("sum", F.col("amount"))})
    is_start = F.col("prev_ms").isNull() | (F.col("event_ms") - F.col("prev_ms") >= ttl_ms)
    prev = prev.withColumn("start_base", F.when(is_start, F.col("running") - F.col("amount")))
    based = running_aggregate(prev, ["payer"], order, bucket, {"base": ("last", F.col("start_base"))})
    return based.select("offset", "payer", "event_time", (F.col("running") - F.col("base")).alias("total"))


def running_sum_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer running payment total, forgotten after five seconds without a payment."""
    return expiring_totals(read_payments(spark, data_dir))


RUNNING_SUM_TTL_SQL = "WITH " + PAYMENTS_SQL + """,
o AS (SELECT *, lag(event_ms) OVER (PARTITION BY from_uid ORDER BY event_ms, off) AS prev FROM payments),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 5000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY from_uid ORDER BY event_ms, off ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
      FROM o)
SELECT off AS "offset", from_uid AS payer, epoch_ms(event_ms) AS event_time,
       sum(amount) OVER (PARTITION BY from_uid, seg ORDER BY event_ms, off ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM s
"""


def payer_totals(pays: DataFrame) -> DataFrame:
    """Payment count and amount total per payer."""
    return pays.groupBy(F.col("from_uid").alias("payer")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast("bigint")).alias("total")
    )


def payer_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer payment count and amount total over the whole topic."""
    return payer_totals(read_payments(spark, data_dir))


PAYER_TOTALS_BATCH_SQL = "WITH " + PAYMENTS_SQL + """
SELECT from_uid AS payer, count(*) AS payments, sum(amount)::BIGINT AS total FROM payments GROUP BY from_uid
"""


def daily_settlement(messages: DataFrame) -> DataFrame:
    """Payments, amount and number of payers per merchant and day; a message sent again counts once."""
    once = messages.groupBy("value").agg(F.min("offset").alias("offset"))
    paid = payments(once).where(F.col("event_time").isNotNull())
    payer = F.lower(F.trim("from_uid"))
    per_payer = paid.groupBy(F.col("to_uid").alias("merchant"), F.to_date("event_time").alias("day"), payer.alias("payer")).agg(
        F.count("*").alias("n"), F.sum(F.col("amount").cast("bigint")).alias("amount"))
    return per_payer.groupBy("merchant", "day").agg(
        F.sum("n").alias("payments"), F.sum("amount").alias("total"), F.count("*").alias("payers"))


def merchant_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each merchant received per UTC day."""
    return daily_settlement(read_table(spark, data_dir, "payment_messages"))


MERCHANT_DAILY_SETTLEMENT_SQL = "WITH " + PAYMENTS_SQL.replace(
    'SELECT "offset" AS off, value FROM payment_messages WHERE json_valid(value)',
    'SELECT min("offset") AS off, value FROM payment_messages WHERE json_valid(value) GROUP BY value') + """
SELECT to_uid AS merchant, epoch_ms(event_ms)::DATE AS day, count(*) AS payments, sum(amount)::BIGINT AS total,
       count(DISTINCT lower(trim(from_uid))) AS payers
FROM payments GROUP BY 1, 2
"""


# ----------------------------------------------------------------- metrics

def stream_metrics(pays: DataFrame, newest: int = 500) -> DataFrame:
    """Row count, latest amount, and median and 95th percentile of the newest amounts.

    The newest ``newest`` payments by offset are found with a distributed
    top-k (each task keeps at most ``newest`` rows), and the exact
    percentiles interpolate linearly between neighbours.
    """
    overall = pays.agg(
        F.count(F.lit(1)).alias("payments"),
        F.max_by("amount", "offset").alias("last_amount"),
    )
    recent = pays.select("offset", "amount").orderBy(F.desc("offset")).limit(newest)
    quantiles = recent.agg(
        F.percentile("amount", F.lit(0.5)).alias("p50_last500"),
        F.percentile("amount", F.lit(0.95)).alias("p95_last500"),
    )
    one = F.lit(1).alias("_one")
    return overall.select("*", one).join(quantiles.select("*", one), "_one").drop("_one")


def payment_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count, latest amount and percentiles of the newest 500 amounts."""
    return stream_metrics(read_payments(spark, data_dir))


PAYMENT_STREAM_METRICS_SQL = "WITH " + PAYMENTS_SQL + """,
recent AS (SELECT amount FROM payments ORDER BY off DESC LIMIT 500)
SELECT (SELECT count(*) FROM payments) AS payments,
       (SELECT arg_max(amount, off) FROM payments) AS last_amount,
       (SELECT quantile_cont(amount, 0.5) FROM recent) AS p50_last500,
       (SELECT quantile_cont(amount, 0.95) FROM recent) AS p95_last500
"""


def event_rate(pays: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Number of payments per tumbling event-time window."""
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    counts = pays.where(in_calendar("event_ms")).groupBy(start.alias("ws")).agg(F.count(F.lit(1)).alias("payments"))
    return counts.select(event_time("ws").alias("window_start"), "payments")


def payment_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per one-minute event-time window."""
    return event_rate(read_payments(spark, data_dir))


PAYMENT_RATE_PER_MINUTE_SQL = "WITH " + PAYMENTS_SQL + """
SELECT epoch_ms(event_ms - (event_ms % 60000 + 60000) % 60000) AS window_start, count(*) AS payments
FROM payments GROUP BY 1
"""


# --------------------------------------------------------------- transcode

def csv_field(c: Column) -> Column:
    """A CSV field: quoted, with quotes doubled, only when it holds a comma, quote or line break."""
    needs = c.contains(",") | c.contains('"') | c.contains("\n") | c.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def payment_csv(pays: DataFrame) -> Column:
    """``fromUid,toUid,amount,ruleId,eventTime`` as one CSV line."""
    return F.concat_ws(
        ",",
        csv_field(F.col("from_uid")),
        csv_field(F.col("to_uid")),
        F.col("amount").cast("string"),
        F.col("rule_id").cast("string"),
        F.col("event_ms").cast("string"),
    )


def payment_json_to_csv(pays: DataFrame, rule_id: int = 1) -> DataFrame:
    """Payments of one rule as CSV messages ``(offset, value)`` in topic layout."""
    kept = pays.where(F.col("rule_id") == rule_id)
    return kept.select("offset", payment_csv(kept).alias("value"))


def payment_json_to_csv_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payments of rule 1 re-published as CSV messages."""
    return payment_json_to_csv(read_payments(spark, data_dir))


PAYMENT_JSON_TO_CSV_TOPIC_SQL = "WITH " + PAYMENTS_SQL + r""",
q AS (SELECT off, from_uid AS f, to_uid AS t, amount, rule_id, event_ms FROM payments WHERE rule_id = 1)
SELECT off AS "offset",
  (CASE WHEN regexp_matches(f, '[,"\n\r]') THEN '"' || replace(f, '"', '""') || '"' ELSE f END) || ',' ||
  (CASE WHEN regexp_matches(t, '[,"\n\r]') THEN '"' || replace(t, '"', '""') || '"' ELSE t END) || ',' ||
  amount::VARCHAR || ',' || rule_id::VARCHAR || ',' || event_ms::VARCHAR AS value
FROM q
"""
