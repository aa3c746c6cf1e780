"""Jobs over login attempts ``login_events`` and the date-format config topic.

Per ``user_id`` (exact text), attempts are ordered by ``(ts, seq)``; rows
with a null user or time take no part.  Only the type ``fail`` is a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import rows_where, with_json_fields
from eventide.operators.graph import connected_components
from eventide.operators.joins import as_of_join, versions
from eventide.operators.ordering import running_aggregate
from eventide.operators.patterns import next_rows, pattern_frame
from eventide.operators.windows import event_time, in_calendar
from eventide.sources.tables import read_table

KEY = "user_id"
SCAN_BUCKET_MS = 3_600_000


def failure_pairs(logins: DataFrame, within_ms: int = 1_000) -> DataFrame:
    """Two adjacent failures of one user less than ``within_ms`` apart; overlapping pairs all count."""
    frame = pattern_frame(logins, KEY, "ts", "seq", {"fail": F.col("type") == "fail"})
    n = next_rows(frame, KEY, ["seq", "ip", "ts", "type", "is_fail"])
    return n.where(F.col("is_fail") & F.col("next_is_fail") & (F.col("next_ts") - F.col("ts") < within_ms))


def warnings_of(pairs: DataFrame) -> DataFrame:
    """One warning per pair of failures, timed by the second one."""
    return pairs.select(
        KEY,
        F.col("seq").alias("first_seq"),
        F.col("next_seq").alias("second_seq"),
        F.col("ip").alias("first_ip"),
        F.col("next_ip").alias("second_ip"),
        event_time("next_ts").alias("warn_ts"),
    )


def failed_login_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warning per pair of successive failed logins of a user within one second."""
    return warnings_of(failure_pairs(read_table(spark, data_dir, "login_events")))


LOGIN_FRAME_SQL = """
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS ord
      FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq, a.ip AS first_ip, b.ip AS second_ip,
             a.type AS first_type, b.ts AS second_ts
      FROM f a JOIN f b ON b.user_id = a.user_id AND b.ord = a.ord + 1
      WHERE a.type = 'fail' AND b.type = 'fail' AND b.ts - a.ts < 1000)
"""

FAILED_LOGIN_WARNINGS_SQL = "WITH " + LOGIN_FRAME_SQL + """
SELECT user_id, first_seq, second_seq, first_ip, second_ip, epoch_ms(second_ts) AS warn_ts FROM m
"""


def match_stages(pairs: DataFrame) -> DataFrame:
    """A match as named stages: ``begin`` and ``next``, each a list of the rows it holds."""
    begin = F.array(F.struct(F.col(KEY).alias("user_id"), "type", "ip", "seq", "ts"))
    nxt = F.array(F.struct(F.col(KEY).alias("user_id"), F.col("next_type").alias("type"),
                           F.col("next_ip").alias("ip"), F.col("next_seq").alias("seq"), F.col("next_ts").alias("ts")))
    return pairs.select(F.create_map(F.lit("begin"), begin, F.lit("next"), nxt).alias("stages"))


def takeovers(logins: DataFrame, within_ms: int = 1_000) -> DataFrame:
    """Successful logins right after failures of which two neighbours lie less than ``within_ms`` apart.

    Attempts are numbered by how many attempts other than failures came before them; so a
    login shares its number with the failures directly before it.
    """
    rows = logins.where(in_calendar("ts") & F.col("user_id").isNotNull()).withColumn("failed", F.coalesce(F.col("type") == "fail", F.lit(False)))
    bucket, order = F.floor(F.col("ts") / SCAN_BUCKET_MS), ["ts", "seq"]
    rows = running_aggregate(rows, [KEY], order, bucket, {
        "run": ("sum", (~F.col("failed")).cast("bigint")), "before": ("last", F.struct("ts", "failed"))}, inclusive=False)
    close = F.col("failed") & F.col("before.failed") & (F.col("ts") - F.col("before.ts") < within_ms)
    login = F.when(~F.col("failed"), F.struct("seq", "ip", "ts", "type"))
    runs = rows.groupBy(KEY, "run").agg(
        F.max(login).alias("login"), F.count_if("failed").alias("failures"), F.min(F.when(F.col("failed"), F.col("ts"))).alias("first_ts"),
        F.count_distinct(F.when(F.col("failed"), F.col("ip"))).alias("fail_ips"), F.max(close).alias("burst"))
    return runs.where((F.col("login.type") == "success") & F.col("burst")).select(
        "login.seq", KEY, "login.ip", event_time("login.ts").alias("login_ts"), "failures",
        event_time("first_ts").alias("first_fail_ts"), "fail_ips")


def suspected_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins that directly follow a burst of failed attempts on the same account."""
    return takeovers(read_table(spark, data_dir, "login_events"))


SUSPECTED_TAKEOVERS_SQL = """
WITH a AS (SELECT *, type IS NOT DISTINCT FROM 'fail' AS f FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, lag(ts) OVER w AS pts, lag(f) OVER w AS pf,
             coalesce(sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
r AS (SELECT user_id, run, count(*) AS failures, min(ts) AS first_ts, count(DISTINCT ip) AS fail_ips,
             bool_or(coalesce(pf AND ts - pts < 1000, false)) AS burst FROM b WHERE f GROUP BY user_id, run)
SELECT b.seq, b.user_id, b.ip, epoch_ms(b.ts) AS login_ts, failures, epoch_ms(first_ts) AS first_fail_ts, fail_ips
FROM b JOIN r ON r.user_id = b.user_id AND r.run = b.run WHERE b.type = 'success' AND r.burst
"""


def login_warning(stages: DataFrame) -> DataFrame:
    """A warning record from the first row of a match's ``begin`` stage."""
    first = F.element_at(F.element_at("stages", F.lit("begin")), 1)
    return stages.select(first["user_id"].alias("user_id"), first["type"].alias("type"), first["ip"].alias("ip"))


def pattern_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login warnings built from the named stages of each failed-login match."""
    return login_warning(match_stages(failure_pairs(read_table(spark, data_dir, "login_events"))))


PATTERN_SELECT_SQL = "WITH " + LOGIN_FRAME_SQL + "SELECT user_id, first_type AS type, first_ip AS ip FROM m"


def date_configs(control: DataFrame, key: int = 1) -> DataFrame:
    """Date-format configs for ``key`` as versions ``(received_at, valid_to, pattern)``.

    A config is a JSON object with an integer ``key`` and a string
    ``pattern``; other messages are ignored.
    """
    messages = control.where(F.col("topic") == "date_format").select("seq", "received_at", "body")
    fields = [("key", "cfg_key", "BIGINT", "bigint"), ("pattern", "pattern", "STRING", "string")]
    parsed = with_json_fields(messages, "body", fields, "_cfg")
    ours = F.col("_cfg_object") & (F.col("cfg_key") == key) & F.col("pattern").isNotNull()
    cfg = rows_where(parsed, ours, ["seq", "received_at", "cfg_key", "pattern"])
    return versions(cfg, "cfg_key", "received_at", ["received_at", "seq"])


def format_times(logins: DataFrame, configs: DataFrame, key: int = 1) -> DataFrame:
    """Each login time rendered with the pattern of the config in force at that time."""
    timed = logins.where(F.col("ts").isNotNull()).withColumn("login_time", event_time("ts")).withColumn(
        "cfg_key", F.lit(key).cast("bigint")
    )
    table = configs.select("cfg_key", "received_at", "valid_to", "pattern")
    # every login shares the one config key, so a hash join would compare each
    # login with every version; the ordered scan finds the version in one pass
    joined = as_of_join(timed, table, "cfg_key", timed["login_time"], "received_at", method="scan")
    return joined.select("seq", "pattern", _formatted(F.col("login_time"), "pattern").alias("formatted"))


def _formatted(time: Column, pattern: str) -> Column:
    """``time`` by a pattern in which only letters and quotes have a meaning.

    The formatter also reads brackets, braces and ``#``; private characters stand in for them.
    """
    reserved, stand_ins = "[]{}#", "\ue000\ue001\ue002\ue003\ue004"
    return F.translate(F.call_function("date_format", time, F.translate(pattern, reserved, stand_ins)), stand_ins, reserved)


def formatted_login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login times formatted with the latest key-1 date pattern from the config topic."""
    configs = date_configs(read_table(spark, data_dir, "control_messages"))
    return format_times(read_table(spark, data_dir, "login_events"), configs)


# Pattern letters the configs use are substituted one by one with DuckDB's strftime.
FORMATTED_LOGIN_TIMES_SQL = """
WITH c0 AS (SELECT seq, received_at, body FROM control_messages WHERE topic = 'date_format' AND json_valid(body)),
c1 AS (SELECT seq, received_at, json_extract_string(body, '$.pattern') AS pattern FROM c0
       WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.key') IN ('BIGINT', 'UBIGINT')
       AND json_extract_string(body, '$.key') = '1' AND json_type(body, '$.pattern') = 'VARCHAR'),
v AS (SELECT *, lead(received_at) OVER (ORDER BY received_at, seq) AS valid_to FROM c1),
l AS (SELECT seq, epoch_ms(ts) AS t FROM login_events WHERE ts IS NOT NULL)
SELECT l.seq, v.pattern,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(v.pattern,
    '''T''', 'T'), 'yyyy', strftime(l.t, '%Y')), 'MM', strftime(l.t, '%m')), 'dd', strftime(l.t, '%d')),
    'HH', strftime(l.t, '%H')), 'mm', strftime(l.t, '%M')), 'SSS', strftime(l.t, '%g')), 'ss', strftime(l.t, '%S')),
    'EEE', strftime(l.t, '%a')) AS formatted
FROM l JOIN v ON v.received_at <= l.t AND (v.valid_to IS NULL OR l.t < v.valid_to)
"""


def attack_groups(logins: DataFrame) -> DataFrame:
    """Accounts connected by addresses that their failed logins share, directly or through other accounts.

    Each address links its accounts to the smallest of them, so an address that attacks very many
    accounts makes one link for each, not one per pair.  Rows without an account or an address take no part.
    """
    failed = logins.where("type = 'fail' and user_id is not null and ip is not null").select("user_id", "ip").distinct()
    hubs = failed.groupBy("ip").agg(F.min("user_id").alias("hub"))
    found = connected_components(failed.join(hubs, "ip"), "user_id", "hub").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    accounts = found.groupBy("group_id").agg(F.count("*").alias("accounts"))
    addresses = hubs.join(found, hubs["hub"] == found["user_id"]).groupBy("group_id").agg(F.count("*").alias("addresses"))
    return found.join(accounts.join(addresses, "group_id"), "group_id").select("user_id", "group_id", "accounts", "addresses")


def login_attack_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack campaigns: groups of accounts whose failed logins came from shared addresses."""
    return attack_groups(read_table(spark, data_dir, "login_events"))


LOGIN_ATTACK_GROUPS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT user_id, ip FROM login_events WHERE type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL),
r AS (SELECT user_id, user_id AS seen FROM f
      UNION SELECT r.user_id, y.user_id FROM r JOIN f x ON x.user_id = r.seen JOIN f y ON y.ip = x.ip),
g AS (SELECT user_id, min(seen) AS group_id FROM r GROUP BY user_id)
SELECT g.user_id, g.group_id, n.accounts, n.addresses FROM g JOIN (
    SELECT group_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses FROM g JOIN f USING (user_id) GROUP BY group_id
) n USING (group_id)
"""
