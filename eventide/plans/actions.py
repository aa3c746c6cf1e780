"""Jobs over the user behaviour stream ``user_actions``.

Arrival order is ``seq``.  Event time is ``ts`` in epoch ms.  The stream is
disordered, so time-window jobs take a bounded-disorder watermark at each
row's arrival (see :func:`eventide.operators.ordering.arrival_watermark`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import arrival_watermark, block_width, position_blocks, running_aggregate
from eventide.operators.topn import top_n
from eventide.operators.windows import (
    accepted_by_watermark,
    event_time,
    in_calendar,
    late_status,
    with_sliding_windows,
    with_tumbling_window,
)
from eventide.sources.tables import read_table

# Users' visits are scanned in buckets of this much event time.
VISIT_BUCKET_MS = 3_600_000


def _with_watermark(actions: DataFrame, delay_ms: int, prior_max_ts: int | None = None) -> DataFrame:
    width = block_width(actions, "seq")
    out = arrival_watermark(actions, "ts", ["seq"], position_blocks("seq", width), delay_ms)
    if prior_max_ts is not None:
        # rows seen before this input (earlier micro-batches) also move the watermark
        out = out.withColumn("wm", F.greatest(F.col("wm"), F.lit(prior_max_ts - delay_ms)))
    return out


def sliding_buy_counts(
    actions: DataFrame,
    size_ms: int = 3_600_000,
    slide_ms: int = 300_000,
    delay_ms: int = 10_000,
) -> DataFrame:
    """Buys per item and sliding window, as each window closes.

    A buy is a row whose behaviour contains ``buy`` (case-sensitive).  Every
    row with an event time moves the watermark; a buy counts in a window only
    if the window had not closed when the buy arrived.  The count is a
    partial aggregate before the shuffle on ``(window_end_ms, item_id)``.
    """
    # every row moves the watermark, so all rows are scanned; only a flag of
    # whether the row is a buy travels with them through the arrival-order shuffle
    is_buy = F.coalesce(F.col("behavior").contains("buy") & F.col("item_id").isNotNull(), F.lit(False))
    timed = actions.select("seq", "ts", "item_id", is_buy.alias("is_buy")).where(F.col("ts").isNotNull())
    timed = _with_watermark(timed, delay_ms)
    buys = timed.where("is_buy")
    windows = with_sliding_windows(buys, "ts", size_ms, slide_ms)
    kept = windows.where(accepted_by_watermark("wm", "window_end_ms"))
    return kept.groupBy("window_end_ms", "item_id").agg(F.count(F.lit(1)).alias("buy_count"))


def hot_items(
    actions: DataFrame,
    size_ms: int = 3_600_000,
    slide_ms: int = 300_000,
    delay_ms: int = 10_000,
    n: int = 3,
) -> DataFrame:
    """Top ``n`` bought items per sliding window, as each window closes.

    Items are ranked by buy count, then item id, over the counts of
    :func:`sliding_buy_counts`.
    """
    counts = sliding_buy_counts(actions, size_ms, slide_ms, delay_ms)
    ranked = top_n(counts, ["window_end_ms"], [F.desc("buy_count"), F.asc("item_id")], n)
    return ranked.select(
        event_time("window_end_ms").alias("window_end"),
        F.col("rank").cast("int"),
        "item_id",
        "buy_count",
    )


def hot_items_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three most-bought items per hour, sliding every five minutes."""
    return hot_items(read_table(spark, data_dir, "user_actions"))


HOT_ITEMS_TOP3_SQL = """
WITH a AS (SELECT seq, ts, item_id, behavior FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM a),
b AS (SELECT w.*, (ts // 300000 + r.n) * 300000 AS wend
      FROM w, range(1, 13) r(n)
      WHERE contains(behavior, 'buy') AND item_id IS NOT NULL),
k AS (SELECT wend, item_id, count(*) AS c FROM b WHERE wm IS NULL OR wm < wend - 1 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY c DESC, item_id) AS rk FROM k)
SELECT epoch_ms(wend) AS window_end, rk::INTEGER AS rank, item_id, c AS buy_count FROM r WHERE rk <= 3
"""


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys per item over each sliding hour, sliding every five minutes, as each window closes."""
    counts = sliding_buy_counts(read_table(spark, data_dir, "user_actions"))
    return counts.select(
        event_time(F.col("window_end_ms") - F.lit(3_600_000)).alias("window_start"),
        event_time("window_end_ms").alias("window_end"),
        "item_id",
        "buy_count",
    )


SLIDING_ITEM_COUNTS_SQL = """
WITH a AS (SELECT seq, ts, item_id, behavior FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM a),
b AS (SELECT w.*, (ts // 300000 + r.n) * 300000 AS wend
      FROM w, range(1, 13) r(n)
      WHERE contains(behavior, 'buy') AND item_id IS NOT NULL)
SELECT epoch_ms(wend - 3600000) AS window_start, epoch_ms(wend) AS window_end, item_id, count(*) AS buy_count
FROM b WHERE wm IS NULL OR wm < wend - 1 GROUP BY wend, item_id
"""


def label_lateness(
    actions: DataFrame,
    size_ms: int = 5_000,
    delay_ms: int = 10,
    lateness_ms: int = 5_000,
    prior_max_ts: int | None = None,
) -> DataFrame:
    """Label each row ``on_time``, ``late_accepted`` or ``too_late`` for its tumbling window.

    ``prior_max_ts`` is the largest event time of rows that arrived before
    ``actions`` (for a micro-batch: all earlier batches).
    """
    timed = _with_watermark(actions, delay_ms, prior_max_ts)
    timed = with_tumbling_window(timed, "ts", size_ms)
    return timed.withColumn("status", late_status("wm", "window_end_ms", lateness_ms))


def late_action_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with a time, labelled by lateness for its five-second window."""
    actions = read_table(spark, data_dir, "user_actions").select("seq", "ts").where(F.col("ts").isNotNull())
    labelled = label_lateness(actions)
    return labelled.select("seq", event_time("window_end_ms").alias("window_end"), "status")


LATE_ACTION_ROUTING_SQL = """
WITH a AS (SELECT seq, ts FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
             ts - (ts % 5000 + 5000) % 5000 + 5000 AS wend FROM a)
SELECT seq, epoch_ms(wend) AS window_end,
       CASE WHEN wm IS NULL OR wm < wend - 1 THEN 'on_time'
            WHEN wm < wend - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM w
"""


def late_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user and five-second window, counting rows accepted within 5 s of lateness.

    This is the final value of a window that is re-emitted for each late row
    it still accepts; rows that are too late go to the late-data output.
    """
    actions = (
        read_table(spark, data_dir, "user_actions")
        .select("seq", "ts", "user_id")
        .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    )
    labelled = label_lateness(actions)
    accepted = labelled.where(F.col("status") != "too_late")
    counts = accepted.groupBy("user_id", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("user_id", event_time("window_end_ms").alias("window_end"), "cnt")


LATE_WINDOW_COUNTS_SQL = """
WITH a AS (SELECT seq, ts, user_id FROM user_actions WHERE ts IS NOT NULL AND user_id IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
             ts - (ts % 5000 + 5000) % 5000 + 5000 AS wend FROM a)
SELECT user_id, epoch_ms(wend) AS window_end, count(*) AS cnt
FROM w WHERE wm IS NULL OR wm < wend - 1 + 5000
GROUP BY user_id, wend
"""


def late_action_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actions that come too late for their five-second window, with all their columns."""
    actions = read_table(spark, data_dir, "user_actions").where(F.col("ts").isNotNull())
    return label_lateness(actions).where(F.col("status") == "too_late").select(*actions.columns)


LATE_ACTION_SIDE_OUTPUT_SQL = """
WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
                  ts - (ts % 5000 + 5000) % 5000 + 5000 AS wend FROM user_actions WHERE ts IS NOT NULL)
SELECT seq, user_id, item_id, category_id, behavior, ts FROM w WHERE wm >= wend - 1 + 5000
"""


def window_updates(labelled: DataFrame) -> DataFrame:
    """Every count a window emits per user: one as it closes, then one more for each late row it accepts.

    ``labelled`` comes from :func:`label_lateness`.  ``late_seq`` is the late row that caused the emission.
    """
    window = Window.partitionBy("user_id", "window_end_ms")
    is_late = F.col("status") == "late_accepted"
    # Rows on time come first, and the first of them stands for the emission at the close.
    ordered = window.orderBy(is_late, "seq")
    rows = labelled.where(F.col("status") != "too_late").select(
        "user_id", "window_end_ms", is_late.alias("is_late"), "seq",
        F.row_number().over(ordered).alias("place"), F.count_if(~is_late).over(window).alias("on_time"))
    emitted = rows.where(F.col("is_late") | (F.col("place") == 1))
    return emitted.select(
        "user_id", event_time("window_end_ms").alias("window_end"),
        F.when(F.col("is_late"), F.col("place")).otherwise(F.col("on_time")).cast("bigint").alias("cnt"),
        F.when(F.col("is_late"), F.col("seq")).alias("late_seq"))


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per user and five-second window, with a corrected count for each late row accepted."""
    actions = read_table(spark, data_dir, "user_actions").select("seq", "ts", "user_id").where("ts is not null and user_id is not null")
    return window_updates(label_lateness(actions))


LATE_WINDOW_UPDATES_SQL = """
WITH a AS (SELECT seq, ts, user_id FROM user_actions WHERE ts IS NOT NULL AND user_id IS NOT NULL),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
             ts - (ts % 5000 + 5000) % 5000 + 5000 AS wend FROM a),
c AS (SELECT user_id, wend, count(*) AS cnt FROM w WHERE wm IS NULL OR wm < wend - 1 GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id, wend ORDER BY seq) AS k FROM w WHERE wm >= wend - 1 AND wm < wend - 1 + 5000)
SELECT user_id, epoch_ms(wend) AS window_end, cnt, CAST(NULL AS BIGINT) AS late_seq FROM c
UNION ALL
SELECT l.user_id, epoch_ms(l.wend), coalesce(c.cnt, 0) + k, l.seq FROM l LEFT JOIN c ON c.user_id = l.user_id AND c.wend = l.wend
"""


def visits(actions: DataFrame, pause_ms: int = 1_800_000) -> DataFrame:
    """Each user's actions in visits, a new one after every pause longer than ``pause_ms``.

    Repeated deliveries of an action count once.  Both scans go by hourly buckets per user, so a
    crawler's actions are spread over many tasks.
    """
    columns = [c for c in actions.columns if c != "seq"]
    timed = actions.where(in_calendar("ts") & F.col("user_id").isNotNull())
    rows = timed.groupBy(*columns).agg(F.min("seq").alias("seq"))
    bucket, order = F.floor(F.col("ts") / VISIT_BUCKET_MS), ["ts", "seq"]
    rows = running_aggregate(rows, ["user_id"], order, bucket, {"before": ("max", F.col("ts"))}, inclusive=False)
    begins = F.col("before").isNull() | (F.col("ts") - F.col("before") > pause_ms)
    rows = running_aggregate(rows, ["user_id"], order, bucket, {"visit": ("sum", begins.cast("bigint"))})
    # Items are counted once per visit before the visits are summed up, so no task holds a crawler's whole visit.
    items = rows.groupBy("user_id", "visit", "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
        *[F.count_if(F.col("behavior") == b).alias(b) for b in ("pv", "cart", "buy")])
    return items.groupBy("user_id", "visit").agg(
        event_time(F.min("first")).alias("visit_start"), event_time(F.max("last")).alias("visit_end"), F.sum("n").alias("actions"),
        F.sum("pv").alias("views"), F.sum("cart").alias("carts"), F.sum("buy").alias("buys"), F.count("item_id").alias("items")).drop("visit")


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user did in each visit, visits being parted by more than 30 minutes."""
    return visits(read_table(spark, data_dir, "user_actions"))


VISIT_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM a),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM b)
SELECT user_id, epoch_ms(min(ts)) AS visit_start, epoch_ms(max(ts)) AS visit_end, count(*) AS actions,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM v GROUP BY user_id, visit
"""


def replicate(df: DataFrame, n: int, copy: str = "copy") -> DataFrame:
    """Emit every row ``n`` times, numbered 1..n in ``copy``; expands in place, no shuffle."""
    return df.withColumn(copy, F.explode(F.sequence(F.lit(1), F.lit(n))))


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user action ten times, numbered, to amplify load downstream."""
    actions = read_table(spark, data_dir, "user_actions")
    out = replicate(actions, 10)
    return out.select("seq", "copy", "user_id", "item_id", "category_id", "behavior", "ts")


REPLICATE_ROWS_SQL = """
SELECT seq, r.copy::INTEGER AS copy, user_id, item_id, category_id, behavior, ts
FROM user_actions, range(1, 11) r(copy)
"""
