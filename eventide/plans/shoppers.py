"""What shoppers do over days: funnels, open carts, baskets, recommendations, returning users and traffic.

All jobs read ``user_actions``.  ``behavior`` is compared exactly, days are UTC days of ``ts``, and
neither arrival order nor repeated deliveries change a result.  Rows timed outside the years 1 to
9999 are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.topn import top_n
from eventide.operators.windows import event_time, in_calendar, tumbling_start_ms
from eventide.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def funnel(actions: DataFrame, steps: dict[str, str], by: str = "category_id") -> DataFrame:
    """Per ``by``, how many users took each step after the one before it.

    ``steps`` maps each result column to its behaviour, in order.  A user's earliest time for a step
    is the earliest one later than the step before.  Only minima are grouped, so a crawler's
    actions are reduced before they are moved.
    """
    timed = actions.where(in_calendar("ts") & F.col("user_id").isNotNull() & F.col(by).isNotNull())
    reached, counts = None, None
    for name, behavior in steps.items():
        rows = timed.where(F.col("behavior") == behavior).select("user_id", by, "ts")
        if reached is not None:
            rows = rows.join(reached.withColumnRenamed("ts", "before"), ["user_id", by]).where("ts > before")
        reached = rows.groupBy("user_id", by).agg(F.min("ts").alias("ts"))
        step = reached.select(by, *[F.lit(int(other == name)).alias(other) for other in steps])
        counts = step if counts is None else counts.union(step)
    return counts.groupBy(by).agg(*[F.sum(name).alias(name) for name in steps])


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many users viewed it, then put something from it in the cart, then bought from it."""
    return funnel(read_table(spark, data_dir, "user_actions"), {"viewers": "pv", "carters": "cart", "buyers": "buy"})


CATEGORY_FUNNEL_SQL = """
WITH a AS (SELECT * FROM user_actions WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, category_id, min(ts) AS t FROM a WHERE behavior = 'pv' GROUP BY ALL),
k AS (SELECT user_id, category_id, min(ts) AS t FROM a JOIN v USING (user_id, category_id) WHERE behavior = 'cart' AND ts > t GROUP BY ALL),
b AS (SELECT user_id, category_id, min(ts) AS t FROM a JOIN k USING (user_id, category_id) WHERE behavior = 'buy' AND ts > t GROUP BY ALL)
SELECT category_id, count(v.t) AS viewers, count(k.t) AS carters, count(b.t) AS buyers
FROM v LEFT JOIN k USING (user_id, category_id) LEFT JOIN b USING (user_id, category_id) GROUP BY category_id
"""


def carts_left_open(actions: DataFrame) -> DataFrame:
    """Items that a user put in the cart and has not bought at that time or later."""
    rows = actions.where(in_calendar("ts") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    latest = rows.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("behavior") == "cart", F.col("ts"))).alias("carted"),
        F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("bought"))
    return latest.where("carted is not null and (bought is null or bought < carted)").select(
        "user_id", "item_id", event_time("carted").alias("carted_at"))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items still in users' carts, for reminders."""
    return carts_left_open(read_table(spark, data_dir, "user_actions"))


OPEN_CARTS_SQL = """
SELECT user_id, item_id, epoch_ms(max(ts) FILTER (WHERE behavior = 'cart')) AS carted_at
FROM user_actions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
HAVING max(ts) FILTER (WHERE behavior = 'cart') > coalesce(max(ts) FILTER (WHERE behavior = 'buy'), -9223372036854775808)
"""


def baskets(actions: DataFrame) -> DataFrame:
    """``user_id``, ``day`` and ``item_id``: the distinct items that each user bought on each day."""
    bought = actions.where((F.col("behavior") == "buy") & in_calendar("ts"))
    return bought.where("user_id is not null and item_id is not null").select(
        "user_id", F.floor(F.col("ts") / DAY_MS).alias("day"), "item_id").distinct()


def basket_partners(bought: DataFrame, n: int = 5) -> DataFrame:
    """Per item the ``n`` others that share the most baskets with it; ties go to the smaller id.

    Two items can share several baskets only if each is in several, so only such items are paired
    with each other throughout.  For any other pair the count is one, and of those an item needs at
    most the ``n`` smallest ids of each basket besides itself.  So a huge basket of items that
    nobody else buys makes a few rows per item, not one per pair.
    """
    key = ["user_id", "day"]
    several = bought.groupBy("item_id").agg((F.count("*") > 1).alias("again"))
    marked = bought.join(several, "item_id")
    other = marked.withColumnRenamed("item_id", "other_item_id").withColumnRenamed("again", "other_again")
    often = marked.where("again").join(other.where("other_again"), key)
    smallest = top_n(other, key, [F.asc("other_item_id")], n + 1, "place").drop("place")
    once = marked.join(smallest, key).where("not (again and other_again)")
    columns = ["item_id", "other_item_id"]
    counts = often.select(*columns).union(once.select(*columns)).where("item_id <> other_item_id").groupBy(*columns).agg(
        F.count("*").alias("baskets"))
    return top_n(counts, ["item_id"], [F.desc("baskets"), F.asc("other_item_id")], n).select(
        "item_id", "rank", "other_item_id", "baskets")


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the five others most often bought by the same user on the same day."""
    return basket_partners(baskets(read_table(spark, data_dir, "user_actions")))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, floor(ts / 86400000) AS day, item_id FROM user_actions
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rank, other_item_id, baskets
FROM p QUALIFY rank <= 5
"""


def recommendations(bought: DataFrame, n: int = 10) -> DataFrame:
    """Per user up to ``n`` items not bought yet, by how many baskets they share with those bought."""
    owned = bought.select("user_id", "item_id").distinct()
    partners = basket_partners(bought).select("item_id", "other_item_id", "baskets")
    scores = owned.join(partners, "item_id").groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(
        F.sum("baskets").alias("score")).join(owned, ["user_id", "item_id"], "left_anti")
    return top_n(scores, ["user_id"], [F.desc("score"), F.asc("item_id")], n).select("user_id", "rank", "item_id", "score")


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer, up to ten items that others often buy together with what they bought."""
    return recommendations(baskets(read_table(spark, data_dir, "user_actions")))


RECOMMENDED_ITEMS_SQL = f"""
WITH t AS ({ITEMS_BOUGHT_TOGETHER_SQL}),
o AS (SELECT DISTINCT user_id, item_id FROM user_actions
      WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, other_item_id AS item_id, sum(baskets) AS score FROM o JOIN t USING (item_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM s ANTI JOIN o USING (user_id, item_id) QUALIFY rank <= 10
"""


def retention(actions: DataFrame) -> DataFrame:
    """Of the users who first came on a day, how many acted so many days later; times up to 0 are unset clocks."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / DAY_MS).cast("int"))
    days = actions.where(in_calendar("ts") & (F.col("ts") > 0) & F.col("user_id").isNotNull()).select(
        "user_id", day.alias("day")).distinct()
    cohorts = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    # All users of a group act on its first day, so the largest count is the size of the group.
    return counts.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("first_day")))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first day came back, by days since then."""
    return retention(read_table(spark, data_dir, "user_actions"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(epoch_ms(ts) AS DATE) AS day FROM user_actions WHERE user_id IS NOT NULL AND ts > 0),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS all_users FROM f GROUP BY first_day)
SELECT first_day, day - first_day AS days_later, count(*) AS users, count(*) / any_value(all_users) AS share
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY ALL
"""


def traffic(actions: DataFrame) -> DataFrame:
    """Views, visitors and buyers per hour, per day and overall, each visitor once in every period.

    Actions are first reduced to one row per user and hour, and only those are counted for the three periods.
    """
    once = actions.where(in_calendar("ts")).select([c for c in actions.columns if c != "seq"]).distinct()
    hourly = once.groupBy("user_id", tumbling_start_ms("ts", HOUR_MS).alias("hour")).agg(
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    periods = F.array(
        F.struct(F.lit("hour").alias("period"), F.col("hour").alias("start")),
        F.struct(F.lit("day").alias("period"), tumbling_start_ms("hour", DAY_MS).alias("start")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("bigint").alias("start")))
    users = hourly.select("user_id", "views", "buys", F.explode(periods).alias("p")).groupBy("p", "user_id").agg(
        F.sum("views").alias("views"), F.sum("buys").alias("buys"))
    return users.groupBy("p").agg(
        F.sum("views").alias("views"), F.count("user_id").alias("visitors"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("buys") > 0)).alias("buyers"),
    ).select("p.period", event_time(F.col("p.start")).alias("period_start"), "views", "visitors", "buyers")


def site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and buyers per hour, per day and overall."""
    return traffic(read_table(spark, data_dir, "user_actions"))


SITE_TRAFFIC_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_actions WHERE ts IS NOT NULL),
p AS (SELECT *, 'hour' AS period, date_trunc('hour', epoch_ms(ts)) AS period_start FROM a
      UNION ALL SELECT *, 'day', date_trunc('day', epoch_ms(ts)) FROM a
      UNION ALL SELECT *, 'all', NULL FROM a)
SELECT period, CAST(period_start AS TIMESTAMP) AS period_start, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM p GROUP BY ALL
"""
