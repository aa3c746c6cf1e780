"""Event-sequence patterns over the user behaviour stream ``user_actions``.

Patterns run per ``user_id`` over actions in ``(ts, seq)`` order; rows with
a null user or time take no part.  Behaviours compare exactly: ``pv`` is a
page view, ``cart`` a cart add, ``fav`` a favourite and ``buy`` a purchase.
See :mod:`eventide.operators.patterns` for how patterns become rank joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import (
    _side,
    attach,
    first_after,
    next_rows,
    pattern_frame,
    prefixes,
    within_pairs,
)
from eventide.operators.windows import event_time
from eventide.sources.tables import read_table

KEY = "user_id"
WITHIN_30_MIN = 1_800_000
WITHIN_10_MIN = 600_000


def behaviours() -> dict:
    b = F.col("behavior")
    return {"pv": b == "pv", "buy": b == "buy", "cart": b == "cart", "fav": b == "fav"}


def action_frame(actions: DataFrame) -> DataFrame:
    """Ranked actions: ``ord`` and per-behaviour counts ``n_pv``, ``n_buy``, ``n_cart``, ``n_fav``."""
    return pattern_frame(actions.select("seq", "user_id", "behavior", "ts"), KEY, "ts", "seq", behaviours())


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


# Ranked actions in DuckDB, shared by the SQL below.
FRAME_SQL = """
f AS (SELECT user_id, seq, ts, behavior,
        row_number() OVER w AS ord,
        sum(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) OVER w AS n_pv,
        sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER w AS n_buy,
        sum(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) OVER w AS n_cart,
        sum(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END) OVER w AS n_fav
      FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def not_next_matches(actions: DataFrame) -> DataFrame:
    """Page views whose next action by the same user exists and is not a page view."""
    f = action_frame(actions)
    n = next_rows(f, KEY, ["seq", "is_pv"])
    return n.where(F.col("is_pv") & ~F.col("next_is_pv")).select(
        KEY, F.col("seq").alias("x_seq"), F.col("next_seq")
    )


PATTERN_NOT_NEXT_SQL = "WITH " + FRAME_SQL + """
SELECT a.user_id, a.seq AS x_seq, b.seq AS next_seq FROM f a JOIN f b ON a.user_id = b.user_id AND b.ord = a.ord + 1
WHERE a.behavior = 'pv' AND b.behavior IS DISTINCT FROM 'pv'
"""


def times_matches(actions: DataFrame, times: int = 3) -> DataFrame:
    """Each page view with the same user's next ``times - 1`` page views, other actions skipped."""
    f = action_frame(actions)
    out = f.where("is_pv").select(KEY, "n_pv", F.col("seq").alias("seq1"))
    for k in range(1, times):
        right = _side(f, KEY, f"x{k}", ["n_pv", "seq"], F.col("is_pv"))
        out = attach(out, KEY, F.col("n_pv") + k, right, f"x{k}", "n_pv").withColumnRenamed(
            f"x{k}_seq", f"seq{k + 1}"
        ).drop(f"x{k}_n_pv")
    return out.select(KEY, *[f"seq{i}" for i in range(1, times + 1)])


PATTERN_TIMES_SQL = "WITH " + FRAME_SQL + """,
x AS (SELECT * FROM f WHERE behavior = 'pv')
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2, c.seq AS seq3 FROM x a
JOIN x b ON b.user_id = a.user_id AND b.n_pv = a.n_pv + 1
JOIN x c ON c.user_id = a.user_id AND c.n_pv = a.n_pv + 2
"""


def followed_by_matches(actions: DataFrame) -> DataFrame:
    """Each page view with the first later purchase by the same user."""
    f = action_frame(actions)
    m = first_after(f, f.where("is_pv"), KEY, "buy", ["seq"], "c")
    return m.select(KEY, F.col("seq").alias("x_seq"), "c_seq")


PATTERN_FOLLOWED_BY_SQL = "WITH " + FRAME_SQL + """
SELECT x.user_id, x.seq AS x_seq, c.seq AS c_seq FROM f x JOIN f c
ON c.user_id = x.user_id AND c.behavior = 'buy' AND c.n_buy = x.n_buy + 1 WHERE x.behavior = 'pv'
"""


def next_times_matches(actions: DataFrame) -> DataFrame:
    """A page view directly followed by a purchase, with the user's next purchase after that."""
    f = action_frame(actions)
    n = next_rows(f, KEY, ["seq", "is_buy", "n_buy"]).where(F.col("is_pv") & F.col("next_is_buy"))
    right = _side(f, KEY, "c2", ["n_buy", "seq"], F.col("is_buy"))
    m = attach(n, KEY, F.col("next_n_buy") + 1, right, "c2", "n_buy")
    return m.select(KEY, F.col("seq").alias("x_seq"), F.col("next_seq").alias("c1_seq"), F.col("c2_seq"))


PATTERN_NEXT_TIMES_SQL = "WITH " + FRAME_SQL + """
SELECT x.user_id, x.seq AS x_seq, c1.seq AS c1_seq, c2.seq AS c2_seq FROM f x
JOIN f c1 ON c1.user_id = x.user_id AND c1.ord = x.ord + 1 AND c1.behavior = 'buy'
JOIN f c2 ON c2.user_id = x.user_id AND c2.behavior = 'buy' AND c2.n_buy = c1.n_buy + 1
WHERE x.behavior = 'pv'
"""


def view_then_buy(actions: DataFrame, within_ms: int = WITHIN_10_MIN) -> DataFrame:
    """Every page view paired with every later purchase of the same user within ``within_ms``."""
    actions = actions.where(F.col(KEY).isNotNull() & F.col("ts").isNotNull())
    pv = actions.where(F.col("behavior") == "pv").select(KEY, "seq", "ts")
    buy = actions.where(F.col("behavior") == "buy").select(
        F.col(KEY).alias("b_user"), F.col("seq").alias("b_seq"), F.col("ts").alias("b_ts")
    )
    later = (F.col("b_ts") > F.col("ts")) | ((F.col("b_ts") == F.col("ts")) & (F.col("b_seq") > F.col("seq")))
    pairs = within_pairs(pv, buy, KEY, "b_user", "ts", "b_ts", within_ms, later)
    return pairs.select(
        KEY,
        F.col("seq").alias("pv_seq"),
        F.col("b_seq").alias("buy_seq"),
        event_time("ts").alias("pv_ts"),
        event_time("b_ts").alias("buy_ts"),
    )


def view_then_buy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view with any later purchase by the same user within 10 minutes."""
    return view_then_buy(read_table(spark, data_dir, "user_actions"))


VIEW_THEN_BUY_MATCHES_SQL = """
WITH a AS (SELECT * FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT p.user_id, p.seq AS pv_seq, b.seq AS buy_seq, epoch_ms(p.ts) AS pv_ts, epoch_ms(b.ts) AS buy_ts
FROM a p JOIN a b ON b.user_id = p.user_id AND (b.ts > p.ts OR (b.ts = p.ts AND b.seq > p.seq))
 AND b.ts - p.ts < 600000
WHERE p.behavior = 'pv' AND b.behavior = 'buy'
"""


def repeat_until_matches(actions: DataFrame, within_ms: int = WITHIN_30_MIN) -> DataFrame:
    """Every run of page views (other actions skipped) not crossing a purchase, spanning under ``within_ms``."""
    f = action_frame(actions)
    x = f.where("is_pv").select(KEY, "seq", "ts", "n_pv", "n_buy")
    j = x.select(*[F.col(c).alias(f"j_{c}") for c in x.columns])
    cond = (F.col("j_n_buy") == F.col("n_buy")) & (F.col("j_n_pv") >= F.col("n_pv"))
    pairs = within_pairs(x, j, KEY, f"j_{KEY}", "ts", "j_ts", within_ms, cond)
    runs = prefixes(pairs, [KEY, "seq"], "j_n_pv", ["j_seq"], "run")
    return runs.select(
        KEY,
        F.col("seq").alias("first_seq"),
        F.col("run_last.j_seq").alias("last_seq"),
        F.transform("run", lambda e: e["j_seq"]).alias("seqs"),
    )


PATTERN_REPEAT_UNTIL_SQL = "WITH " + FRAME_SQL + """,
x AS (SELECT * FROM f WHERE behavior = 'pv'),
p AS (SELECT i.user_id, i.seq AS first_seq, j.seq AS last_seq, j.n_pv AS jr FROM x i JOIN x j
      ON j.user_id = i.user_id AND j.n_buy = i.n_buy AND j.n_pv >= i.n_pv AND j.ts - i.ts < 1800000)
SELECT user_id, first_seq, last_seq,
       list(last_seq) OVER (PARTITION BY user_id, first_seq ORDER BY jr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seqs
FROM p
"""


def next_repeat_until_matches(actions: DataFrame, within_ms: int = WITHIN_30_MIN) -> DataFrame:
    """A page view directly followed by a cart add, with each prefix of the cart adds before the next purchase."""
    f = action_frame(actions)
    x = next_rows(f, KEY, ["is_cart", "n_cart", "n_buy"]).where(F.col("is_pv") & F.col("next_is_cart"))
    x = x.select(KEY, "seq", "ts", "next_n_cart", "next_n_buy")
    a = f.where("is_cart").select(
        F.col(KEY).alias("a_user"), F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"),
        F.col("n_cart").alias("a_n_cart"), F.col("n_buy").alias("a_n_buy"),
    )
    cond = (F.col("a_n_buy") == F.col("next_n_buy")) & (F.col("a_n_cart") >= F.col("next_n_cart"))
    pairs = within_pairs(x, a, KEY, "a_user", "ts", "a_ts", within_ms, cond)
    m = prefixes(pairs, [KEY, "seq"], "a_n_cart", ["a_seq"], "adds")
    return m.select(
        KEY,
        F.col("seq").alias("x_seq"),
        F.col("adds_last.a_seq").alias("last_seq"),
        F.transform("adds", lambda e: e["a_seq"]).alias("a_seqs"),
    )


PATTERN_NEXT_REPEAT_UNTIL_SQL = "WITH " + FRAME_SQL + """,
x AS (SELECT a.user_id, a.seq, a.ts, n.n_cart AS nc0, n.n_buy AS nb0 FROM f a
      JOIN f n ON n.user_id = a.user_id AND n.ord = a.ord + 1 AND n.behavior = 'cart' WHERE a.behavior = 'pv'),
p AS (SELECT x.user_id, x.seq AS x_seq, c.seq AS last_seq, c.n_cart AS r FROM x JOIN f c
      ON c.user_id = x.user_id AND c.behavior = 'cart' AND c.n_buy = x.nb0 AND c.n_cart >= x.nc0 AND c.ts < x.ts + 1800000)
SELECT user_id, x_seq, last_seq,
       list(last_seq) OVER (PARTITION BY user_id, x_seq ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_seqs
FROM p
"""


def repeat_between_matches(actions: DataFrame, consecutive: bool = False, within_ms: int = WITHIN_30_MIN) -> DataFrame:
    """A purchase, each prefix of the later cart adds (adjacent ones only with ``consecutive``), then the first favourite after it."""
    f = action_frame(actions)
    c = f.where("is_buy").select(KEY, "seq", "ts", "n_cart")
    adds = first_after(f, f.where("is_cart"), KEY, "fav", ["seq", "ts"], "b", how="left")
    a = adds.select(
        F.col(KEY).alias("a_user"), F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"),
        F.col("n_cart").alias("a_n_cart"), (F.col("ord") - F.col("n_cart")).alias("a_island"),
        "b_seq", "b_ts",
    )
    pairs = within_pairs(c, a, KEY, "a_user", "ts", "a_ts", within_ms, F.col("a_n_cart") > F.col("n_cart"))
    m = prefixes(pairs, [KEY, "seq", "ts"], "a_n_cart", ["a_seq", "a_island", "b_seq", "b_ts"], "adds")
    last = F.col("adds_last")
    ok = last["b_seq"].isNotNull() & (last["b_ts"] - F.col("ts") < within_ms)
    if consecutive:
        ok = ok & (last["a_island"] == F.element_at("adds", 1)["a_island"])
    return m.where(ok).select(
        KEY,
        F.col("seq").alias("c_seq"),
        F.transform("adds", lambda e: e["a_seq"]).alias("a_seqs"),
        last["b_seq"].alias("b_seq"),
    )


def pattern_repeat_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """A purchase, each prefix of the later cart adds, then the first favourite after it, within 30 min."""
    return repeat_between_matches(read_actions(spark, data_dir), consecutive=False)


def pattern_repeat_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`pattern_repeat_between`, with the cart adds adjacent to each other."""
    return repeat_between_matches(read_actions(spark, data_dir), consecutive=True)


def _repeat_between_sql(consecutive: bool) -> str:
    island = " AND a.ord - a.n_cart = a1.ord - a1.n_cart" if consecutive else ""
    return "WITH " + FRAME_SQL + f""",
c AS (SELECT * FROM f WHERE behavior = 'buy'),
a AS (SELECT * FROM f WHERE behavior = 'cart'),
b AS (SELECT * FROM f WHERE behavior = 'fav'),
a1 AS (SELECT c.user_id, c.seq AS c_seq, a.ord, a.n_cart FROM c JOIN a ON a.user_id = c.user_id AND a.n_cart = c.n_cart + 1),
p AS (SELECT c.user_id, c.seq AS c_seq, c.ts AS c_ts, a.seq AS a_seq, a.n_cart AS r, a.n_fav FROM c
      JOIN a1 ON a1.user_id = c.user_id AND a1.c_seq = c.seq
      JOIN a ON a.user_id = c.user_id AND a.n_cart > c.n_cart{island}),
l AS (SELECT *, list(a_seq) OVER (PARTITION BY user_id, c_seq ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_seqs
      FROM p)
SELECT l.user_id, l.c_seq, l.a_seqs, b.seq AS b_seq FROM l
JOIN b ON b.user_id = l.user_id AND b.n_fav = l.n_fav + 1
WHERE b.ts - l.c_ts < 1800000
"""


PATTERN_REPEAT_BETWEEN_SQL = _repeat_between_sql(False)
PATTERN_REPEAT_CONSECUTIVE_SQL = _repeat_between_sql(True)


def pattern_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views whose next action by the same user exists and is not a page view."""
    return not_next_matches(read_actions(spark, data_dir))

def pattern_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with the same user's next ``times - 1`` page views, other actions skipped."""
    return times_matches(read_actions(spark, data_dir))

def pattern_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with the first later purchase by the same user."""
    return followed_by_matches(read_actions(spark, data_dir))

def pattern_next_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page view directly followed by a purchase, with the user's next purchase after that."""
    return next_times_matches(read_actions(spark, data_dir))

def pattern_repeat_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of page views (other actions skipped) not crossing a purchase, spanning under ``within_ms``."""
    return repeat_until_matches(read_actions(spark, data_dir))

def pattern_next_repeat_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page view directly followed by a cart add, with each prefix of the cart adds before the next purchase."""
    return next_repeat_until_matches(read_actions(spark, data_dir))
