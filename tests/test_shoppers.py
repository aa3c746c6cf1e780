"""Shopper jobs on made-up rows."""

import random
from collections import Counter

from eventide.plans.shoppers import basket_partners, carts_left_open, funnel, recommendations
from eventide.plans.logins import attack_groups

ACTIONS = "user_id long, category_id int, item_id long, behavior string, ts long"


def test_partners_equal_all_pairs_with_one_large_basket(spark):
    rnd = random.Random(5)
    baskets = {(u, d): {rnd.randint(0, 25) for _ in range(rnd.randint(1, 5))} for u in range(8) for d in range(3)}
    baskets[99, 0] = set(range(10, 90))
    pairs = Counter((a, b) for items in baskets.values() for a in items for b in items if a != b)
    want = set()
    for item in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == item)[:5]
        want |= {(item, k + 1, b, -n) for k, (n, b) in enumerate(best)}
    rows = spark.createDataFrame([(u, d, i) for (u, d), items in baskets.items() for i in items], "user_id long, day long, item_id long")
    got = basket_partners(rows).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    owned = {(r["user_id"], r["item_id"]) for r in rows.collect()}
    assert not owned & {(r["user_id"], r["item_id"]) for r in recommendations(rows).collect()}


def test_steps_count_only_in_order(spark):
    rows = [(1, 7, 1, "cart", 5), (1, 7, 1, "pv", 10), (1, 7, 2, "cart", 20), (1, 7, 2, "buy", 20), (2, 7, 1, "pv", 1),
            (2, 7, 1, "cart", 2), (2, 7, 1, "buy", 3), (3, 8, 1, "buy", 3), (None, 7, 1, "pv", 1), (4, 7, 1, "PV", 1), (5, 9, 1, "pv", 2**62)]
    got = funnel(spark.createDataFrame(rows, ACTIONS), {"viewers": "pv", "carters": "cart", "buyers": "buy"}).collect()
    assert [tuple(r) for r in got] == [(7, 2, 2, 1)]


def test_a_purchase_at_the_same_time_closes_the_cart(spark):
    rows = [(1, 7, 1, "cart", 5), (1, 7, 1, "buy", 5), (1, 7, 2, "buy", 4), (1, 7, 2, "cart", 5), (1, 7, 3, "buy", 5)]
    assert [(r["user_id"], r["item_id"]) for r in carts_left_open(spark.createDataFrame(rows, ACTIONS)).collect()] == [(1, 2)]


def test_accounts_are_grouped_through_others(spark):
    rows = [("b", "1", "fail"), ("c", "1", "fail"), ("c", "2", "fail"), ("a", "2", "fail"), ("d", "3", "fail"), ("e", "3", "success"),
            ("f", None, "fail"), (None, "1", "fail"), ("b", "1", "fail")]
    got = {tuple(r) for r in attack_groups(spark.createDataFrame(rows, "user_id string, ip string, type string")).collect()}
    assert got == {("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 1)}
