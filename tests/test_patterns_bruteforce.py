"""Sequence patterns against plain Python loops over random action streams."""

import random
from collections import defaultdict

import pytest

from eventide.plans import logins, patterns

W30 = 1_800_000
W10 = 600_000
KINDS = ["pv", "pv", "pv", "cart", "cart", "fav", "buy", "buy", "refund", "PV", " buy", None]


def make_actions(seed, users=4, n=220):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for u in range(users):
        t = 1_700_000_000_000 + rnd.randrange(0, 10**6)
        for _ in range(rnd.randrange(n // 2, n)):
            # gaps from zero (ties) to beyond the pattern windows
            t += rnd.choice([0, 1, 500, 30_000, 120_000, 400_000, 900_000, 2_000_000])
            rows.append((seq, 100 + u, 1, 1, rnd.choice(KINDS), t))
            seq += 1
    rows.append((seq, None, 1, 1, "pv", 1))
    rows.append((seq + 1, 100, 1, 1, "pv", None))
    rnd.shuffle(rows)
    return rows


def per_user(rows):
    by = defaultdict(list)
    for seq, user, _, _, b, ts in rows:
        if user is not None and ts is not None:
            by[user].append((ts, seq, b))
    return {u: sorted(v) for u, v in by.items()}


def brute(rows):
    out = defaultdict(set)
    for u, ev in per_user(rows).items():
        n = len(ev)
        beh = [e[2] for e in ev]
        ts = [e[0] for e in ev]
        sq = [e[1] for e in ev]
        for i in range(n):
            if beh[i] == "pv" and i + 1 < n and beh[i + 1] != "pv":
                out["not_next"].add((u, sq[i], sq[i + 1]))
            if beh[i] == "pv":
                later = [j for j in range(i + 1, n) if beh[j] == "pv"]
                if len(later) >= 2:
                    out["times"].add((u, sq[i], sq[later[0]], sq[later[1]]))
                cs = [j for j in range(i + 1, n) if beh[j] == "buy"]
                if cs:
                    out["followed_by"].add((u, sq[i], sq[cs[0]]))
                for j in cs:
                    if ts[j] - ts[i] < W10:
                        out["view_then_buy"].add((u, sq[i], sq[j]))
                if i + 1 < n and beh[i + 1] == "buy":
                    c2 = [j for j in range(i + 2, n) if beh[j] == "buy"]
                    if c2:
                        out["next_times"].add((u, sq[i], sq[i + 1], sq[c2[0]]))
                # runs of pv not crossing a buy, within 30 min
                run = []
                for j in range(i, n):
                    if beh[j] == "buy":
                        break
                    if beh[j] == "pv":
                        if ts[j] - ts[i] >= W30:
                            break
                        run.append(sq[j])
                        out["repeat_until"].add((u, sq[i], sq[j], tuple(run)))
                # directly followed by cart, prefixes of carts before the next buy
                if i + 1 < n and beh[i + 1] == "cart":
                    adds = []
                    for j in range(i + 1, n):
                        if beh[j] == "buy":
                            break
                        if beh[j] == "cart":
                            if ts[j] >= ts[i] + W30:
                                break
                            adds.append(sq[j])
                            out["next_repeat_until"].add((u, sq[i], sq[j], tuple(adds)))
            if beh[i] == "buy":
                carts = [j for j in range(i + 1, n) if beh[j] == "cart"]
                for consecutive in (False, True):
                    chosen = carts
                    if consecutive and carts:
                        chosen = [carts[0]]
                        k = carts[0] + 1
                        while k < n and beh[k] == "cart":
                            chosen.append(k)
                            k += 1
                    for k in range(1, len(chosen) + 1):
                        last = chosen[k - 1]
                        favs = [j for j in range(last + 1, n) if beh[j] == "fav"]
                        if favs and ts[favs[0]] - ts[i] < W30:
                            name = "repeat_consecutive" if consecutive else "repeat_between"
                            out[name].add((u, sq[i], tuple(sq[c] for c in chosen[:k]), sq[favs[0]]))
    return out


def as_set(df, cols):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.select(*cols).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_patterns_match_brute_force(spark, seed):
    rows = make_actions(seed)
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")
    want = brute(rows)
    assert as_set(patterns.not_next_matches(df), ["user_id", "x_seq", "next_seq"]) == want["not_next"]
    assert as_set(patterns.times_matches(df), ["user_id", "seq1", "seq2", "seq3"]) == want["times"]
    assert as_set(patterns.followed_by_matches(df), ["user_id", "x_seq", "c_seq"]) == want["followed_by"]
    assert as_set(patterns.next_times_matches(df), ["user_id", "x_seq", "c1_seq", "c2_seq"]) == want["next_times"]
    assert as_set(patterns.view_then_buy(df), ["user_id", "pv_seq", "buy_seq"]) == want["view_then_buy"]
    assert as_set(patterns.repeat_until_matches(df), ["user_id", "first_seq", "last_seq", "seqs"]) == want["repeat_until"]
    assert as_set(patterns.next_repeat_until_matches(df), ["user_id", "x_seq", "last_seq", "a_seqs"]) == want["next_repeat_until"]
    cols = ["user_id", "c_seq", "a_seqs", "b_seq"]
    assert as_set(patterns.repeat_between_matches(df), cols) == want["repeat_between"]
    assert as_set(patterns.repeat_between_matches(df, consecutive=True), cols) == want["repeat_consecutive"]
    assert want["repeat_between"] and want["next_repeat_until"]


def test_letter_fixtures(spark):
    letters = {"x": "pv", "a": "cart", "b": "fav", "c": "buy", "d": "refund"}

    def frame(word, a_is="cart"):
        m = dict(letters, a=a_is)
        rows = [(i + 1, 1, 1, 1, m[ch], 1000 * (i + 1)) for i, ch in enumerate(word)]
        return spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint")

    assert as_set(patterns.not_next_matches(frame("xxax")), ["x_seq"]) == {(2,)}
    assert as_set(patterns.times_matches(frame("xaxxx")), ["seq1", "seq2", "seq3"]) == {(1, 3, 4), (3, 4, 5)}
    assert as_set(patterns.followed_by_matches(frame("xxacc")), ["x_seq", "c_seq"]) == {(1, 4), (2, 4)}
    assert as_set(patterns.view_then_buy(frame("xxacc")), ["pv_seq", "buy_seq"]) == {(1, 4), (1, 5), (2, 4), (2, 5)}
    assert as_set(patterns.repeat_until_matches(frame("xaxcx", "refund")), ["seqs"]) == {((1,),), ((1, 3),), ((3,),), ((5,),)}
    assert as_set(patterns.next_repeat_until_matches(frame("xadaca")), ["a_seqs"]) == {((2,),), ((2, 4),)}
    assert as_set(patterns.next_times_matches(frame("xcacxac")), ["x_seq", "c1_seq", "c2_seq"]) == {(1, 2, 4)}
    between = as_set(patterns.repeat_between_matches(frame("cdaaadab")), ["a_seqs", "b_seq"])
    assert between == {((3,), 8), ((3, 4), 8), ((3, 4, 5), 8), ((3, 4, 5, 7), 8)}
    adjacent = as_set(patterns.repeat_between_matches(frame("cdaaadab"), consecutive=True), ["a_seqs", "b_seq"])
    assert adjacent == {((3,), 8), ((3, 4), 8), ((3, 4, 5), 8)}


def test_failed_login_pairs(spark):
    # made-up login attempts: three quick failures, then a success
    rows = [(1, "u1", "1.1.1.1", "fail", 1000), (2, "u1", "1.1.1.2", "fail", 1100),
            (3, "u1", None, "fail", 1200), (4, "u2", "2.2.2.2", "success", 1000),
            (5, "u1", "1.1.1.1", "FAIL", 1300), (6, "u1", "1.1.1.1", "fail", 1400),
            (7, "u1", "1.1.1.1", "fail", 2400)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, ip string, type string, ts bigint")
    pairs = as_set(logins.failure_pairs(df), ["seq", "next_seq"])
    assert pairs == {(1, 2), (2, 3)}
