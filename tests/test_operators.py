"""Operators against plain Python on random input, under any partitioning."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import as_of_join, versions


def _events_and_versions(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    events = []
    for i in range(400):
        key = rnd.choice([1, 1, 1, 2, 3, None])  # key 1 is hot
        t = None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randrange(0, 7200))
        events.append((i, key, t))
    vers = []
    for j in range(40):
        key = rnd.choice([1, 1, 2, 4])
        # coarse times so several versions of a key start at the same instant
        since = base + dt.timedelta(seconds=rnd.randrange(0, 7200, 300))
        vers.append((j, key, since, f"v{j}"))
    ev = spark.createDataFrame(events, "eid int, k int, t timestamp").repartition(7)
    vt = spark.createDataFrame(vers, "vseq int, k int, since timestamp, label string")
    return events, vers, ev, versions(vt, "k", "since", ["since", "vseq"])


def _brute(events, vers, how):
    out = set()
    for eid, key, t in events:
        best = None
        if key is not None and t is not None:
            for vseq, vk, since, label in vers:
                if vk == key and since <= t and (best is None or (since, vseq) > best[0]):
                    best = ((since, vseq), label)
        if best is not None:
            out.add((eid, best[1]))
        elif how == "left":
            out.add((eid, None))
    return out


@pytest.mark.parametrize("method", ["broadcast", "scan"])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_join_matches_brute_force(spark, seed, how, method):
    events, vers, ev, vt = _events_and_versions(spark, seed)
    table = vt.select("k", "since", "valid_to", "label")
    joined = as_of_join(ev, table, "k", F.col("t"), "since", how=how, method=method, bucket_ms=600_000)
    got = {(r.eid, r.label) for r in joined.select("eid", "label").collect()}
    assert joined.count() == len(got)
    assert got == _brute(events, vers, how)


def test_reconcile_matches_brute_force_with_a_hot_id(spark):
    from eventide.plans import orders

    rnd = random.Random(3)
    ids = ["hot"] * 6 + ["a", "b", "c", None]
    pays = [(i, "pay", rnd.choice(ids), rnd.randrange(0, 120)) for i in range(300)]
    receipts = [(rnd.choice(ids), "x", rnd.randrange(-10, 130)) for _ in range(300)]
    p = spark.createDataFrame(pays, "order_id long, event_type string, tx_id string, ts_sec long")
    r = spark.createDataFrame(receipts, "tx_id string, provider string, ts_sec long")
    got = [(x.tx_id, x.status, x.pay_ts, x.receipt_ts) for x in orders.reconcile(p, r).collect()]

    ps = {(t, s) for _, _, t, s in pays}
    rs = {(t, s) for t, _, s in receipts}
    pairs = {(pt, a, b) for pt, a in ps for rt, b in rs if pt is not None and pt == rt and -3 <= b - a <= 5}

    def ts(s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)

    want = [(t, "matched", ts(a), ts(b)) for t, a, b in pairs]
    want += [(t, "pay_only", ts(a), None) for t, a in ps if not any(x[0] == t and x[1] == a for x in pairs)]
    want += [(t, "receipt_only", None, ts(b)) for t, b in rs if not any(x[0] == t and x[2] == b for x in pairs)]

    def key(row):
        return tuple((v is None, v) for v in row)

    assert sorted(got, key=key) == sorted(want, key=key)
