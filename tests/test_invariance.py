"""Order-dependent jobs give the same rows whatever the input order and partition count.

Arrival order is a column (``seq``, ``offset``, file and line), never the
order rows happen to be read in, so the result depends only on the data.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import actions, logins, orders, patterns, payments, sessions, text
from eventide.sources.tables import read_table

CASES = [
    ("user_actions", actions.hot_items),
    ("user_actions", patterns.repeat_until_matches),
    ("session_events", sessions.open_sessions),
    ("login_events", logins.failure_pairs),
    ("order_events", orders.order_status),
    ("text_lines", text.running_word_counts),
    ("payment_messages", lambda m: payments.expiring_totals(payments.payments(m))),
    ("payment_messages", lambda m: payments.delayed_totals(payments.payments(m))),
]


def _layouts(df):
    yield df.coalesce(1)
    yield df.orderBy(F.rand(11)).repartition(13)
    yield df.orderBy(F.rand(5)).repartition(3)


def _frozen(v):
    if isinstance(v, list):
        return tuple(_frozen(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_frozen(x) for x in v)
    return v


def _bag(df):
    return Counter(_frozen(r) for r in df.collect())


@pytest.mark.parametrize("table,job", CASES, ids=[f"{t}-{i}" for i, (t, _) in enumerate(CASES)])
def test_same_rows_under_any_layout(spark, data_root, table, job):
    df = read_table(spark, os.path.join(data_root, "odd"), table)
    bags = [_bag(job(layout)) for layout in _layouts(df)]
    assert bags[0] and all(b == bags[0] for b in bags[1:])
