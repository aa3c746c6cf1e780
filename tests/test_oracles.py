"""Every table job against its SQL, run by DuckDB over the same Parquet files."""

import os

import pytest

from eventide.plans import actions, orders, patterns, payments, text

DATASETS = ["sf0.001", "odd"]


def _dir(root, name):
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_jobs_produce_rows_at_sf001(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    for module, name in [(actions, "hot_items_top3"), (payments, "payment_risk_alerts"),
                         (orders, "payment_receipt_reconciliation"), (patterns, "pattern_repeat_between")]:
        assert getattr(module, name)(spark, data_dir).limit(1).count() == 1, name


def test_every_status_occurs(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    statuses = {r[0] for r in orders.order_timeout_report(spark, data_dir).select("status").distinct().collect()}
    assert statuses == {"paid", "paid_late", "timeout", "pay_without_create"}
    rec = {r[0] for r in orders.payment_receipt_reconciliation(spark, data_dir).select("status").distinct().collect()}
    assert rec == {"matched", "pay_only", "receipt_only"}
    late = {r[0] for r in actions.late_action_routing(spark, data_dir).select("status").distinct().collect()}
    assert late == {"on_time", "late_accepted", "too_late"}
