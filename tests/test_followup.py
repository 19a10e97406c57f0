"""Statements, products at risk and payments without an order: small cases, and reference statements over the tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

import pytest

from ledgerlens.operators import repair, statement
from ledgerlens.plans import followup
from ledgerlens.plans.run import reconcile

from tests.builders import amz, inputs, pay, shop, ttk
from tests.compare import differences

TABLES = ["shopify_export", "amazon_export", "tiktok_export", "settlement_ledger"]
REFERENCE = {
    "monthly_statement": followup.MONTHLY_STATEMENT_SQL, "account_statement": followup.ACCOUNT_STATEMENT_SQL,
    "sku_exposure": followup.SKU_EXPOSURE_SQL, "orphan_repairs": followup.ORPHAN_REPAIRS_SQL,
    "settle_orders": followup.SETTLE_ORDERS_SQL, "payment_suggestions": followup.PAYMENT_SUGGESTIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert differences(getattr(followup, name)(spark, path), REFERENCE[name], path, TABLES) == []


def _run(spark, **tables):
    return reconcile(inputs(spark, **tables))


def test_ids_that_differ_only_in_writing(spark):
    run = _run(
        spark, shopify=[shop("#12", "10.00", "0", 0), shop("#-_", "10.00", "0", 1), shop("AB-7", "10.00", "0", 2)], amazon=[amz("ab_7", "30.00", "0", 0)],
        ledger=[pay("P1", " #12", "10.00", "0", 0), pay("P1", " #12", "10.00", "0", 0), pay("P2", "#012", "10.00", "0", 1), pay("P3", "--", "10.00", "0", 2),
                pay("P4", "AB 7", "10.00", "0", 3), pay("P5", "AB-7", "10.00", "0", 4), pay("P6", None, "10.00", "0", 5)])
    rows = repair.orphan_repairs(run.orders, run.ledger).collect()
    assert sorted((r.transaction_id, r.order_id, r.unpaid, r.classification) for r in rows) == [
        ("P1", "#12", True, "matched"), ("P4", "AB-7", False, "matched"), ("P4", "ab_7", True, "review")]
    # P4 is like two orders, so neither gets it
    taken = {r.transaction_id: r.to_order_id for r in repair.repaired_payments(run.orders, run.ledger).collect()}
    assert taken == {"P1": "#12", "P2": None, "P3": None, "P4": None}


def test_one_misspelt_id_with_very_many_payments(spark):
    run = _run(spark, shopify=[shop("#1", "10.00", "0", 0)], ledger=[pay(f"P{k}", "# 1", "1.00", "0", k) for k in range(3_000)])
    assert repair.orphan_repairs(run.orders, run.ledger).count() == 3_000
    settled = repair.settled_orders(run.orders, run.ledger, repair.repaired_payments(run.orders, run.ledger)).collect()
    assert [(r.payments, r.received, r.repaired) for r in settled] == [(3_000, D("3000.0000"), True)]


def test_settled_orders_and_unapplied_payments_are_written(spark, small, scratch):
    rows = followup.settle_orders(spark, small, run_id="r1", output_root=scratch)
    unapplied = spark.read.parquet(f"{scratch}/unapplied_payments/run_id=r1")
    payments = {r.transaction_id for r in reconcile(followup.ingest(spark, small)).ledger.where("order_id is not null").collect()}
    left = {r.transaction_id for r in unapplied.collect()}
    twice = spark.read.parquet(f"{scratch}/settled_orders/run_id=r1").groupBy("order_id").count().where("count > 1").count()
    assert rows.count() > 0 and left < payments and twice == 0
    assert rows.agg({"payments": "sum"}).first()[0] == len(payments) - len(left)


def test_split_payments_and_ids_on_two_platforms(spark):
    run = _run(
        spark, shopify=[shop("77", "100.00", "10.00", 0), shop("#2", "50.00", "5.00", 1), shop(None, "9.00", "0", 2)], tiktok=[ttk("77", "20.00", "0", 0)],
        ledger=[pay("P1", "77", "60.00", "0", 0), pay("P2", "77", "30.00", "0", 1), pay("P2", "77", "30.00", "0", 1), pay("W", None, "-5.00", "0", 2)])
    rows = {r.platform: r for r in statement.monthly_statement(run.orders, run.ledger).collect()}
    assert (rows["shopify"].orders, rows["shopify"].unpaid_orders, rows["shopify"].received, rows["shopify"].open_amount) == (2, 1, D(90), D(45))
    assert (rows["tiktok"].received, rows["tiktok"].open_amount) == (D(90), D(-70))
    day, = statement.account_statement(run.orders, run.ledger).collect()
    assert (day.entries, day.order_amount, day.orphan_amount, day.other_amount, day.balance) == (3, D(90), D(0), D(-5), D(85))


def test_products_are_not_multiplied_by_payments(spark):
    lines = [shop("#1", "100.00", "0", 0, "LAMP"), shop("#1", "100.00", "0", 1, "LAMP"), shop("#1", "100.00", "0", 1, "LAMP"),
             shop("#2", "5.00", "0", 2, None), shop("#2", "5.00", "0", 3, "lamp")]
    run = _run(spark, shopify=lines, ledger=[pay("P1", "#1", "60.00", "0", 0), pay("P2", "#1", "40.00", "0", 1)])
    rows = {r.sku: tuple(r)[1:] for r in statement.sku_exposure(run.lines, run.classified).collect()}
    assert rows == {"LAMP": (1, 0, 1, D(2), D(0), D(2)), None: (1, 1, 0, D(1), D(1), D(0)), "lamp": (1, 1, 0, D(1), D(1), D(0))}


def test_suggestions_for_one_very_common_amount(spark):
    orders = [shop(f"#{k:04}", "10.00", "0", k) for k in range(2_000)]
    early = dt.date(2026, 1, 1).isoformat()
    payments = [pay(f"P{k}", None, "10.00", "0", k) for k in range(2_000)] + [pay("fee", "#x", "9.50", "0.50", 9_000), pay("no", None, "9.00", "0", 9_001)]
    payments.append((*pay("early", None, "10.00", "0", 9_002)[:2], early, *pay("early", None, "10.00", "0", 9_002)[3:]))
    run = _run(spark, shopify=orders, ledger=payments)
    rows = repair.payment_suggestions(run.orders, run.ledger).collect()
    assert Counter((r.candidates, r.order_id) for r in rows) == {(2_000, "#0000"): 2_001}
    assert {r.transaction_id for r in rows} == {f"P{k}" for k in range(2_000)} | {"fee"}
