"""Table-level cases: keep-first, split payments, shared and null ids, junk amounts, verdicts, errors."""

from collections import Counter
from decimal import Decimal

import pytest

from ledgerlens.operators.normalize import line_detail, normalize_by_mapping
from ledgerlens.operators.summary import run_figures
from ledgerlens.plans import jobs
from ledgerlens.plans.run import reconcile

from tests.builders import amz, inputs, pay, shop, ttk


def _run(spark, **kw):
    return reconcile(inputs(spark, **kw))


def test_first_line_wins_and_detail_shows_it(spark):
    ins = inputs(spark, shopify=[shop("#1", "12.00", "1.00", 5), shop("#1", "10.00", "1.00", 2)], ledger=[])
    run = reconcile(ins)
    assert run.orders.first().total == Decimal("10.0000")
    assert {r.total for r in line_detail(run.lines).collect()} == {Decimal("10.0000")}


def test_split_payment_rows_are_not_summed(spark):
    run = _run(spark, shopify=[shop("#1", "100.00", "0.00", 0)],
               ledger=[pay("P1", "#1", "60.00", "0", 0), pay("P2", "#1", "40.00", "0", 1)])
    got = sorted((str(r.difference), r.classification) for r in run.classified.collect())
    assert got == [("40.0000", "review"), ("60.0000", "review")]


def test_same_id_on_two_platforms_is_settled_twice(spark):
    run = _run(spark, shopify=[shop("X-1", "10.00", "0.00", 0)], amazon=[amz("X-1", "10.00", "0.00", 0)],
               ledger=[pay("P1", "X-1", "10.00", "0", 0)])
    assert sorted(r.platform for r in run.classified.where("has_settlement").collect()) == ["amazon", "shopify"]
    assert run.orphans.count() == 0


def test_null_ids_form_one_order_and_match_null_payments(spark):
    run = _run(spark, shopify=[shop(None, "10.00", "0.00", 0), shop("", "10.00", "0.00", 1)],
               ledger=[pay("P1", None, "10.00", "0", 0)])
    rows = run.classified.collect()
    assert len(rows) == 1 and rows[0].has_settlement and rows[0].order_id is None
    assert run.orphans.count() == 0


def test_blank_payment_is_orphan_without_null_order(spark):
    run = _run(spark, shopify=[shop("#1", "10.00", "0.00", 0)], ledger=[pay("P1", "", "5.00", "0", 0)])
    assert [r.transaction_id for r in run.orphans.collect()] == ["P1"]


def test_junk_amount_settles_for_zero(spark):
    run = _run(spark, shopify=[shop("#1", "100.00", "0.00", 0)], ledger=[pay("P1", "#1", "N/A", "0", 0)])
    r = run.classified.first()
    assert (r.has_settlement, r.settlement_amount, r.classification) == (True, Decimal("0.0000"), "review")


def test_identical_orphans_are_both_kept(spark):
    run = _run(spark, shopify=[shop("#1", "10.00", "0.00", 0)],
               ledger=[pay("P9", "NOPE", "5.00", "0", 3), pay("P9", "NOPE", "5.00", "0", 3)])
    assert run.orphans.count() == 2


def test_ids_compare_exactly(spark):
    run = _run(spark, shopify=[shop("007", "10.00", "0.00", 0)], ledger=[pay("P1", "7", "10.00", "0", 0)])
    assert run.classified.first().classification == "missing"
    assert run.orphans.count() == 1


def test_review_tie_goes_to_the_earlier_row(spark):
    run = _run(spark, shopify=[shop("#B", "105.00", "0.00", 0), shop("#A", "95.00", "0.00", 1)],
               ledger=[pay("P1", "#A", "100.00", "0", 0), pay("P2", "#B", "100.00", "0", 1)])
    f = run_figures(run.classified, run.orphans).first()
    assert (f.top_order_id, f.top_difference) == ("#B", Decimal("5.00"))


def test_unknown_platform_is_an_error(spark):
    with pytest.raises(ValueError, match="ebay"):
        normalize_by_mapping({"shopify": None}, ["ebay"])


def test_absent_required_column_is_an_error(spark):
    raw = inputs(spark, shopify=[shop("#1", "1", "1", 0)]).exports["shopify"].drop("transaction_fee")
    with pytest.raises(ValueError, match="transaction_fee"):
        normalize_by_mapping({"shopify": raw})


def test_absent_optional_column_gives_typed_nulls(spark):
    raw = inputs(spark, shopify=[shop("#1", "1", "1", 0)]).exports["shopify"].drop("sku", "tax")
    r = normalize_by_mapping({"shopify": raw}).first()
    assert r.sku is None and r.tax is None


def test_missing_inputs_fail_naming_them(spark, scratch):
    with pytest.raises(FileNotFoundError, match="settlement ledger"):
        jobs.run_of(spark, scratch)


def test_unknown_platform_in_jobs(spark, small):
    with pytest.raises(ValueError, match="walmart"):
        jobs.load_platform_orders(spark, small, "walmart")
    with pytest.raises(ValueError, match="walmart"):
        jobs.reconcile_one_platform(spark, small, "walmart")


def test_tiktok_and_amazon_keep_every_line(spark):
    ins = inputs(spark, amazon=[amz("A", "5.00", "1.00", 0), amz("A", "5.00", "1.00", 0)],
                 tiktok=[ttk("T", "5.00", "1.00", 0)])
    assert normalize_by_mapping(ins.exports).count() == 3


def test_null_order_without_blank_payments_is_missing_once(spark):
    run = _run(spark, shopify=[shop(None, "10.00", "0.00", 0)], ledger=[pay("P1", "#9", "10.00", "0", 0)])
    rows = run.classified.collect()
    assert [(r.order_id, r.classification) for r in rows] == [(None, "missing")]
    assert run.orphans.count() == 1


def test_many_blank_payments_each_pair_once_with_the_null_order(spark):
    ledger = [pay(f"P{i}", None if i % 2 else "", "1.00", "0", i) for i in range(40)]
    run = _run(spark, shopify=[shop(None, "10.00", "0.00", 0)], amazon=[amz(None, "5.00", "0.00", 0)], ledger=ledger)
    rows = run.classified.collect()
    assert Counter((r.platform, r.transaction_id) for r in rows) == Counter(
        (p, f"P{i}") for p in ("shopify", "amazon") for i in range(40))
    assert run.orphans.count() == 0


def test_absent_export_table_is_skipped(spark, scratch):
    ins = inputs(spark, shopify=[shop("#1", "10.00", "0.00", 0)], tiktok=[ttk("T1", "20.00", "1.00", 0)],
                 ledger=[pay("P1", "#1", "10.00", "0", 0)])
    ins.exports["shopify"].write.parquet(f"{scratch}/shopify_export.parquet")
    ins.exports["tiktok"].write.parquet(f"{scratch}/tiktok_export.parquet")
    ins.ledger.write.parquet(f"{scratch}/settlement_ledger.parquet")
    got = sorted((r.platform, r.source_rank) for r in jobs.ingest_sources(spark, scratch).collect())
    assert got == [("shopify", 0), ("tiktok", 2)]
    assert jobs.platform_list(spark, scratch).first().platforms == "shopify、tiktok"


def test_absent_ledger_table_fails(spark, scratch):
    inputs(spark, shopify=[shop("#1", "10.00", "0.00", 0)]).exports["shopify"].write.parquet(
        f"{scratch}/shopify_export.parquet")
    with pytest.raises(FileNotFoundError, match="settlement ledger"):
        jobs.ingest_sources(spark, scratch)


def test_salted_heavy_keys_give_the_same_rows(spark):
    from ledgerlens.operators.match import reconcile_join

    ins = inputs(
        spark,
        shopify=[shop("#1", "10.00", "0.00", 0), shop(None, "7.00", "0.00", 1), shop("#3", "9.00", "0.00", 2)],
        amazon=[amz("#1", "10.00", "0.00", 0)],
        ledger=[pay(f"P{i}", "#1" if i % 3 else None, "1.00", "0", i) for i in range(30)]
               + [pay("Q1", "#3", "9.00", "0", 40), pay("Q2", "#404", "2.00", "0", 41)],
    )
    run = reconcile(ins)
    plain = reconcile_join(run.orders, run.ledger, salts=4, heavy_rows=10**9)
    key = ["kind", "order_id", "platform", "transaction_id", "has_settlement"]
    want = Counter(map(tuple, plain.select(*key).collect()))
    for per_salt in (1, 3, 100):   # 4, 4 and 1 salts for the heavy keys
        salted = reconcile_join(run.orders, run.ledger, salts=4, heavy_rows=2, rows_per_salt=per_salt)
        assert Counter(map(tuple, salted.select(*key).collect())) == want
    assert plain.where("kind = 'orphan'").count() == 1


def test_mistyped_raw_columns_are_read_as_text(spark, scratch):
    from pyspark.sql import functions as F

    ins = inputs(spark, shopify=[shop("#1", "10.00", "0.00", 0)], ledger=[pay("P1", "#1", "10.00", "0", 0)])
    # amounts stored as numbers instead of text, as some exports do
    ins.exports["shopify"].withColumn("total", F.col("total").cast("double")).write.parquet(f"{scratch}/shopify_export.parquet")
    ins.ledger.withColumn("settlement_amount", F.col("settlement_amount").cast("double")).write.parquet(
        f"{scratch}/settlement_ledger.parquet")
    r = jobs.fee_subtag(spark, scratch).first()
    assert (r.total, r.settlement_amount, r.classification) == (Decimal("10.0000"), Decimal("10.0000"), "matched")
