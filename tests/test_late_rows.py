"""Rows that land later: on a day already processed, again and again for one order, and at both of two cutoffs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import SUBTAG_COLUMNS
from ledgerlens.operators.match import paired_rows
from ledgerlens.plans import history
from ledgerlens.plans.run import reconcile
from ledgerlens.streaming.incremental import IncrementalReconciler

from tests.builders import inputs, pay, shop


def _at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SUBTAG_COLUMNS).collect())


@pytest.mark.parametrize("stopped", [None, 1, 3])
def test_payment_on_a_day_already_processed(spark, scratch, stopped):
    orders = [shop("#1", "10.00", "0.00", 0, loaded=_at(5, 7))]
    morning = inputs(spark, shopify=orders, ledger=[pay("P0", "#0", "1.00", "0", 0, _at(5, 7))])
    evening = inputs(spark, shopify=orders, ledger=[pay("P0", "#0", "1.00", "0", 0, _at(5, 7)), pay("P1", "#1", "10.00", "0", 1, _at(5, 18))])
    rec = IncrementalReconciler(spark, scratch)
    assert rec.run(morning)
    assert [r.classification for r in rec.classified().collect()] == ["missing"]
    if stopped:
        assert rec.run(evening, stop_after_step=stopped)
        assert [r.classification for r in rec.classified().collect()] == ["missing"]
    assert rec.run(evening)
    assert _rows(rec.classified()) == _rows(reconcile(evening).classified)
    assert [r.classification for r in rec.classified().collect()] == ["matched"]
    assert not rec.run(evening)


def test_blank_payments_are_appended_not_rewritten(spark, scratch):
    lines = [shop(None, "5.00", "0.00", 0, loaded=_at(1))]
    blanks = [pay(f"B{k}", None, f"{k}.00", "0", k, _at(2 + k)) for k in range(4)]
    rec = IncrementalReconciler(spark, scratch)
    for n in range(len(blanks) + 1):
        now = inputs(spark, shopify=lines, ledger=blanks[:n])
        assert rec.run(now)
        assert _rows(rec.classified()) == _rows(reconcile(now).classified)
    written = spark.read.parquet(f"{scratch}/result").groupBy("inc").count().collect()
    assert {r["inc"]: r["count"] for r in written} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    # a line that changes the order recomputes all of its rows
    now = inputs(spark, shopify=[*lines, shop(None, "3.00", "0.00", -1, loaded=_at(9))], ledger=blanks)
    assert rec.run(now)
    assert _rows(rec.classified()) == _rows(reconcile(now).classified)


def test_an_order_has_a_version_only_when_its_first_line_changes(spark):
    lines = [shop(None, "5.00", "0.00", k, loaded=_at(1 + k)) for k in range(20)]
    ledger = [pay(f"B{k}", None, "5.00", "0", k, _at(3)) for k in range(50)]
    run = reconcile(inputs(spark, shopify=lines, ledger=ledger))
    versions = history._order_versions(run.lines)
    assert versions.count() == 1
    assert paired_rows(versions, run.ledger).count() == 50
    last = history.daily_counts(run.inputs).orderBy(F.desc("run_date")).first()
    assert (last.total, last.matched) == (50, 50)


def test_class_changes_between_two_cutoffs(spark):
    ins = inputs(
        spark,
        shopify=[shop("#late", "10.00", "0.00", 0, loaded=_at(1)), shop("#new", "20.00", "0.00", 1, loaded=_at(8)),
                 shop("#same", "30.00", "0.00", 2, loaded=_at(1)), shop("#twice", "40.00", "0.00", 3, loaded=_at(1))],
        ledger=[pay("P1", "#late", "10.00", "0", 0, _at(7)), pay("P2", "#same", "30.00", "0", 1, _at(2)),
                pay("P3", "#twice", "40.00", "0", 2, _at(2)), pay("P4", "#twice", "1.00", "0", 3, _at(9))])
    changes = {r.order_id: (r.classes_a, r.classes_b) for r in history.class_changes(ins, "2026-01-05T00:00:00+00:00", "2026-01-10T00:00:00+00:00").collect()}
    assert changes == {"#late": (["missing"], ["matched"]), "#new": ([], ["missing"]), "#twice": (["matched"], ["matched", "review"])}


def test_months_between_the_first_and_the_last_load(spark):
    ins = inputs(spark, shopify=[shop("#1", "1.00", "0", 0, loaded=dt.datetime(2025, 11, 30))],
                 ledger=[pay("P1", "#1", "1.00", "0", 0, dt.datetime(2026, 1, 2))])
    assert history.months(ins) == [("202511", "2025-12-01T00:00:00+00:00"), ("202512", "2026-01-01T00:00:00+00:00"),
                                   ("202601", "2026-02-01T00:00:00+00:00")]


def test_merged_increments_keep_their_rows(spark, scratch):
    lines = [shop(f"#{k % 5}", f"{10 + k}.00", "0.00", 20 - k, loaded=_at(1 + k)) for k in range(6)]
    lines.append(shop(None, "5.00", "0.00", 30, loaded=_at(2)))
    payments = [pay(f"P{k}", (f"#{k}", None)[k % 2], "10.00", "0", k, _at(2 + k)) for k in range(6)]
    rec = IncrementalReconciler(spark, scratch, merge_after=2)
    for day in range(2, 7):
        now = inputs(spark, shopify=[x for x in lines if x[-1] < _at(day)], ledger=[x for x in payments if x[-1] < _at(day)])
        assert rec.run(now)
        assert _rows(rec.classified()) == _rows(reconcile(now).classified)
        assert Counter(r.transaction_id for r in rec.orphans().collect()) == Counter(r.transaction_id for r in reconcile(now).orphans.collect())
        assert len(rec.increments()) <= 3
    assert not rec.run(now)  # batches of merged increments stay committed
    assert f"{scratch}/result/inc=1" in rec.retired() and not any(f"inc={n}" in p.split("/") for p in rec.retired() for n in rec.increments())


def test_an_increment_reads_only_the_buckets_it_touches(spark, scratch, monkeypatch):
    many = [shop(f"#{k}", "10.00", "0.00", k, loaded=_at(1)) for k in range(300)]
    rec = IncrementalReconciler(spark, scratch)
    rec.run(inputs(spark, shopify=many, ledger=[pay("P0", "#0", "10.00", "0", 0, _at(1))]))
    files, read = [], rec._read

    def noted(name, increments, buckets=None):
        rows = read(name, increments, buckets)
        if name == "parts" and buckets is not None:
            files.extend(r.f for r in rows.select(F.input_file_name().alias("f")).distinct().collect())
        return rows

    monkeypatch.setattr(rec, "_read", noted)
    rec.run(inputs(spark, shopify=many, ledger=[pay("P0", "#0", "10.00", "0", 0, _at(1)), pay("P1", "#7", "10.00", "0", 1, _at(2))]))
    assert len(files) == 1 and len(list(read("parts", [1]).select("bucket").distinct().collect())) > 50


def test_a_single_increment_is_read_without_a_join(spark, scratch, capsys):
    loaded = dt.datetime(2026, 1, 5)
    rec = IncrementalReconciler(spark, scratch)
    rec.run(inputs(spark, shopify=[shop("#1", "10.00", "0", 0, loaded=loaded)], ledger=[pay("P1", "#1", "4.00", "0", 0, loaded), pay("P2", "#2", "1.00", "0", 1, loaded)]))
    rec.classified().explain()
    rec.orphans().explain()
    assert "Join" not in capsys.readouterr().out
    assert [r.transaction_id for r in rec.classified().collect()] == ["P1"]
    assert [r.transaction_id for r in rec.orphans().collect()] == ["P2"]
