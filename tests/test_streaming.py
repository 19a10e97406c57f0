"""The ledger stream and the incremental job: restarts, replays and late rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.config import SUBTAG_COLUMNS
from ledgerlens.operators.match import load_settlements, payments_with_orders
from ledgerlens.operators.normalize import dedup_orders, normalize_by_mapping
from ledgerlens.plans import jobs
from ledgerlens.plans.run import reconcile
from ledgerlens.sources.tables import RawInputs, ingest
from ledgerlens.streaming.incremental import IncrementalReconciler
from ledgerlens.streaming.ledger_stream import LedgerStreamReconciler

from tests.builders import amz, inputs, pay, shop


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SUBTAG_COLUMNS).collect())


def test_stream_survives_restart_and_matches_batch(spark, scratch):
    day = lambda d: dt.datetime(2026, 1, d)
    ins = inputs(spark, shopify=[shop("#1", "100.00", "0.00", 0, loaded=day(1)), shop("#2", "50.00", "1.00", 1, loaded=day(1))],
                 ledger=[pay("P1", "#1", "100.00", "0", 0, day(2)), pay("P2", "ZZ", "3.00", "0", 1, day(3)),
                         pay("P3", "#2", "49.00", "0", 2, day(4))])
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    rec = LedgerStreamReconciler(spark, state)
    rec.set_orders(dedup_orders(normalize_by_mapping(ins.exports)))
    schema = ins.ledger.schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    ins.ledger.where("src_row = 0").write.mode("append").parquet(landing)
    rec.start(stream(), ckpt).awaitTermination()
    first = rec.classified().collect()
    assert {(r.order_id, r.classification) for r in first} == {("#1", "matched"), ("#2", "missing")}

    ins.ledger.where("src_row > 0").write.mode("append").parquet(landing)
    rec.start(stream(), ckpt).awaitTermination()
    assert _rows(rec.classified()) == _rows(reconcile(ins).classified)
    assert [r.transaction_id for r in rec.orphans().collect()] == ["P2"]
    assert rec.counts().first().orphan_count == 1


def test_incremental_resumes_after_a_stop_and_ignores_replays(spark, small, scratch):
    ins = ingest(spark, small)
    rec = IncrementalReconciler(spark, scratch)
    as_of = lambda day: reconcile(ins.where(F.col("loaded_at") < F.lit(day).cast("timestamp"))).classified
    assert rec.run(ins, until="2026-03-01")
    assert rec.run(ins, until="2026-06-01", stop_after_step=2)   # stopped mid-increment
    assert rec.run(ins, until="2026-06-01", stop_after_step=3)   # stopped before its commit
    assert _rows(rec.classified()) == _rows(as_of("2026-03-01"))  # only committed work is visible
    assert rec.run(ins, until="2026-06-01")
    assert _rows(rec.classified()) == _rows(as_of("2026-06-01"))
    rec.run_until_done(ins)
    assert not rec.run(ins)                                                      # nothing left: a replay changes nothing
    full = jobs.run_of(spark, small)
    assert _rows(rec.classified()) == _rows(full.classified)
    assert Counter(tuple(r) for r in rec.orphans().collect()) == Counter(
        tuple(r) for r in full.orphans.select(*rec.orphans().columns).collect())


def test_payments_meet_their_orders_without_sorting_them(spark, capsys):
    loaded = dt.datetime(2026, 1, 1)
    ins = inputs(spark, shopify=[shop("#1", "100.00", "0.00", 0, loaded=loaded), shop(None, "5.00", "0", 1, loaded=loaded), shop("#2", "9.00", "0", 2, loaded=loaded)],
                 amazon=[amz("#1", "30.00", "1.00", 0, loaded=loaded)],
                 ledger=[pay("P1", "#1", "100.00", "0", 0, loaded), pay("P2", "ZZ", "3.00", "0", 1, loaded), pay("P3", None, "5.00", "0", 2, loaded)])
    orders = dedup_orders(normalize_by_mapping(ins.exports)).select("order_id", "platform", "total")
    rows = payments_with_orders(orders, load_settlements(ins.ledger))
    assert Counter((r.transaction_id, r.platform, r.has_order) for r in rows.collect()) == Counter(
        [("P1", "shopify", True), ("P1", "amazon", True), ("P2", None, False), ("P3", "shopify", True)])
    rows.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_micro_batches_leave_the_orders_where_they_are(spark, scratch, capsys):
    loaded = dt.datetime(2026, 1, 1)
    ins = inputs(spark, shopify=[shop(f"#{i}", "10.00", "0.00", i, loaded=loaded) for i in range(9)],
                 amazon=[amz("#1", "30.00", "1.00", 0, loaded=loaded), amz(None, "4.00", "0", 1, loaded=loaded)],
                 ledger=[pay(f"P{i}", ("#1", "#2", "#2", "ZZ", None)[i % 5], "10.00", "0", i, loaded) for i in range(20)])
    rec = LedgerStreamReconciler(spark, scratch, buckets=3)
    rec.set_orders(dedup_orders(normalize_by_mapping({"shopify": ins.exports["shopify"]})))
    rec.set_orders(dedup_orders(normalize_by_mapping(ins.exports)))  # replaces the first ones
    payments_with_orders(rec.orders(), load_settlements(ins.ledger)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(order_id") == 1, plan  # the payments alone

    rec._process(ins.ledger, 0)                                 # more payments than buckets
    spark.sql(f"DROP TABLE {rec._orders_table()}")              # as in a new session, whose catalog is empty
    rec._process(ins.ledger.where("src_row < 2"), 1)            # fewer
    both = reconcile(RawInputs(ins.exports, ins.ledger.unionByName(ins.ledger.where("src_row < 2"))))
    assert _rows(rec.classified()) == _rows(both.classified)
    assert Counter(tuple(r) for r in rec.orphans().collect()) == Counter(
        tuple(r) for r in both.orphans.select(*rec.orphans().columns).collect())


def test_ids_with_many_payments_meet_their_orders_too(spark):
    loaded = dt.datetime(2026, 1, 1)
    ins = inputs(spark, shopify=[shop("#1", "10.00", "0.00", 0, loaded=loaded), shop("#2", "9.00", "0", 1, loaded=loaded)],
                 amazon=[amz("#1", "30.00", "1.00", 0, loaded=loaded)],
                 ledger=[pay(f"P{i}", ("#1", "#1", "ZZ", "ZZ", "#2", None)[i % 6], "10.00", "0", i, loaded) for i in range(12)])
    orders = dedup_orders(normalize_by_mapping(ins.exports)).select("order_id", "platform", "total")
    found = lambda heavy_rows: Counter(tuple(r) for r in payments_with_orders(orders, load_settlements(ins.ledger), heavy_rows).collect())
    assert found(3) == found(100) and sum(found(3).values()) == 16
