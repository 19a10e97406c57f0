"""Laws of a run that hold for any input, and checks on the physical plans."""

from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.plans.run import reconcile

from tests.builders import inputs, pay, shop


def test_class_counts_sum_to_rows(spark, small):
    c = jobs.class_counts(spark, small).first()
    assert c.matched + c.fee + c.review + c.missing == c.total


def test_every_ledger_row_is_matched_or_orphan(spark, small):
    run = jobs.run_of(spark, small)
    ledger = run.ledger.select("ledger_pos").distinct()
    matched = run.classified.where("has_settlement").select("ledger_pos").distinct()
    orphans = run.orphans.select("ledger_pos").distinct()
    assert matched.join(orphans, "ledger_pos").count() == 0
    assert matched.unionByName(orphans).distinct().count() == ledger.count()


def test_each_order_gives_max_one_or_its_payments(spark, small):
    run = jobs.run_of(spark, small)
    per_order = run.classified.groupBy("platform", "order_id").agg(F.count(F.lit(1)).alias("n"))
    paid = run.ledger.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
    j = per_order.join(paid, per_order["order_id"].eqNullSafe(paid["order_id"]), "left")
    assert j.where(F.greatest(F.lit(1), F.coalesce("p", F.lit(0))) != F.col("n")).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(map(tuple, jobs.fee_subtag(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(map(tuple, jobs.fee_subtag(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_prune_columns(spark, small):
    plan = _plan(jobs.fee_subtag(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "payment_status" not in plan and "fba_fees" not in plan


def test_as_of_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.as_of_reconcile(spark, small))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in plan


def test_one_salted_join_serves_pairs_and_orphans(spark, small):
    run = jobs.run_of(spark, small)
    plan = _plan(run.stacked)
    assert plan.count("FullOuter") == 1
    assert "_salt" in plan and "_lsalt" in plan


amount = st.decimals(min_value=-500, max_value=500, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["#1", "#2", "#3", None]), amount, amount), min_size=0, max_size=6),
       st.lists(st.tuples(st.sampled_from(["#1", "#2", "#9", None, ""]), amount, st.sampled_from(["0", "0.50", "N/A"])),
                min_size=0, max_size=6))
def test_laws_on_generated_runs(spark, orders, payments):
    shopify = [shop(o, str(t), str(abs(f) / 10), i) for i, (o, t, f) in enumerate(orders)]
    ledger = [pay(f"P{i}", o, str(a), fee, i) for i, (o, a, fee) in enumerate(payments)]
    run = reconcile(inputs(spark, shopify=shopify, ledger=ledger))
    rows = run.classified.collect()
    orphans = run.orphans.count()
    ids = {o if o not in ("",) else None for o, *_ in orders}
    n_orders = len({o for o, *_ in orders})
    assert len({(r.platform, r.order_id) for r in rows}) == n_orders
    matched_ledger = {r.transaction_id for r in rows if r.has_settlement}
    expected_orphans = sum(1 for o, *_ in payments if (o or None) not in ids)
    assert orphans == expected_orphans
    assert len(matched_ledger) + orphans == len(payments)
    assert all(r.classification in ("matched", "fee", "review", "missing") for r in rows)


def test_threshold_sweep_laws(spark, small):
    rows = jobs.threshold_sweep(spark, small).collect()
    assert len(rows) == 5
    assert len({(r.total, r.missing) for r in rows}) == 1
    for r in rows:
        assert r.matched + r.fee + r.review + r.missing == r.total
    at_two = [r for r in rows if str(r.threshold) == "2.0000"][0]
    c = jobs.class_counts(spark, small).first()
    assert (at_two.matched, at_two.fee, at_two.review, at_two.anomalies) == (c.matched, c.fee, c.review, c.anomalies)
    anomalies = [r.anomalies for r in sorted(rows, key=lambda r: r.threshold)]
    assert anomalies == sorted(anomalies, reverse=True)


def test_backfill_last_day_equals_full_run(spark, small):
    last = jobs.backfill_daily_runs(spark, small).orderBy(F.col("run_date").desc()).first()
    c = jobs.class_counts(spark, small).first()
    assert (last.total, last.matched, last.fee, last.review, last.missing, last.anomalies) == tuple(c)
    assert last.orphan_count == jobs.orphan_summary(spark, small).first().orphan_count


def test_ranks_are_dense_and_follow_the_gap(spark, small):
    rows = jobs.anomalies_ranked(spark, small).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    gaps = [abs(r.difference) for r in rows]
    assert gaps == sorted(gaps, reverse=True)
    detail = jobs.report_detail(spark, small).select("row_no").collect()
    assert sorted(r.row_no for r in detail) == list(range(1, len(detail) + 1))
