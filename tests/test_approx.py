"""Approximate jobs against exact answers."""

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sources.tables import ingest
from ledgerlens.config import PLATFORMS
from ledgerlens.operators import analysis

from tests.builders import amz, inputs, pay, shop


def test_distinct_ids_within_two_percent(spark, small):
    ins = ingest(spark, small)
    exact = {n: df.where(F.col(PLATFORMS[n].columns["order_id"]) != "")
             .select(PLATFORMS[n].columns["order_id"]).distinct().count() for n, df in ins.exports.items()}
    exact["ledger"] = ins.ledger.where("related_order_id <> ''").select("related_order_id").distinct().count()
    got = {r.source: r.approx_ids for r in jobs.approx_distinct_orders(spark, small).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v


def test_empty_text_is_no_id(spark):
    ins = inputs(spark, shopify=[shop("", "1.00", "0", 0), shop(None, "1.00", "0", 1)], amazon=[amz("A", "1.00", "0", 0)], ledger=[pay("P", "", "1.00", "0", 0)])
    rows = analysis.approx_distinct_orders(ins.exports, ins.ledger).collect()
    assert {r.source: r.approx_ids for r in rows} == {"shopify": 0, "amazon": 1, "ledger": 0}


def test_quantiles_are_actual_values_near_their_rank(spark, small):
    run = jobs.run_of(spark, small)
    diffs = {}
    for r in run.classified.select("platform", "difference").collect():
        diffs.setdefault(r.platform, []).append(float(r.difference))
    for r in jobs.approx_difference_quantiles(spark, small).collect():
        values = sorted(diffs[r.platform])
        n = len(values)
        assert r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_payment_lag_quantiles_near_exact(spark, small):
    import datetime as dt

    run = jobs.run_of(spark, small)
    lags = {}
    for r in run.classified.where("has_settlement").select("platform", "trade_date", "created_day").collect():
        if r.created_day is None:
            continue
        lags.setdefault(r.platform, []).append((dt.date.fromisoformat(r.trade_date) - r.created_day).days)
    for r in jobs.payment_lag(spark, small).collect():
        values = sorted(lags[r.platform])
        n = len(values)
        assert r.payments == n and r.max_days == values[-1]
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            lo, hi = sum(v < got for v in values), sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
