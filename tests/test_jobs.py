"""Jobs over folders of tables that are missing, replaced or skewed."""

import datetime as dt

import pytest

from ledgerlens.operators.match import heavy_ids, load_settlements
from ledgerlens.plans import jobs

from tests.builders import LEDGER, SHOPIFY, pay, shop


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_a_close_lists_only_its_own_months(spark, scratch):
    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    lines, payments = [shop("#1", "10.00", "0", 0, loaded=january)], [pay("P1", "#1", "10.00", "0", 0, january)]
    _write(spark, f"{scratch}/long", shopify_export=(lines, SHOPIFY), settlement_ledger=([*payments, pay("P2", "#2", "5.00", "0", 1, february)], LEDGER))
    _write(spark, f"{scratch}/short", shopify_export=(lines, SHOPIFY), settlement_ledger=(payments, LEDGER))
    closed = jobs.monthly_close(spark, f"{scratch}/long", output_root=f"{scratch}/runs").collect()
    assert [(r["rank"], r.run_id, r.total, r.orphan_count) for r in closed] == [(1, "202602", 1, 1), (2, "202601", 1, 0)]
    again = jobs.monthly_close(spark, f"{scratch}/short", output_root=f"{scratch}/runs").collect()
    assert [(r["rank"], r.run_id) for r in again] == [(1, "202601")]


def test_jobs_on_orders_need_no_ledger(spark, scratch):
    _write(spark, scratch, shopify_export=([shop("#1", "10.00", "0", 0), shop("#1", "10.00", "0", 1)], SHOPIFY))
    for job, rows in ((jobs.dedup_orders, 1), (jobs.coerce_amounts, 2), (jobs.line_detail, 2), (jobs.order_line_counts, 1), (jobs.platform_list, 1)):
        assert job(spark, scratch).count() == rows
    with pytest.raises(FileNotFoundError, match="settlement_ledger"):
        jobs.classify(spark, scratch)


def test_heavy_ids_are_found_in_a_sample(spark):
    rows = [pay(f"P{k}", "#hot" if k % 3 == 0 else None if k % 3 == 1 else f"#{k}", "1.00", "0", k) for k in range(30_000)]
    ledger = load_settlements(spark.createDataFrame(rows, LEDGER))
    found = {r["_hid"]: r["_nsalt"] for r in heavy_ids(ledger, salts=64, heavy_rows=4_000, rows_per_salt=1_000).collect()}
    assert found.keys() == {"#hot", None} and all(8 <= n <= 12 for n in found.values())
