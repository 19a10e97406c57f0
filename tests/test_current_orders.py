"""Overlapping downloads taken in at once, one by one, backwards, and again after a stop; all made up for the tests."""

import random
from decimal import Decimal as D

from ledgerlens.plans import jobs
from ledgerlens.streaming.current_orders import CurrentOrders

HEADER = "Order,Total,Transaction Fee,Created At\n"
CONTENTS = [
    HEADER + "#1,10.00,1.00,2026-01-01\n#1,99.00,9.00,2026-01-01\n#2,20.00,1.00,2026-01-02\n,5.00,0,2026-01-02\n",
    HEADER + "#1,11.00,1.00,2026-01-01\n#3,30.00,junk,2026-01-03\n",
    HEADER + "#1,10.00,1.00,2026-01-01\n#1,99.00,9.00,2026-01-01\n#2,20.00,1.00,2026-01-02\n,5.00,0,2026-01-02\n",  # the first again
    "Order,Amount\n#9,1.00\n",  # a required header is absent
    HEADER + "#2,22.00,1.00,2026-01-02\n#2\n",
]
EXPECTED = [("#1", D(11), 2, D(10), 2), ("#2", D(22), 5, D(20), 2), ("#3", D(30), 2, D(30), 1)]


def _files(spark, ids):
    rows = [(k, f"shopify_transactions_{k}.csv", CONTENTS[k - 1]) for k in ids]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, content string")


def _rows(store):
    return sorted((r.order_id, r.total, r.file_id, r.first_total, r.versions) for r in store.orders().collect())


def test_any_order_of_files_gives_the_same_table(spark, scratch):
    ids = [1, 2, 3, 4, 5]
    shuffled = random.Random(3).sample(ids, 5)
    for n, loads in enumerate([[ids], [[5], [3], [2], [4], [1]], [[k] for k in shuffled], [[3, 5], ids]]):
        store = CurrentOrders(spark, f"{scratch}/{n}")
        assert _rows(store) == []
        for part in loads:
            assert store.load(_files(spark, part))
            assert not store.load(_files(spark, part))
        assert _rows(store) == EXPECTED


def test_a_load_that_was_stopped_is_repeated(spark, scratch):
    store = CurrentOrders(spark, scratch)
    store.load(_files(spark, [1]))
    before = _rows(store)
    assert store.load(_files(spark, [1, 2, 5]), stop_before_commit=True) and _rows(store) == before
    assert store.load(_files(spark, [1, 2, 3, 4, 5])) and _rows(store) == EXPECTED


def test_absent_and_empty_amounts_of_a_download(spark, scratch):
    content = "Order,Total,Transaction Fee,Shipping\n#1,10.00,1.00,\n#1,10.00,1.00,n/a\n"
    spark.createDataFrame([(1, "shopify_transactions.csv", content)], "file_id bigint, file_name string, content string").write.parquet(f"{scratch}/export_files.parquet")
    lines, orders = jobs.load_csv_orders(spark, scratch)
    assert [(r.item_total, r.tax, r.shipping, r.sku) for r in lines.collect()] == [(None, None, D(0), None)] * 2
    assert [(r.order_id, r.total) for r in orders.collect()] == [("#1", D(10))]
