"""As-of runs, class changes and the daily backfill, checked against brute force."""

import datetime as dt

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS, SUBTAG_COLUMNS
from ledgerlens.operators.summary import class_counts
from ledgerlens.plans import history, jobs
from ledgerlens.plans.run import reconcile
from ledgerlens.sources.tables import ingest

from tests.builders import amz, inputs, pay, shop


def test_cutoff_after_last_load_equals_full_run(spark, small):
    ins = ingest(spark, small)
    full = sorted(map(tuple, jobs.run_of(spark, small).classified.select("order_id", "platform", "transaction_id",
                                                                          "classification").collect()), key=str)
    late = sorted(map(tuple, history.as_of(ins, "2100-01-01T00:00:00+00:00").classified.select(
        "order_id", "platform", "transaction_id", "classification").collect()), key=str)
    assert full == late


def test_backfill_days_equal_replayed_runs(spark, small):
    ins = ingest(spark, small)
    daily = {r.run_date: r for r in history.daily_counts(ins).collect()}
    days = sorted(daily)
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    for d in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time()).isoformat() + "+00:00"
        run = history.as_of(ins, end)
        # rows loaded exactly at midnight of D + 1 belong to the next day
        ins_d = ins.where(F.col("loaded_at") < F.lit(end).cast("timestamp"))
        run = reconcile(ins_d)
        want = class_counts(run.classified).first()
        got = daily[d]
        assert (got.total, got.matched, got.fee, got.review, got.missing, got.anomalies) == tuple(want)
        assert got.orphan_count == run.orphans.count()


def test_class_changes_are_real_changes(spark, small):
    rows = jobs.class_changes(spark, small).collect()
    assert rows
    for r in rows:
        assert sorted(r.classes_a) == list(r.classes_a) and sorted(r.classes_b) == list(r.classes_b)
        assert list(r.classes_a) != list(r.classes_b)


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _assert_months_equal_their_runs(ins):
    months = history.months(ins)
    rows = history.month_end_rows(ins, months[-1][0]).checkpoint()
    for month, end in months:
        run = reconcile(ins.where(F.col("loaded_at") < F.lit(end).cast("timestamp")))
        of_month = rows.where(F.col("run_id") == month)
        place = ("source_rank", "order_pos", "ledger_pos")
        assert _rows(of_month.where("kind = 'row'"), (*SUBTAG_COLUMNS, *place)) == _rows(run.classified, (*SUBTAG_COLUMNS, *place))
        assert _rows(of_month.where("kind = 'orphan'"), LEDGER_COLUMNS) == _rows(run.orphans, LEDGER_COLUMNS)
    return months


def test_month_ends_equal_runs_of_their_own(spark):
    at = lambda month, day=5: dt.datetime(2026, month, day)
    ins = inputs(
        spark,
        # an earlier line of #1 lands in March, #both is on two platforms, and a line without an id comes in April
        shopify=[shop("#1", "10.00", "0", 5, loaded=at(1)), shop("#1", "12.00", "0", 2, loaded=at(3)), shop("#late", "7.00", "0", 6, loaded=at(4)),
                 shop("#both", "20.00", "1.00", 7, loaded=at(2)), shop(None, "3.00", "0", 8, loaded=at(4)), shop("#never", "9.00", "0", 9, loaded=None)],
        amazon=[amz("#both", "30.00", "1.00", 0, loaded=at(4))],
        # repeated rows, payments before their order, after it and without one, and nothing at all in May
        ledger=[pay("P1", "#1", "10.00", "0", 0, at(2)), pay("P1", "#1", "10.00", "0", 0, at(2)), pay("P2", "#late", "7.00", "0", 1, at(1)),
                pay("P3", "#both", "19.00", "0", 2, at(1)), pay("P3", "#both", "19.00", "0", 2, at(1)), pay("P4", None, "-5.00", "0", 3, at(2)),
                pay("P5", "#none", "1.00", "0", 4, at(3)), pay("P6", "#1", "2.00", "0", 5, at(6))])
    assert len(_assert_months_equal_their_runs(ins)) == 6


def test_months_of_the_small_tables(spark, small):
    ins = ingest(spark, small)
    days = (F.col("loaded_at") >= "2026-02-20") & (F.col("loaded_at") < "2026-05-10")
    assert len(_assert_months_equal_their_runs(ins.where(days))) == 4


def test_rows_of_month_ends_are_read_for_each_month_without_a_shuffle(spark, capsys):
    at = lambda month: dt.datetime(2026, month, 5)
    ins = inputs(spark, shopify=[shop("#1", "10.00", "0", 0, loaded=at(1)), shop("#2", "90.00", "0", 1, loaded=at(2))],
                 ledger=[pay("P1", "#1", "4.00", "0", 0, at(3))])
    history.month_end_rows(ins, "202603").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_anomalies_of_month_ends_are_ranked_as_in_runs_of_their_own(spark):
    at = lambda month: dt.datetime(2026, month, 5)
    gaps = [((7 * n) % 40 + 3, n % 3 + 1) for n in range(40)]  # some are paid later, so they leave the ranking
    ins = inputs(spark, shopify=[shop(f"#{n}", f"{gap}.00", "0", n, loaded=at(month)) for n, (gap, month) in enumerate(gaps)],
                 ledger=[pay(f"P{n}", f"#{n}", f"{gaps[n][0]}.00", "0", n, at(3)) for n in range(0, 40, 4)])
    _, anomalies = history.month_ends(ins, "202603")
    for month, end in history.months(ins):
        alone = reconcile(ins.where(F.col("loaded_at") < F.lit(end).cast("timestamp"))).ranked_anomalies()
        assert _rows(anomalies.where(F.col("run_id") == month), ("rank", *SUBTAG_COLUMNS)) == _rows(alone, ("rank", *SUBTAG_COLUMNS))
