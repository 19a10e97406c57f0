"""Breakdowns of a run and checks on the raw inputs.

Each is a grouped or global aggregate with a map-side partial step; the
grouping keys are orders, platforms, classes or thresholds, never a value
whose group could hold an unbounded share of rows in one collected list.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    AMOUNT_FIELDS, FEE, LEDGER, LEDGER_MONEY, MATCHED, MISSING, MONEY, PLATFORMS, RATE, REVIEW, PlatformSpec,
)
from ledgerlens.functions.money import bounded, is_number
from ledgerlens.operators.classify import classification_at
from ledgerlens.operators.normalize import blank_to_null, union_all
from ledgerlens.config import DEFAULT_RULES, Rules


def coerce_amounts(lines: DataFrame) -> DataFrame:
    """Parsed amounts of every export line: platform, src_row and the five standard amounts."""
    return lines.select("platform", "src_row", *AMOUNT_FIELDS)


def source_counts(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """SKU lines and orders per platform, an 'all' row, and a 'ledger' row.

    Lines per platform are the sum of the per-order line counts the dedup
    aggregate already produced, so the lines are not scanned twice.
    """
    per = orders.groupBy("source_rank", "platform").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    total = orders.agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    led = ledger.agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit("ledger").alias("source"), "lines", F.lit(None).cast("bigint").alias("orders"))
    return union_all([
        per.select(F.col("platform").alias("source"), "lines", "orders"),
        total.where(F.col("orders") > 0).select(F.lit("all").alias("source"), "lines", "orders"),
        led,
    ]).select("source", F.col("lines").cast("bigint"), F.col("orders").cast("bigint"))


def order_line_counts(lines: DataFrame) -> DataFrame:
    """SKU lines behind each order (repeats counted) and its distinct non-null SKUs."""
    return lines.groupBy("platform", "order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("sku").cast("bigint").alias("distinct_skus"),
    )


def inconsistent_order_totals(lines: DataFrame) -> DataFrame:
    """Multi-line orders whose lines disagree on the order total or the fee."""
    g = lines.groupBy("platform", "order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min_by("total", "src_row").alias("first_total"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"),
        F.min_by("platform_fee", "src_row").alias("first_fee"),
        F.min("platform_fee").alias("min_fee"), F.max("platform_fee").alias("max_fee"),
    )
    return g.where((F.col("min_total") != F.col("max_total")) | (F.col("min_fee") != F.col("max_fee")))


def cross_platform_ids(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Order ids present on two or more platforms, with their ledger row counts."""
    ids = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("source_rank").alias("r"), F.col("platform").alias("p")))).alias("_ps"))
        .where(F.size("_ps") >= 2)
        .select("order_id", F.transform("_ps", lambda x: x["p"]).alias("platforms"))
    )
    paid = ledger.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    return ids.join(paid, "order_id", "left").select(
        "order_id", "platforms", F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint").alias("ledger_rows"))


def split_payments(classified: DataFrame) -> DataFrame:
    """Orders matched by two or more ledger rows, each row compared alone with the full net."""
    g = classified.where(F.col("has_settlement")).groupBy("platform", "order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        bounded(F.sum("settlement_amount")).alias("settled_sum"),
        F.min("expected_net").alias("expected_net"),
        F.count_if(F.col("classification") == REVIEW).cast("bigint").alias("review_rows"),
    )
    return g.where(F.col("payments") >= 2)


def missing_orders(unpaid: DataFrame) -> DataFrame:
    """Orders that no payment names, with the amount expected for each."""
    net = bounded(F.col("total") - F.col("platform_fee"))
    return unpaid.select("platform", "order_id", "total", "platform_fee", net.alias("expected_net"))


def review_direction(classified: DataFrame) -> DataFrame:
    d = F.col("difference")
    return (
        classified.where(F.col("classification") == REVIEW)
        .withColumn("direction", F.when(d > 0, F.lit("underpaid")).when(d < 0, F.lit("overpaid")))
        .where(F.col("direction").isNotNull())
        .groupBy("direction")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             bounded(F.sum(F.abs(d))).alias("amount"),
             F.max(F.abs(d)).cast(MONEY).alias("largest"))
    )


def platform_class_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("platform", "classification").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        bounded(F.sum(F.abs("difference"))).alias("abs_difference"),
        bounded(F.sum("expected_net")).alias("expected_net"),
    )


def fee_breakdown(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("classification") == FEE).groupBy("subtag").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        bounded(F.sum(F.abs("difference"))).alias("abs_difference"),
    )


DEFAULT_THRESHOLDS = (Decimal("0.50"), Decimal("1.00"), Decimal("2.00"), Decimal("5.00"), Decimal("10.00"))


def threshold_sweep(rows: DataFrame, thresholds: Sequence = DEFAULT_THRESHOLDS,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Class counts at several thresholds in ONE pass: a conditional count per (threshold, class).

    The rows must carry ``difference``, ``channel_fee`` and ``has_settlement``
    (the classified rows do).  The result is unpivoted into one row per
    threshold by exploding a small array of structs.
    """
    ts = [Decimal(str(t)) for t in thresholds]
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, t in enumerate(ts):
        cls = classification_at(t, rules.fee_tolerance)
        for k in (MATCHED, FEE, REVIEW, MISSING):
            aggs.append(F.count_if(cls == k).alias(f"{k}_{i}"))
        aggs.append(F.count_if(F.abs(F.col("difference")) > F.lit(t)).alias(f"anomalies_{i}"))
    wide = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(t).cast(MONEY).alias("threshold"), F.col("total").alias("total"),
                 *(F.col(f"{k}_{i}").alias(k) for k in (MATCHED, FEE, REVIEW, MISSING, "anomalies")))
        for i, t in enumerate(ts)
    ])
    return wide.select(F.explode(entries).alias("e")).select(
        "e.threshold", *(F.col(f"e.{k}").cast("bigint").alias(k) for k in ("total", MATCHED, FEE, REVIEW, MISSING, "anomalies")))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_difference_quantiles(classified: DataFrame, probs: Sequence[float] = QUANTILES,
                                accuracy: int = 10000) -> DataFrame:
    """Per-platform quantiles of the signed difference (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    g = classified.groupBy("platform").agg(
        F.percentile_approx(F.col("difference").cast("double"), list(probs), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return g.select("platform", F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z")).select(
        "platform", F.explode("_z").alias("z")).select("platform", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_orders(raws: Mapping[str, DataFrame], raw_ledger: DataFrame, rsd: float = 0.005,
                           platforms: Mapping[str, PlatformSpec] = PLATFORMS) -> DataFrame:
    """HyperLogLog++ estimates of distinct order ids per export and related ids in the ledger; empty text is no id."""
    parts = []
    for name, df in sorted(raws.items(), key=lambda kv: platforms[kv[0]].rank):
        oid = blank_to_null(F.col(platforms[name].columns["order_id"]))
        parts.append(df.agg(F.approx_count_distinct(oid, rsd).alias("n")).select(F.lit(name).alias("source"), "n"))
    lid = blank_to_null(F.col(LEDGER.columns["order_id"]))
    parts.append(raw_ledger.agg(F.approx_count_distinct(lid, rsd).alias("n"))
                 .select(F.lit("ledger").alias("source"), "n"))
    return union_all(parts).select("source", F.col("n").cast("double").alias("approx_ids"))


def repeated_source_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Source positions that occur more than once in a raw table (a batch loaded twice)."""
    parts = [df.groupBy("src_row").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
             .select(F.lit(name).alias("table"), "src_row", F.col("copies").cast("bigint")) for name, df in tables.items()]
    return union_all(parts)


def money_columns_of(platforms: Mapping[str, PlatformSpec] = PLATFORMS) -> dict[str, list[tuple[str, object]]]:
    """Money columns per raw table, with the decimal type each is parsed to."""
    out = {spec.table: [(c, MONEY) for c in spec.money_columns()] for spec in platforms.values()}
    out[LEDGER.table] = [(LEDGER.columns[n], RATE if n == "exchange_rate" else MONEY) for n in LEDGER_MONEY]
    return out


def invalid_amounts(tables: Mapping[str, DataFrame], platforms: Mapping[str, PlatformSpec] = PLATFORMS) -> DataFrame:
    """Money cells that are not numbers (so count as 0): one row per table, column and src_row.

    The money columns are unpivoted with a generator in the scan's stage and
    filtered there; copies of a row (same ``src_row``) collapse in a
    distinct whose partial step runs before the shuffle.
    """
    specs = money_columns_of(platforms)
    parts = []
    for table, df in tables.items():
        cols = [(c, t) for c, t in specs[table] if c in df.columns]
        if not cols:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                                   (~is_number(F.col(c), t)).alias("bad")) for c, t in cols])
        parts.append(
            df.select("src_row", F.explode(cells).alias("cell"))
            .where(F.col("cell.bad"))
            .select(F.lit(table).alias("table"), F.col("cell.column").alias("column"), "src_row",
                    F.col("cell.value").alias("value"))
        )
    return union_all(parts).distinct()


LAG_QUANTILES = (0.5, 0.9, 0.99)


def payment_lag(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from order creation to each payment's trade date, per platform (approximate quantiles).

    ``payments`` counts every payment; those without a readable date have no
    days and leave the quantiles alone.
    """
    lag = F.datediff(F.try_to_date(F.col("trade_date"), "yyyy-MM-dd"), F.col("created_day"))
    paid = classified.where(F.col("has_settlement")).select("platform", lag.alias("lag"))
    g = paid.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.percentile_approx("lag", list(LAG_QUANTILES), accuracy).alias("_q"),
        F.max("lag").cast("bigint").alias("max_days"),
    )
    return g.select("platform", "payments", F.col("_q")[0].cast("bigint").alias("median_days"),
                    F.col("_q")[1].cast("bigint").alias("p90_days"), F.col("_q")[2].cast("bigint").alias("p99_days"),
                    "max_days")


# Age buckets (days waited, inclusive bounds) for unpaid orders.
AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def missing_aging(classified: DataFrame, as_of_day: Column) -> DataFrame:
    """Unpaid orders by days waited at ``as_of_day`` (a date column or scalar), per platform and age bucket."""
    age = F.datediff(as_of_day, F.col("created_day"))
    bucket = None
    for name, lo, hi in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else (age >= lo) & (age <= hi)
        bucket = (F.when if bucket is None else bucket.when)(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit("unknown"))
    return (
        classified.where(F.col("classification") == MISSING)
        .groupBy("platform", bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
             bounded(F.sum("expected_net")).alias("expected_net"))
    )
