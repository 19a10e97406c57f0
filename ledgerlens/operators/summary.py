"""Run-level figures: counts, ranges, missing / review / orphan summaries, verdict.

All figures of a run come from ONE aggregate over the classified rows
stacked with the orphan rows (a ``kind`` column tells them apart), so the
run is scanned and joined once and no one-row results are cross-joined.
Every aggregate has a map-side partial step; the "first in input order"
picks use ``min_by`` over an ordering struct, which also combines partially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, FEE, MATCHED, MISSING, MONEY, REVIEW, SHOWN, Rules
from ledgerlens.operators.classify import is_anomaly

ROW, ORPHAN = "row", "orphan"


def _stack(classified: DataFrame, orphans: DataFrame) -> DataFrame:
    rows = classified.select(
        F.lit(ROW).alias("kind"), "classification", "difference", "platform", "source_rank",
        "order_id", "total", "order_pos", "ledger_pos",
    )
    orph = orphans.select(F.lit(ORPHAN).alias("kind"), F.col("settlement_amount").alias("orphan_amount"))
    return rows.unionByName(orph, allowMissingColumns=True)


def _is(cls: str) -> Column:
    return F.col("classification") == cls


def _first_by_gap(value: Column, cond: Column) -> Column:
    """The value of the row with the largest |difference| among rows meeting cond; ties in input order."""
    key = F.struct(
        (-F.abs(F.col("difference"))).alias("g"), F.col("source_rank").alias("r"),
        F.col("order_pos").alias("o"), F.col("ledger_pos").alias("l"),
    )
    return F.min_by(value, F.when(cond, key))


def _ordered_platforms(cond: Column) -> Column:
    """Distinct platforms among rows meeting cond, in fixed platform order (bounded by the platform count)."""
    s = F.array_sort(F.collect_set(F.when(cond, F.struct(F.col("source_rank").alias("r"), F.col("platform").alias("p")))))
    return F.transform(s, lambda x: x["p"])


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast(SHOWN)


def run_figures(classified: DataFrame, orphans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row with every run_summary figure (see ``SUMMARY_COLUMNS``)."""
    return figures_of_stack(_stack(classified, orphans), rules)


def stacked_rows(stacked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A joined, classified frame with ``kind`` in the shape ``figures_of_stack`` reads."""
    is_row = F.col("kind") == ROW
    return stacked.select(
        *by, "kind", "classification", F.when(is_row, F.col("difference")).alias("difference"), "platform",
        "source_rank", "order_id", "total", "order_pos", "ledger_pos",
        F.when(~is_row, F.col("settlement_amount")).alias("orphan_amount"))


def figures_of_stack(stacked: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """The figures of one run, or one row of them for each value of the ``by`` columns."""
    is_row = F.col("kind") == ROW
    zero = F.lit(0).cast(MONEY)
    agg = stacked.groupBy(*by).agg(
        F.count_if(is_row).alias("total"),
        F.count_if(_is(MATCHED)).alias("matched"),
        F.count_if(_is(FEE)).alias("fee"),
        F.count_if(_is(REVIEW)).alias("review"),
        F.count_if(_is(MISSING)).alias("missing"),
        F.count_if(is_row & is_anomaly(rules)).alias("anomalies"),
        F.coalesce(F.max("difference"), zero).alias("max_difference"),
        F.coalesce(F.min("difference"), zero).alias("min_difference"),
        F.sum(F.when(_is(MISSING), F.abs("difference"))).alias("_missing_sum"),
        _ordered_platforms(_is(MISSING)).alias("missing_platforms"),
        _first_by_gap(F.struct("order_id", "platform", "difference", "total"), _is(REVIEW)).alias("_top"),
        _first_by_gap(F.struct("order_id"), _is(MISSING)).alias("_urgent"),
        F.count_if(F.col("kind") == ORPHAN).alias("orphan_count"),
        F.sum("orphan_amount").alias("_orphan_sum"),
        _ordered_platforms(is_row).alias("_platforms"),
    )
    c = F.col
    out = agg.select(
        *by,
        *(c(n).cast("bigint").alias(n) for n in ("total", "matched", "fee", "review", "missing", "anomalies")),
        c("max_difference").cast(MONEY).alias("max_difference"),
        c("min_difference").cast(MONEY).alias("min_difference"),
        c("missing").cast("bigint").alias("missing_count"),
        F.coalesce(_round2(c("_missing_sum")), F.lit(0).cast(SHOWN)).alias("missing_amount"),
        c("missing_platforms"),
        c("review").cast("bigint").alias("review_count"),
        F.when(c("review") > 0, F.coalesce(c("_top.order_id"), F.lit("nan"))).alias("top_order_id"),
        c("_top.platform").alias("top_platform"),
        _round2(c("_top.difference")).alias("top_difference"),
        _round2(c("_top.total")).alias("top_total"),
        F.when(c("missing") > 0, F.coalesce(c("_urgent.order_id"), F.lit("nan"))).otherwise(F.lit("")).alias("urgent_order_id"),
        c("orphan_count").cast("bigint").alias("orphan_count"),
        F.coalesce(_round2(c("_orphan_sum")), F.lit(0).cast(SHOWN)).alias("orphan_amount"),
        F.size("_platforms").cast("bigint").alias("platform_count"),
        F.array_join("_platforms", "、").alias("platforms"),
    )
    verdict = (
        F.when(c("missing") > 0, F.lit("missing"))
        .when(c("orphan_count") > 0, F.lit("orphan"))
        .when(c("review") > 0, F.lit("review"))
        .otherwise(F.lit("clear"))
    )
    footer = F.concat(
        F.lit("总笔数: "), c("total").cast("string"),
        F.lit("  |  ✅ 匹配: "), c("matched").cast("string"),
        F.lit("  |  ⚠️ 手续费差异: "), c("fee").cast("string"),
        F.lit("  |  ❌ 待查: "), c("review").cast("string"),
        F.lit("  |  ❌ 数据缺失: "), c("missing").cast("string"),
        F.lit("  |  🕊️ 孤儿流水: "), c("orphan_count").cast("string"),
    )
    return out.withColumn("verdict", verdict).withColumn("footer", footer)


SUMMARY_COLUMNS = (
    "total", "matched", "fee", "review", "missing", "anomalies", "max_difference", "min_difference",
    "missing_count", "missing_amount", "missing_platforms", "review_count", "top_order_id", "top_platform",
    "top_difference", "top_total", "urgent_order_id", "orphan_count", "orphan_amount", "platform_count",
    "platforms", "verdict", "footer",
)
CLASS_COUNT_COLUMNS = ("total", "matched", "fee", "review", "missing", "anomalies")


def class_counts(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per class (zeros included) and anomalies; one aggregate, empty input gives zeros."""
    return classified.agg(
        F.count(F.lit(1)).alias("total"),
        *(F.count_if(_is(k)).alias(k) for k in (MATCHED, FEE, REVIEW, MISSING)),
        F.count_if(is_anomaly(rules)).alias("anomalies"),
    ).select(*(F.col(n).cast("bigint").alias(n) for n in CLASS_COUNT_COLUMNS))


def difference_range(classified: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    return classified.agg(
        F.coalesce(F.max("difference"), zero).cast(MONEY).alias("max_difference"),
        F.coalesce(F.min("difference"), zero).cast(MONEY).alias("min_difference"),
    )


def orphan_summary(orphans: DataFrame) -> DataFrame:
    return orphans.agg(
        F.count(F.lit(1)).cast("bigint").alias("orphan_count"),
        F.coalesce(_round2(F.sum("settlement_amount")), F.lit(0).cast(SHOWN)).alias("orphan_amount"),
    )


def platforms_of(lines: DataFrame) -> DataFrame:
    """The platforms with any order line, in fixed order: their number and one text.  Orders and ledger aren't joined for it."""
    return lines.select("source_rank", "platform").distinct().agg(_ordered_platforms(F.lit(True)).alias("_platforms")).select(
        F.size("_platforms").cast("bigint").alias("platform_count"), F.array_join("_platforms", "、").alias("platforms")
    )
