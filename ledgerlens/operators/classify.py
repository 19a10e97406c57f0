"""Differences, the four classes, fee subtags and anomaly ranking.

All rules are Column expressions over exact decimals, evaluated in the same
codegen stage as the join that produces the rows.

Classes, first rule wins, with d = |difference| and c = channel fee (null as
0): no ledger row -> missing; d > T -> review; c > 0 and |d - c| <= fee
tolerance -> fee; d < T -> matched; otherwise (d = T) -> review.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, FEE, MATCHED, MISSING, MONEY, REVIEW, Rules
from ledgerlens.functions.money import bounded
from ledgerlens.functions.ranking import global_row_number


def _dec(x) -> Column:
    d = Decimal(str(x))
    return F.lit(d)


def with_difference(matched: DataFrame) -> DataFrame:
    """expected_net = total - platform_fee; difference = expected_net - amount (missing amount as 0).

    Positive means underpaid.  Exact decimal arithmetic, no rounding.
    """
    net = bounded(F.col("total") - F.col("platform_fee"))
    paid = F.coalesce(F.col("settlement_amount"), F.lit(0).cast(MONEY))
    return matched.withColumns({"expected_net": net, "difference": bounded(net - paid)})


def classification_at(threshold, fee_tolerance=DEFAULT_RULES.fee_tolerance) -> Column:
    d = F.abs(F.col("difference"))
    c = F.coalesce(F.col("channel_fee"), F.lit(0).cast(MONEY))
    t = _dec(threshold)
    return (
        F.when(~F.col("has_settlement"), F.lit(MISSING))
        .when(d > t, F.lit(REVIEW))
        .when((c > 0) & (F.abs(d - c) <= _dec(fee_tolerance)), F.lit(FEE))
        .when(d < t, F.lit(MATCHED))
        .otherwise(F.lit(REVIEW))
    )


def classify(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rows.withColumn("classification", classification_at(rules.threshold, rules.fee_tolerance))


def subtag_expr(rules: Rules = DEFAULT_RULES) -> Column:
    """Whose fee explains a fee-class gap: channel, platform or compound (each fee tested alone)."""
    d = F.abs(F.col("difference"))
    tol = _dec(rules.subtag_tolerance)

    def fits(c: Column) -> Column:
        fee = F.coalesce(c, F.lit(0).cast(MONEY))
        return (fee > 0) & (F.abs(d - fee) <= tol)

    ch, pf = fits(F.col("channel_fee")), fits(F.col("platform_fee"))
    return (
        F.when(F.col("classification") != FEE, F.lit(""))
        .when(ch & pf, F.lit("compound"))
        .when(ch, F.lit("channel"))
        .when(pf, F.lit("platform"))
        .otherwise(F.lit("channel"))
    )


def with_subtag(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return classified.withColumn("subtag", subtag_expr(rules))


def is_anomaly(rules: Rules = DEFAULT_RULES) -> Column:
    """|difference| > T, strictly, whatever the class."""
    return F.abs(F.col("difference")) > _dec(rules.threshold)


def anomaly_filter(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return classified.where(is_anomaly(rules))


def anomaly_order() -> list[Column]:
    return [
        F.abs(F.col("difference")).desc(),
        F.col("order_id").asc_nulls_first(),
        F.col("platform").asc_nulls_first(),
        F.col("transaction_id").asc_nulls_first(),
    ]


def anomalies_ranked(classified: DataFrame, rules: Rules = DEFAULT_RULES, within: tuple[str, ...] = ()) -> DataFrame:
    """Anomalies with a rank 1, 2, ... by |difference| descending, over all rows or within each value of some columns."""
    return global_row_number(anomaly_filter(classified, rules), anomaly_order(), "rank", within)


def top_anomalies(classified: DataFrame, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The k largest anomalies; a per-partition top-k then a k-row merge (no full sort)."""
    order = anomaly_order()
    top = anomaly_filter(classified, rules).orderBy(*order).limit(max(int(k), 0))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_anomalies_per_platform(classified: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each platform's k largest anomalies.

    ``row_number() <= k`` over a platform window plans as a group limit that
    keeps only k rows per platform in each partition before the shuffle, so
    the busiest platform costs k rows per task, not all its rows.
    """
    w = Window.partitionBy("platform").orderBy(
        F.abs(F.col("difference")).desc(), F.col("order_id").asc_nulls_first(),
        F.col("transaction_id").asc_nulls_first(),
    )
    ranked = anomaly_filter(classified, rules).withColumn("platform_rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("platform_rank") <= int(k))
