"""Statements for finance: by order month, by day of the payment account, and by product.

Each joins sums, never rows: payments are made distinct by transaction and
added up per order id before they meet the orders, and order flags are found
before they meet the SKU lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import MISSING, REVIEW
from ledgerlens.functions.money import bounded
from ledgerlens.operators.match import distinct_payments
from ledgerlens.operators.normalize import union_all


def monthly_statement(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per platform and order month: orders, what was sold, what the platform kept, what arrived and what is open.

    A payment counts for the month of its order, whenever it was paid.  An id
    used on two platforms has its payments counted on both.  Orders without an
    id are left out.
    """
    payments = distinct_payments(ledger.where(F.col("order_id").isNotNull()))
    received = payments.groupBy("order_id").agg(F.sum("settlement_amount").alias("received"))
    paid = orders.where(F.col("order_id").isNotNull()).join(received.withColumn("paid", F.lit(True)), "order_id", "left")
    sums = paid.groupBy("platform", F.substring("created_at", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("paid").isNull()).alias("unpaid_orders"), F.sum("total").alias("total"),
        F.sum("platform_fee").alias("platform_fee"), F.coalesce(F.sum("received"), F.lit(0)).alias("received"))
    net = F.col("total") - F.col("platform_fee")
    return sums.select(
        "platform", "month", "orders", "unpaid_orders", bounded(F.col("total")).alias("total"), bounded(F.col("platform_fee")).alias("platform_fee"),
        bounded(net).alias("expected_net"), bounded(F.col("received")).alias("received"), bounded(net - F.col("received")).alias("open_amount"))


def account_statement(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per currency and trade date: money for known orders, for unknown ones, other entries, and the balance so far."""
    currency = F.translate("settlement_currency", ascii_lowercase, ascii_uppercase).alias("currency")
    entries = distinct_payments(ledger).groupBy(currency, "trade_date", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("settlement_amount").alias("amount"))
    known = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("known", F.lit(True))
    named = entries.where(F.col("order_id").isNotNull()).join(known, "order_id", "left")
    kind = F.when(F.col("known"), F.lit("order")).otherwise(F.lit("orphan"))
    # entries without an order id are one hot key, so they stay out of the join
    kinds = union_all([named.select("currency", "trade_date", "n", "amount", kind.alias("kind")),
                       entries.where(F.col("order_id").isNull()).select("currency", "trade_date", "n", "amount", F.lit("other").alias("kind"))])

    def part(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0)).alias(f"{name}_amount")

    days = kinds.groupBy("currency", "trade_date").agg(F.sum("n").alias("entries"), part("order"), part("orphan"), part("other"))
    so_far = Window.partitionBy("currency").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per day
    balance = F.sum(F.col("order_amount") + F.col("orphan_amount") + F.col("other_amount")).over(so_far)
    return days.withColumn("balance", balance).select(
        "currency", "trade_date", "entries", *(bounded(F.col(c)).alias(c) for c in ("order_amount", "orphan_amount", "other_amount", "balance")))


def sku_exposure(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per SKU: the orders it is on, those of them that are missing or in review, and what its own lines there are worth.

    ``classified`` rows are first reduced to two flags per order, so lines are
    not multiplied by payments.  A line loaded twice counts once.  Lines without an order id are left out.
    """
    flags = classified.where(F.col("order_id").isNotNull()).groupBy("platform", "order_id").agg(
        F.max(F.col("classification") == MISSING).alias("missing"), F.max(F.col("classification") == REVIEW).alias("review"))
    # the position is part of the key, so an order with very many lines is spread over all tasks
    once = lines.where(F.col("order_id").isNotNull()).groupBy("platform", "order_id", "sku", "src_row").agg(F.max("item_total").alias("item_total"))
    on_order = once.groupBy("platform", "order_id", "sku").agg(F.sum("item_total").alias("item_total"))
    rows = on_order.join(flags, ["platform", "order_id"])

    def worth(flag: Column) -> Column:
        return bounded(F.coalesce(F.sum(F.when(flag, F.col("item_total"))), F.lit(0)))

    return rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("missing").alias("missing_orders"), F.count_if("review").alias("review_orders"),
        worth(F.lit(True)).alias("item_total"), worth(F.col("missing")).alias("missing_item_total"), worth(F.col("review")).alias("review_item_total"))
