"""Payments that name no order as it is written, and the orders they may belong to.

Ids that people type differ in signs and in case: ``' #12'`` stands for
``'#12'``.  Two ids are *alike* when they are equal without spaces, tabs and the
signs ``# - _``, and with letters A-Z read as a-z.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, LEDGER_COLUMNS, MONEY, Rules
from ledgerlens.functions.money import bounded
from ledgerlens.operators.classify import classify, with_difference
from ledgerlens.operators.match import distinct_payments, orphan_settlements, unpaid_orders
from ledgerlens.operators.normalize import union_all

_IGNORED_SIGNS = " \t#-_"


def alike_key(order_id: Column) -> Column:
    """What alike ids have in common; null for a null id and for one with nothing left."""
    return F.nullif(F.translate(order_id, ascii_uppercase + _IGNORED_SIGNS, ascii_lowercase), F.lit(""))


def _named(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull())


def _orphan_payments(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Payments, each once, whose order id is that of no order; those without an order id are left out."""
    named = ledger.where(F.col("order_id").isNotNull())
    return distinct_payments(orphan_settlements(_named(orders), named))


def orphan_repairs(orders: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orphan payments beside each order with an alike id, classified as if they were joined.

    ``unpaid`` says whether no ledger row names the order exactly.  An orphan
    like several orders gives a row for each, one like none gives no row.
    The join is on the ids' common key, so a key that very many payments share
    is an ordinary skewed join, which adaptive execution splits.
    """
    orphans = _orphan_payments(orders, ledger).withColumn("_key", alike_key(F.col("order_id"))).withColumnRenamed("order_id", "written_id")
    targets = _named(orders).select("platform", "order_id", "total", "platform_fee", alike_key(F.col("order_id")).alias("_key"))
    pairs = orphans.join(targets, "_key").withColumn("has_settlement", F.lit(True))
    paid = ledger.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_paid", F.lit(True))
    rows = classify(with_difference(pairs), rules).join(paid, "order_id", "left")
    return rows.select("transaction_id", "platform", "order_id", "written_id", F.col("_paid").isNull().alias("unpaid"),
                       "settlement_amount", "difference", "classification")


def repaired_payments(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orphan payments with the one order whose id is alike (``to_platform``, ``to_order_id``), or nulls if there is none or more than one."""
    keyed = _named(orders).select(alike_key(F.col("order_id")).alias("_key"), F.struct("platform", "order_id").alias("_to"))
    single = keyed.groupBy("_key").agg(F.min("_to").alias("_to"), F.count(F.lit(1)).alias("_n")).where((F.col("_n") == 1) & F.col("_key").isNotNull())
    orphans = _orphan_payments(orders, ledger).withColumn("_key", alike_key(F.col("order_id")))
    return orphans.join(single, "_key", "left").select(
        *LEDGER_COLUMNS, F.col("_to.platform").alias("to_platform"), F.col("_to.order_id").alias("to_order_id"))


def _sums(payments: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return payments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"), F.sum("settlement_amount").alias(f"{prefix}_amount"), F.sum("channel_fee").alias(f"{prefix}_fee"))


def settled_orders(orders: DataFrame, ledger: DataFrame, repaired: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every order once, with all its payments added up and what is still open.

    Payments that name the order count, and so do those of ``repaired`` that
    were brought to it.  They are summed per order before they meet the
    orders, so no order is multiplied by its payments.
    """
    exact = _sums(distinct_payments(ledger.where(F.col("order_id").isNotNull())), ["order_id"], "own")
    brought = _sums(repaired.where(F.col("to_order_id").isNotNull()).select(
        F.col("to_platform").alias("platform"), F.col("to_order_id").alias("order_id"), "settlement_amount", "channel_fee"), ["platform", "order_id"], "other")
    joined = _named(orders).join(exact, "order_id", "left").join(brought, ["platform", "order_id"], "left")

    def both(what: str) -> Column:
        return F.coalesce(f"own_{what}", F.lit(0)) + F.coalesce(f"other_{what}", F.lit(0))

    rows = joined.select(
        "platform", "order_id", "total", "platform_fee", both("n").cast("bigint").alias("payments"), bounded(both("amount")).alias("received"),
        bounded(both("fee")).alias("channel_fee"), F.col("other_n").isNotNull().alias("repaired"))
    open_rows = with_difference(rows.withColumn("settlement_amount", F.col("received"))).withColumn("has_settlement", F.col("payments") > 0)
    return classify(open_rows, rules).select(
        "platform", "order_id", "total", "platform_fee", "expected_net", "payments", "received", "channel_fee",
        F.col("difference").alias("open_amount"), "repaired", "classification")


def payment_suggestions(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each payment that names no known order, the unpaid order that fits its amount and date best.

    An order fits when its expected net is the amount, or the amount before
    the channel's fee, and it was placed by the payment's trade date.  The latest fits best.

    Many orders and payments may share one amount, so they are never paired.
    Orders are counted per amount and day; these counts are added up along the
    days of each amount; and every payment looks up its amount and date.
    """
    net = bounded(F.col("total") - F.col("platform_fee")).alias("amount")
    waiting = _named(unpaid_orders(orders, ledger)).select(net, F.substring("created_at", 1, 10).alias("day"), "source_rank", "platform", "order_id")
    best = F.min(F.struct("source_rank", "order_id", "platform")).alias("best")
    days = waiting.where(F.col("day").isNotNull()).groupBy("amount", "day").agg(F.count(F.lit(1)).alias("n"), best)
    unnamed = distinct_payments(ledger.where(F.col("order_id").isNull()))
    payments = _orphan_payments(orders, ledger).unionByName(unnamed).where(F.col("settlement_amount") > 0)
    amount, fee = F.col("settlement_amount"), F.coalesce("channel_fee", F.lit(0).cast(MONEY))
    wanted = F.array_distinct(F.array(amount, bounded(amount + fee)))  # an order has one net amount, so the two never count one twice
    sought = payments.select(
        "transaction_id", "ledger_pos", F.col("order_id").alias("written_id"), "trade_date", "settlement_amount", F.explode(wanted).alias("amount"))

    # one row per amount and day; an order day comes before the payments of that day
    asked = sought.select("amount", F.col("trade_date").alias("day")).distinct()
    events = union_all([days.withColumn("asked", F.lit(False)),
                        asked.withColumns({"n": F.lit(None).cast("bigint"), "best": F.lit(None).cast(days.schema["best"].dataType), "asked": F.lit(True)})])
    so_far = Window.partitionBy("amount").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("best").isNotNull(), F.struct(F.col("day").alias("order_day"), "best")), ignorenulls=True).over(so_far)
    answers = events.select("amount", F.col("day").alias("trade_date"), "asked", F.sum("n").over(so_far).alias("n"), latest.alias("latest"))
    found = sought.join(answers.where("asked and n > 0").drop("asked"), ["amount", "trade_date"])

    def preferred(row: Column) -> Column:
        """Sorts the latest day first, then the platform's rank, then the id."""
        return F.struct(-F.unix_date(F.try_to_date(row["order_day"], "yyyy-MM-dd")), row["best"]["source_rank"], row["best"]["order_id"])

    per_payment = found.groupBy("transaction_id", F.when(F.col("transaction_id").isNull(), F.col("ledger_pos")).alias("_pos")).agg(
        F.first("written_id").alias("written_id"), F.first("trade_date").alias("trade_date"), F.first("settlement_amount").alias("settlement_amount"),
        F.sum("n").alias("candidates"), F.min_by("latest", preferred(F.col("latest"))).alias("chosen"))
    return per_payment.select(
        "transaction_id", "written_id", "trade_date", "settlement_amount", "candidates", F.col("chosen.best.platform").alias("platform"),
        F.col("chosen.best.order_id").alias("order_id"), F.col("chosen.order_day").alias("order_date"))
