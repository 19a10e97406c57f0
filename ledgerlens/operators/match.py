"""Pair orders with ledger payments, and find payments that belong to no order.

The join is on ``order_id`` alone, ignoring platform: one payment can settle
the same id on two platforms.  Null ids (blank ledger ids, order lines
without an id) match each other, as in a null-safe equality.

Plan shape, chosen for skew:

* non-null ids: an inner equi-join (adaptive execution can split a skewed
  partition on either side of an inner join, but not the preserved side of
  an outer join), plus a left-anti join against the distinct paid ids for
  orders with no payment;
* null ids: null ids of a platform collapse to one order, so the null-id
  orders are at most one row per platform.  That side is broadcast, and the
  many blank-id ledger rows - one hot key - stream past it without a shuffle.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER, LEDGER_COLUMNS, LEDGER_MONEY, LEDGER_REQUIRED, MONEY, RATE
from ledgerlens.functions.money import parse_cell
from ledgerlens.operators.normalize import blank_to_null, union_all


#: A key with at least about this many ledger rows is heavy, whatever the ledger's size, and gets salted.
HEAVY_ROWS = 100_000
#: Heavy keys that are salted at most, the largest first; they are broadcast, at some 50 bytes each.
MOST_HEAVY_KEYS = 1_000_000
#: Ledger rows per salt of a heavy key: its salt count is its rows / this, at most the partition count.
ROWS_PER_SALT = 100_000
#: Rows that a key of HEAVY_ROWS rows has in the sample it is found by.
SAMPLED_ROWS = 200


def load_settlements(raw: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """The ledger in normalised form; the five amount columns parsed exactly.

    ``order_id`` is the related order id with empty text as null.  Carries
    ``ledger_pos`` (file position) and ``ledger_loaded_at`` besides the
    ledger columns.  An absent fee column counts as 0.
    """
    columns = LEDGER.columns if columns is None else columns
    cols = {}
    for name in LEDGER_COLUMNS:
        src = columns.get(name)
        present = src is not None and src in raw.columns
        if not present and name in LEDGER_REQUIRED:
            raise ValueError(f"ledger: required column {src or name!r} is absent")
        c = F.col(f"`{src}`") if present else None
        if name in LEDGER_MONEY:
            dtype = RATE if name == "exchange_rate" else MONEY
            if c is None:
                c = F.lit(0).cast(dtype) if name == "channel_fee" else F.lit(None).cast(dtype)
            else:
                c = parse_cell(raw, src, dtype)
                c = F.coalesce(c, F.lit(0).cast(dtype)) if name == "channel_fee" else c
        else:
            c = F.lit(None).cast("string") if c is None else c.cast("string")
            if name == "order_id":
                c = blank_to_null(c)
        cols[name] = c.alias(name)
    pos = F.col("src_row").cast("bigint") if "src_row" in raw.columns else F.lit(None).cast("bigint")
    loaded = F.col("loaded_at") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp")
    return raw.select(*cols.values(), pos.alias("ledger_pos"), loaded.alias("ledger_loaded_at"))


def distinct_payments(ledger: DataFrame) -> DataFrame:
    """The ledger with each transaction once, however often it was loaded; rows without a transaction id go by their position."""
    position = F.when(F.col("transaction_id").isNull(), F.col("ledger_pos"))
    rest = [c for c in ledger.columns if c != "transaction_id"]
    once = ledger.groupBy("transaction_id", position.alias("_pos")).agg(F.min_by(F.struct(*rest), "ledger_pos").alias("_row"))
    return once.select("transaction_id", "_row.*")


def _split(df: DataFrame):
    return df.where(F.col("order_id").isNotNull()), df.where(F.col("order_id").isNull())


def paired_rows(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every (order, ledger row) pair with equal ids (null ids equal each other)."""
    o_keyed, o_null = _split(orders)
    l_keyed, l_null = _split(ledger)
    paid = o_keyed.join(l_keyed, "order_id", "inner")
    # at most one null-id order per platform: a bounded broadcast side
    o_null_b = F.broadcast(o_null.withColumnRenamed("order_id", "_oid"))
    paid_null = l_null.join(o_null_b, F.col("order_id").eqNullSafe(F.col("_oid")), "inner").drop("_oid")
    return union_all([paid, paid_null.select(*paid.columns)])


def payments_with_orders(orders: DataFrame, ledger: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Every ledger row with each order it names, or alone; ``has_order`` tells them apart (null ids equal each other).

    For a few payments against many orders: only the payments are held in
    memory, and the orders stream past them without being sorted.  Orders read
    from a table in buckets by ``order_id`` are not shuffled either.  An id with
    ``heavy_rows`` payments or more would fill one task's memory, so its orders
    go to the payments instead, as those without an id do.
    """
    heavy = [r["_hid"] for r in heavy_ids(ledger, 1, heavy_rows).where(F.col("_hid").isNotNull()).collect()]
    sent = F.col("order_id").isNull() | F.col("order_id").isin(heavy) if heavy else F.col("order_id").isNull()
    orders = orders.withColumn("has_order", F.lit(True))
    keyed = ledger.where(~sent).hint("shuffle_hash").join(orders.where(~sent), "order_id", "left")
    # at most one order per platform and id: a bounded broadcast side
    few = F.broadcast(orders.where(sent).withColumnRenamed("order_id", "_oid"))
    rest = ledger.where(sent).join(few, F.col("order_id").eqNullSafe(F.col("_oid")), "left").drop("_oid")
    return keyed.unionByName(rest).withColumn("has_order", F.coalesce("has_order", F.lit(False)))


def unpaid_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders whose id no ledger row names."""
    o_keyed, o_null = _split(orders)
    l_keyed, l_null = _split(ledger)
    paid_ids = l_keyed.select("order_id").distinct()
    unpaid = o_keyed.join(paid_ids, "order_id", "left_anti")
    null_ids = F.broadcast(l_null.select(F.col("order_id").alias("_oid")).distinct())
    unpaid_null = o_null.join(null_ids, F.col("order_id").eqNullSafe(F.col("_oid")), "left_anti")
    return union_all([unpaid, unpaid_null.select(*unpaid.columns)])


ROW, ORPHAN, DROP = "row", "orphan", "drop"


def heavy_ids(ledger: DataFrame, salts: int, heavy_rows: int = HEAVY_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Order ids (null included) with so many ledger rows that one task should not join them alone.

    They are found in a sample by hash, one row in ``heavy_rows / SAMPLED_ROWS``,
    so only that share of the ledger's ids is shuffled.  A heavy id has some 200
    rows there, and it is recognised from two thirds of that.  ``_nsalt`` says how
    many salts to spread it over, for about ``rows_per_salt`` rows each.  The
    sample decides how rows are spread, never which rows there are.
    """
    every = max(1, heavy_rows // SAMPLED_ROWS)
    least = heavy_rows if every == 1 else heavy_rows * 2 // (3 * every)
    sampled = ledger.where(F.pmod(F.xxhash64("ledger_pos", "transaction_id"), F.lit(every)) == 0)
    counts = sampled.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
    nsalt = F.least(F.lit(salts), F.ceil(F.col("_n") * every / F.lit(rows_per_salt))).cast("int")
    return counts.orderBy(F.desc("_n")).limit(MOST_HEAVY_KEYS).select(F.col("order_id").alias("_hid"), nsalt.alias("_nsalt"))


def _flag_heavy(df: DataFrame, heavy: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the row's salt count (1 for keys that are not heavy)."""
    # the same broadcast side for orders and ledger, so it is built once and reused
    side = F.broadcast(heavy)
    flagged = df.join(side, df["order_id"].eqNullSafe(side["_hid"]), "left").drop("_hid")
    return flagged.withColumn(name, F.coalesce(F.col("_nsalt"), F.lit(1))).drop("_nsalt")


def reconcile_join(orders: DataFrame, ledger: DataFrame, salts: int | None = None,
                   heavy_rows: int = HEAVY_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Orders and ledger rows in ONE full outer join: pairs, unpaid orders and orphans together.

    ``kind`` is 'row' for an order-payment pair or an unpaid order (then
    ``has_settlement`` is false) and 'orphan' for a ledger row that names no
    order; ledger columns keep their names, ``order_id`` is the order's id
    (the ledger's for orphans).  Null ids equal each other.

    Hot keys are salted.  The blank ledger id (withdrawals, adjustments) is
    the usual one, but any id can be: ``heavy_ids`` finds them and sizes a
    salt count for each.  Ledger rows of a heavy id take a salt from a hash
    of their own columns, and the orders with that id - at most one per
    platform - are copied once per salt, so the key spreads over many
    shuffle partitions while each pair still meets exactly once.  A heavy id always has payments, so copies that
    met none are dropped; every other key keeps its single, unsalted copy and
    ordinary full-outer-join semantics.
    """
    salts = salts or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = heavy_ids(ledger, salts, heavy_rows, rows_per_salt)
    o = _flag_heavy(orders, heavy, "_oh").withColumn("_o", F.lit(True)).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_oh") - 1)))
    lsalt = F.pmod(F.xxhash64("transaction_id", "ledger_pos", "trade_date"), F.col("_lh"))
    l = (_flag_heavy(ledger, heavy, "_lh").withColumnRenamed("order_id", "_lid")
         .withColumns({"_l": F.lit(True), "_lsalt": lsalt.cast("int")}))
    j = o.join(l, o["order_id"].eqNullSafe(l["_lid"]) & (o["_salt"] == l["_lsalt"]), "full_outer")
    has_o, has_l = F.col("_o").isNotNull(), F.col("_l").isNotNull()
    # an order copy that met no payment stands for a missing order only when it is its key's sole copy
    kind = (
        F.when(has_o & has_l, F.lit(ROW))
        .when(has_o & (F.col("_oh") == 1), F.lit(ROW))
        .when(has_o, F.lit(DROP))
        .otherwise(F.lit(ORPHAN))
    )
    out = j.withColumns({
        "kind": kind,
        "order_id": F.when(has_o, F.col("order_id")).otherwise(F.col("_lid")),
        "has_settlement": has_l,
    }).where(F.col("kind") != DROP)
    return out.drop("_o", "_l", "_oh", "_lh", "_salt", "_lsalt", "_lid")


def match_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join of orders to ledger rows on order_id (null ids equal), written for skew.

    One row per (order, matching ledger row), or one row with null ledger
    columns and ``has_settlement`` false for an order nobody paid.  Split
    payments and repeated ledger rows each give a row; nothing is summed.
    """
    return reconcile_join(orders, ledger).where(F.col("kind") == ROW).drop("kind")


def orphan_settlements(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose order id is the id of no order on any platform.

    Repeated ledger rows are each kept.  A null ledger id is an orphan only
    when no export has a line with a null id.
    """
    o_keyed, o_null = _split(orders.select("order_id"))
    l_keyed, l_null = _split(ledger)
    keyed = l_keyed.join(o_keyed.distinct(), "order_id", "left_anti")
    null_ids = F.broadcast(o_null.select(F.col("order_id").alias("_oid")).distinct())
    nulls = l_null.join(null_ids, F.col("order_id").eqNullSafe(F.col("_oid")), "left_anti")
    return keyed.unionByName(nulls.select(*keyed.columns))
