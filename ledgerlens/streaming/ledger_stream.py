"""Reconcile while the ledger streams in, against static order exports.

The orders are reduced once (first line per order) and written to the state
folder as a table in buckets by order id.  Micro-batches join against it
instead of re-reading every export, and only their payments are shuffled: the
orders stay where they are, however many micro-batches there are.  Each micro-batch of ledger rows is split by
``foreachBatch``, after one join with the orders, into

* settled rows - the batch's payments paired with their orders, classified
  (a pair's class depends only on the order and that payment, so it never
  changes once written), and
* orphans - the batch's payments that name no order (exports are static, so
  that never changes either).

Both are written to ``batch_id=<n>`` partitions with overwrite, so a
micro-batch replayed after a failure replaces its own output: together with
the checkpoint this gives exactly-once results across restarts.  Orders
still waiting for a payment are not stored; the current view computes them
as the orders whose id no settled row carries.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import DEFAULT_RULES, LEDGER_COLUMNS, SUBTAG_COLUMNS, Rules
from ledgerlens.operators.classify import classify, with_difference, with_subtag
from ledgerlens.operators.match import load_settlements, payments_with_orders, unpaid_orders
from ledgerlens.operators.summary import class_counts
from ledgerlens.sources.paths import path_exists, qualified

ORDER_STATE_COLUMNS = ("order_id", "platform", "source_rank", "total", "platform_fee", "order_pos")
_ORDER_STATE_SCHEMA = (
    "order_id string, platform string, source_rank int, total decimal(18,4), platform_fee decimal(18,4), order_pos bigint"
)


@dataclass
class LedgerStreamReconciler:
    spark: SparkSession
    state_root: str
    rules: Rules = DEFAULT_RULES
    #: Buckets of the order state.  A task holds one bucket's share of a micro-batch in memory; a new number needs ``set_orders`` again.
    buckets: int = 64

    def _path(self, name: str) -> str:
        return f"{self.state_root.rstrip('/')}/{name}"

    def _orders_path(self) -> str:
        return self._path(f"orders_in_{self.buckets}")

    def _orders_table(self) -> str:
        """The order state's name in the session's catalog, which is where Spark looks up buckets; a new session may have to enter it again."""
        path = qualified(self.spark, self._orders_path())
        name = f"ledgerlens_orders_{hashlib.sha1(path.encode()).hexdigest()}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ORDER_STATE_SCHEMA}) USING parquet "
                       f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return name

    def set_orders(self, orders: DataFrame) -> None:
        """Write the static orders (one row per platform and order id) the stream is matched against."""
        dealt = orders.select(*ORDER_STATE_COLUMNS).repartition(self.buckets, "order_id")  # a file per bucket
        dealt.write.insertInto(self._orders_table(), overwrite=True)

    def orders(self) -> DataFrame:
        if not path_exists(self.spark, self._orders_path()):
            raise FileNotFoundError(f"no orders in {self._orders_path()}: call set_orders first")
        return self.spark.table(self._orders_table())

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        ledger = load_settlements(batch)
        orders = self.orders()
        first = [r["order_id"] for r in ledger.select("order_id").take(self.buckets + 1)]
        if len(first) <= self.buckets:  # so few payments need only the buckets that they name
            orders = orders.where(F.col("order_id").isNull() | F.col("order_id").isin([i for i in first if i is not None]))
        rows = payments_with_orders(orders, ledger).persist()  # both outputs come from one join
        settled = rows.where("has_order").withColumn("has_settlement", F.lit(True))
        settled = with_subtag(classify(with_difference(settled), self.rules), self.rules)
        settled.select(*SUBTAG_COLUMNS, "source_rank", "order_pos", "ledger_pos").write.mode("overwrite").parquet(
            f"{self._path('settled')}/batch_id={batch_id}")
        rows.where("NOT has_order").select(*LEDGER_COLUMNS, "ledger_pos").write.mode("overwrite").parquet(
            f"{self._path('orphans')}/batch_id={batch_id}")
        rows.unpersist()

    def start(self, ledger_stream: DataFrame, checkpoint: str, available_now: bool = True,
              name: str | None = None) -> StreamingQuery:
        """Start consuming raw ledger rows; ``available_now`` drains what has landed and stops."""
        w = ledger_stream.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
        if name:
            w = w.queryName(name)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path(name))
        except Exception as e:  # nothing written yet: an empty view
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def settled(self) -> DataFrame:
        return self._read("settled", _SETTLED_SCHEMA)

    def orphans(self) -> DataFrame:
        return self._read("orphans", _ORPHAN_SCHEMA).select(*LEDGER_COLUMNS)

    def classified(self) -> DataFrame:
        """Current rows: every settled pair so far, plus each order nobody has paid yet (missing)."""
        settled = self.settled().select(*SUBTAG_COLUMNS, "source_rank", "order_pos", "ledger_pos")
        missing = unpaid_orders(self.orders(), settled.select("order_id")).withColumn("has_settlement", F.lit(False))
        missing = missing.withColumn("settlement_amount", F.lit(None).cast("decimal(18,4)")).withColumn(
            "channel_fee", F.lit(None).cast("decimal(18,4)"))
        missing = with_subtag(classify(with_difference(missing), self.rules), self.rules)
        return settled.unionByName(missing, allowMissingColumns=True).select(
            *SUBTAG_COLUMNS, "source_rank", "order_pos", "ledger_pos")

    def counts(self) -> DataFrame:
        """Live class counts plus the orphan count."""
        counts = class_counts(self.classified(), self.rules)
        return counts.withColumn("orphan_count", self.orphans().select(F.count(F.lit(1))).scalar().cast("bigint"))


_SETTLED_SCHEMA = (
    "order_id string, platform string, total decimal(18,4), platform_fee decimal(18,4), expected_net decimal(18,4), "
    "transaction_id string, settlement_amount decimal(18,4), channel_fee decimal(18,4), exchange_rate decimal(18,6), "
    "has_settlement boolean, difference decimal(18,4), classification string, subtag string, source_rank int, "
    "order_pos bigint, ledger_pos bigint, batch_id int"
)
_ORPHAN_SCHEMA = (
    "transaction_id string, order_id string, trade_date string, income decimal(18,4), outlay decimal(18,4), "
    "channel_fee decimal(18,4), exchange_rate decimal(18,6), settlement_amount decimal(18,4), "
    "settlement_currency string, ledger_pos bigint, batch_id int"
)
