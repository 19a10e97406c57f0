"""Alerts for orders that are still unpaid some days after they were loaded, while orders and payments stream in.

All rows of a micro-batch are first reduced to one *fact* per order or paid id:
when it was first loaded, and the amounts of its first line.  Facts are appended to the state folder,
those of orders under the day on which they fall due.  A micro-batch then looks
only at orders that fell due since the last one, and at its own.

An alert is written once, by the micro-batch that finds it.  Every micro-batch writes to folders of its own number
and overwrites them, so one that is repeated after a stop changes nothing.
Amounts and late payments may still come after an alert; ``overdue`` reads them from the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import PLATFORMS
from ledgerlens.functions.money import bounded
from ledgerlens.functions.text import utc_day
from ledgerlens.operators.match import load_settlements
from ledgerlens.operators.normalize import normalize_lines, union_all
from ledgerlens.sources.paths import path_exists

_ORDERS = ("platform string, order_id string, loaded_at timestamp, src_row bigint, total decimal(18,4), platform_fee decimal(18,4), "
           "due_day date, batch_id bigint")
_PAYMENTS = "order_id string, paid_at timestamp, batch_id bigint"
_ALERTS = "platform string, order_id string, due_at timestamp, batch_id bigint"
_CLOCK = "latest_micros bigint, batch_id bigint"


def _first_loaded(facts: DataFrame) -> DataFrame:
    """One row per order: when it was first loaded, and the amounts of its first line."""
    return facts.groupBy("platform", "order_id").agg(
        F.min("loaded_at").alias("loaded_at"), F.min("src_row").alias("src_row"),
        F.min_by("total", "src_row").alias("total"), F.min_by("platform_fee", "src_row").alias("platform_fee"))


def event_stream(exports: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Raw order exports and the raw ledger, each a stream, as one stream of order lines and payments (platform null)."""
    columns = ("platform", "order_id", "loaded_at", "src_row", "total", "platform_fee")
    lines = [normalize_lines(raw, PLATFORMS[name]).select(*columns) for name, raw in exports.items()]
    none = F.lit(None)
    payments = load_settlements(ledger).select(
        none.cast("string").alias("platform"), "order_id", F.col("ledger_loaded_at").alias("loaded_at"), F.col("ledger_pos").alias("src_row"),
        none.cast("decimal(18,4)").alias("total"), none.cast("decimal(18,4)").alias("platform_fee"))
    return union_all([*lines, payments])


@dataclass
class OverdueAlerts:
    spark: SparkSession
    state_root: str
    days: int = 14

    def _path(self, name: str) -> str:
        return f"{self.state_root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self._path(name)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, batch_id: int, by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(f"{self._path(name)}/batch_id={batch_id}")

    def _due_at(self) -> Column:
        return F.timestamp_micros(F.unix_micros("loaded_at") + self.days * 86_400_000_000)

    def _process(self, events: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's facts to the state and write the alerts that it raises."""
        before = F.col("batch_id") < batch_id
        earlier = self._read("clock", _CLOCK).where(before).agg(F.max("latest_micros")).first()[0]
        self._write(events.agg(F.unix_micros(F.max("loaded_at")).alias("latest_micros")), "clock", batch_id)
        latest = self._read("clock", _CLOCK).where(F.col("batch_id") <= batch_id).agg(F.max("latest_micros")).first()[0]
        if latest is None:
            return
        named = events.where(F.col("order_id").isNotNull())
        orders = _first_loaded(named.where(F.col("platform").isNotNull())).withColumn("due_day", utc_day(self._due_at()))
        self._write(orders, "orders", batch_id, by="due_day")
        self._write(named.where(F.col("platform").isNull()).groupBy("order_id").agg(F.min("loaded_at").alias("paid_at")), "payments", batch_id)

        now = F.timestamp_micros(F.lit(latest))
        facts = self._read("orders", _ORDERS).where(F.col("batch_id") <= batch_id)
        fell_due = F.col("due_day") <= utc_day(now)
        if earlier is not None:  # what fell due earlier has been looked at, unless it only comes now
            fell_due = fell_due & ((F.col("due_day") >= utc_day(F.timestamp_micros(F.lit(earlier)))) | (F.col("batch_id") == batch_id))
        due = _first_loaded(facts.where(fell_due)).withColumn("due_at", self._due_at()).where(F.col("due_at") <= now)
        raised = self._read("alerts", _ALERTS).where(before).select("platform", "order_id")
        paid = self._paid(batch_id).where(F.col("paid_at").isNotNull())
        unpaid = due.join(paid, "order_id", "left").where(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at")))
        self._write(unpaid.join(raised, ["platform", "order_id"], "left_anti").select("platform", "order_id", "due_at"), "alerts", batch_id)

    def _paid(self, batch_id: int | None = None) -> DataFrame:
        payments = self._read("payments", _PAYMENTS)
        seen = payments if batch_id is None else payments.where(F.col("batch_id") <= batch_id)
        return seen.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start consuming ``event_stream`` rows; ``available_now`` drains what has landed and stops."""
        writer = events.writeStream.foreachBatch(self._process).option("checkpointLocation", self._path("checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def alerts(self) -> DataFrame:
        """Every alert, once, with the micro-batch that raised it."""
        return self._read("alerts", _ALERTS)

    def overdue(self) -> DataFrame:
        """The orders alerts were raised for, with what they are worth and when they were paid after all.

        An alert is dropped here if a payment that had landed in time was read only after it.
        """
        alerts = self.alerts().select("platform", "order_id").distinct()
        orders = _first_loaded(self._read("orders", _ORDERS).join(alerts, ["platform", "order_id"], "left_semi")).withColumn("due_at", self._due_at())
        rows = orders.join(self._paid(), "order_id", "left").where(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at")))
        return rows.select("platform", "order_id", bounded(F.col("total") - F.col("platform_fee")).alias("expected_net"), "due_at", "paid_at")
