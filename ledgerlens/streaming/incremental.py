"""Keep the reconciliation current as export and ledger rows land, resumable at any point.

Rows arrive in batches; the rows of one table that share a ``loaded_at`` are a
batch.  One call of ``run`` takes every batch not yet committed as one
increment ``n`` and:

1. writes the increment's order aggregates (first line per order among its
   lines) to ``parts/inc=n`` and its ledger rows to ``ledger/inc=n``;
2. writes the order ids it touches to ``touched/inc=n``;
3. recomputes, for the touched ids only, the orders (combining every
   increment's aggregates - "first line" is associative) and their ledger
   rows, classifies them and writes ``result/inc=n`` and ``orphans/inc=n``;
4. writes ``commits/inc=n`` listing the batches it covered - last.

Every step overwrites its own ``inc=n`` partitions and ``n`` is one more
than the last committed increment, so a run stopped anywhere - also in the
middle of an increment - is simply repeated by the next call, and replaying
committed data changes nothing.  Batches are told apart by their exact load
time, so rows that land later on a day already processed are taken too.

Within an increment, rows lie in buckets of order ids, and step 3 reads only
the buckets that hold a touched id.  Once ``merge_after`` increments have
piled up, the next call first merges them into one, committed last like any
other, under ``merges``.  Readers start at the latest merge, so the number of
files that a call reads stays bounded however long the state lives.  Folders
of increments before it are not read again and can be removed, unless a reader
is still at work (``retired`` names them); this class removes nothing.

Readers see only committed increments and, per order id, the rows since the
increment that last recomputed it (merge-on-read).  Blank ids are the one key
whose rows pile up for ever: once their orders are settled, new blank payments
are only appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_RULES, LEDGER, LEDGER_COLUMNS, SUBTAG_COLUMNS, Rules
from ledgerlens.functions.text import utc_day
from ledgerlens.operators.classify import classify, with_difference, with_subtag
from ledgerlens.operators.match import ORPHAN, ROW, load_settlements, reconcile_join
from ledgerlens.operators.normalize import normalize_by_mapping, union_all
from ledgerlens.sources.paths import finished_folders
from ledgerlens.sources.tables import RawInputs


#: Buckets of order ids in each increment.  The files are laid out by it: another number needs a new state folder.
BUCKETS = 64

_AMOUNTS = "total decimal(18,4), platform_fee decimal(18,4)"
_ORDER_PLACE = "source_rank int, order_pos bigint"
_LEDGER_ROW = (
    "transaction_id string, order_id string, trade_date string, income decimal(18,4), outlay decimal(18,4), "
    "channel_fee decimal(18,4), exchange_rate decimal(18,6), settlement_amount decimal(18,4), settlement_currency string, ledger_pos bigint"
)
#: The tables of an increment; each also has its ``inc`` and, but for the lists of batches, its ``bucket``.
_SCHEMAS = {
    "parts": f"platform string, order_id string, {_AMOUNTS}, {_ORDER_PLACE}",
    "ledger": f"{_LEDGER_ROW}, ledger_loaded_at timestamp",
    "touched": "order_id string, recomputed boolean",
    "result": (
        f"order_id string, platform string, {_AMOUNTS}, expected_net decimal(18,4), transaction_id string, "
        "settlement_amount decimal(18,4), channel_fee decimal(18,4), exchange_rate decimal(18,6), has_settlement boolean, "
        f"difference decimal(18,4), classification string, subtag string, {_ORDER_PLACE}, ledger_pos bigint"
    ),
    "orphans": _LEDGER_ROW,
}
_BATCHES = "source string, loaded_at timestamp, committed_at timestamp"


def _same_id(left: DataFrame, right: DataFrame) -> Column:
    return left["order_id"].eqNullSafe(right["order_id"])


def _first_parts(parts: DataFrame, position: str = "order_pos") -> DataFrame:
    """One row per order: the amounts at its first position, over lines or over what was taken from them before."""
    return parts.groupBy("source_rank", "platform", "order_id").agg(
        F.min_by("total", position).alias("total"), F.min_by("platform_fee", position).alias("platform_fee"),
        F.min(position).alias("order_pos"))


@dataclass
class IncrementalReconciler:
    spark: SparkSession
    state_root: str
    rules: Rules = DEFAULT_RULES
    merge_after: int = 16

    def _path(self, name: str, inc: int | None = None) -> str:
        base = f"{self.state_root.rstrip('/')}/{name}"
        return base if inc is None else f"{base}/inc={inc}"

    def _written(self, name: str) -> list[int]:
        """The increments whose folder of this name was written to its end."""
        return sorted(int(folder.partition("=")[2]) for folder in finished_folders(self.spark, self._path(name)))

    def increments(self) -> list[int]:
        """The increments to read: the latest merge and those committed after it."""
        merges = self._written("merges")[-1:]
        return merges + [n for n in self._written("commits") if not merges or n > merges[0]]

    def retired(self) -> list[str]:
        """Folders that readers starting now no longer need, since a merge took over their rows."""
        merges = self._written("merges")
        return [self._path(name, n) for name in (*_SCHEMAS, "reading", "joined", "commits", "merges")
                for n in (self._written(name) if merges else ()) if n < merges[-1]]

    def _read(self, name: str, increments: list[int], buckets: list[int] | None = None) -> DataFrame:
        schema = f"{_SCHEMAS[name]}, inc int, bucket int"
        if not increments:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self._path(name)).parquet(*(self._path(name, n) for n in increments))
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    def _write(self, df: DataFrame, name: str, inc: int) -> None:
        columns = [f.split()[0] for f in _SCHEMAS[name].split(", ")]
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")
        # rebalanced, so that a bucket with a hot id becomes several files written side by side
        dealt = df.select(*columns, bucket.alias("bucket")).hint("rebalance", F.col("bucket"))
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(self._path(name, inc))

    def commits(self) -> DataFrame:
        """The committed batches."""
        merges = self._written("merges")[-1:]
        paths = [self._path("merges", n) for n in merges] + [self._path("commits", n) for n in self.increments() if n not in merges]
        return self.spark.read.schema(_BATCHES).parquet(*paths) if paths else self.spark.createDataFrame([], _BATCHES)

    def _pending(self, df: DataFrame, source: str, until) -> DataFrame:
        """The rows of batches not yet committed; the scan starts at the earliest of them."""
        times = df.select("loaded_at").distinct()
        if until is not None:
            times = times.where(utc_day("loaded_at") < F.lit(until).cast("date"))
        committed = self.commits().where(F.col("source") == source).select("loaded_at")
        times = times.join(committed, "loaded_at", "left_anti")
        earliest = times.agg(F.unix_micros(F.min("loaded_at"))).first()[0]
        if earliest is None:
            return df.limit(0)
        return df.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(earliest))).join(times, "loaded_at", "left_semi")

    def run(self, inputs: RawInputs, until=None, stop_after_step: int | None = None) -> bool:
        """Process every landed, uncommitted batch (of days before ``until``, a date, if given); False when nothing was pending.

        ``stop_after_step`` (1-3) ends the call early without committing, as a crash would.
        """
        done = self.increments()
        if len(done) > self.merge_after:
            done = [self.merge()]
        inc = done[-1] + 1 if done else 1
        exports = {k: self._pending(v, k, until) for k, v in inputs.exports.items()}
        ledger_raw = self._pending(inputs.ledger, LEDGER.table, until)
        batches = union_all([df.select(F.lit(name).alias("source"), "loaded_at").distinct()
                             for name, df in [*exports.items(), (LEDGER.table, ledger_raw)]])
        # fixed now: what is committed at the end is what was read here, whatever lands meanwhile
        batches.write.mode("overwrite").parquet(self._path("reading", inc))
        batches = self.spark.read.parquet(self._path("reading", inc))
        if batches.isEmpty():
            return False

        def of_batches(name: str, df: DataFrame) -> DataFrame:
            return df.join(batches.where(F.col("source") == name).select("loaded_at"), "loaded_at", "left_semi")

        lines = normalize_by_mapping({k: of_batches(k, v) for k, v in exports.items()})
        self._write(_first_parts(lines, "src_row"), "parts", inc)
        self._write(load_settlements(of_batches(LEDGER.table, ledger_raw)), "ledger", inc)
        if stop_after_step == 1:
            return True

        new_parts, new_ledger = self._read("parts", [inc]), self._read("ledger", [inc])
        blank = F.col("order_id").isNull()
        append_blank = new_parts.where(blank).isEmpty() and not self._read("ledger", done).where(blank).isEmpty()
        ids = union_all([new_parts.select("order_id"), new_ledger.select("order_id")]).distinct()
        self._write(ids.withColumn("recomputed", ~blank | F.lit(not append_blank)), "touched", inc)
        if stop_after_step == 2:
            return True

        if done:
            touched = self._read("touched", [inc])
            buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]  # BUCKETS at most
            all_parts, all_ledger = self._read("parts", [*done, inc], buckets), self._read("ledger", [*done, inc], buckets)
            orders = _first_parts(all_parts.join(touched, _same_id(all_parts, touched), "left_semi"))
            if append_blank:
                all_ledger = all_ledger.where(~blank | (F.col("inc") == inc))
            ledger = all_ledger.join(touched, _same_id(all_ledger, touched), "left_semi")
        else:  # the first increment touches every id there is, and has each order once
            orders, ledger = new_parts, new_ledger
        joined = reconcile_join(orders.drop("inc", "bucket"), ledger.drop("inc", "bucket", "ledger_loaded_at"))
        joined.write.mode("overwrite").option("compression", "zstd").parquet(self._path("joined", inc))  # both results come from one join
        joined = self.spark.read.schema(joined.schema).parquet(self._path("joined", inc))
        rows = joined.where(F.col("kind") == ROW)
        self._write(with_subtag(classify(with_difference(rows), self.rules), self.rules), "result", inc)
        self._write(joined.where(F.col("kind") == ORPHAN), "orphans", inc)
        if stop_after_step == 3:
            return True

        self._commit(batches.withColumn("committed_at", F.current_timestamp()), "commits", inc)
        return True

    def _commit(self, batches: DataFrame, name: str, inc: int) -> None:
        batches.coalesce(1).write.mode("overwrite").parquet(self._path(name, inc))

    def merge(self) -> int:
        """Merge all increments into a new one and return its number; the rows that readers see stay the same."""
        done = self.increments()
        inc = done[-1] + 1
        self._write(_first_parts(self._read("parts", done)), "parts", inc)
        for name, rows in (("ledger", self._read("ledger", done)), ("result", self._latest("result", done)), ("orphans", self._latest("orphans", done))):
            self._write(rows, name, inc)
        self._write(self._read("touched", []), "touched", inc)  # each id has its latest rows only
        self._commit(self.commits(), "merges", inc)
        return inc

    def _latest(self, name: str, increments: list[int]) -> DataFrame:
        """Rows that no later increment has recomputed."""
        df = self._read(name, increments)
        if len(increments) < 2:
            return df
        latest = self._read("touched", increments).where("recomputed").groupBy("order_id").agg(F.max("inc").alias("since"))
        return df.join(latest, _same_id(df, latest) & (df["inc"] < latest["since"]), "left_anti")

    def classified(self) -> DataFrame:
        return self._latest("result", self.increments()).select(*SUBTAG_COLUMNS)

    def orphans(self) -> DataFrame:
        return self._latest("orphans", self.increments()).select(*LEDGER_COLUMNS)

    def run_until_done(self, inputs: RawInputs) -> "IncrementalReconciler":
        while self.run(inputs):
            pass
        return self

