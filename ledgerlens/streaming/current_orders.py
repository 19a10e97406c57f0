"""One current order table from CSV downloads that overlap.

A shop is downloaded again and again, and an amended order comes with every
download that covers it.  The newest download that holds an order says how it stands.

The store keeps every order as each download had it, under the digest of the
download's content, and a list of the files taken in.  A load reads new files
only, and parses only content it has not seen.  The list is written last, so a load that was stopped is repeated by
the next one.  Because nothing is merged away, the order in which files arrive makes no difference: a
file that comes late takes its own place, and if it equals a later file, that one counts as its copy from then on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import PLATFORMS
from ledgerlens.operators.normalize import normalize_lines, union_all
from ledgerlens.sources.csv import file_and_record, raw_rows, stored_records, with_kind
from ledgerlens.sources.paths import path_exists

_FILES = "platform string, digest string, file_id bigint, load int"
_VERSIONS = "platform string, digest string, order_id string, total decimal(18,4), platform_fee decimal(18,4), created_at string, load int"


@dataclass
class CurrentOrders:
    spark: SparkSession
    state_root: str

    def _path(self, name: str) -> str:
        return f"{self.state_root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self._path(name)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """The files taken in so far, with the digest of their content."""
        return self._read("files", _FILES)

    def load(self, downloads: DataFrame, stop_before_commit: bool = False) -> bool:
        """Take in the order files of (file_id, file_name, content) rows that are new; False if there are none.

        ``stop_before_commit`` ends the call as a crash would.
        """
        known = self.files()
        orders = with_kind(downloads, tuple(PLATFORMS)).join(known.select("file_id"), "file_id", "left_anti")
        new = orders.select(F.col("kind").alias("platform"), F.sha2("content", 256).alias("digest"), "file_id").checkpoint()
        if new.isEmpty():
            return False
        load = (known.agg(F.max("load")).first()[0] or 0) + 1
        unseen = new.join(known.select("platform", "digest"), ["platform", "digest"], "left_anti")
        read = unseen.groupBy("platform", "digest").agg(F.min("file_id").alias("file_id"))
        records = stored_records(downloads.join(read.select("file_id"), "file_id", "left_semi"), tuple(PLATFORMS))
        lines = union_all([normalize_lines(raw_rows(records, name), spec) for name, spec in PLATFORMS.items()])
        first = lines.where(F.col("order_id").isNotNull()).withColumn("file_id", file_and_record(F.col("src_row"))[0]).groupBy(
            "platform", "file_id", "order_id").agg(F.min_by(F.struct("total", "platform_fee", "created_at"), "src_row").alias("v"))
        versions = first.join(read, ["platform", "file_id"]).select("platform", "digest", "order_id", "v.*")
        versions.write.mode("overwrite").parquet(f"{self._path('versions')}/load={load}")
        if not stop_before_commit:
            new.write.mode("overwrite").parquet(f"{self._path('files')}/load={load}")
        return True

    def orders(self) -> DataFrame:
        """Every order as its latest file has it, with its first total and the number of files that hold it."""
        files = self.files()
        # equal files are one: the first of them
        place = files.groupBy("platform", "digest").agg(F.min("file_id").alias("file_id"), F.min("load").alias("load"))
        versions = self._read("versions", _VERSIONS).join(place, ["platform", "digest", "load"])
        latest = F.max_by(F.struct("total", "platform_fee", "created_at", "file_id"), "file_id").alias("latest")
        return versions.groupBy("platform", "order_id").agg(
            latest, F.min_by("total", "file_id").alias("first_total"), F.count(F.lit(1)).alias("versions"),
        ).select("platform", "order_id", "latest.*", "first_total", "versions")
