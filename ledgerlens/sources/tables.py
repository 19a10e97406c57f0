"""Reading the raw inputs of a run from a warehouse folder of Parquet tables.

Each input is a table ``<folder>/<name>.parquet`` with the export's own
column names plus ``src_row`` (position in its source file) and
``loaded_at`` (when the row landed).  Parquet keeps the scan cheap: only
the referenced columns are read and filters on ``loaded_at`` are pushed
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from ledgerlens.config import DEFAULT_PLATFORMS, LEDGER, PLATFORMS, REPORT_FILES_TABLE, ledger_table_schema
from ledgerlens.operators.normalize import platform_spec
from ledgerlens.sources.paths import read_table, try_read_table


@dataclass(frozen=True)
class RawInputs:
    """The raw exports that are present (by platform name) and the ledger."""

    exports: Mapping[str, DataFrame]
    ledger: DataFrame

    def where(self, cond: Column) -> "RawInputs":
        """The same inputs restricted by a row condition, e.g. on ``loaded_at``."""
        return RawInputs({k: v.where(cond) for k, v in self.exports.items()}, self.ledger.where(cond))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project a table onto its fixed schema: columns cast to their fixed types, extras dropped.

    An absent column is left out (not invented), so the normaliser can name
    a missing required column and give optional ones typed nulls.
    """
    fields = schema.fields
    actual = df.schema
    if [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in fields]:
        return df
    present = {f.name.lower(): f.name for f in actual.fields}
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                       for f in fields if f.name.lower() in present])


def read_export(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    spec = platform_spec(platform)
    return conform(read_table(spark, folder, spec.table), spec.table_schema())


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, LEDGER.table), ledger_table_schema())


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_FILES_TABLE)


def _exports(spark: SparkSession, folder: str, platforms: Iterable[str]) -> dict[str, DataFrame]:
    specs = sorted((platform_spec(p) for p in platforms), key=lambda s: s.rank)
    tables = {s.name: try_read_table(spark, folder, s.table) for s in specs}
    return {name: conform(df, PLATFORMS[name].table_schema()) for name, df in tables.items() if df is not None}


def _absent_exports(platforms: Iterable[str]) -> str:
    return "every order export (" + ", ".join(PLATFORMS[n].table for n in platforms) + ")"


def present_exports(spark: SparkSession, folder: str, platforms: Iterable[str] = DEFAULT_PLATFORMS) -> dict[str, DataFrame]:
    """Every present export in fixed platform order; none at all is an error."""
    exports = _exports(spark, folder, platforms)
    if not exports:
        raise FileNotFoundError(f"nothing to read in {folder}: missing {_absent_exports(platforms)}")
    return exports


def ingest(spark: SparkSession, folder: str, platforms: Iterable[str] = DEFAULT_PLATFORMS) -> RawInputs:
    """Every present export in fixed platform order, plus the ledger.

    An absent export is skipped; no export at all, or no ledger, is an error
    that names what is missing.
    """
    exports, ledger = _exports(spark, folder, platforms), try_read_table(spark, folder, LEDGER.table)
    missing = [_absent_exports(platforms)] * (not exports) + [f"the settlement ledger ({LEDGER.table})"] * (ledger is None)
    if missing:
        raise FileNotFoundError(f"nothing to reconcile in {folder}: missing " + " and ".join(missing))
    return RawInputs(exports, conform(ledger, ledger_table_schema()))


def loaded_by(cutoff) -> Column:
    """Rows that had landed at ``cutoff`` (inclusive)."""
    return F.col("loaded_at") <= F.lit(cutoff).cast("timestamp")
