"""One reconciliation run as a set of lazy DataFrames.

``reconcile`` wires the operators together; nothing executes until a caller
writes or collects one of the results.  The classified rows carry three
internal ordering columns - ``source_rank``, ``order_pos`` (the order's
first-line ``src_row``) and ``ledger_pos`` (the ledger row's ``src_row``) -
which define the run's input order wherever a choice depends on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerlens.config import DEFAULT_RULES, Rules
from ledgerlens.operators.classify import (
    anomalies_ranked, anomaly_filter, classify, with_difference, with_subtag,
)
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS
from ledgerlens.operators.match import ORPHAN, ROW, load_settlements, reconcile_join
from ledgerlens.operators.normalize import dedup_orders, normalize_by_mapping
from ledgerlens.sources.tables import RawInputs


@dataclass
class Run:
    inputs: RawInputs
    rules: Rules = DEFAULT_RULES

    @cached_property
    def lines(self) -> DataFrame:
        return normalize_by_mapping(self.inputs.exports)

    @cached_property
    def orders(self) -> DataFrame:
        return dedup_orders(self.lines)

    @cached_property
    def ledger(self) -> DataFrame:
        return load_settlements(self.inputs.ledger)

    @cached_property
    def joined(self) -> DataFrame:
        """Pairs, unpaid orders and orphans from one join (see ``reconcile_join``)."""
        return reconcile_join(self.orders, self.ledger)

    @cached_property
    def matched(self) -> DataFrame:
        return self.joined.where(F.col("kind") == ROW).drop("kind")

    @cached_property
    def classified(self) -> DataFrame:
        """Rows of the fee-subtag step: every order-payment pair, classified."""
        return with_subtag(classify(with_difference(self.matched), self.rules), self.rules)

    @cached_property
    def orphans(self) -> DataFrame:
        return self.joined.where(F.col("kind") == ORPHAN).select(*LEDGER_COLUMNS, "ledger_pos")

    @cached_property
    def stacked(self) -> DataFrame:
        """Classified rows and orphans in one frame (``kind``), for one-pass run figures."""
        rows = with_subtag(classify(with_difference(self.joined), self.rules), self.rules)
        return rows.withColumn("classification", F.when(F.col("kind") == ROW, F.col("classification")))

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomaly_filter(self.classified, self.rules)

    def ranked_anomalies(self) -> DataFrame:
        return anomalies_ranked(self.classified, self.rules)


def reconcile(inputs: RawInputs, rules: Rules = DEFAULT_RULES) -> Run:
    return Run(inputs, rules)
