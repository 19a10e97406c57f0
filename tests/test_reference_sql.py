"""Every job against its DuckDB reference statement, on the smallest tables and on the odd ones."""

import os

import pytest

from ledgerlens.plans import jobs
from tests.compare import differences
from ledgerlens.plans.reference_sql import REFERENCE_SQL

TABLES = ["shopify_export", "amazon_export", "tiktok_export", "settlement_ledger", "report_files"]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert differences(df, REFERENCE_SQL[name], small, TABLES) == []


@pytest.mark.parametrize("name", ["fee_subtag", "orphan_settlements", "line_detail", "run_summary", "invalid_amounts",
                                  "class_changes", "backfill_daily_runs", "report_detail"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, folder)
    assert differences(df, REFERENCE_SQL[name], folder, TABLES) == []
