from decimal import Decimal

import pytest

from ledgerlens.config import PLATFORMS
from ledgerlens.operators.normalize import normalize_lines
from ledgerlens.plans.run import reconcile
from tests.builders import inputs, pay, shop
from ledgerlens.functions.money import is_number, parse_money

CASES = [
    ("123.45", "123.45"), ("123.450", "123.45"), ("  12.5 ", "12.5"), ("-5.00", "-5"), ("+3", "3"),
    ("1e2", "100"), ("12.34565", "12.3457"), ("-12.34565", "-12.3457"),
    ("N/A", "0"), ("-", "0"), ("--", "0"), ("inf", "0"), ("$12.00", "0"), ("1,234.56", "0"), ("12.00 USD", "0"),
    ("(12.00)", "0"), ("", "0"), (None, "0"), ("pending", "0"), ("100000000000000", "0"), ("\t5", "0"),
]


def test_money_rule(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "v string")
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert [Decimal(e) for _, e in CASES] == [g.normalize() if g else g for g in got]
    assert all(g is not None for g in got)


def test_is_number_matches_parse(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "v string")
    flags = [r[0] for r in df.select(is_number("v")).collect()]
    assert flags == [e != "0" for _, e in CASES]


def test_a_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12.5\n",), ("12.5\t",), (" 12.5 ",)], "t string")
    assert [str(r.v) for r in df.select(parse_money("t").alias("v")).collect()] == ["0.0000", "0.0000", "12.5000"]


def test_an_extreme_amount_stops_no_run(spark):
    run = reconcile(inputs(spark, shopify=[shop("#1", "99999999999999", "0", 0), shop("#2", "5.00", "0", 1)],
                           ledger=[pay("P1", "#1", "-5", "0", 0), pay("P2", "#2", "5.00", "0", 1)]))
    rows = {r.order_id: (r.classification, str(r.difference)) for r in run.classified.collect()}
    assert rows == {"#1": ("review", "99999999999999.9999"), "#2": ("matched", "0.0000")}


def test_an_export_without_positions_is_an_error(spark):
    export = inputs(spark, shopify=[shop("#1", "1.00", "0", 0)]).exports["shopify"].drop("src_row")
    with pytest.raises(ValueError, match="src_row"):
        normalize_lines(export, PLATFORMS["shopify"])
