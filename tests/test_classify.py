"""Each classification and subtag rule at its boundary, threshold 2.00."""

from decimal import Decimal

import pytest

from ledgerlens.config import DEFAULT_RULES
from ledgerlens.operators.classify import classify, is_anomaly, with_subtag

# settled, difference, channel fee, platform fee -> class, subtag, anomaly
ROWS = [
    (True, "0.00", "0.50", "2.50", "matched", "", False),
    (True, "1.99", "0.50", "2.50", "matched", "", False),
    (True, "2.00", "0.50", "2.50", "review", "", False),
    (True, "-2.01", "0.50", "2.50", "review", "", True),
    (True, "0.50", "0.50", "2.50", "fee", "channel", False),
    (True, "-0.50", "0.50", "2.50", "fee", "channel", False),
    (True, "0.51", "0.50", "2.50", "fee", "channel", False),
    (True, "0.52", "0.50", "2.50", "matched", "", False),
    (True, "0.50", "0.50", "0.52", "fee", "compound", False),
    (True, "0.50", "0.50", "0.53", "fee", "channel", False),
    (True, "0.80", "0.50", "0.30", "matched", "", False),
    (True, "2.00", "2.00", "5.00", "fee", "channel", False),
    (True, "3.00", "3.00", "5.00", "review", "", True),
    (True, "0.00", "0.00", "0.00", "matched", "", False),
    (True, "0.00", "0.01", "2.50", "fee", "channel", False),
    (False, "1.50", None, "0.50", "missing", "", False),
    (True, "1.35", "0.30", "1.35", "matched", "", False),
]


def _frame(spark, rows):
    data = [(s, Decimal(d), None if c is None else Decimal(c), Decimal(p)) for s, d, c, p, *_ in rows]
    return spark.createDataFrame(
        data, "has_settlement boolean, difference decimal(18,4), channel_fee decimal(18,4), platform_fee decimal(18,4)")


def test_boundaries(spark):
    out = with_subtag(classify(_frame(spark, ROWS))).withColumn("anomaly", is_anomaly(DEFAULT_RULES)).collect()
    got = [(r.classification, r.subtag, r.anomaly) for r in out]
    assert got == [(c, s, a) for *_, c, s, a in ROWS]


def test_platform_subtag_reached_by_direct_call(spark):
    from pyspark.sql import functions as F
    df = _frame(spark, [ROWS[-1]]).withColumn("classification", F.lit("fee"))
    assert with_subtag(df).first().subtag == "platform"


@pytest.mark.parametrize("threshold,expected", [("1.00", "review"), ("5.00", "matched")])
def test_threshold_is_a_parameter(spark, threshold, expected):
    rules = DEFAULT_RULES.with_threshold(threshold)
    df = _frame(spark, [(True, "2.00", "0.50", "2.50", None, None, None)])
    assert classify(df, rules).first().classification == expected
