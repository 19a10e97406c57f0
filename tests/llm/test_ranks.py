"""Samples of a fixed size and row numbers within groups."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import hashed_sample, rank_within


@pytest.mark.parametrize("rows, size, want", [(0, 5, 0), (3, 5, 3), (5_000, 50, 50), (5_000, 5_000, 5_000)])
def test_sample_is_the_smallest_hashes(spark, rows, size, want):
    df = spark.range(rows)
    found = {r.id for r in hashed_sample(df, "id", size).collect()}
    ordered = df.orderBy(F.shiftrightunsigned(F.xxhash64("id"), 1)).limit(size).collect()
    assert len(found) == want and found == {r.id for r in ordered}


def test_ranks_count_up_in_each_group(spark):
    df = spark.range(3_000).select("id", F.when(F.col("id") < 2_000, 0).otherwise(F.col("id") % 7).alias("g"))
    rows = rank_within(df, ["g"], ["id"], "rank").collect()
    for g in range(7):
        ranks = sorted(r["rank"] for r in rows if r.g == g)
        assert ranks == list(range(len(ranks)))
