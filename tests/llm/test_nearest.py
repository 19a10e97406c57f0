"""Exact top-k search against all inner products."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.nearest import top_k

SCHEMA = "vec_id bigint, embedding array<float>, rank string, id string"


def _brute(rows, k):
    usable = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all()}
    found = []
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ x), i) for i, x in usable.items() if i != q)[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, k", [(8_192, 5), (20, 3)])
def test_same_as_all_inner_products(spark, block_rows, k):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 8)) * 3
    vectors = (centres[draw.integers(0, 6, 240)] + draw.normal(size=(240, 8)) * 0.3).astype(np.float32).tolist()
    vectors[100:140] = [vectors[0]] * 40  # ties
    vectors += [None, [], [float("nan")] * 8, [None] * 8, [0.0] * 8]
    rows = [(i, v, "x", "x") for i, v in enumerate(vectors)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k, pivots=4, rings=4, block_rows=block_rows)
    assert sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect())) == _brute(rows, k)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_rows(spark, count):
    rows = [(10 * i, [float(i), 1.0], "x", "x") for i in range(count)]
    found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect())) == _brute(rows, 5)


def test_vectors_without_an_id_are_candidates(spark):
    rows = [(0, [1.0, 0.0]), (10, [0.5, 0.0]), (None, [2.0, 0.0]), (3, [0.1, 0.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 10 == 0, 2)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [(0, 1, None), (0, 2, 10), (10, 1, None), (10, 2, 0)]


def test_rows_that_share_an_id_and_vectors_of_different_lengths(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0, 1.0]), (1, [2.0]), (3, [0.0, 3.0, 0.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0, 1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2 * 256**2), (0, 1, 3, 3 * 256**2)]


def test_queries_stop_before_rings_that_are_too_far(spark, caplog):
    """Queries on vectors in groups meet less than half of all pairs, and find the same as a search of all."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16)) * 2
    vectors = (centres[draw.integers(0, 12, 1_200)] + draw.normal(size=(1_200, 16)) * 0.1).astype(np.float32).tolist()
    rows = [(i, v, "x", "x") for i, v in enumerate(vectors)]
    with caplog.at_level(logging.INFO, "ledgerlens.llm.nearest"):
        found = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5, pivots=12, rings=4)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 5)
    compared, pairs = caplog.records[-1].args
    assert pairs == 120 * 1_200 and 0 < compared < pairs / 2
