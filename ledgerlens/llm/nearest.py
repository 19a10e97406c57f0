"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and the
distances of a pivot are cut into sorted rings (annuli).  The index keeps
between which distances from every pivot the vectors of a ring lie.  By the
triangle inequality, no vector x of a ring scores more than

    (|query|^2 + |x|^2 - gap^2) / 2      gap: from the query's distance to a pivot to the ring's range
    query . pivot + |query| * radius     radius: the ring's largest distance from that pivot

for any pivot.  Each query expands to the rings in the order of these bounds:
first to one, then to eight times as many each time.  The k-th best score found
so far is its bar, which only rises; the query stops at the first ring that
can't reach it.  Only pivots come from a sample; every vector is indexed and the
result is exact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import hashed_sample
from ledgerlens.llm.vectors import longest, matrix, padded
from ledgerlens.sources.paths import require_checkpoint_dir

INDEXED = "id bigint, vector array<bigint>, is_query boolean, row bigint, pivot int, distance double"
FOUND = "query bigint, id bigint, row bigint, score bigint"

log = logging.getLogger(__name__)


def quantised(vectors: DataFrame, is_query: Column, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, vector, is_query) with components floor(scale * x); vectors that are null, empty or not wholly finite are left out."""
    usable = F.size(vector_column) > 0
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    asked = F.coalesce(is_query, F.lit(False)).alias("is_query")
    return vectors.filter(usable & finite).select(F.col(id_column).cast("bigint").alias("id"), scaled.alias("vector"), asked)


def choose_pivots(rows: DataFrame, pivots: int, sample: int) -> np.ndarray:
    """Vectors far from each other, chosen among the ``sample`` rows with the smallest hashes of their ids."""
    found = hashed_sample(rows.select("id", "vector"), "id", sample).collect()
    points = np.array([r["vector"] for r in found], float).reshape(len(found), len(found[0]["vector"]) if found else 0)
    chosen, nearest = [], np.full(len(points), np.inf)
    while len(chosen) < min(pivots, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class Rings:
    """What the index knows of each ring: its number and size, the largest norm, and its range of distances from every pivot."""

    pivots: np.ndarray
    number: np.ndarray
    size: np.ndarray
    norm: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring a score that no vector of the ring exceeds."""
        own = np.sqrt((queries**2).sum(axis=1))[:, None]
        apart, products = _distances(queries, self.pivots), queries @ self.pivots.T
        room = 1e-6 * (1 + own + self.norm.max(initial=0))  # more than distances lose by rounding
        gap, most = np.zeros((len(queries), len(self.number))), own * self.norm
        for k in range(len(self.pivots)):
            gap = np.maximum(gap, np.maximum(self.low[:, k] - apart[:, k : k + 1], apart[:, k : k + 1] - self.high[:, k]) - room)
            most = np.minimum(most, products[:, k : k + 1] + own * self.high[:, k])
        squares = own**2 + self.norm**2
        return np.minimum(most, (squares - gap**2) / 2) + own * room + 1e-9 * squares + 1e-3


def measure_rings(index: DataFrame, points: np.ndarray, rings: int) -> Rings:
    """Measure every ring in one pass; each task returns one row per ring and pivot at most."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(points) * rings
        low, high = np.full((count, len(points)), np.inf), np.full((count, len(points)), -np.inf)
        size, norm = np.zeros(count, np.int64), np.zeros(count)
        for batch in batches:
            if batch.num_rows:
                ring, own = batch.column(0).to_numpy(), matrix(batch.column(1)).astype(float)
                apart = _distances(own, points)
                np.minimum.at(low, ring, apart)
                np.maximum.at(high, ring, apart)
                np.maximum.at(norm, ring, np.sqrt((own**2).sum(axis=1)))
                size += np.bincount(ring, minlength=count)
        ring, pivot = np.nonzero(np.repeat(size[:, None] > 0, len(points), axis=1))
        yield pa.record_batch(
            [pa.array(c) for c in (ring, pivot, size[ring], norm[ring], low[ring, pivot], high[ring, pivot])],
            names=["ring", "pivot", "size", "norm", "low", "high"],
        )

    measured = index.select("ring", "vector").mapInArrow(ranges, "ring bigint, pivot bigint, size bigint, norm double, low double, high double")
    found = measured.groupBy("ring", "pivot").agg(F.sum("size"), F.max("norm"), F.min("low"), F.max("high")).collect()
    table = np.array(sorted(map(tuple, found)), float).reshape(-1, len(points), 6)
    return Rings(points, table[:, 0, 0].astype(int), table[:, 0, 2].astype(int), table[:, 0, 3], table[:, :, 4], table[:, :, 5])


def _best(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The k best members for each query of one block, ties to the smaller id; a query is no candidate of its own."""
    keys, ids = members["row"].to_numpy(), members["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    order = np.lexsort((keys, ids))
    keys, points = keys[order], matrix(members["vector"])[order]
    own, asked = queries["query"].to_numpy(), matrix(queries["vector"])
    largest = float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * points.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64  # products and sums are whole numbers
    points, found = points.astype(exact).T, []
    for at in range(0, len(own), 256):
        for query, scores in zip(own[at : at + 256], asked[at : at + 256].astype(exact) @ points):
            others = np.flatnonzero(keys != query)
            scores = scores[others]
            near = np.arange(len(scores))
            if len(scores) > k:
                near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            near = near[np.argsort(-scores[near], kind="stable")][:k]
            found.append((np.full(len(near), query), order[others[near]], scores[near].astype(np.int64)))
    query, member, score = map(np.concatenate, zip(*found))
    taken = members.select(["id", "row"]).take(pa.array(member))
    return pa.table({"query": query, "id": taken["id"], "row": taken["row"], "score": score})


def _search(members: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k best of every block for each query; both sides carry the ring, tile and slice they meet in."""
    keys = ["ring", "tile", "slice"]

    def block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({c: np.empty(0, np.int64) for c in ("query", "id", "row", "score")})
        return _best(queries, vectors, k)

    return asked.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(block, FOUND)


def _lookup(values: dict[int, int]) -> Column:
    return F.create_map(*(F.lit(int(x)) for pair in values.items() for x in pair))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 16, rings: int = 8, sample: int = 2_000,
    block_rows: int = 8_192, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """For each query row (query_id, rank from 1, vec_id, score): its k highest inner products with the other rows.

    Vectors are compared after scaling to whole numbers, so scores are exact;
    ties go to the smaller id, a null one last.  A query with fewer than k other
    rows gets all of them.  ``is_query`` is a condition on the rows.  Rows that
    share an id are rows of their own: each is searched for and found.  A
    vector shorter than others counts as if it ended in zeros.

    A block holds at most about ``block_rows`` vectors and as many queries,
    whatever the sizes of the rings.  Vectors are only sent where queries reach
    their ring; the log says how many pairs were compared.
    """
    spark = vectors.sparkSession
    require_checkpoint_dir(spark)
    rows = quantised(vectors, is_query, scale, id_column, vector_column)
    rows = rows.withColumn("vector", padded(F.col("vector"), longest(rows, "vector")))
    points = choose_pivots(rows, pivots, sample)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = _distances(matrix(batch.column(1)).astype(float), points)
                nearest = pa.array(distances.argmin(axis=1), pa.int32())
                yield pa.record_batch([*batch.columns, nearest, pa.array(distances.min(axis=1))], names=["id", "vector", "is_query", "row", "pivot", "distance"])

    # written once, so that every use reads the same row numbers
    index = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(keyed, INDEXED).checkpoint()
    best = spark.createDataFrame([], f"{FOUND}, rank int")
    cuts = index.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)], 1000).alias("cuts")).collect()
    if cuts:
        edges = F.create_map(*(x for r in cuts for x in (F.lit(r["pivot"]), F.array(*map(F.lit, r["cuts"])))))
        outward = F.size(F.filter(edges[F.col("pivot")], lambda cut: cut < F.col("distance")))
        index = index.withColumn("ring", (F.col("pivot") * rings + outward).cast("bigint"))
        best = _expand(index, measure_rings(index, points, rings), best, k, block_rows)
    ids = index.filter("is_query").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return best.join(ids, "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _expand(index: DataFrame, rings: Rings, best: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Search ring after ring for every query until no ring left can reach its bar."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the rings in the order of their bounds."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                bounds = rings.bounds(matrix(part.column(1)).astype(float))
                order = np.argsort(-bounds, axis=1, kind="stable")
                ends = pa.array(np.arange(0, order.size + 1, order.shape[1]), pa.int32())
                lists = (rings.number[order].ravel(), np.take_along_axis(bounds, order, 1).ravel())
                yield pa.record_batch([*part.columns, *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists)], names=["query", "vector", "rings", "bounds"])

    # the order is fixed in writing: bounds computed again might differ in their last digits
    queries = index.filter("is_query").select(F.col("row").alias("query"), "vector").mapInArrow(
        ordered, "query bigint, vector array<bigint>, rings array<bigint>, bounds array<double>"
    ).checkpoint()
    sizes = dict(zip(rings.number.tolist(), rings.size.tolist()))
    tiles = _lookup({ring: -(-n // block_rows) for ring, n in sizes.items()})[F.col("ring")]
    first, many, compared = 0, 1, 0
    while first < len(sizes):
        bars = best.filter(F.col("rank") == k).select("query", F.col("score").alias("bar"))
        following = F.arrays_zip(F.slice("rings", first + 1, many).alias("ring"), F.slice("bounds", first + 1, many).alias("bound"))
        reached = queries.select("query", F.inline(following)).join(bars, "query", "left").filter("bar is null or bound >= bar").select("query", "ring")
        asking = {r["ring"]: r["count"] for r in reached.groupBy("ring").count().collect()}  # one row per ring at most
        if not asking:
            break
        compared += sum(n * sizes[ring] for ring, n in asking.items())
        slices = _lookup({ring: -(-n // block_rows) for ring, n in asking.items()})[F.col("ring")]
        asked = reached.join(queries.select("query", "vector"), "query").select(
            "ring", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("tile"), F.pmod(F.xxhash64("query"), slices).cast("int").alias("slice"), "query", "vector"
        )
        members = index.filter(F.col("ring").isin(list(asking))).select(
            "ring", F.pmod(F.xxhash64("row"), tiles).cast("int").alias("tile"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "row", "id", "vector"
        )
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row"))
        both = best.drop("rank").unionByName(_search(members, asked, k))
        best = both.withColumn("rank", rank).filter(F.col("rank") <= k).checkpoint()
        first, many = first + many, many * 8
    log.info("compared %d of %d pairs", compared, queries.count() * sum(sizes.values()))
    return best
