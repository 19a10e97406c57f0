"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard transforms with random signs between them,
and its hash is the axis it then lies closest to, with the side.  A table
joins several such hashes into one bucket, and several tables make up for
neighbours that one separates.  Each vector also enters the next likeliest
buckets of every table (multiprobe).  Vectors that share a bucket are
candidates; their cosine is then computed, so no false link is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.ranks import id_or_stand_in, without_stand_in
from ledgerlens.llm.vectors import longest, matrix, padded
from ledgerlens.sources.paths import require_checkpoint_dir


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the length is a power of two."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        step *= 2
    return rows


def buckets(vectors: np.ndarray, tables: int, hashes: int, probes: int, seed: int = 7) -> np.ndarray:
    """For each vector its ``probes`` likeliest buckets in every table, as tables * probes numbers."""
    count, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, width))
    found = []
    for table in range(tables):
        code, distance = np.full((count, 1), table, np.int64), np.zeros((count, 1))
        for k in range(hashes):
            turned = padded
            for flips in signs[table, k]:
                turned = hadamard(turned * flips)
            sizes = np.abs(turned)
            axes = np.argsort(-sizes, axis=1, kind="stable")[:, : min(3, width)]
            near = np.take_along_axis(sizes, axes, 1)
            side = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
            lag = ((near[:, :1] - near) / np.maximum(near[:, :1], 1e-300)) ** 2
            code = (code[:, :, None] * (2 * width) + side[:, None]).reshape(count, -1)
            distance = (distance[:, :, None] + lag[:, None]).reshape(count, -1)
        likeliest = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        found.append(np.take_along_axis(code, likeliest, 1))
    return np.concatenate(found, axis=1)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Split rows sorted by their first ``keys`` integer columns into one table per key, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.column_stack([batch.column(k).to_numpy() for k in range(keys)])
        cuts = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(columns[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def block_links(block: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors of one bucket that have links: number, id, how many copies they link to, and the smallest id they are joined to.

    A pair that shares several buckets counts in the first of them only.
    """
    bucket, first_tile, second_tile = (block[c][0].as_py() for c in ("bucket", "first_tile", "second_tile"))
    order = np.argsort(block["id"].to_numpy(), kind="stable")
    numbers, ids, copies, tile = (block[c].to_numpy()[order] for c in ("number", "id", "copies", "tile"))
    points, codes = matrix(block["vector"])[order].astype(float), matrix(block["buckets"])[order]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    right = np.flatnonzero(tile == second_tile)
    for left in np.array_split(np.flatnonzero(tile == first_tile), max(1, len(ids) // 256)):
        near = points[left] @ points[right].T >= threshold
        for k, row in zip(left, near):
            others = right[row & (right > k)] if first_tile == second_tile else right[row]
            if len(others):
                shared = (codes[others][:, :, None] == codes[k]).any(axis=2)
                first = np.where(shared, codes[others], np.iinfo(np.int64).max).min(axis=1) == bucket
                np.add.at(links, others[first], copies[k])
                links[k] += copies[others[first]].sum()
                joined = np.unique(np.append(group[others], group[k]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    found = np.flatnonzero((links > 0) | (group != np.arange(len(ids))))
    return numbers[found], ids[found], links[found], ids[group[found]]


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, tables: int = 3, hashes: int = 3, probes: int = 4, tile_rows: int = 2_048,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector.

    Vectors with equal labels and a cosine of at least ``threshold`` are
    linked.  n_links counts a vector's links, component_id is the smallest id
    reachable over links, its own included, and kept marks that one.  Vectors
    with a null label, and those that are null, empty, zero or not wholly
    finite have no links.  A vector shorter than others counts as if it ended in
    zeros.  Rows that share an id have links of their own but one component.  A
    vector without an id has its links all the same; where no vector of a
    component has one, component_id is null and all are kept.

    Equal vectors are compared once, with their count.  Buckets of any size
    are cut into tiles of about ``tile_rows`` vectors, and tile pairs spread
    over the cluster; pairs are counted where they are found, not returned.
    With the default tables about 99.9 % of the pairs right at the threshold
    0.98 share a bucket, and more of the closer ones.
    """
    require_checkpoint_dir(vectors.sparkSession)
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector_column, lambda x: x != 0) & F.col(label_column).isNotNull()
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
        F.when(usable, F.col(vector_column)).alias("vector"),
    )
    rows = rows.withColumn("vector", padded(F.col("vector"), longest(rows, "vector")))
    classes = rows.filter("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).withColumn("id", id_or_stand_in(F.col("id"), "label", "vector")).withColumn("number", F.monotonically_increasing_id())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = buckets(matrix(batch.column(1)).astype(float), tables, hashes, probes)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1]), pa.int32()), pa.array(found.ravel()))
                yield pa.record_batch([*batch.columns, lists], names=["label", "vector", "id", "copies", "number", "buckets"])

    kind = vectors.schema[vector_column].dataType.simpleString()
    keyed = classes.mapInArrow(hashed, f"label string, vector {kind}, id bigint, copies bigint, number bigint, buckets array<bigint>").checkpoint()
    # only buckets with two vectors or more, and only then the vectors themselves
    places = keyed.select("number", F.xxhash64("label").alias("label_key"), F.explode("buckets").alias("bucket"))
    sizes = places.groupBy("label_key", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / tile_rows).cast("int")
    placed = (
        places.join(sizes, ["label_key", "bucket"])
        .withColumn("tile", F.pmod(F.xxhash64("number"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select(
            "label_key", "bucket", F.least("tile", "other").alias("first_tile"), F.greatest("tile", "other").alias("second_tile"), "number", "tile"
        )
    )
    keys = ["label_key", "bucket", "first_tile", "second_tile"]
    blocks = placed.join(keyed.select("number", "id", "vector", "copies", "buckets"), "number").select(*keys, "number", "id", "tile", "copies", "vector", "buckets")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, len(keys)):
            found = block_links(block, threshold)
            if len(found[0]):
                yield pa.record_batch([*map(pa.array, found)], names=["number", "id", "links", "root"])

    found = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "number bigint, id bigint, links bigint, root bigint").checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    known = keyed.select("label", "vector", "id", "copies", "number").join(links, "number", "left").join(
        components, F.col("id") == F.col("node"), "left"
    ).select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce(without_stand_in(F.col("component")), F.when(F.col("component").isNull(), F.col("vec_id")))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
