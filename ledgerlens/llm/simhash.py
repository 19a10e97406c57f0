"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``radius`` bits.  The distinct fingerprints are dealt into tiles of equal
population count (the number of bits set).  Two fingerprints whose population
counts differ by more than the radius differ in more bits than the radius, so
only tile pairs within it are compared, by exclusive-or and bit counts over
whole arrays.  No link is missed and no candidate is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.sources.paths import require_checkpoint_dir

#: Fingerprints in a tile, about: a pair of tiles is one unit of work of 2 x 256 kB.
TILE_ROWS = 32_768


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    Letters A-Z count as a-z; words are runs of anything but ASCII white
    space.  A bit is set when it is set in over half of the XXH64 hashes of
    the word shingles, repeats included.  A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, seed) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row (doc_id, fingerprint bigint with the same 64 bits) per document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            bits = np.fromiter(found, np.uint64, batch.num_rows).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(bits)], names=["doc_id", "fingerprint"])

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return wanted.mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within the radius do, one at most for each fingerprint."""
    nodes, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    at_left, at_right = places[: len(left)], places[len(left) :]
    group = np.arange(len(nodes))
    differing, counted = np.empty_like(right), np.empty(len(right), np.uint8)
    for k, bits in zip(at_left, left):
        np.bitwise_xor(right, bits, out=differing)
        np.bitwise_count(differing, out=counted)
        near = counted <= radius
        if near.any():
            groups = np.unique(np.append(group[at_right[near]], group[k]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    linked = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[linked], nodes[group[linked]]


def fingerprint_links(distinct: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``fingerprint`` values within the radius, directly or by a path."""
    ones = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    counts = {r["ones"]: r["n"] for r in ones.groupBy("ones").agg(F.count(F.lit(1)).alias("n")).collect()}  # 65 rows at most
    tiles = F.create_map(*(F.lit(x) for k in range(65) for x in (k, -(-counts.get(k, 1) // tile_rows))))
    tile = F.pmod(F.xxhash64("fingerprint"), tiles[F.col("ones")]).cast("int")
    packed = ones.withColumn("tile", tile).groupBy("ones", "tile").agg(F.collect_list("fingerprint").alias("members"))
    # every tile goes to the pairs it takes part in: with tiles of as many ones, and of up to `radius` more or fewer
    partner = packed.withColumn("other", F.explode(F.sequence(F.greatest(F.lit(0), F.col("ones") - radius), F.least(F.lit(64), F.col("ones") + radius))))
    partner = partner.withColumn("other_tile", F.explode(F.sequence(F.lit(0), (tiles[F.col("other")] - 1).cast("int"))))
    own, other = F.struct("ones", "tile"), F.struct(F.col("other").alias("ones"), F.col("other_tile").alias("tile"))
    pairs = (
        partner.select(F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), (own <= other).alias("leads"), "members")
        .groupBy("first", "second")
        .agg(F.collect_list(F.struct("leads", "members")).alias("sides"))
        .select(
            F.flatten(F.filter("sides", lambda s: s["leads"])["members"]).alias("left"),
            F.flatten(F.filter("sides", lambda s: ~s["leads"])["members"]).alias("right"),
            (F.col("first") == F.col("second")).alias("same"),
        )
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(*batch.columns):
                left = left.values.to_numpy().view(np.uint64)
                right = left if same.as_py() else right.values.to_numpy().view(np.uint64)
                if len(left) and len(right):
                    a, b = tile_links(left, right, radius)
                    yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return pairs.mapInArrow(linked, "a bigint, b bigint")


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    The fingerprint is given as 16 hexadecimal digits; component_id is the
    smallest document id reachable over links, the document's own included.
    Equal fingerprints are one node of the graph, so a large group of copies
    costs no comparisons.  Null texts and texts without words have
    fingerprint 0 and are linked like any others.
    """
    require_checkpoint_dir(documents.sparkSession)
    hashed = fingerprints(documents, shingle_words, id_column, text_column).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    found = connected_components(fingerprint_links(distinct, radius))
    grouped = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    component_of = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(component_of, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
