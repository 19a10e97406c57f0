"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are tokenised once; longer ones are cut into full sequences and one
shorter first piece.  The packing then runs in bulk-synchronous steps over two
sorted lists, pieces by length and open sequences by free room:

1. every piece gets its rank among the pieces of its length.  Ranks are counted
   in buckets, so a length that a third of all pieces share still spreads over
   the cluster;
2. from the longest to the shortest length, all pieces of one length are
   matched at once to the successor gaps (the smallest free room that holds
   them).  Where several want the same gap, the lower rank wins and the others
   move on.  The gaps shrink, and the next length follows;
3. every piece looks up the step that covers its rank and reads its sequence
   and offset from it.

Pieces of equal length and gaps of equal size are interchangeable, so both
lists are run-length coded: step 2 handles at most ``capacity`` lengths
however many documents there are, and steps 1 and 3 are distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, text_chunks
from ledgerlens.llm.ranks import rank_within
from ledgerlens.sources.paths import require_checkpoint_dir

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def tokenised_pieces(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its place in the document, length and checksum of ids.

    A null text counts as empty: its one piece holds only the end id.  Rows
    with a null id are kept and share that id.  Other columns are ignored.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for first, chunk in text_chunks(texts):
                ids, counts = encode(chunk)
                rows, at = [], 0
                for k, count in enumerate(counts.tolist()):
                    own = np.append(ids[at : at + count], end_id).astype("<u4")
                    at += count
                    cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((first + k, piece, a, b - a, zlib.crc32(own[a:b])))
                doc, piece, start, length, crc = zip(*rows)
                yield pa.record_batch(
                    [keys.take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return wanted.mapInArrow(pieces, PIECES)


def best_fit_steps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Match all pieces of each length, longest first, to the smallest gaps that hold them.

    ``counts`` has the number of pieces of each length.  A step (length, first
    rank, last rank, first sequence, pieces per sequence, offset) places the
    pieces of these ranks: each sequence takes that many, one after another
    from the offset.
    """
    steps: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: runs of sequences (first, how many)
    sizes: list[int] = []
    opened = 0

    def leave(free: int, first: int, many: int) -> None:
        if free > 0 and many > 0:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap holds this length: open just enough sequences
                many = -(-left // (capacity // length))
                leave(capacity, opened, many)
                opened += many
                continue
            free = sizes[at]
            first, many = gaps[free].pop()
            if not gaps[free]:
                del gaps[free], sizes[at]
            each = free // length
            full, rest = min(many, left // each), 0
            if full < many:
                rest = left - full * each
            placed = full * each + rest
            steps.append((length, rank, rank + placed - 1, first, each, capacity - free))
            leave(free - each * length, first, full)
            if rest:
                leave(free - rest * length, first + full, 1)
            untouched = full + (rest > 0)
            leave(free, first + untouched, many - untouched)
            rank, left = rank + placed, left - placed
    return steps


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece and length (1 to ``capacity``).

    The offsets of a sequence leave no gap from 0.  An empty input gives an
    empty result; repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    require_checkpoint_dir(spark)
    # fixed on shared storage: counts and ranks must come from the same rows, whatever executors are lost
    fixed = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in fixed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # <= capacity rows
    steps = spark.createDataFrame(
        best_fit_steps(counts, capacity),
        "_length bigint, _from bigint, _to bigint, _sequence bigint, _each bigint, _offset bigint",
    )
    ranked = rank_within(fixed, ["length"], ["doc_id", "piece"], "_rank")
    nth = F.col("_rank") - F.col("_from")
    return ranked.join(
        F.broadcast(steps), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to"))
    ).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + F.pmod(nth, F.col("_each")) * F.col("length")).cast("bigint").alias("offset"),
    )


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack their pieces into as few sequences of ``capacity`` tokens as best fit finds."""
    return pack(tokenised_pieces(documents, vocabulary, capacity, end_id, id_column, text_column), capacity)
