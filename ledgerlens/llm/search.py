"""Ranked search for words over an inverted index in shards, by Block-Max MaxScore.

The index lists, for each term of a shard, the documents that hold it, in
packed blocks.  Beside each block, unpacked, stand its last document and what
bounds any score in it.  A search looks for the k best documents of a shard:

* The best scores that the terms' lists can give are added up, weakest first.
  While the sum stays below the k-th best score found, a document that has only
  these terms can't be among the k.  The other lists are the essential ones, and only their documents are looked at.
* Each of these is then looked up in the remaining lists, strongest first.  The
  bound of the block it would be in often rules it out before that block is
  unpacked.

The best documents of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import text_chunks
from ledgerlens.llm.numbering import Numbering
from ledgerlens.llm.varints import gaps, pack, sums, unpack
from ledgerlens.sources.paths import require_checkpoint_dir

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z have their case folded.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Documents in a block of a list.
BLOCK = 128
#: Characters of text in a shard, about.  A shard is searched in one piece, so this bounds memory.
SHARD_CHARACTERS = 12_000_000
#: Characters of the searches that go through the index together, about.
SEARCH_CHARACTERS = 2_000_000
_INDEX_DDL = (
    "shard bigint, term binary, documents bigint, words bigint, last array<int>, most array<int>, rarest array<double>, "
    "blocks array<binary>, doc_ids array<bigint>, lengths array<int>"
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def shard_lists(which: np.ndarray, document: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Packed lists from the term number and the document of every word: per term its documents and blocks."""
    held, uses = np.unique(which << 32 | document, return_counts=True)
    term, document = held >> 32, held & 0xFFFFFFFF
    first = np.diff(term, prepend=-1) > 0
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(held)))
    within = np.arange(len(held)) - np.repeat(starts, counts)
    opens = within % BLOCK == 0
    block = np.flatnonzero(opens)
    packed, sizes = pack(np.stack([gaps(document, opens), uses], axis=1).ravel())
    ends = np.cumsum(np.add.reduceat(sizes, 2 * block)) if len(block) else block
    offsets = pa.array(np.concatenate([[0], np.cumsum(-(-counts // BLOCK))]).astype(np.int32))
    values = pa.Array.from_buffers(
        pa.binary(), len(block), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(packed)])
    most = np.maximum.reduceat(uses, block) if len(block) else uses
    rarest = np.minimum.reduceat(lengths[document] / uses, block) if len(block) else uses.astype(float)
    last = document[np.append(block[1:], len(held)) - 1] if len(block) else block
    lists = {"last": last.astype(np.int32), "most": most.astype(np.int32), "rarest": rarest, "blocks": values}
    return {"documents": counts} | {k: pa.ListArray.from_arrays(offsets, v if isinstance(v, pa.Array) else pa.array(v)) for k, v in lists.items()}


def write_index(
    documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", shard_characters: int = SHARD_CHARACTERS,
) -> None:
    """Write the inverted index of all documents to ``path``, which must not exist yet.

    A shard has one row per term, and one without a term that holds the ids
    and lengths of its documents.
    """
    schema = pa.schema([
        ("shard", pa.int64()), ("term", pa.binary()), ("documents", pa.int64()), ("words", pa.int64()), ("last", pa.list_(pa.int32())),
        ("most", pa.list_(pa.int32())), ("rarest", pa.list_(pa.float64())), ("blocks", pa.list_(pa.binary())),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ])

    def rows(shard: int, **columns) -> pa.RecordBatch:
        n = len(columns["documents"])
        columns |= {"shard": np.full(n, shard, np.int64)}
        return pa.record_batch([pa.array(columns[f.name]) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def shard_rows(shard: int, numbers: Numbering, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, lengths = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[2] for h in held])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield rows(shard, documents=np.array([(lengths > 0).sum()]), words=np.array([lengths.sum()]), doc_ids=one(ids), lengths=one(pa.array(lengths.astype(np.int32))))
        lists = shard_lists(np.concatenate([h[1] for h in held]), np.repeat(np.arange(len(lengths)), lengths), lengths)
        found = rows(shard, term=pa.array(list(numbers), pa.binary()), **lists)
        yield from (found.slice(at, 50_000) for at in range(0, len(found), 50_000))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size, shard = Numbering(), [], 0, None
        for batch in batches:
            if shard is None and len(batch):
                shard = batch.column(2)[0].as_py() << 32
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                held.append((batch.column(0).slice(first, len(texts)), *numbers.of([terms_of(t) for t in texts])))
                numbers.take_new()
                size += sum(map(len, texts)) + 100 * len(texts)
                if size > shard_characters:
                    yield from shard_rows(shard, numbers, held)
                    numbers, held, size, shard = Numbering(), [], 0, shard + 1
        if held:
            yield from shard_rows(shard, numbers, held)

    wanted = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.spark_partition_id().alias("part"),
    )
    wanted.mapInArrow(indexed, _INDEX_DDL).write.parquet(path)


@dataclass
class Collection:
    """What the score of a document depends on besides its own words: all documents with a term, and all words."""

    documents: int
    words: int

    def weight(self, holding: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much the length of documents holds their scores down."""
        return 10 + 90 * lengths.astype(np.int64) * self.documents // max(self.words, 1)

    def bound(self, most: np.ndarray, rarest: np.ndarray) -> np.ndarray:
        """No document scores above this for a term that it uses ``most`` times at most, and every ``rarest`` words at most."""
        damping = 9 / most + 90 * rarest * self.documents / max(self.words, 1)
        return np.ceil(1e9 / (1000 + 8 * damping) + 1e-3).astype(np.int64)


def _score(uses: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * uses // (1000 * uses + 8 * damping)


@dataclass
class TermList:
    """A term's documents in one shard.  Blocks are unpacked when they are needed, and then kept for further searches."""

    last: np.ndarray
    bounds: np.ndarray
    blocks: pa.BinaryArray
    damping: np.ndarray
    _read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    _all: tuple[np.ndarray, np.ndarray] | None = None
    unpacked: int = 0

    def _unpack(self, blocks: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = [self.blocks[int(b)].as_buffer() for b in blocks]
        numbers = unpack(np.frombuffer(b"".join(packed), np.uint8)).reshape(-1, 2)
        sizes = np.full(len(blocks), BLOCK)
        if len(blocks) and blocks[-1] == len(self.last) - 1:
            sizes[-1] = len(numbers) - BLOCK * (len(blocks) - 1)
        opens = np.zeros(len(numbers), bool)
        opens[np.cumsum(sizes) - sizes] = True
        document = sums(numbers[:, 0], opens)
        self.unpacked += len(blocks)
        return document, _score(numbers[:, 1], self.damping[document]), sizes

    def everything(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents of the list and their scores."""
        if self._all is None:
            self._all = self._unpack(range(len(self.last)))[:2]
            self._read = {}
        return self._all

    def scores(self, document: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The scores of ascending documents that can only be in these blocks; 0 where the list doesn't have one."""
        needed = np.unique(block)
        if self._all is None and 2 * len(needed) > len(self.last):
            self.everything()
        if self._all is not None:
            held, score = self._all
        else:
            if missing := [b for b in needed.tolist() if b not in self._read]:
                held, score, sizes = self._unpack(missing)
                ends = np.cumsum(sizes)
                self._read |= {b: (held[e - n : e], score[e - n : e]) for b, n, e in zip(missing, sizes, ends)}
            held, score = (np.concatenate([self._read[b][k] for b in needed.tolist()]) for k in (0, 1))
        at = np.minimum(np.searchsorted(held, document), len(held) - 1)
        return np.where(held[at] == document, score[at], 0)


def best_in_shard(lists: list[TermList], weights: list[int], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents (numbers, scores) of a shard with the highest scores above 0; ties go to the smaller doc_id."""
    ceilings = [w * int(l.bounds.max()) for l, w in zip(lists, weights)]
    order = sorted(range(len(lists)), key=ceilings.__getitem__)
    lists, weights = [lists[i] for i in order], [weights[i] for i in order]
    below = np.cumsum([0, *(ceilings[i] for i in order)])  # what all weaker lists can add at most
    total = np.zeros(len(doc_ids), np.int64)

    def finish(first: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the documents scored so far, once the lists before ``first`` have been looked up too."""
        document = np.flatnonzero(total)
        score = total[document]
        for i in range(first, -1, -1):
            kept = score + below[i] >= least
            document, score = document[kept], score[kept]
            if i == 0 or not len(document):
                break
            weaker, weight = lists[i - 1], weights[i - 1]
            block = np.searchsorted(weaker.last, document)
            possible = np.append(weaker.bounds, 0)[block] * weight
            kept = score + possible + below[i - 1] >= least
            document, score, block = document[kept], score[kept], block[kept]
            inside = np.flatnonzero(block < len(weaker.last))
            if len(inside):
                score[inside] += weight * weaker.scores(document[inside], block[inside])
        if len(score) > k:
            near = score >= np.partition(score, -k)[-k]
            document, score = document[near], score[near]
        best = np.lexsort([doc_ids[document], -score])[:k]
        return document[best], score[best]

    # the strongest lists with k documents between them give a first k-th best score
    first = len(lists)
    while first and np.count_nonzero(total) < k:
        first -= 1
        document, score = lists[first].everything()
        total[document] += weights[first] * score
    document, score = finish(first, 1)
    if first == 0:
        return document, score
    least = int(score[-1]) if len(score) == k else 1
    while first and below[first] >= least:  # the rest of the essential lists
        first -= 1
        document, score = lists[first].everything()
        total[document] += weights[first] * score
    return finish(first, least)


def _shard_search(searches: list[tuple[int, list[tuple[bytes, int]]]], collection: Collection, k: int):
    """A function from the index rows of one shard to its best documents for each search."""

    def searched(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        terms = rows["term"].to_pylist()
        own = terms.index(None)
        doc_ids, lengths = rows["doc_ids"][own].values, rows["lengths"][own].values.to_numpy()
        order = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        damping = collection.damping(lengths)
        at = {t: i for i, t in enumerate(terms) if t is not None}
        opened: dict[bytes, TermList] = {}

        def term_list(term: bytes) -> TermList:
            if term not in opened:
                last, most, rarest = (rows[c][at[term]].values.to_numpy() for c in ("last", "most", "rarest"))
                opened[term] = TermList(last, collection.bound(most, rarest), rows["blocks"][at[term]].values, damping)
            return opened[term]

        found = []
        for number, wanted in searches:
            held = [(t, w) for t, w in wanted if w > 0 and t in at]
            if held:
                document, score = best_in_shard([term_list(t) for t, _ in held], [w for _, w in held], order, k)
                found.append((np.full(len(document), number), document, score))
        number, document, score = (np.concatenate([f[c] for f in found]) if found else np.empty(0, np.int64) for c in range(3))
        return pa.table([pa.array(number, pa.int64()), doc_ids.take(pa.array(document)), pa.array(score, pa.int64())], names=["search", "doc_id", "score"])

    return searched


def search_index(index: DataFrame, searches: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The k highest-scoring documents of every search: one row (item_id, rank from 1, doc_id, score) each.

    Each term of a search counts once.  Only scores above 0 are returned;
    equal ones are ranked by ascending doc_id, a null id last.  Searches
    without a known term give no rows; repeated ones give theirs each time.  The
    searches go through the index in groups of bounded size.
    """
    spark = searches.sparkSession
    require_checkpoint_dir(spark)
    totals = index.filter("term is null").agg(F.sum("documents"), F.sum("words")).first()
    collection = Collection(totals[0] or 0, totals[1] or 0)
    texts = searches.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))
    numbered = texts.withColumn("search", F.monotonically_increasing_id()).checkpoint()
    size = numbered.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    groups = -(-size // SEARCH_CHARACTERS)
    found = None
    for group in range(groups):
        part = numbered.filter(F.pmod(F.xxhash64("search"), F.lit(groups)) == group).select("search", "text").collect()
        wanted = {r["search"]: set(terms_of(r["text"])) for r in part}
        terms = spark.createDataFrame([(bytearray(t),) for t in set().union(*wanted.values())], "term binary")
        rows = index.join(F.broadcast(terms), "term", "left_semi")  # the terms of one group
        weights = {bytes(r["term"]): collection.weight(r["n"]) for r in rows.groupBy("term").agg(F.sum("documents").alias("n")).collect()}
        lists = [(number, [(t, weights[t]) for t in sorted(held) if t in weights]) for number, held in wanted.items()]
        needed = rows.unionByName(index.filter("term is null")).drop("documents", "words")
        best = needed.groupBy("shard").applyInArrow(_shard_search(lists, collection, k), "search bigint, doc_id bigint, score bigint")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "search bigint, doc_id bigint, score bigint")
    ranks = Window.partitionBy("search").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    merged = found.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k)
    return merged.join(numbered.select("search", "item_id"), "search").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, searches: DataFrame, path: str, k: int = 10, **options) -> DataFrame:
    """Index documents under ``path`` and return the k best for each search (see ``search_index``)."""
    write_index(documents, path, **options)
    return search_index(documents.sparkSession.read.schema(_INDEX_DDL).parquet(path), searches, k)
