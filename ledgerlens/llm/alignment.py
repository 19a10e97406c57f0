"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Tokens of the two that share a byte are
linked, and where both end at one byte, a group ends.  A pair of ids is as good
as the number of documents that hold it linked.

Documents are numbered within segments.  For every pair of ids, a segment
keeps compressed bitmaps of its documents, one per binary digit of the number of links (multiplicity
planes): plane k holds the documents whose number of links has digit k set.
The documents of a pair are the planes' union, and their number is summed over
the segments.  These counts then go back along the same bitmaps, which give
each document the sum over its own links.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import text_chunks
from ledgerlens.llm.numbering import Numbering
from ledgerlens.llm.varints import gaps, pack, sums, unpack
from ledgerlens.sources.paths import require_checkpoint_dir

#: Neither tokenizer joins a blank, tab or line feed to a character before it that is no white space; words start there.
_WORDS = re.compile(r"\s*+\S++(?:(?![ \t\n])\s++\S*+)*+|\s++")
#: Distinct words one process remembers before it starts afresh; bounds its memory.
MAX_REMEMBERED = 300_000
#: Bits for an id of the second tokenizer, and for a document's number in its segment.
_ID_BITS, _DOCUMENT_BITS = 20, 23
#: Characters of text in a segment, about.  A segment is handled in one piece, so this bounds memory.
SEGMENT_CHARACTERS = 16_000_000


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, then the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def linked_groups(a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]) -> tuple[str, int, list[tuple[int, int]]]:
    """The groups of two token lists as text, their number, and the linked pairs of ids; both lists end at the same byte."""
    i = j = first_a = first_b = 0
    groups, links = [], []
    while i < len(a):
        links.append((a[i], b[j]))
        end_a, end_b = ends_a[i], ends_b[j]
        i += end_a <= end_b
        j += end_b <= end_a
        if end_a == end_b:
            groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
            first_a, first_b = i, j
    return ";".join(groups), len(groups), links


class WordAligner:
    """Aligns texts word by word and remembers the words it has seen."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import os

        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a, self._b = Tokenizer.from_file(byte_vocabulary), SentencePieceProcessor(model_file=piece_model)
        self._a.encode_special_tokens = True  # their names in a text are text
        letters = byte_letters()
        self._bytes_a = {i: bytes(letters.get(c, 63) for c in token) for token, i in self._a.get_vocab().items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._before = self._b.encode("x")  # stands before a word, so that no blank is added to it
        self._forget()

    def _forget(self) -> None:
        self._number = Numbering()
        self.groups: list[str] = []
        self._counts = np.empty((0, 4), np.int64)  # tokens of both kinds, groups, and whether the bytes agree
        self._links, self._ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def _align(self, word: str, a: list[int], b: list[int]) -> tuple[str, tuple[int, int, int, bool], list[int]]:
        parts_a, parts_b = [self._bytes_a[i] for i in a], [self._bytes_b[i] for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == word.encode():
            return "", (0, 0, 0, False), []
        text, count, links = linked_groups(a, b, list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))
        return text, (len(a), len(b), count, True), [i << _ID_BITS | j for i, j in links]

    def _learn(self, words: list[str]) -> None:
        skip, found = len(self._before), []
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            encoded_a = self._a.encode_batch(part, add_special_tokens=False)
            encoded_b = self._b.encode(["x" + w for w in part], num_threads=1)
            found += [self._align(w, a.ids, b[skip:]) for w, a, b in zip(part, encoded_a, encoded_b)]
        self.groups += [text for text, _, _ in found]
        self._counts = np.concatenate([self._counts, np.array([c for _, c, _ in found], np.int64)])
        sizes = np.array([len(links) for _, _, links in found], np.int64)
        links = np.fromiter(chain.from_iterable(links for _, _, links in found), np.int64, int(sizes.sum()))
        self._links, self._ends = np.concatenate([self._links, links]), np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its tokens of both kinds and its groups, and a digest of these; then the pair and the text of every link.

        A text that is empty, or whose bytes a tokenizer doesn't keep, has no tokens.
        """
        if len(self._number) > MAX_REMEMBERED:
            self._forget()
        per_text = [_WORDS.findall(" " + t) if t else [] for t in texts]
        which, sizes = self._number.of(per_text)
        if new := self._number.take_new():
            self._learn(new)
        of_text = np.repeat(np.arange(len(texts)), sizes)
        broken = np.zeros(len(texts), bool)
        broken[of_text[self._counts[which, 3] == 0]] = True
        kept = ~broken[of_text]
        ends = np.cumsum(sizes)
        digests = [
            "" if bad or start == end else hashlib.sha256(";".join(map(self.groups.__getitem__, which[start:end].tolist())).encode()).hexdigest()
            for bad, start, end in zip(broken.tolist(), (ends - sizes).tolist(), ends.tolist())
        ]
        which, of_text = which[kept], of_text[kept]
        counts = np.stack([np.bincount(of_text, self._counts[which, k], len(texts)).astype(np.int64) for k in range(3)])
        first, links = self._ends[which], self._ends[which + 1] - self._ends[which]
        before = np.cumsum(links) - links
        pairs = self._links[np.repeat(first - before, links) + np.arange(int(links.sum()))]
        return counts, digests, pairs, np.repeat(of_text, links)


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> WordAligner:
    """The aligner of two vocabularies, kept while the worker process lives."""
    return WordAligner(byte_vocabulary, piece_model)


DOCUMENT = pa.struct([
    ("number", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
])
INDEX = pa.schema([
    ("segment", pa.int64()), ("document", DOCUMENT), ("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64()),
    ("planes", pa.list_(pa.binary())),
])
_INDEX_DDL = (
    "segment bigint, document struct<number: int, doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, "
    "groups_sha256: string>, a int, b int, documents bigint, planes array<binary>"
)


def pair_planes(pairs: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Per distinct pair of these links: its number of documents and its multiplicity planes, each a packed list of gaps."""
    postings, links = np.unique(pairs << _DOCUMENT_BITS | documents, return_counts=True)
    held, starts, counts = np.unique(postings >> _DOCUMENT_BITS, return_index=True, return_counts=True)
    document, pair = postings & (1 << _DOCUMENT_BITS) - 1, np.repeat(np.arange(len(held)), counts)
    digits = np.frexp(np.maximum.reduceat(links, starts).astype(float))[1] if len(held) else counts
    first_plane = np.concatenate([[0], np.cumsum(digits)])
    set_in = [np.flatnonzero(links >> k & 1) for k in range(int(digits.max(initial=0)))]
    plane = np.concatenate([first_plane[pair[at]] + k for k, at in enumerate(set_in)] or [pair])
    order = np.argsort(plane, kind="stable")
    plane, numbers = plane[order], np.concatenate([document[at] for at in set_in] or [document])[order]
    packed, sizes = pack(gaps(numbers, np.diff(plane, prepend=-1) > 0))
    ends = np.cumsum(np.bincount(plane, sizes, int(first_plane[-1])).astype(np.int32), dtype=np.int32)
    buffers = [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(packed)]
    values = pa.Array.from_buffers(pa.binary(), len(ends), buffers)
    return held, counts, pa.ListArray.from_arrays(pa.array(first_plane.astype(np.int32)), values)


def plane_postings(planes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents in planes: for each entry the row, the document's number, and the links that its plane stands for."""
    values, starts = planes.flatten(), planes.offsets.to_numpy()
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(values) else np.empty(0, np.uint8)
    steps = unpack(data)
    ends = np.concatenate([[0], np.cumsum(data < 128)])[offsets - offsets[0]] if len(values) else np.zeros(1, np.int64)
    plane = np.repeat(np.arange(len(values)), np.diff(ends))
    row = np.repeat(np.arange(len(planes)), np.diff(starts))
    digit = np.arange(len(values)) - (starts[:-1] - starts[0])[row]
    return row[plane], sums(steps, np.diff(plane, prepend=-1) > 0), 1 << digit[plane]


def write_alignment(
    documents: DataFrame, path: str, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text",
    segment_characters: int = SEGMENT_CHARACTERS,
) -> None:
    """Write the aligned corpus to ``path``, which must not exist yet: a row per document, and per segment one per pair of ids."""

    def segment_rows(segment: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.concat_arrays([h[0] for h in held])
        counts, digests = np.concatenate([h[1] for h in held], axis=1), [d for h in held for d in h[2]]
        shift = np.cumsum([0, *(len(h[0]) for h in held)])
        of_text = np.concatenate([h[4] + s for h, s in zip(held, shift)])
        columns = [pa.array(np.arange(len(doc_ids), dtype=np.int32)), doc_ids, *map(pa.array, counts)]
        columns += [pa.array(np.bincount(of_text, minlength=len(doc_ids)).astype(np.int64)), pa.array(digests, pa.string())]
        yield _index_rows(segment, document=pa.StructArray.from_arrays(columns, fields=list(DOCUMENT)))
        pairs, n, planes = pair_planes(np.concatenate([h[3] for h in held]), of_text)
        ids = [pa.array((pairs >> _ID_BITS).astype(np.int32)), pa.array((pairs & (1 << _ID_BITS) - 1).astype(np.int32))]
        rows = _index_rows(segment, a=ids[0], b=ids[1], documents=pa.array(n.astype(np.int64)), planes=planes)
        yield from (rows.slice(at, 50_000) for at in range(0, len(rows), 50_000))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size, segment = aligner(byte_vocabulary, piece_model), [], 0, None
        for batch in batches:
            if segment is None and len(batch):
                segment = batch.column(2)[0].as_py() << 32
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                held.append((batch.column(0).slice(first, len(texts)), *words.align(texts)))
                size += sum(map(len, texts)) + 100 * len(texts)
                if size > segment_characters:
                    yield from segment_rows(segment, held)
                    held, size, segment = [], 0, segment + 1
        if held:
            yield from segment_rows(segment, held)

    wanted = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.spark_partition_id().alias("part"),
    )
    wanted.mapInArrow(aligned, _INDEX_DDL).write.parquet(path)


def _index_rows(segment: int, **columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns |= {"segment": pa.array(np.full(n, segment, np.int64))}
    return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in INDEX], names=INDEX.names)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per linked pair of ids (a, b): the number of documents that hold it, and whether no other pair of its ``a`` has more."""
    counts = index.filter("document is null").groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    # one row per id of the first vocabulary at most
    return counts.join(F.broadcast(most), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_tokenizers(documents: DataFrame, path: str, byte_vocabulary: str, piece_model: str, **options) -> DataFrame:
    """One row per document: its tokens of both kinds, groups and links, and how common its links are in the whole corpus.

    ``n_best`` counts the links whose pair is the most common one of its first
    id, ties included; ``count_sum`` sums the document counts of all links.
    Null and empty texts, and texts whose bytes a tokenizer changes, have
    zeros and an empty digest.  Repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)
    write_alignment(documents, path, byte_vocabulary, piece_model, **options)
    index = spark.read.schema(_INDEX_DDL).parquet(path)

    def returned(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        row, number, links = plane_postings(rows["planes"].chunk(0))
        counts, best = rows["documents"].to_numpy()[row], rows["best"].to_numpy()[row]
        # sums of doubles are exact below 2**53, so large counts are summed in two parts
        low, high = (np.bincount(number, links * part).astype(np.int64) for part in (counts & 0xFFFFFF, counts >> 24))
        n_best, held = np.bincount(number, links * best).astype(np.int64), np.flatnonzero(np.bincount(number))
        segment = np.full(len(held), rows["segment"][0].as_py(), np.int64)
        return pa.table([segment, held.astype(np.int32), n_best[held], (low + (high << 24))[held]], names=["segment", "number", "n_best", "count_sum"])

    pairs = index.filter("document is null").select("segment", "a", "b", "planes").join(pair_counts(index), ["a", "b"])
    sums_of = pairs.select("segment", "planes", "documents", "best").groupBy("segment").applyInArrow(
        returned, "segment bigint, number int, n_best bigint, count_sum bigint")
    held = index.filter("document is not null").select("segment", "document.*")
    zero = F.lit(0).cast("bigint")
    return held.join(sums_of, ["segment", "number"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
