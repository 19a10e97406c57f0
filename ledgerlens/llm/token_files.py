"""Token ids of a corpus in ORC files, in ascending order of document id.

ORC keeps integers run-length encoded in stripes.  The files carry row indexes
and a Bloom filter on the document id, so a reader can take stripes in
parallel, and a lookup of some documents skips the stripes and row groups that
cannot hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, text_chunks
from ledgerlens.sources.paths import require_checkpoint_dir

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    documents: DataFrame, path: str, vocabulary: str, end_id: int = 2,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Write doc_id and token_ids (with ``end_id`` appended) under ``path``, which must not exist yet.

    A null text counts as empty.  Files and the rows in them ascend by
    document id; a null id comes first.  Other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for first, chunk in text_chunks(batch.column(1).to_pylist()):
                ids, counts = encode(chunk)
                ends = np.cumsum(counts)
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
                values = pa.array(np.insert(ids, ends, end_id).astype(np.int32))
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(chunk)), pa.ListArray.from_arrays(pa.array(offsets), values)],
                    names=["doc_id", "token_ids"],
                )

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # ordered before the encoding, which keeps the order, so that sampling the ranges encodes nothing
    ordered = wanted.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, "doc_id bigint, token_ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of token files; given document ids are looked up through the files' indexes."""
    rows = spark.read.schema("doc_id bigint, token_ids array<int>").orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: its start among all ids of the corpus, their number and CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit
    integers.  Rows of one document id keep a fixed order among themselves.
    """
    require_checkpoint_dir(spark)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                names=["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    rows = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "token_ids")
    fixed = rows.mapInArrow(measured, "file string, doc_id bigint, n_tokens bigint, ids_crc32 bigint").checkpoint()
    # file names ascend with the ranges of document ids; one row per file
    files = fixed.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    preceding = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_n").over(preceding), F.lit(0)).alias("_before"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return fixed.withColumn("_in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("_before") + F.col("_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
