"""Web archives (WARC) in Zstandard files: one frame per record, with a shared dictionary in front.

A file starts with a skippable frame that holds the dictionary, and each
record is a frame of its own, so a reader decodes one record at a time.  Spark
writes the frames as the rows of text files.  It puts a separator after each
row; here that is an empty skippable frame, which every reader passes over.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import hashed_sample
from ledgerlens.sources.paths import require_checkpoint_dir

SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
EMPTY_FRAME = SKIPPABLE[0].to_bytes(4, "little") + bytes(4)
#: Bytes of payload in an archive, about.  A reader takes an archive whole, and Spark takes files of up to 2 GB.
ARCHIVE_BYTES = 500_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def page_name(page_id: int | None) -> str:
    """A page's name in an archive; pages without an id share one."""
    return f"urn:page:{'none' if page_id is None else page_id}"


def page_number(name: str) -> int | None:
    """The id that ``page_name`` made this name from."""
    number = name.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, when: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = "".join(c if c.isprintable() and not c.isspace() else "%%%02X" % ord(c) for c in url or page_name(page_id))
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{page_name(page_id)}>",
        "WARC-Date": when,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{page_name(refers_to)}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, samples: int = 400, size: int = 65_536) -> bytes:
    """A Zstandard dictionary from a bounded sample of pages (by hash of their ids; the first 16,000 characters of each).

    Empty if the pages are too few or too short to train one; archives then
    have none.
    """
    import zstandard

    chosen = hashed_sample(pages.select("page_id", F.substring("html", 1, 16_000).alias("html")), "page_id", samples)
    texts = [r["html"].encode() for r in chosen.collect() if r["html"]]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, texts)) // 8), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame, path: str, least_payload: int = 0, when: str | None = None, level: int = 3, archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record per page (columns page_id, url and html) to archives under ``path``, which must not exist yet.

    The payload is the html in UTF-8; a null counts as empty.  Of the pages
    with one payload of at least ``least_payload`` bytes, that with the
    largest id is written in full, and the others refer to it.  Every row gives
    one record: repeated rows are all written in full, and so are equal pages
    if none has an id.  The more bytes there are, the more archives, of about
    ``archive_bytes`` at most.
    """
    import zstandard

    when = when or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    digest = F.when(F.octet_length("html") >= least_payload, F.sha1("html"))
    # pages are told apart by id and payload, as an id may be null or repeated
    pages_of = rows.select("page_id", digest.alias("digest")).filter("digest is not null").distinct()
    shared = pages_of.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1 and refers_to is not null")
    key = F.concat_ws(" ", "page_id", "digest").alias("key")
    revisits = pages_of.join(shared, "digest").filter("not page_id <=> refers_to").select(key, "refers_to")
    payload = rows.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    archives = max(pages.sparkSession.sparkContext.defaultParallelism, -(-payload // archive_bytes))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=known, write_checksum=True, write_content_size=True)
        first = [DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            made = first
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                made.append(compressor.compress(record(page_id, url, html.encode("utf-8", "replace"), refers_to, when)))
            first = []
            yield pa.record_batch([pa.array(made, pa.binary())], names=["frame"])

    keyed = rows.withColumn("digest", digest).select("page_id", "url", "html", key).repartition(archives, "key")
    joined = keyed.join(revisits.repartition(archives, "key"), "key", "left")
    written = joined.select("page_id", "url", "html", "refers_to").mapInArrow(frames, "frame binary")
    written.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path)


def frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame that starts here ends, from the sizes of its blocks."""
    import zstandard

    at = start + zstandard.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        if at + 3 > len(data) or kind == 3:
            raise ValueError(f"broken block at byte {at}")
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The (headers, block) of each record of an archive; raises ValueError where a header or a length is wrong."""
    import zstandard

    data, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = int.from_bytes(data[at : at + 4], "little"), int.from_bytes(data[at + 4 : at + 8], "little")
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_FRAME:
                dictionary = bytes(data[8 : 8 + size])
                if int.from_bytes(dictionary[:4], "little") == FRAME:  # the dictionary may itself be compressed
                    dictionary = decompressor.decompress(dictionary, max_output_size=1 << 27)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no frame at byte {at}")
        end = frame_end(data, at)
        yield parse_record(decompressor.decompressobj().decompress(data[at:end]))
        at = end


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of one record, checked against its length."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not found or not version.startswith("WARC/1.") or missing:
        raise ValueError(f"broken record header: {version[:40]!r}, missing {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes, not {length}")
    return headers, rest[:length]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of archives written here: page_id, payload size and digest, record type, refers_to and payload.

    The payload of a revisit is null; its size and digest are those of the
    full payload.  Lengths and digests are checked; a mismatch raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in read_records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.lower().rpartition(b"content-length:")[2])
                    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"{headers['warc-record-id']}: the payload is not the one described")
                    refers_to = headers.get("warc-refers-to")
                    full = payload.decode("utf-8") if kind == "response" else None
                    rows.append((page_number(headers["warc-record-id"]), size, digest, kind, refers_to and page_number(refers_to), full))
                    held += len(payload)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()),
    ])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"
    )


def archive_round_trip(pages: DataFrame, path: str, least_payload: int = 0) -> DataFrame:
    """Write pages to archives under ``path`` and describe each record from what the archives hold."""
    require_checkpoint_dir(pages.sparkSession)
    write_archives(pages, path, least_payload)
    return read_archives(pages.sparkSession, path).drop("payload")
