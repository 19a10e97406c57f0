"""Web archives: an exact round trip, archives of other writers, and errors for broken records."""

import pytest
import zstandard

from ledgerlens.llm.warc import DICTIONARY_FRAME, EMPTY_FRAME, archive_round_trip, payload_digest, read_archives, read_records, record, write_archives

WHEN = "2026-01-01T00:00:00Z"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, refers_to string")


def test_round_trip(spark, scratch):
    html = {k: f"<html><body>{'row ' * (k % 7)}{k % 40} é</body></html>" for k in range(300)}
    html |= {300: None, 301: "", 302: "<p>" + "long " * 400_000}
    pages = _pages(spark, [(k, None if k == 5 else f"http://h.example/{k} \n", h) for k, h in html.items()])
    found = {r.page_id: r for r in archive_round_trip(pages.repartition(4), f"{scratch}/a").collect()}
    payloads = {r.page_id: r.payload for r in read_archives(spark, f"{scratch}/a").collect()}
    assert found.keys() == html.keys()
    last = {h or "": k for k, h in sorted(html.items())}
    for k, h in html.items():
        full = (h or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(full), payload_digest(full))
        first = last[h or ""] == k
        assert (found[k].record_type, found[k].refers_to) == (("response", None) if first else ("revisit", last[h or ""]))
        assert payloads[k] == ((h or "") if first else None)


def test_small_payloads_are_written_in_full(spark, scratch):
    rows = archive_round_trip(_pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")]), f"{scratch}/a", least_payload=3)
    assert {r.page_id: r.refers_to for r in rows.collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_empty_table(spark, scratch):
    write_archives(_pages(spark, [(1, "u", "x")]).limit(0), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0


@pytest.mark.parametrize("compressed", [False, True])
def test_archive_with_a_dictionary_of_its_own(compressed):
    samples = [b"<html><body class=%d>%d words of a page</body></html>" % (k, k * k) for k in range(2_000)]
    dictionary = zstandard.train_dictionary(4_000, samples)
    leading = zstandard.compress(dictionary.as_bytes()) if compressed else dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    records = [record(k, "u", samples[k] * 5_000, None, WHEN) for k in range(3)]
    archive = DICTIONARY_FRAME.to_bytes(4, "little") + len(leading).to_bytes(4, "little") + leading
    archive += b"".join(compressor.compress(r) + EMPTY_FRAME * (k % 2) for k, r in enumerate(records))
    assert [block.partition(b"\r\n\r\n")[2] for _, block in read_records(archive)] == [samples[k] * 5_000 for k in range(3)]


@pytest.mark.parametrize("old, new", [(b"Content-Length: 8", b"Content-Length: 7"), (b"WARC-Type: response\r\n", b""), (b"WARC/1.1", b"WARK/1.1")])
def test_broken_records_are_errors(old, new):
    broken = record(1, "u", b"payload", None, WHEN).replace(old, new, 1)
    assert broken != record(1, "u", b"payload", None, WHEN)
    with pytest.raises(ValueError):
        list(read_records(zstandard.compress(broken)))


def test_bytes_that_are_no_archive():
    with pytest.raises(ValueError):
        list(read_records(b"plain text"))


def test_null_and_repeated_ids_keep_their_payloads(spark, scratch):
    rows = [(1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (None, "u", "same"), (None, "u", "alone"), (3, "u", "twice"), (3, "u", "twice")]
    write_archives(_pages(spark, rows), f"{scratch}/a")
    found = sorted((r.page_id or 0, r.payload_digest, r.refers_to or 0, r.payload or "") for r in read_archives(spark, f"{scratch}/a").collect())
    written = [(p or 0, payload_digest(h.encode()), 0 if h != "same" or p == 2 else 2, "" if h == "same" and p != 2 else h) for p, _, h in rows]
    assert found == sorted(written)


def test_more_payload_gives_more_archives(spark, scratch):
    import glob

    pages = _pages(spark, [(k, "u", f"<p>{k}</p>" + "text " * 200) for k in range(400)])
    write_archives(pages, f"{scratch}/a", archive_bytes=20_000)
    archives = [open(f, "rb").read() for f in glob.glob(f"{scratch}/a/part-*")]
    full = [a for a in archives if a]
    assert len(full) >= 20 and all(a[:4] == DICTIONARY_FRAME.to_bytes(4, "little") for a in full)
    assert read_archives(spark, f"{scratch}/a").count() == 400
