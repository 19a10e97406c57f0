"""Aligned tokens of two tokenizers, against a comparison of whole texts token by token."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from ledgerlens.llm.alignment import align_tokenizers, byte_letters, pair_planes, plane_postings
from ledgerlens.llm.varints import pack, unpack

from tests.llm.rows import documents, odd_texts, vocabulary

ODD = [
    " ", "  ", "\n", "a  b", "a \n b\t\tc  ", "x\r\ny;\r\nz", "a▁b", "<s> hi </s> <|endoftext|>", "ﬁ Å ½ é", "日本　語 ok", "a\xa0 b\x1c c",
    "\x85 x", "don't  'll", " lead", "🙂🙂 x", "a" * 500,
]


def _plain(text, first, second):
    """Token lists, groups and links of one text, each from its definition."""
    letters, want = byte_letters(), (" " + (text or "")).encode()
    a = first.encode(" " + (text or ""), add_special_tokens=False).ids
    b = second.encode(text or "")
    parts_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
    if not text or b"".join(parts_a) != want or b"".join(parts_b) != want:
        return [], [], [], []
    ends_a, ends_b = np.cumsum([len(p) for p in parts_a]), np.cumsum([len(p) for p in parts_b])
    over = np.maximum.outer(ends_a - [len(p) for p in parts_a], ends_b - [len(p) for p in parts_b]) < np.minimum.outer(ends_a, ends_b)
    cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
    spans = list(zip([0, *cuts], cuts))
    groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends) if lo < e <= hi) for ids, ends in ((a, ends_a), (b, ends_b))) for lo, hi in spans]
    return a, b, groups, [(a[i], b[j]) for i, j in np.argwhere(over)]


def test_equals_a_comparison_of_whole_texts(spark, scratch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    texts = [*ODD, *(t for t in odd_texts() if len(t or "") < 10_000)]
    plain = [_plain(t, first, second) for t in texts]
    held = Counter(pair for p in plain for pair in set(p[3]))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    docs = documents(spark, texts).repartition(3)
    found = align_tokenizers(docs, f"{scratch}/a", vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), segment_characters=2_000)
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for k, (a, b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        counts = len(a), len(b), len(groups), len(links), sum(held[l] == most[l[0]] for l in links), sum(held[l] for l in links)
        assert rows[k] == (*counts, digest), texts[k]
    assert len(rows) == len(texts)


def test_no_documents_and_no_ids(spark, scratch):
    names = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    assert align_tokenizers(documents(spark, ["x"]).limit(0), f"{scratch}/a", *names).count() == 0
    rows = documents(spark, ["two words", "two words"]).selectExpr("cast(null as bigint) AS doc_id", "text")
    found = align_tokenizers(rows, f"{scratch}/b", *names).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in found] == [(None, 2, 4)] * 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 300)), max_size=200))
def test_planes_keep_every_link(links):
    pairs, docs = (np.array([l[k] for l in links], np.int64) for k in (0, 1))
    held, counts, planes = pair_planes(pairs, docs)
    row, number, times = plane_postings(planes)
    found = Counter()
    for r, d, n in zip(row.tolist(), number.tolist(), times.tolist()):
        found[int(held[r]), d] += n
    assert found == Counter(links)
    assert counts.tolist() == [len({d for p, d in links if p == pair}) for pair in held.tolist()]
    tail = pa.concat_arrays([planes, planes]).slice(len(planes))
    assert [x.tolist() for x in plane_postings(tail)] == [row.tolist(), number.tolist(), times.tolist()]


@pytest.mark.parametrize("numbers", [[], [0], [127, 128, 16_383, 16_384, 2**21, 2**28, 2**35 - 1, 5]])
def test_packed_numbers(numbers):
    packed, sizes = pack(np.array(numbers, np.int64))
    assert unpack(packed).tolist() == numbers and sizes.sum() == len(packed)
