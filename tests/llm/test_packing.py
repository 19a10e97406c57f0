"""Packing and token files: ids as the tokenizer gives them, gapless sequences, and an exact round trip."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import PieceEncoder
from ledgerlens.llm.packing import best_fit_steps, pack_documents
from ledgerlens.llm.token_files import read_token_files, token_index, write_token_files

from tests.llm.rows import documents, odd_texts, vocabulary

CHARACTERS = [*"ab'stSé ß \n\t  .,1²½ªµ_%ΣσǺ\x1c\x85\xa0 日本ñÉÅ\r|<>😀İ", "<|endoftext|>", "<|startoftext|>", "'ll", " ́"]


def _whole(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    draw, whole, encoder = random.Random(5), _whole(name), PieceEncoder(vocabulary(name))
    texts = ["".join(draw.choices(CHARACTERS, k=draw.randint(0, 16))) for _ in range(4_000)] + [t or "" for t in odd_texts()]
    ids, counts = encoder.encode(texts)
    assert np.array_equal(ids, np.concatenate([np.array(whole(t), np.uint32) for t in texts]))
    assert counts.tolist() == [len(whole(t)) for t in texts]


@pytest.mark.parametrize("name, end", [("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)])
def test_names_of_special_tokens_in_a_text(name, end):
    whole, encoder = _whole(name), PieceEncoder(vocabulary(name))
    texts = ["<|endoftext|>", "a <|endoftext|> b", "a  <|endoftext|>  b", "word<|endoftext|>word", "<|startoftext|>é<|endoftext|><|endoftext|>\n"]
    for text in texts:
        ids = encoder.encode([text])[0].tolist()
        assert ids == whole(text) and end in ids


def test_sequences_have_no_gaps_and_hold_every_token(spark):
    texts, whole, capacity = [*odd_texts(), "a <|endoftext|> b"], _whole("byte_bpe_50k.json"), 256
    rows = pack_documents(documents(spark, texts), vocabulary("byte_bpe_50k.json"), capacity).toPandas()
    for k, text in enumerate(texts):
        ids = np.array([*whole(text), 0], "<u4")
        own = rows[rows.doc_id == k].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[r.start : r.start + r.length]) for r in own.itertuples()] == own.ids_crc32.tolist()
        assert (own.length[1:] == capacity).all()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= capacity
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // capacity) + 1


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["one two"])
    rows = pack_documents(docs.unionByName(docs), vocabulary("byte_bpe_50k.json")).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 2
    assert pack_documents(docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_no_more_sequences_than_one_document_at_a_time(seed):
    """The steps against best fit over single pieces."""
    draw, capacity = random.Random(seed), 100
    lengths = sorted((draw.choice([draw.randint(1, 100), draw.randint(1, 12), 37]) for _ in range(800)), reverse=True)
    free = []
    for length in lengths:
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(best := min(fitting))
            free.append(best - length)
        else:
            free.append(capacity - length)
    steps = best_fit_steps({n: lengths.count(n) for n in set(lengths)}, capacity)
    placed = [(seq + k // each, off + k % each * n, n) for n, a, b, seq, each, off in steps for k in range(b - a + 1)]
    assert sorted(n for _, _, n in placed) == sorted(lengths)
    assert len({s for s, _, _ in placed}) <= len(free)
    for sequence in {s for s, _, _ in placed}:
        at = 0
        for _, offset, n in sorted(p for p in placed if p[0] == sequence):
            assert offset == at
            at += n
        assert at <= capacity


def test_token_files_round_trip(spark, scratch):
    texts, whole = ["a <|endoftext|> b", *odd_texts()], _whole("word_bpe_49k.json")
    write_token_files(documents(spark, texts).repartition(5), f"{scratch}/ids", vocabulary("word_bpe_49k.json"))
    ids = {r.doc_id: r.token_ids for r in read_token_files(spark, f"{scratch}/ids").collect()}
    assert ids == {k: [*whole(t), 2] for k, t in enumerate(texts)}
    at = 0
    for r in token_index(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]), zlib.crc32(np.array(ids[r.doc_id], "<u4")))
        at += r.n_tokens
    assert read_token_files(spark, f"{scratch}/ids", [3]).first().token_ids == ids[3]


def test_token_files_of_an_empty_table(spark, scratch):
    write_token_files(documents(spark, ["x"]).limit(0), f"{scratch}/ids", vocabulary("word_bpe_49k.json"))
    assert token_index(spark, f"{scratch}/ids").count() == 0
