"""Languages: the forward pass against listing all ways to cut a word, and accuracy on texts not learned from."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm.languages import Lattice, fit_languages, predict_languages, _pieces

from tests.llm.rows import documents, odd_texts, vocabulary

# words of two invented languages
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["sch", "öf", "ein", "gru", "lo"]}


def _cuts(size):
    return [(0, *inner, size) for n in range(size) for inner in combinations(range(1, size), n)]


def test_evidence_and_uses_equal_all_ways_to_cut(scratch):
    import base64

    file = f"{scratch}/pieces"
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"ba", b"aba", b" ab", "é".encode()]
    with open(file, "wb") as out:
        out.writelines(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces))
    _pieces.cache_clear()
    chances = np.random.default_rng(1).random((len(pieces), 2))
    words = ["a", "abab", "baé", "xaba"]
    lattice = Lattice.of(words, file)
    evidence = lattice.evidence(chances)
    uses = lattice.expected_uses(chances[lattice.piece, 0])
    for k, word in enumerate(words):
        spelt = f" {word}".encode()
        ways = [[spelt[a:b] for a, b in zip(c, c[1:])] for c in _cuts(len(spelt))]
        ways = [[pieces.index(p) for p in w] for w in ways if all(p in pieces for p in w)]
        total = sum(np.prod(chances[w], axis=0) for w in ways)
        assert np.allclose(np.exp(evidence[k]), total)
        for piece in {p for w in ways for p in w}:
            expected = sum(w.count(piece) * np.prod(chances[w, 0]) for w in ways) / total[0]
            assert np.isclose(uses[(lattice.word == k) & (lattice.piece == piece)].sum(), expected)
    _pieces.cache_clear()


def test_a_very_long_word_keeps_its_evidence():
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    chances = np.full((_pieces(file)[1], 1), 1e-5)
    short, long = Lattice.of(["ab" * 500, "ab" * 5_000], file).evidence(chances)[:, 0]
    assert np.isfinite(long) and np.isclose(long / short, 10, rtol=0.01)


def _texts(count, seed):
    draw = random.Random(seed)
    langs = [draw.choice(["aa", "bb"]) for _ in range(count)]
    return langs, [" ".join("".join(draw.choices(SYLLABLES[l], k=draw.randint(1, 4))) for _ in range(draw.randint(3, 30))) for l in langs]


def test_predictions_on_unseen_texts(spark):
    langs, texts = _texts(300, 1)
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    named = spark.createDataFrame([(k, l if k % 9 else None) for k, l in enumerate(langs)], "doc_id bigint, lang string")
    model = fit_languages(documents(spark, texts).join(named, "doc_id"), file, max_documents=200)
    assert model.languages == ("aa", "bb") and np.allclose(model.chances.sum(axis=0), 1)
    langs, texts = _texts(100, 2)
    odd = odd_texts() + ["42 -- ²", "Ⅷ", "x" * 100_000]
    found = {r.doc_id: r for r in predict_languages(documents(spark, texts + odd), model).collect()}
    assert len(found) == len(texts) + len(odd)
    assert sum(found[k].language == l for k, l in enumerate(langs)) >= 98
    for k, text in enumerate(odd, len(texts)):
        lettered = any(map(str.isalpha, text or ""))
        assert (found[k].language == "und") != lettered and 0 <= found[k].score <= 1


@pytest.mark.parametrize("rows", [[], [("text", None)]])
def test_without_labels_nothing_is_predicted(spark, rows):
    labelled = spark.createDataFrame([(0, *r) for r in rows], "doc_id bigint, text string, lang string")
    model = fit_languages(labelled, vocabulary("byte_bpe_multi_50k.tiktoken"))
    assert [r.language for r in predict_languages(documents(spark, ["some text"]), model).collect()] == ["und"]
    assert predict_languages(labelled.limit(0), model).count() == 0
