"""Ranked search against scoring every document, and how much of the index a search leaves packed."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm.search import BLOCK, Collection, TermList, best_in_shard, search_documents, shard_lists, terms_of

from tests.llm.rows import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(FOLD))


def _plain(texts, searches, k):
    held = [Counter(_terms(t)) for t in texts]
    count, words = sum(map(bool, held)), sum(h.total() for h in held)
    found = []
    for item, search in enumerate(searches):
        scores = Counter()
        for term in set(_terms(search)):
            having = [d for d, h in enumerate(held) if term in h]
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(having) + 1)))
            for d in having:
                damping = 10 + 90 * held[d].total() * count // words
                scores[d] += weight * (1_000_000_000 * held[d][term] // (1000 * held[d][term] + 8 * damping))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return found


def _searches(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "item_id bigint, text string, rank string, term string")


def test_equals_scoring_every_document(spark, scratch):
    texts = odd_texts(count=400) + ["Stone RIVER naïve", "stone river naïve"] * 20
    searches = ["stone river naïve", "ÉCLAIR Éclair 42", None, "", "absent", "of the of the", " ".join(t or "" for t in texts[5:9]), "stone river naïve"]
    for name, characters in (("one", 10**9), ("many", 3_000)):
        docs = documents(spark, texts).repartition(3)
        rows = search_documents(docs, _searches(spark, searches), f"{scratch}/{name}", k=7, shard_characters=characters).collect()
        assert sorted(map(tuple, rows)) == _plain(texts, searches, 7)


def test_empty_tables_and_rows_without_ids(spark, scratch):
    docs, searches = documents(spark, ["stone", "stone", "river"]), _searches(spark, ["stone"])
    assert search_documents(docs.limit(0), searches, f"{scratch}/a").count() == 0
    assert search_documents(docs, searches.limit(0), f"{scratch}/b").count() == 0
    nameless = docs.selectExpr("if(doc_id = 0, null, doc_id) AS doc_id", "text")
    twice = searches.selectExpr("cast(null as bigint) AS item_id", "text").union(searches.select("item_id", "text"))
    found = search_documents(nameless, twice, f"{scratch}/c").collect()
    assert sorted((r.item_id is None, r.rank, r.doc_id or 0) for r in found) == [(False, 1, 1), (False, 2, 0), (True, 1, 1), (True, 2, 0)]


def test_most_blocks_of_common_terms_stay_packed():
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["the", "of", "and", "stone", "lamp"], [60, 40, 30, 3, 2], k=draw.randint(5, 60))) for _ in range(20_000)]
    texts[9_000] = texts[15_000] = "the rare stone of the rare lamp"
    words = [terms_of(t) for t in texts]
    numbers = {t: i for i, t in enumerate(dict.fromkeys(w for ws in words for w in ws))}
    lengths = np.array([len(w) for w in words])
    lists = shard_lists(np.array([numbers[w] for ws in words for w in ws]), np.repeat(np.arange(len(words)), lengths), lengths)
    collection = Collection(len(texts), int(lengths.sum()))

    def opened(term):
        last, most, rarest = (lists[c][numbers[term]].values.to_numpy() for c in ("last", "most", "rarest"))
        return TermList(last, collection.bound(most, rarest), lists["blocks"][numbers[term]].values, collection.damping(lengths))

    terms = [b"the", b"of", b"and", b"rare", b"stone", b"lamp"]
    found = [opened(t) for t in terms]
    weights = [collection.weight(int(lists["documents"][numbers[t]])) for t in terms]
    document, _ = best_in_shard(found, weights, np.arange(len(texts)), 2)
    assert document.tolist() == [9_000, 15_000]
    blocks = {t: (l.unpacked, len(l.last)) for t, l in zip(terms, found)}
    assert blocks[b"the"][1] > 10_000 / BLOCK and all(blocks[t][0] <= 2 for t in (b"the", b"of", b"and"))
