"""Source mixes: targets as worked out one by one, words near them, and no document too often."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources

from tests.llm.rows import documents


def _targets(sizes, weights=(3, 1, 2), share=1.5):
    """Share out the words by weight, and what full sources can't take again, until none is over."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while True:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full


@pytest.mark.parametrize("seed", [1, 2])
def test_mix(spark, seed):
    draw = random.Random(seed)
    names = ["b", "a", "ä", "", None, "hot", "hot", "hot"]
    sources = [draw.choice(names) for _ in range(900)]
    texts = [None if k % 90 == 0 else "w " * draw.choice([0, 7, 7, draw.randint(1, 60), draw.randint(1, 900)]) for k in range(900)]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    sizes = {s: sum(len((t or "").split()) for t, o in zip(texts, sources) if o == s) for s in set(sources)}
    want = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source = sources[r.doc_id]
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.source_size == sizes[source] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(want[source])
        taken[source] += r.copies * r["size"]
    assert len(rows) == 900
    assert all(taken[s] == pytest.approx(want[s], rel=0.01) for s in sizes)


def test_reruns_agree_whatever_the_partitions(spark):
    docs = documents(spark, ["w " * (k % 9) for k in range(200)], ["ab"[k % 2] for k in range(200)])
    first = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()} == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_tables(spark):
    assert mix_sources(documents(spark, ["x"]).limit(0)).count() == 0
    nothing = mix_sources(documents(spark, [None, ""], [None, "a"])).collect()
    assert [(r["size"], r.target) for r in nothing] == [(0, 0.0)] * 2
    docs = documents(spark, ["one two three"] * 4)
    assert mix_sources(docs.unionByName(docs)).agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 36
