"""Components, SimHash groups and near-duplicate vectors against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.hashing import near_duplicate_vectors
from ledgerlens.llm.simhash import fingerprint, fingerprint_links, simhash_groups

from tests.llm.rows import documents, odd_texts


def _components(nodes, links):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(k, k + 1) for k in range(40)], [(0, k) for k in range(40)], [(99, k) for k in range(40)],
    [(random.Random(k).randrange(60), random.Random(-k).randrange(60)) for k in range(1, 45)],
])
def test_components(spark, links):
    found = connected_components(spark.createDataFrame([*links, *links[:3]], "a bigint, b bigint")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(linked)
    assert {r.node: r.component for r in found} == {n: c for n, c in _components(linked, links and [p for p in links if p[0] != p[1]]).items()}


def test_fingerprint_of_a_text():
    def plain(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in [None, "", "One", "one TWO", "Été a b  c a b c", "x y " * 50]:
        assert fingerprint(text) == plain(text)


def test_groups_of_documents(spark):
    draw = random.Random(4)
    base = [" ".join(f"w{draw.randrange(900)}" for _ in range(400)) for _ in range(12)]
    texts = odd_texts() + base + [t.replace(" ", "  ", 5) for t in base] + [t + " tail" for t in base] + [t.rsplit(" ", 2)[0] for t in base]
    prints = [fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _components(range(len(texts)), links)
    rows = simhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{p:016x}", want[k]) for k, p in enumerate(prints)}
    assert any(want[k] != k and texts[k] != texts[want[k]] for k in want)
    assert simhash_groups(documents(spark, texts).limit(0)).count() == 0


def test_tiles_of_any_size_join_the_same_fingerprints(spark):
    draw = random.Random(6)
    values = [0, 2**64 - 1]
    while len(values) < 300:
        near = draw.choice(values)
        values.append(draw.getrandbits(64) if draw.random() < 0.5 else near ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 4))) % 2**64)
    signed = sorted({v - (v >> 63 << 64) for v in values})
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    for tile_rows in (5, 1_000):
        rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
        found = [(r.a, r.b) for r in fingerprint_links(rows, 3, tile_rows).collect()]
        assert _components(signed, found) == _components(signed, links)


def test_groups_of_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 24))
    vectors = [c + draw.normal(size=24) * s for c in centres for s in (0, 0.05, 0.15, 0.2)] + [centres[0] + draw.normal(size=24) * 0.05 for _ in range(60)]
    vectors = [v.astype(np.float32).tolist() for v in vectors] + [centres[1].astype(np.float32).tolist()] * 3
    rows = [(k, v, k % 2 if k < 100 else 0, "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows += [(500 + k, v, 0, "x") for k, v in enumerate(odd)] + [(600, vectors[0], None, "x"), (601, vectors[0], None, "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, id string")
    unit = {k: np.array(v, float) / np.linalg.norm(v) for k, v, label, _ in rows if k < 500}
    label = {k: n for k, _, n, _ in rows}
    links = [(a, b) for a in unit for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = _components([r[0] for r in rows], links)
    for tile_rows in (16, 2_048):
        found = near_duplicate_vectors(frame, tile_rows=tile_rows).collect()
        assert {r.vec_id: r.component_id for r in found} == want and len(found) == len(rows)
        assert {r.vec_id: r.n_links for r in found} == {r[0]: sum(a == r[0] for a, _ in links) for r in rows}
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_without_an_id_keep_their_links(spark):
    rows = [(None, "a", [1.0, 0.0]), (5, "a", [1.0, 0.01]), (None, "b", [1.0, 0.0]), (None, "b", [1.0, 0.0]), (7, "a", [0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, label string, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 1, 0, True), (0, 1, 0, True), (0, 1, 5, False), (5, 1, 5, True), (7, 0, 7, True)]


def test_vectors_that_share_an_id_or_differ_in_length(spark):
    rows = [(1, "a", [1.0, 0.0, 0.0]), (1, "a", [0.0, 1.0, 0.0]), (2, "a", [1.0, 0.01]), (3, "a", [0.0, 1.0]), (4, "a", [0.0, 0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, label string, embedding array<float>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True)]
