"""Toxicity of documents by a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones,
letters in other forms (full width, mathematical), and digits or signs put in
a letter's place inside a word, become the plain letter.  Accents stay, since
they tell words apart.
An Aho-Corasick automaton then finds all lexicon terms in one pass.  A term is
the beginning of a word, so that it also finds inflected forms; one of up to
three letters must be the whole word.  Terms inside
an exception phrase do not count.  The weights of the others are summed and
divided by the number of words, and a logistic curve over the logarithm of
the result gives a score from 0 to 1.

The lexicon, its weights, the exception phrases and the curve are learned from
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import hashed_sample

#: Letters that look like Latin ones (Cyrillic, then Greek), in the order of the letters they stand for.
_LOOKALIKES = str.maketrans("авсԁеһіјкморԛѕтхуᴢ" + "αβεικνορτυχ", "abcdehijkmopqstxyz" + "abeiknoptux")
#: Signs that are not seen and only split words.
_UNSEEN = str.maketrans(dict.fromkeys("­​‌‍⁠﻿"))
_FOREIGN = re.compile("[­Ͱ-ԯᴢ​-‍⁠﻿]")
#: Digits and signs used for letters.
_SUBSTITUTES = dict(zip("013457@$!", "oieastasi"))
#: One or two of them before a letter, after a letter or at the start of a word.
_SUBSTITUTED = re.compile(r"(?<![^\sa-z])[013457@$!]{1,2}(?=[a-z])")
#: Longest terms that must be whole words.
SHORT = 3
_WORDS = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """A text in lower case without disguised letters."""
    text = text or ""
    if not text.isascii():
        text = normalize("NFKC", text)
    text = text.lower()
    if not text.isascii() and _FOREIGN.search(text):
        text = text.translate(_UNSEEN).translate(_LOOKALIKES)
    return _SUBSTITUTED.sub(lambda m: "".join(_SUBSTITUTES[c] for c in m[0]), text)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, phrases in which a term is harmless, and the logistic curve over the normalised sum."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    intercept: float = -3.0
    slope: float = 10.0


@lru_cache(maxsize=4)
def _matcher(model: ToxicityModel):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in model.exceptions:
        automaton.add_word(phrase, (len(phrase), None))
    for term, weight in model.weights:
        automaton.add_word(term, (len(term), weight))
    automaton.make_automaton()
    return automaton


def lexicon_density(text: str | None, model: ToxicityModel) -> float:
    """The logarithm of the weights of a text's lexicon terms per 100 words; 0 for a text without terms."""
    if not model.weights:
        return 0.0
    text = fold(text)
    found, harmless = [], []
    for last, (length, weight) in _matcher(model).iter(text):
        start, end = last + 1 - length, last + 1
        if text[start - 1 : start].isalpha():
            continue  # inside a word
        if weight is not None and length <= SHORT and text[end : end + 1].isalpha():
            continue  # a longer word
        if weight is not None:
            found.append((start, end, weight))
        elif not text[end : end + 1].isalpha():
            harmless.append((start, end))
    if harmless:
        found = [f for f in found if not any(a <= f[0] and f[1] <= b for a, b in harmless)]
    return float(np.log1p(100 * sum(f[2] for f in found) / (20 + len(text.split())))) if found else 0.0


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, density, score) per document; null and empty texts get the score of a text without terms."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.fromiter((lexicon_density(t.as_py(), model) for t in batch.column(1)), np.float64, batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * sums, -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(sums), pa.array(score)], names=["doc_id", "density", "score"])

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return wanted.mapInArrow(scored, "doc_id bigint, density double, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, whatever their ids, with all their columns and without a shuffle."""
    at = documents.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # the curve passes 0.5 where its argument passes 0
            yield batch.filter(pa.array([model.intercept + model.slope * lexicon_density(t.as_py(), model) < 0 for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def _near_copy_keys(text: str, keys: int) -> list[int]:
    """Smallest hashes of a text's five-word shingles, in several orders: near copies share most of them, others none."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    shingles = map(" ".join, zip(*(words[i:] for i in range(5)))) if len(words) > 5 else [" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles), np.uint64)
    return [int((hashes * np.uint64(2 * k * 0x9E3779B97F4A7C1 + 1)).min() >> np.uint64(1)) for k in range(keys)]


def _beginnings(text: str, lengths: range) -> Counter[str]:
    """Beginnings of words by their lengths, and short words as a whole."""
    words = Counter(_WORDS.findall(fold(text)))
    found: Counter[str] = Counter()
    for word, n in words.items():
        if len(word) <= SHORT:
            found[word] += n
        for k in lengths:
            if len(word) >= k:
                found[word[:k]] += n
    return found


def _harmless_phrases(text: str, terms: tuple[str, ...]) -> set[str]:
    words, short, starts = _WORDS.findall(fold(text)), {t for t in terms if len(t) <= SHORT}, tuple(t for t in terms if len(t) > SHORT)
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in short or a.startswith(starts)}


def _counted(rows: DataFrame, terms: Callable[[str], Counter[str] | set[str]]) -> DataFrame:
    """Per term of (text, toxic) rows: documents and occurrences among toxic and clean ones."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                documents, uses = (Counter(), Counter()), (Counter(), Counter())
                part = batch.slice(first, 500)
                for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = terms(text or "")
                    documents[toxic].update(set(found))
                    uses[toxic].update(found)
                names = list(documents[0] | documents[1])
                columns = [[c[t] for t in names] for c in (documents[1], documents[0], uses[1], uses[0])]
                yield pa.record_batch([pa.array(names, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], names=columns_out)

    columns_out = ["term", "in_toxic", "in_clean", "uses_toxic", "uses_clean"]
    found = rows.select("text", "toxic").mapInArrow(counts, "term string, " + ", ".join(f"{c} bigint" for c in columns_out[1:]))
    return found.groupBy("term").agg(*(F.sum(c).alias(c) for c in columns_out[1:]))


def _surprise(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Twice the log-likelihood gained by giving a term its own share of toxic documents."""
    n, share = toxic + clean, all_toxic / (all_toxic + all_clean)

    def part(k: Column, expected: float) -> Column:
        return F.when(k > 0, k * F.log(k / (n * expected))).otherwise(0.0)

    return 2 * (part(toxic, share) + part(clean, 1 - share))


def fit_toxicity(
    labelled: DataFrame, max_documents: int = 20_000, max_terms: int = 1_000, exceptions: tuple[str, ...] = (),
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> ToxicityModel:
    """Learn a model from labelled documents (label 1: toxic, 0: not; rows with a null label are left out).

    At most ``max_documents`` rows are used, those with the smallest hashes of
    their ids.  Copies and near copies count once.  Beginnings of words become
    terms when their share of toxic documents is higher than chance explains
    among so many; of nested ones, only the most telling does.  Two-word
    phrases with a term that mostly clean documents use become exceptions,
    besides those given.  Without labels of both kinds the model has no terms.
    """
    rows = labelled.filter(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
        F.col(label_column).cast("int").alias("toxic"),
    )
    chosen = hashed_sample(rows.select("doc_id"), "doc_id", max_documents).distinct()
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").checkpoint()  # at most max_documents rows
    keys = 6

    def near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_near_copy_keys(t.as_py() or "", keys) for t in batch.column(1)], np.int64).reshape(-1, keys)
            yield pa.record_batch([batch.column(0), *map(pa.array, found.T.copy())], names=["doc_id", *(f"key{k}" for k in range(keys))])

    distinct = sample.select("doc_id", "text").mapInArrow(near_copies, "doc_id bigint, " + ", ".join(f"key{k} bigint" for k in range(keys)))
    for k in range(keys):
        distinct = distinct.groupBy(f"key{k}").agg(*(F.min_by(c, "doc_id").alias(c) for c in distinct.columns if c != f"key{k}"))
    used = sample.join(F.broadcast(distinct.select("doc_id")), "doc_id", "left_semi").checkpoint()
    totals = Counter({r["toxic"]: r["count"] for r in used.groupBy("toxic").count().collect()})
    if not totals[0] or not totals[1]:
        return ToxicityModel((), exceptions)

    words = _counted(used, lambda text: _beginnings(text, range(SHORT + 1, 9))).filter("in_toxic >= 3").checkpoint()
    uses = words.agg(F.sum("uses_toxic"), F.sum("uses_clean")).first()
    weight = F.log((F.col("uses_toxic") + 0.5) / (uses[0] or 1)) - F.log((F.col("uses_clean") + 0.5) / (uses[1] or 1))
    surprise = _surprise(F.col("in_toxic"), F.col("in_clean"), totals[1], totals[0])
    needed = 2 * np.log(max(words.count(), 1)) + 4
    found = words.select("term", weight.alias("weight"), surprise.alias("surprise")).filter(f"weight > 1 and surprise > {needed}")
    weights: dict[str, float] = {}
    for r in found.orderBy(F.desc("surprise"), F.length("term").desc(), "term").limit(20 * max_terms).collect():
        nested = len(r["term"]) > SHORT and any(len(t) > SHORT and (r["term"].startswith(t) or t.startswith(r["term"])) for t in weights)
        if len(weights) < max_terms and not nested:
            weights[r["term"]] = r["weight"]
    if weights:
        terms = tuple(weights)
        harmless = _counted(used, lambda text: _harmless_phrases(text, terms)).filter("in_clean >= 3 and in_clean > 2 * in_toxic")
        exceptions += tuple(r["term"] for r in harmless.orderBy(F.desc("in_clean"), "term").limit(max_terms).collect())
    model = ToxicityModel(tuple(weights.items()), exceptions)
    scored = score_toxicity(used, model).join(used.select("doc_id", "toxic"), "doc_id")
    points = scored.groupBy("density", "toxic").count().collect()  # at most max_documents rows
    return ToxicityModel(model.weights, exceptions, *_logistic(*np.array([tuple(p) for p in points], float).T))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of the logistic curve through n points (x, y), by Newton steps with a light ridge on the slope."""
    design, at = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        penalty = np.array([1e-6, ridge])
        gradient = design.T @ (n * (p - y)) + penalty * at
        curvature = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        at = at - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(max(at[1], 0.0))
