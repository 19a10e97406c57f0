"""The language of texts, by pieces of words and all the ways to cut a word into them.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, each
way being the product of its pieces' probabilities; a forward pass over the
word's bytes adds them up without listing them.  A text is as probable as its
words, and the language that makes it most probable is the answer.

The probabilities are learned from labelled documents by expectation
maximisation: each round counts how often every piece is used, weighted over
all ways to cut the words, and takes these counts as the new probabilities.
"""

from __future__ import annotations

import base64
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import text_chunks
from ledgerlens.llm.numbering import Numbering
from ledgerlens.llm.ranks import hashed_sample
from ledgerlens.sources.paths import require_checkpoint_dir

_WORDS = re.compile(r"[^\W\d_]+")
#: What a text without letters is given in place of a language.
UNDETERMINED = "und"
#: Distinct words one process remembers before it starts afresh; bounds its memory.
MAX_REMEMBERED = 500_000
#: Words of more bytes are scored but not learned from.
MAX_LEARNED_BYTES = 48
#: A character that no byte is spelt as.
_APART = "\u0100"
#: Positions between two rescalings of a forward pass, which keep long words from vanishing.
_STRETCH = 16


@lru_cache(maxsize=1)
def _pieces(vocabulary: str):
    """An automaton that finds all pieces of a vocabulary file in a word, their number, and the longest one's length."""
    import ahocorasick

    with open(vocabulary, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]).decode("latin-1") for line in lines if line.strip()]
    automaton = ahocorasick.Automaton()
    for number, piece in enumerate(pieces):
        automaton.add_word(piece, number << 8 | len(piece))
    automaton.make_automaton()
    return automaton, len(pieces), max(map(len, pieces))


def _spelt(word: str) -> str:
    """A word's bytes, one character each, with the blank before it that pieces at the start of a word have."""
    return f" {word}".encode().decode("latin-1")


@dataclass
class Lattice:
    """All pieces in some words, as edges from one byte position to a later one, in the order of their ends."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    sizes: np.ndarray
    widest: int

    @classmethod
    def of(cls, words: list[str], vocabulary: str) -> Lattice:
        automaton, _, widest = _pieces(vocabulary)
        spelt = [_spelt(w) for w in words]
        sizes = np.fromiter(map(len, spelt), np.int64, len(spelt))
        # one search through all words; the character between them is in no piece
        edges = np.fromiter((last << 32 | piece for last, piece in automaton.iter(_APART.join(spelt))), np.int64)
        last, piece, length = edges >> 32, edges >> 8 & 0xFFFFFF, edges & 0xFF
        firsts = np.cumsum(sizes + 1) - sizes - 1
        word = np.repeat(np.arange(len(spelt)), sizes + 1)[last]
        end = last + 1 - firsts[word]
        order = np.argsort(end, kind="stable")
        return cls(word[order], (end - length)[order], end[order], piece[order], sizes, widest)

    def steps(self) -> list[slice]:
        """The edges that end at each position from 1 on."""
        cuts = np.searchsorted(self.end, np.arange(1, int(self.sizes.max(initial=0)) + 2))
        return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]

    def evidence(self, chances: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability in each language; ``chances`` has a row per piece."""
        longest, languages = int(self.sizes.max(initial=0)), chances.shape[1]
        ways = np.zeros((longest + 1, len(self.sizes), languages))
        ways[0] = 1
        scale, found = np.zeros((len(self.sizes), languages)), np.zeros((len(self.sizes), languages))
        for end, edges in enumerate(self.steps(), 1):
            np.add.at(ways[end], self.word[edges], ways[self.start[edges], self.word[edges]] * chances[self.piece[edges]])
            over = np.flatnonzero(self.sizes == end)
            found[over] = np.log(ways[end, over]) + scale[over]
            if end % _STRETCH == 0:
                recent = ways[max(0, end - self.widest) : end + 1]
                top = recent.max(axis=0)
                top[top == 0] = 1
                recent /= top
                scale += np.log(top)
        return found

    def expected_uses(self, chances: np.ndarray) -> np.ndarray:
        """How often each edge is used, on average over all ways to cut its word; ``chances`` has one value per edge."""
        ways, rest = (np.zeros((int(self.sizes.max(initial=0)) + 1, len(self.sizes))) for _ in range(2))
        ways[0], rest[self.sizes, np.arange(len(self.sizes))] = 1, 1
        steps = self.steps()
        for end, edges in enumerate(steps, 1):
            np.add.at(ways[end], self.word[edges], ways[self.start[edges], self.word[edges]] * chances[edges])
        for end in range(len(steps), 0, -1):
            edges = steps[end - 1]
            np.add.at(rest, (self.start[edges], self.word[edges]), rest[end, self.word[edges]] * chances[edges])
        return ways[self.start, self.word] * chances * rest[self.end, self.word] / rest[0, self.word]


def _in_batches(words: list[str], cells: int = 400_000) -> Iterator[np.ndarray]:
    """Places of words of similar length, so that their lattices together stay small."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        # 4 bytes a character at most, besides the blank
        widths = 4 * lengths[order[first : first + 20_000]] + 2
        count = max(1, int(np.searchsorted(widths * np.arange(1, len(widths) + 1), cells, side="right")))
        yield order[first : first + count]
        first += count


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages with the logarithm of their shares of the documents, and a row of probabilities per piece of the vocabulary."""

    languages: tuple[str, ...]
    priors: np.ndarray
    chances: np.ndarray
    vocabulary: str

    def evidence(self, words: list[str]) -> np.ndarray:
        found = np.zeros((len(words), len(self.languages)))
        for places in _in_batches(words):
            found[places] = Lattice.of([words[i] for i in places], self.vocabulary).evidence(self.chances)
        return found


def word_uses(labelled: DataFrame) -> DataFrame:
    """How often each language of (text, lang) rows uses each word: rows (lang, word, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, Counter()).update(_WORDS.findall((text or "").lower()))
            for lang, words in found.items():
                yield pa.record_batch([pa.array([lang] * len(words)), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["lang", "word", "n"])

    uses = labelled.select("text", "lang").mapInArrow(counted, "lang string, word string, n bigint")
    return uses.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_languages(
    labelled: DataFrame, vocabulary: str, max_documents: int = 10_000, rounds: int = 3, smoothing: float = 0.02,
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
) -> LanguageModel:
    """Learn the pieces' probabilities from labelled documents; rows with a null language are left out.

    At most ``max_documents`` rows are used, those with the smallest hashes of
    their ids; those without an id aren't used.  ``smoothing`` is added to every piece's count, so that no piece
    rules a language out.  Without labelled rows the model has no languages.
    """
    spark = labelled.sparkSession
    require_checkpoint_dir(spark)
    rows = labelled.filter(F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"))
    chosen = hashed_sample(rows.select("doc_id"), "doc_id", max_documents).distinct()
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi").checkpoint()  # max_documents ids at most
    documents = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}  # max_documents rows at most
    languages = tuple(sorted(documents))
    count = _pieces(vocabulary)[1]
    chances = np.full((count, len(languages)), 1 / count)
    learned = word_uses(sample).filter(F.octet_length("word") < MAX_LEARNED_BYTES)
    # few bytes, but much work on each: they are dealt to all cores
    uses = learned.repartition(spark.sparkContext.defaultParallelism, "lang", "word").checkpoint()
    place = {lang: k for k, lang in enumerate(languages)}
    for _ in range(rounds if languages else 0):

        def expected(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            total = np.zeros(chances.shape)
            for batch in batches:
                words, n = batch.column(1).to_pylist(), batch.column(2).to_numpy()
                lang = np.array([place[l] for l in batch.column(0).to_pylist()], np.int64)
                for places in _in_batches(words):
                    lattice = Lattice.of([words[i] for i in places], vocabulary)
                    of_word = lang[places][lattice.word]
                    used = lattice.expected_uses(chances[lattice.piece, of_word]) * n[places][lattice.word]
                    np.add.at(total, (lattice.piece, of_word), used)
            piece, of = np.nonzero(total)
            yield pa.record_batch([pa.array(piece), pa.array(of), pa.array(total[piece, of])], names=["piece", "language", "uses"])

        counts = uses.mapInArrow(expected, "piece bigint, language bigint, uses double").groupBy("piece", "language").agg(F.sum("uses"))
        found = np.array([tuple(r) for r in counts.collect()]).reshape(-1, 3)  # a row per piece and language at most
        total = np.full(chances.shape, smoothing)
        total[found[:, 0].astype(int), found[:, 1].astype(int)] += found[:, 2]
        chances = total / total.sum(axis=0)
    shares = np.array([documents[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(shares / max(shares.sum(), 1)), chances, vocabulary)


@lru_cache(maxsize=1)
def _scorer(pickled: bytes) -> LanguageScorer:
    """The scorer of a model, kept while the worker process lives."""
    return LanguageScorer(pickle.loads(pickled))


class LanguageScorer:
    """Scores texts with a model and remembers the words it has seen."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._number, self._evidence, self._letters = Numbering(), np.empty((0, len(self._model.languages))), np.empty(0, bool)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Per text its language and that language's probability."""
        if len(self._number) > MAX_REMEMBERED:
            self._forget()
        which, sizes = self._number.of([_WORDS.findall(t.lower()) for t in texts])
        if new := self._number.take_new():
            self._evidence = np.concatenate([self._evidence, self._model.evidence(new)])
            self._letters = np.concatenate([self._letters, np.array([any(map(str.isalpha, w)) for w in new])])
        of_text, languages = np.repeat(np.arange(len(texts)), sizes), self._model.languages
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        lettered = np.bincount(of_text, self._letters[which], len(texts)) > 0
        total = np.stack([np.bincount(of_text, self._evidence[which, k], len(texts)) for k in range(len(languages))], axis=1) + self._model.priors
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], np.where(lettered, chance, 0.0)


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, language, score) per document.

    The score is the probability of the language among those of the model.
    Null texts and texts without letters are ``und`` with score 0, and so are
    all texts if the model has no languages.
    """

    pickled = pickle.dumps(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(pickled)
        for batch in batches:
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                language, score = scorer.predict(texts)
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(language, pa.string()), pa.array(score)], names=["doc_id", "language", "score"])

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return wanted.mapInArrow(predicted, "doc_id bigint, language string, score double")
