"""Token ids from a ``tokenizers`` vocabulary file, with each distinct word encoded once.

Byte-pair encoding never merges across the places where the tokenizer first
splits a text.  A text is therefore cut at such places (white space, and the
end of a run of plain letters), every piece not seen before goes through the
tokenizer, and the ids of a text are the ids of its pieces in order.  Names of
special tokens in a text, like ``<|endoftext|>``, are pieces of their own.  The
ids equal those of ``encode(text, add_special_tokens=False)`` on the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np

_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECES = re.compile(
    rf" ?[{_LETTER}]++(?![^{_SPACE}\x00-\x7f])"  # a run of letters that certainly ends here
    rf"| ?[^{_SPACE}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])"
    rf"|[{_SPACE}]"
)
_WORD = re.compile(f" [{_LETTER}]+")
#: Pieces one process remembers before it starts afresh; bounds its memory.
MAX_REMEMBERED = 600_000


class _Numbers(dict):
    """Numbers keys in the order of their first use; ``new`` lists those not yet dealt with."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes lists of texts into one flat array of ids and the number of ids of each text."""

    def __init__(self, vocabulary: str):
        import os

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(vocabulary)
        added = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        self._added = sorted(added, key=len, reverse=True)  # the longest name counts
        self._around_added = re.compile(f"({'|'.join(map(re.escape, self._added))})")
        (space_a,), (a,) = self._split(" a"), self._split("a")
        self._lead = space_a.removesuffix(a)
        self._letters = {ord(c): self._split(c)[0] for c in map(chr, range(256)) if _WORD.fullmatch(f" {c}")}
        self._forget()

    def _forget(self) -> None:
        self._number = _Numbers()
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _split(self, text: str) -> list[str]:
        """What the byte-pair model is given for a text: its words, normalised and spelt in the model's letters."""
        normal = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _pieces(self, text: str) -> list[str]:
        if not any(name in text for name in self._added):
            return _PIECES.findall(text)
        parts = self._around_added.split(text)  # every second part is a name
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else _PIECES.findall(part))]

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        """Words of plain letters go straight to the model, letter by letter as the tokenizer would spell them."""
        model = self._tokenizer.model.tokenize
        found = [[t.id for t in model(self._lead + p[1:].translate(self._letters))] if _WORD.fullmatch(p) else None for p in pieces]
        rest = self._tokenizer.encode_batch([p for p, ids in zip(pieces, found) if ids is None], add_special_tokens=False)
        others = iter(rest)
        return [next(others).ids if ids is None else ids for ids in found]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._number) > MAX_REMEMBERED:
            self._forget()
        per_text = [self._pieces(t) for t in texts]
        count = sum(map(len, per_text))
        which = np.fromiter(map(self._number.__getitem__, chain.from_iterable(per_text)), np.int64, count)
        if new := self._number.new:
            found = [ids for at in range(0, len(new), 2000) for ids in self._encode_new(new[at : at + 2000])]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._number.new = []
        first = self._ends[which]
        counts = self._ends[which + 1] - first
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(first - before[:-1], counts) + np.arange(before[-1])]
        text_ends = before[np.cumsum([len(p) for p in per_text], dtype=np.int64)] if texts else before[:0]
        return ids, np.diff(text_ends, prepend=0)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of a vocabulary file, kept while the worker process lives."""
    return PieceEncoder(vocabulary)


def text_chunks(texts: list[str | None], characters: int = 2_000_000):
    """Consecutive slices (first index, texts) of about so many characters; a null text counts as empty."""
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= characters:
            yield start, held
            start, size, held = i + 1, 0, []
    if held:
        yield start, held
