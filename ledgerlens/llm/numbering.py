"""Numbers for words: every distinct word is dealt with once, and a text is then an array of numbers."""

from __future__ import annotations

from itertools import chain

import numpy as np


class Numbering(dict):
    """Numbers keys from 0 in the order of their first use."""

    def __init__(self) -> None:
        self._new: list = []

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        self._new.append(key)
        return number

    def of(self, lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the keys of all lists in a row, and the length of each list."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(lists)), np.int64, int(sizes.sum())), sizes

    def take_new(self) -> list:
        """The keys numbered since the last call."""
        new, self._new = self._new, []
        return new
