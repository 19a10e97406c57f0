"""Whole numbers in as few bytes as they need: seven bits a byte, the highest bit says that more follow."""

from __future__ import annotations

import numpy as np


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of numbers from 0 to 2**35 - 1, and how many bytes each takes."""
    sizes = np.ones(len(numbers), np.int64)
    for k in range(1, 5):
        sizes += numbers >> 7 * k > 0
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        longer = np.flatnonzero(sizes > k)
        packed[starts[longer] + k] = (numbers[longer] >> 7 * k & 127) | (sizes[longer] > k + 1) * 128
    return packed, sizes


def unpack(packed: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` made these bytes from."""
    ends = np.flatnonzero(packed < 128)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    numbers = (packed[starts] & 127).astype(np.int64)
    for k in range(1, int((ends - starts).max(initial=0)) + 1):
        longer = np.flatnonzero(ends - starts >= k)
        numbers[longer] |= (packed[starts[longer] + k] & 127).astype(np.int64) << 7 * k
    return numbers


def gaps(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Differences between neighbours of ascending runs; a run's first number (where ``first`` is true) stays as it is."""
    steps = np.diff(numbers, prepend=0)
    return np.where(first, numbers, steps)


def sums(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The numbers whose gaps these are."""
    total = np.cumsum(steps)
    at = np.flatnonzero(first)
    before = total[at] - steps[at]
    return total - np.repeat(before, np.diff(np.append(at, len(steps))))
