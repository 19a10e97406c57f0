"""One deterministic automaton for many regular expressions, run over bytes.

The rules' patterns become one nondeterministic automaton that may start a
match at any byte.  Subset construction makes it deterministic, partition
refinement merges its equal states, and the result is a transition array:
the next state for every state and byte.  State 0 is idle: no rule has begun.

Patterns are written in ASCII with literals, escapes, classes, groups,
alternatives and the quantifiers ``? * + {m} {m,} {m,n}``; they never match
bytes above 127.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ASCII = (1 << 128) - 1
_SETS = {"d": "0-9", "w": "A-Za-z0-9_", "s": " \\t-\\r"}
_CONTROLS = {"t": 9, "n": 10, "v": 11, "f": 12, "r": 13}


class _Nfa:
    """Positions joined by byte sets (bit masks) and by free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[int, int]]] = []
        self.free: list[list[int]] = []

    def position(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1


class _Pattern:
    """Adds one pattern to an automaton, by recursive descent."""

    def __init__(self, nfa: _Nfa, pattern: str, ignore_case: bool):
        self.nfa, self.text, self.at, self.ignore_case = nfa, pattern, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def build(self, start: int) -> int:
        end = self.alternatives(start)
        if self.at < len(self.text):
            raise ValueError(f"unexpected {self.peek()!r} at {self.at} in {self.text!r}")
        return end

    def alternatives(self, start: int) -> int:
        end = self.nfa.position()
        while True:
            self.nfa.free[self.sequence(start)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, start: int) -> int:
        while self.peek() not in ("", "|", ")"):
            start = self.repeated(start)
        return start

    def repeated(self, start: int) -> int:
        item = self.at
        end = self.item(start)
        after_item = self.at
        low, high = self.quantifier()
        after = self.at
        if (low, high) == (1, 1):
            return end
        # the first copy is built; the others are built by reading the item again
        ends = [start, end]
        for _ in range(max(low, high or 1) - 1):
            self.at = item
            ends.append(self.item(ends[-1]))
            assert self.at == after_item
        self.at = after
        if high is None:  # further copies return into the last one
            loop = self.nfa.position()
            self.nfa.free[ends[-1]].append(loop)
            self.at = item
            self.nfa.free[self.item(loop)].append(loop)
            self.at = after
            ends[-1] = loop
        out = self.nfa.position()
        for k in range(low, len(ends)):
            self.nfa.free[ends[k]].append(out)
        return out

    def quantifier(self) -> tuple[int, int | None]:
        kind = self.peek()
        if kind in ("?", "*", "+") and kind:
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[kind]
        if kind != "{":
            return 1, 1
        low, comma, high = self.text[self.at + 1 : self.text.index("}", self.at)].partition(",")
        self.at = self.text.index("}", self.at) + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def item(self, start: int) -> int:
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            end = self.alternatives(start)
            if self.peek() != ")":
                raise ValueError(f"missing ) in {self.text!r}")
            self.take()
            return end
        if c == "[":
            accepted = self.char_class()
        elif c == "\\":
            accepted = self.escape()
        elif c == ".":
            accepted = ASCII & ~(1 << 10)
        else:
            accepted = 1 << ord(c)
        if self.ignore_case:
            for upper in range(65, 91):
                both = 1 << upper | 1 << (upper + 32)
                accepted |= both if accepted & both else 0
        end = self.nfa.position()
        self.nfa.moves[start].append((accepted & ASCII, end))
        return end

    def escape(self) -> int:
        c = self.take()
        if c == "x":
            self.at += 2
            return 1 << int(self.text[self.at - 2 : self.at], 16)
        if c in _SETS:
            inner = _Pattern(self.nfa, _SETS[c] + "]", False)
            return inner.char_class()
        return 1 << _CONTROLS.get(c, ord(c))

    def char_class(self) -> int:
        negated = self.peek() == "^"
        self.at += negated
        accepted, first = 0, True
        while first or self.peek() != "]":
            first = False
            c = self.take()
            low = self.escape() if c == "\\" else 1 << ord(c)
            if self.peek() == "-" and self.text[self.at + 1] != "]" and low.bit_count() == 1:
                self.take()
                c = self.take()
                high = self.escape() if c == "\\" else 1 << ord(c)
                low = (high << 1) - low
            accepted |= low
        self.take()
        return ASCII & ~accepted if negated else accepted


class Automaton:
    """The minimal automaton of some (pattern, ignore_case) rules, searched for anywhere in the input.

    ``table`` holds for state * 256 + byte the next state times 256.
    ``accepting`` holds per state a bit mask of the rules of which a match
    may end there.  States that accept come last, from ``first_accepting``.
    """

    def __init__(self, rules: list[tuple[str, bool]]):
        nfa = _Nfa()
        begin = nfa.position()
        ends = {}
        for k, (pattern, ignore_case) in enumerate(rules):
            start = nfa.position()
            nfa.free[begin].append(start)
            ends[_Pattern(nfa, pattern, ignore_case).build(start)] = 1 << k
        table, accepting = self._minimise(*self._subsets(nfa, begin, ends))
        if accepting[0]:
            raise ValueError("a rule matches the empty text")
        order = np.argsort(accepting != 0, kind="stable")
        place = np.argsort(order)
        self.accepting = accepting[order]
        self.first_accepting = int(np.count_nonzero(accepting == 0))
        self.table = (place[table[order]] * 256).astype(np.int32).ravel()
        following = self.table.reshape(-1, 256)
        #: For two bytes, the first times 256, whether the automaton is idle after them, whatever came before.
        self.resets = np.concatenate([(following[np.unique(following[:, first]) // 256] == 0).all(axis=0) for first in range(256)])

    @staticmethod
    def _subsets(nfa: _Nfa, begin: int, ends: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        def closure(positions: set[int]) -> frozenset[int]:
            found, open_ = set(positions), list(positions)
            while open_:
                for p in nfa.free[open_.pop()]:
                    if p not in found:
                        found.add(p)
                        open_.append(p)
            return frozenset(p for p in found if nfa.moves[p] or p in ends)

        start = closure({begin})
        # bytes that every position treats alike need one computation
        sets = {accepted for moves in nfa.moves for accepted, _ in moves}
        alike: dict[tuple[bool, ...], list[int]] = {}
        for byte in range(128):
            alike.setdefault(tuple(bool(s >> byte & 1) for s in sets), []).append(byte)
        states, rows = {start: 0}, []
        queue = [start]
        for state in queue:
            row = np.zeros(256, np.int64)
            for together in alike.values():
                reached = {to for p in state for accepted, to in nfa.moves[p] if accepted >> together[0] & 1}
                after = closure(reached) | start
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row[together] = states[after]
            rows.append(row)
        accepted = [sum(mask for p, mask in ends.items() if p in state) for state in queue]
        return np.array(rows), np.array(accepted, np.int64)

    @staticmethod
    def _minimise(table: np.ndarray, accepting: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split groups of states until all in a group move to the same groups."""
        group = np.unique(accepting, return_inverse=True)[1]
        while True:
            signature = np.column_stack([group, group[table]])
            _, first, finer = np.unique(signature, axis=0, return_index=True, return_inverse=True)
            if len(first) == group.max() + 1:
                break
            group = finer.ravel()
        # number the groups by their first state, so that the start stays state 0
        first = np.array([np.flatnonzero(group == g)[0] for g in range(group.max() + 1)])
        order = np.argsort(first)
        place = np.argsort(order)
        return place[group[table[first[order]]]], accepting[first[order]]

    def spans(self, data: bytes, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Walk bytes start to end from the idle state: spans (from, to, rules) between idle moments in which rules accepted.

        Every match of these rules lies within one span, and so do all
        matches that overlap it.
        """
        table, accepting = self._lists()
        state, began, rules = 0, start, 0
        for i in range(start, end):
            state = table[state + data[i]]
            if state:
                rules |= accepting[state >> 8]
            else:
                if rules:
                    yield began, i, rules
                    rules = 0
                began = i + 1
        if rules:
            yield began, end, rules

    def _lists(self) -> tuple[list[int], list[int]]:
        if not hasattr(self, "_as_lists"):
            self._as_lists = self.table.tolist(), self.accepting.tolist()
        return self._as_lists

    def scan(self, data: np.ndarray, text_starts: np.ndarray, lane: int = 1024) -> Iterator[tuple[int, int, int]]:
        """The spans of many texts that lie one after another in ``data``, all rules in one pass.

        The bytes are cut into lanes at text starts and after pairs of bytes that
        reset the automaton, and all lanes take a step at a time as arrays.  Lanes
        without a place to cut for long are walked one by one.
        """
        resets = np.flatnonzero(self.resets[data[:-1] * np.uint16(256) + data[1:]]) + 2
        every = np.searchsorted(resets, np.arange(lane, len(data), lane))
        starts = np.unique(np.concatenate([text_starts, resets[every[every < len(resets)]]]))
        starts = starts[starts < len(data)]
        lengths = np.diff(starts, append=len(data))
        long = lengths > 4 * lane
        found = [starts[long]]
        starts, sizes = starts[~long], lengths[~long]
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        if len(starts):
            width = int(sizes[0])
            steps = np.empty((width, len(starts)), np.uint8)
            for t in range(0, width, 64):  # rows of steps, lanes side by side
                active = int(np.searchsorted(-sizes, -t, side="left"))
                at = starts[:active, None] + np.arange(t, min(t + 64, width))
                steps[t : t + 64, :active] = data[np.minimum(at, len(data) - 1)].T
            active = np.searchsorted(-sizes, -np.arange(width), side="left")
            state, highest = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
            for t, n in enumerate(active.tolist()):
                now = state[:n]
                np.add(now, steps[t, :n], out=now)
                now[:] = self.table[now]
                np.maximum(highest[:n], now, out=highest[:n])
            found.append(starts[highest >= self.first_accepting * 256])
        ends = dict(zip(starts.tolist(), (starts + sizes).tolist()))
        raw = data.tobytes() if any(len(f) for f in found) else b""
        long_ends = dict(zip(found[0].tolist(), (found[0] + lengths[long]).tolist()))
        for start in sorted(np.concatenate(found).tolist()):
            yield from self.spans(raw, start, ends.get(start) or long_ends[start])
