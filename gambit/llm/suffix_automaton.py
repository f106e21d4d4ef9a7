"""Generalised suffix automaton over word sequences."""

from __future__ import annotations

from array import array
from collections.abc import Hashable, Iterable, Sequence


class WindowAutomaton:
    """Finds every window of ``window`` words of the given items in a stream of words.

    The automaton accepts every run of words that occurs in some item.  Feeding it a
    text keeps the longest run ending at the current word; once that run is as long as a
    window, its last ``window`` words are a window of an item.  An item shorter than a
    window counts as one window of its own length.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window: int = 10):
        if window < 1:
            raise ValueError("window must be at least one word")
        self.window = window
        self._next: list[dict[bytes, int]] = [{}]
        self._link = array("q", [-1])
        self._length = array("q", [0])
        self._items: dict[int, set] = {}
        self._short: dict[int, dict[int, set]] = {}
        known = [(item_id, words) for item_id, words in items if words]
        for _, words in known:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item_id, words in known:
            self._mark(item_id, words)
        self._short_link = self._nearest_short()

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self._next.append(moves)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the runs one longer than those of ``state``."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        copy = self._state(self._length[state] + 1, self._link[target], dict(self._next[target]))
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        new = self._state(self._length[last] + 1, 0, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last >= 0:
            self._link[new] = self._split(last, word)
        return new

    def _mark(self, item_id: Hashable, words: Sequence[bytes]) -> None:
        """Note the item at the states of its windows, or of the whole item if it is shorter."""
        state = length = 0
        for word in words:
            state, length = self._next[state][word], min(length + 1, self.window)
            state = self._holding(state, length)
            if length == self.window:
                self._items.setdefault(state, set()).add(item_id)
        if length < self.window:
            self._short.setdefault(state, {}).setdefault(length, set()).add(item_id)

    def _nearest_short(self) -> array:
        """For each state the nearest one, itself or above, where a short item ends."""
        nearest = array("q", [-1]) * len(self._next)
        for state in sorted(range(len(self._next)), key=self._length.__getitem__):
            above = self._link[state]
            nearest[state] = state if state in self._short else nearest[above] if above >= 0 else -1
        return nearest

    def _holding(self, state: int, length: int) -> int:
        """The state above ``state`` that holds its suffix of ``length`` words."""
        while self._length[self._link[state]] >= length and state:
            state = self._link[state]
        return state

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged word ranges ``[start, end)`` covered by windows, and the items they are from."""
        moves, link, lengths = self._next, self._link, self._length
        window, short_link = self.window, self._short_link
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = length = 0
        for at, word in enumerate(words):
            target = moves[state].get(word)
            while target is None and state:
                state = link[state]
                length = lengths[state]
                target = moves[state].get(word)
            if target is None:
                continue
            state, length = target, length + 1
            hit = 0
            if length >= window:
                length = window
                state = self._holding(state, window)
                found |= self._items[state]
                hit = window
            above = short_link[state]
            while above >= 0:
                for size, ids in self._short[above].items():
                    if size <= length:
                        found |= ids
                        hit = max(hit, size)
                above = short_link[link[above]] if above else -1
            if hit:
                start = at + 1 - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, found
