"""Byte pair encoding (BPE) merges of adjacent symbols, applied in the vocabulary's priority order."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

# Maps a pair of adjacent symbols to (priority, merged symbol), or None if they cannot merge. Lowest merges first.
MergeRule = Callable[[tuple[int, int]], tuple[int, int] | None]

# Words with more symbols than this are stored in arrays, which are slower than lists but use a sixth of the memory.
LONG_WORD = 10_000

_REMOVED = -1


def merge_by_priority(word: list[int], rule: MergeRule) -> Sequence[int]:
    """Repeatedly merge the best-ranked adjacent pair, leftmost first on ties, until no pair can be merged.

    Candidate pairs are held in a priority queue. Each merge pushes only the two pairs it creates, and stale
    entries are skipped when popped (lazy deletion), so n symbols take O(n log n).
    """
    make_sequence, make_queue, push, pop = (
        _LONG_WORD_OPS if len(word) > LONG_WORD else _SHORT_WORD_OPS
    )
    symbols = make_sequence(word)
    symbols.append(_REMOVED)
    candidates = list(map(rule, pairwise(symbols)))
    queue = make_queue(
        (candidate[0], left) for left, candidate in enumerate(candidates) if candidate
    )
    next_indices = make_sequence(range(1, len(symbols)))
    prev_indices = make_sequence(range(-1, len(word)))
    while queue:
        priority, left = pop(queue)
        candidate = candidates[left]
        if not candidate or candidate[0] != priority:
            continue
        right = next_indices[left]
        symbols[left] = merged = candidate[1]
        symbols[right], candidates[right] = _REMOVED, None
        next_indices[left] = next_index = next_indices[right]
        prev_indices[next_index] = left
        candidates[left] = candidate = rule((merged, symbols[next_index]))
        if candidate:
            push(queue, (candidate[0], left))
        if left:
            prev_index = prev_indices[left]
            candidates[prev_index] = candidate = rule((symbols[prev_index], merged))
            if candidate:
                push(queue, (candidate[0], prev_index))
    return make_sequence(filter(_REMOVED.__ne__, symbols))


class _BucketQueue:
    """Priority queue backed by a heap of distinct priorities, each with an array of positions sorted lazily on pop."""

    def __init__(self, entries: Iterable[tuple[int, int]]):
        self._priorities: list[int] = []
        self._places: dict[int, array] = {}
        self._unsorted: set[int] = set()
        for entry in entries:
            self.push(entry)

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def push(self, entry: tuple[int, int]) -> None:
        priority, position = entry
        if priority not in self._places:
            self._places[priority] = array("i")
            heappush(self._priorities, priority)
        elif position > self._places[priority][-1]:
            self._unsorted.add(priority)
        self._places[priority].append(position)

    def pop(self) -> tuple[int, int]:
        priority = self._priorities[0]
        positions = self._places[priority]
        if priority in self._unsorted:
            self._unsorted.remove(priority)
            np.asarray(positions)[::-1].sort()
        if len(positions) == 1:
            del self._places[heappop(self._priorities)]
        return priority, positions.pop()


_SHORT_WORD_OPS = list, sorted, heappush, heappop
_LONG_WORD_OPS = partial(array, "i"), _BucketQueue, _BucketQueue.push, _BucketQueue.pop
