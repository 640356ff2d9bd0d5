"""T-occurrence search: find the documents that appear in at least T of a query's inverted lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches". Shingles with identical inverted lists are searched as a single weighted list.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2
from typing import NamedTuple

# Coefficient from the paper that controls how much of the threshold is allocated to the long lists.
MU = 0.0085


class InvertedList(NamedTuple):
    documents: tuple[int, ...]
    weight: int


def divide_skip(
    lists: Sequence[InvertedList],
    threshold: int,
    required_weight: Callable[[int], int],
    next_eligible: Callable[[int], int],
) -> Iterator[int]:
    """Yield eligible document ids, in ascending order, whose total list weight is at least their ``required_weight``.

    The longest lists are split off, keeping their combined weight below the threshold. A match must get the
    remaining weight from the short lists, so only those are merged, and the long lists are probed by binary search.

    Args:
        threshold: a positive lower bound on the required weight of every document.
        next_eligible: returns the first eligible document id at or after the given id. Eligibility may change
            between yielded results.
    """
    short_lists = sorted(lists, key=lambda inverted_list: len(inverted_list.documents))
    max_long_weight = (
        (threshold - 1) / (MU * log2(len(short_lists[-1].documents)) + 1)
        if lists
        else 0
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1].weight <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1].weight
    long_lists.reverse()

    for doc_id, weight in _merge_skip(
        short_lists, threshold - long_weight, next_eligible
    ):
        slack = weight + long_weight - required_weight(doc_id)
        for doc_ids, list_weight in long_lists:
            if slack < 0:
                break
            pos = bisect_left(doc_ids, doc_id)
            if pos == len(doc_ids) or doc_ids[pos] != doc_id:
                slack -= list_weight
        if slack >= 0:
            yield doc_id


def _merge_skip(
    lists: Sequence[InvertedList], threshold: int, next_eligible: Callable[[int], int]
) -> Iterator[tuple[int, int]]:
    """Merge the lists using a min-heap of their heads, skipping documents that cannot reach the threshold."""
    heap = [
        (inverted_list.documents[0], list_idx)
        for list_idx, inverted_list in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        doc_id, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == doc_id or weight + lists[heap[0][1]].weight < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]].weight
        if weight >= threshold:
            if next_eligible(doc_id) == doc_id:
                yield doc_id, weight
            target = next_eligible(doc_id + 1)
        elif heap:
            target = next_eligible(heap[0][0])
        else:
            return
        for list_idx in popped:
            doc_ids = lists[list_idx].documents
            pos = bisect_left(doc_ids, target)
            if pos < len(doc_ids):
                heappush(heap, (doc_ids[pos], list_idx))
