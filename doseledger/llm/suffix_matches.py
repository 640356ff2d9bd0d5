"""Find repeated windows from sorted suffixes and their longest common prefix (LCP) array."""

import numpy as np

from doseledger.llm.arrays import find_runs, segment_ids, expand_ranges
from doseledger.llm.loser_trees import as_byte_strings, common_prefix_lengths
from doseledger.llm.suffixes import SEED_BYTES, Suffixes

# A match covers ``count`` consecutive windows of one text, beginning at ``start``. If ``source`` is EARLIER_DOCUMENT,
# they are confirmed repeats. Otherwise they equal the windows at ``source`` in the same text and inherit their status.
MATCH_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("source", "<i4"),
    ]
)
EARLIER_DOCUMENT = -1


def deduplicate_suffixes(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the first corpus occurrence of each distinct suffix and convert its duplicates into matches.

    Takes the sort ``order`` and its ``lcp`` array, and returns both with duplicates removed, plus the matches.
    """
    width = suffixes.rows.shape[1]
    is_duplicate = lcp == width
    indices = np.flatnonzero(is_duplicate | np.append(is_duplicate[1:], False))
    group_ids = np.cumsum(~is_duplicate[indices])
    metadata = suffixes.facts.take(order[indices])
    corpus_order = np.lexsort(
        (metadata["anchor"], metadata["variant"], metadata["doc"], group_ids)
    )
    order = order.copy()
    metadata = metadata.take(corpus_order)
    order[indices] = order[indices][corpus_order]

    is_later_doc = metadata["doc"] > metadata["doc"][np.repeat(*find_runs(group_ids))]
    first_in_text = np.repeat(
        *find_runs(group_ids, metadata["doc"], metadata["variant"])
    )
    starts = metadata["anchor"] - metadata["behind"]
    counts = metadata["behind"] + metadata["ahead"] - suffixes.window + 1
    matches = _build_matches(
        metadata,
        starts,
        counts,
        np.where(is_later_doc, EARLIER_DOCUMENT, starts[first_in_text]),
    )
    should_drop = is_later_doc | (first_in_text != np.arange(len(indices)))
    return (
        np.delete(order, indices[should_drop]),
        np.delete(lcp, indices[should_drop]),
        matches[should_drop],
    )


def find_shared_windows(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Find windows that also occur in an earlier document, even where the full suffixes differ.

    Two windows starting at the same distance before their anchors are equal if their suffixes fall in the same
    LCP interval both forward and backward from the anchor.
    """
    window = suffixes.window
    shares_seed = _max_neighbour_prefix(lcp) >= SEED_BYTES
    (rows, metadata), forward_lcp = suffixes.take(order[shares_seed]), lcp[shares_seed]
    reversed_context = np.pad(rows[:, : window - 1 : -1], ((0, 0), (0, 1)))
    backward_order = np.argsort(as_byte_strings(reversed_context))
    backward_lcp = common_prefix_lengths(reversed_context[backward_order])
    backward_rank = np.argsort(backward_order)

    min_distance = window - np.minimum(
        metadata["ahead"], _max_neighbour_prefix(forward_lcp)
    )
    max_distance = np.minimum(
        metadata["behind"], _max_neighbour_prefix(backward_lcp)[backward_rank]
    )
    is_repeat = np.zeros((len(metadata), window - SEED_BYTES + 1), bool)
    for distance in range(is_repeat.shape[1]):
        candidates = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        if len(candidates):
            forward_interval = np.cumsum(forward_lcp < window - distance)[candidates]
            group_ids = (
                forward_interval * (len(metadata) + 1)
                + np.cumsum(backward_lcp < distance)[backward_rank[candidates]]
            )
            group_order = np.argsort(group_ids)
            candidates, (starts, sizes) = candidates[group_order], find_runs(
                group_ids[group_order]
            )
            doc_ids = metadata["doc"][candidates]
            is_repeat[candidates, distance] = (
                doc_ids > np.minimum.reduceat(doc_ids, starts)[segment_ids(sizes)]
            )

    suffix_indices, boundaries = np.nonzero(
        np.diff(is_repeat, axis=1, prepend=False, append=False)
    )
    metadata = metadata[suffix_indices[::2]]
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    return _build_matches(
        metadata,
        metadata["anchor"] - run_ends + 1,
        run_ends - run_starts,
        EARLIER_DOCUMENT,
    )


def merge_covered_spans(
    starts: np.ndarray, counts: np.ndarray, sources: np.ndarray, window: int
) -> np.ndarray:
    """Merge all matches for one text into (start, end) rows of the maximal byte ranges covered by repeated windows."""
    is_repeat = np.zeros((np.maximum(starts, sources) + counts).max(), bool)
    is_confirmed = sources == EARLIER_DOCUMENT
    is_repeat[expand_ranges(starts[is_confirmed], counts[is_confirmed])] = True
    if not is_confirmed.all():
        copies = expand_ranges(starts[~is_confirmed], counts[~is_confirmed])
        originals = expand_ranges(sources[~is_confirmed], counts[~is_confirmed])
        while (is_new := is_repeat[originals] & ~is_repeat[copies]).any():
            is_repeat[copies[is_new]] = True
    repeats = is_repeat.nonzero()[0]
    gaps = (repeats[1:] - repeats[:-1] > window).nonzero()[0]
    return np.column_stack(
        (
            np.append(repeats[:1], repeats[gaps + 1]),
            np.append(repeats[gaps], repeats[-1:]) + window,
        )
    )


def _max_neighbour_prefix(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0))


def _build_matches(
    metadata: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    sources: np.ndarray | int,
) -> np.ndarray:
    matches = np.empty(len(metadata), MATCH_DTYPE)
    for name, values in zip(
        MATCH_DTYPE.names,
        (metadata["doc"], metadata["variant"], starts, counts, sources),
    ):
        matches[name] = values
    return matches
