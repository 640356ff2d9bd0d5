"""K-way merge of sorted string runs using loser trees that track the longest common prefix (LCP).

Implements Bingmann, Eberle and Sanders, "Engineering parallel string sorting". Each node stores a loser and the
length of its LCP with the string that beat it. A challenger carries its LCP with the last output string.
If the two lengths differ, the longer wins without reading either string; if they are equal, the comparison
starts at that offset.

Splitters partition the runs into lanes with disjoint key ranges and one tree each. All trees advance in lockstep,
so one vectorized numpy operation performs a comparison in every lane.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from doseledger.llm.arrays import lengths_to_offsets, segment_ids

ROWS_PER_LANE = 256
SAMPLES_PER_LANE = 32

# Sentinel LCP for an exhausted run, which loses against any string.
EXHAUSTED = -1


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that numpy sorts in byte order."""
    return rows.view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes that each row shares with the previous row."""
    lengths = np.zeros(len(rows), np.int64)
    lengths[1:] = _first_mismatch(rows[1:], rows[:-1])
    return lengths


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that merges the sorted runs, and the LCP array of the merged output.

    Args:
        rows: a byte matrix of all runs, concatenated.
        lcps: each row's LCP length with the previous row in its run.
        offsets: the start of each run, followed by the end of the last run.
    """
    num_rows = len(rows)
    boundaries = _find_lane_boundaries(as_byte_strings(rows), offsets)
    starts, ends = boundaries[:-1], boundaries[1:]
    # Row index ``num_rows`` is the end-of-run sentinel.
    next_rows = np.arange(1, num_rows + 1)
    next_rows[ends[starts < ends] - 1] = num_rows
    lcps = np.append(lcps.astype(np.int64), EXHAUSTED)
    run_ids = segment_ids(np.diff(offsets))

    # Sort lanes by descending size so that the active lanes always come first.
    lane_sizes = (ends - starts).sum(axis=1)
    lane_order = np.argsort(-lane_sizes)
    lane_offsets = lengths_to_offsets(lane_sizes)[lane_order]
    lane_sizes = lane_sizes[lane_order]
    trees = _LoserTrees(rows, np.where(starts < ends, starts, num_rows)[lane_order])
    winners, winner_lcps = trees.first_winners
    order = np.empty(num_rows, np.int64)
    merged_lcps = np.empty(num_rows, np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-lane_sizes, -np.arange(lane_sizes[0]))
    ):
        winners = winners[:num_active]
        output_positions = lane_offsets[:num_active] + step
        order[output_positions], merged_lcps[output_positions] = (
            winners,
            winner_lcps[:num_active],
        )
        challengers = next_rows[winners]
        winners, winner_lcps = trees.replay(
            run_ids[winners], challengers, lcps[challengers]
        )

    lane_starts = lane_offsets[(lane_offsets > 0) & (lane_sizes > 0)]
    merged_lcps[lane_starts] = _first_mismatch(
        rows[order[lane_starts]], rows[order[lane_starts - 1]]
    )
    return order, merged_lcps


class _LoserTrees:
    """One loser tree per lane. Each row of ``heads`` holds the index of each run's first string in that lane."""

    def __init__(self, rows: np.ndarray, heads: np.ndarray):
        num_rows, self._width = rows.shape
        self._bytes = np.append(rows, np.zeros(self._width + 1, np.uint8))
        self._tails = sliding_window_view(self._bytes, self._width)
        self._height = (heads.shape[1] - 1).bit_length()
        self._leaves = num_nodes = 1 << self._height
        self._roots = np.arange(len(heads)) * num_nodes

        winners = np.pad(
            heads, ((0, 0), (0, num_nodes - heads.shape[1])), constant_values=num_rows
        ).ravel()
        lcps = np.where(winners == num_rows, EXHAUSTED, 0)
        self._losers = np.empty_like(winners)
        self._loser_shared = np.empty_like(winners)
        while num_nodes := num_nodes // 2:
            level_nodes = (
                self._roots[:, None] + np.arange(num_nodes, 2 * num_nodes)
            ).ravel()
            self._losers[level_nodes], self._loser_shared[level_nodes] = (
                winners[1::2],
                lcps[1::2],
            )
            winners, lcps = self._play(level_nodes, winners[::2], lcps[::2])
        self.first_winners = winners, lcps

    def replay(
        self, run_ids: np.ndarray, challengers: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replay each active tree from its challenger's leaf to the root, and return the new winners and their LCPs."""
        roots = self._roots[: len(run_ids)]
        leaves = run_ids + self._leaves
        for level in range(1, self._height + 1):
            challengers, lcps = self._play(roots + (leaves >> level), challengers, lcps)
        return challengers, lcps

    def _play(
        self, nodes: np.ndarray, challengers: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        defenders = self._losers[nodes]
        defender_lcps = self._loser_shared[nodes]
        defender_wins = defender_lcps > lcps
        pair_lcps = np.minimum(lcps, defender_lcps)
        ties = ((lcps == defender_lcps) & (lcps != EXHAUSTED)).nonzero()[0]
        if len(ties):
            tied_lcps = lcps[ties]
            defender_offsets = defenders[ties] * self._width + tied_lcps
            challenger_offsets = challengers[ties] * self._width + tied_lcps
            suffix_lcps = _first_mismatch(
                self._tails[defender_offsets], self._tails[challenger_offsets]
            )
            # A mismatch past the end of the row means the strings are equal, so either may win.
            defender_wins[ties] = (
                self._bytes[defender_offsets + suffix_lcps]
                < self._bytes[challenger_offsets + suffix_lcps]
            )
            pair_lcps[ties] = np.minimum(tied_lcps + suffix_lcps, self._width)
        winners = np.where(defender_wins, defenders, challengers)
        self._losers[nodes], self._loser_shared[nodes] = (
            defenders + challengers - winners,
            pair_lcps,
        )
        return winners, np.maximum(lcps, defender_lcps)


def _find_lane_boundaries(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each lane boundary and run, the index of the first row at or after the boundary."""
    splitters = np.sort(strings[:: ROWS_PER_LANE // SAMPLES_PER_LANE])[
        SAMPLES_PER_LANE::SAMPLES_PER_LANE
    ]
    inner_boundaries = [
        start + np.searchsorted(strings[start:end], splitters)
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.vstack((offsets[:-1], np.column_stack(inner_boundaries), offsets[1:]))


def _first_mismatch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = left != right
    positions = differs.argmax(axis=1)
    positions[(positions == 0) & ~differs[:, 0]] = left.shape[1]
    return positions
