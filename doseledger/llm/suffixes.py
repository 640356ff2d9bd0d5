"""Build minimizer-anchored suffixes for a corpus and serialize them with front coding.

A window is a substring of the match length. Sorting one suffix per window would shuffle fifty times the corpus
size, so each window selects an anchor: the start of its minimizer, the seed of ``SEED_BYTES`` bytes with the lowest
hash. Equal windows select the same relative offset, and adjacent windows usually share an anchor. One suffix per
anchor, plus the preceding bytes its windows cover, therefore represents every window without losing any matches.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from doseledger.llm.arrays import find_runs, mix64, lengths_to_offsets

SEED_BYTES = 16

# Seeds are hashed into this many slots for hot-seed detection, which bounds the size of the hot-slot list.
SEED_SLOTS = 1 << 22

# ``ahead`` and ``behind`` are the numbers of bytes covered by an anchor's windows, from and before the anchor.
# ``alone`` marks a suffix that represents a single window and starts at that window, because its seed is hot.
METADATA_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("ahead", "<i2"),
        ("behind", "<i2"),
        ("alone", "?"),
    ]
)
_PREFIX_DTYPE = np.dtype("<i2")
_SIZE_DTYPE = np.dtype("<u4")


class TextBatch(NamedTuple):
    """Concatenated texts, with the offset, document id and variant of each."""

    data: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    variants: np.ndarray


class Suffixes(NamedTuple):
    """Fixed-width suffix rows and their metadata (``facts``).

    Each row holds a suffix, truncated at the end of its last window and padded to the window length, followed by
    the bytes preceding its anchor. Bytes are incremented by 1 to reserve zero for padding; UTF-8 never uses 255.
    """

    rows: np.ndarray
    facts: np.ndarray

    @property
    def window(self) -> int:
        return (self.rows.shape[1] + SEED_BYTES) // 2

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(self.rows.take(indices, axis=0), self.facts.take(indices))

    def hashes(self) -> np.ndarray:
        """Return a partitioning hash per suffix. Suffixes that represent an identical window get the same hash."""
        hashes = _hash_rows(self.rows[:, :SEED_BYTES])
        is_hot = self.facts["alone"]
        hashes[is_hot] = _hash_rows(self.rows[is_hot, : self.window])
        return (hashes >> 1).astype(np.int64)


def build_anchored_suffixes(
    texts: TextBatch, start: int, stop: int, window: int, hot_slots: np.ndarray
) -> Suffixes:
    """Build the suffixes for windows that start in ``[start, stop)`` and lie within a single text.

    Each window whose seed hashes to one of ``hot_slots`` gets its own suffix.
    """
    max_lookback = window - SEED_BYTES
    data = np.zeros(max_lookback + stop - start + 2 * window, np.uint8)
    block_bytes = texts.data[start : stop + window - 1]
    data[max_lookback : max_lookback + len(block_bytes)] = block_bytes + 1
    minimizers = _select_minimizers(data[max_lookback:], stop - start, max_lookback + 1)

    # Group windows by anchor and text, truncating each group where its windows run past the end of the text.
    inner_boundaries = slice(*np.searchsorted(texts.offsets, [start + 1, stop]))
    is_group_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_group_start[texts.offsets[inner_boundaries] - start] = True
    is_hot = np.zeros(len(minimizers), bool)
    if len(hot_slots):
        run_starts, run_lengths = find_runs(minimizers)
        seeds = sliding_window_view(data[max_lookback:], SEED_BYTES)[
            minimizers[run_starts]
        ]
        is_hot = np.repeat(
            _isin_sorted(
                (_hash_rows(seeds) >> 1).astype(np.int64) % SEED_SLOTS, hot_slots
            ),
            run_lengths,
        )
        minimizers[is_hot], is_group_start = (
            np.flatnonzero(is_hot),
            is_group_start | is_hot,
        )
    first_window = np.flatnonzero(is_group_start)
    text_indices = np.searchsorted(texts.offsets, start + first_window, "right") - 1
    last_window = np.minimum(
        np.append(first_window[1:], len(minimizers)) - 1,
        texts.offsets[text_indices + 1] - start - window,
    )
    first_window, last_window, text_indices = (
        column[first_window <= last_window]
        for column in (first_window, last_window, text_indices)
    )

    anchors = minimizers[first_window]
    metadata = np.empty(len(first_window), METADATA_DTYPE)
    metadata["doc"], metadata["variant"], metadata["alone"] = (
        texts.docs[text_indices],
        texts.variants[text_indices],
        is_hot[first_window],
    )
    metadata["anchor"] = start + anchors - texts.offsets[text_indices]
    metadata["ahead"], metadata["behind"] = (
        last_window + window - anchors,
        anchors - first_window,
    )
    context = sliding_window_view(data, max_lookback + window)[anchors]
    return Suffixes(
        np.roll(context, -max_lookback, axis=1) * _non_padding_mask(metadata, window),
        metadata,
    )


def front_encode(run: Suffixes, lcp: np.ndarray) -> bytes:
    """Front-code and compress a sorted run, omitting padding and each row's common prefix with the previous row."""
    lcp = lcp.astype(_PREFIX_DTYPE)
    lcp[0] = 0
    tails = run.rows[(run.rows != 0) & ~_prefix_mask(lcp, run.rows.shape[1])]
    # Metadata compresses best when bytes of the same significance are adjacent and kept separate from the text.
    columns = np.hstack(
        [array.view(np.uint8).reshape(len(array), -1) for array in (run.facts, lcp)]
    )
    header = zstandard.compress(columns.T.tobytes(), 1)
    return (
        np.array([len(lcp), len(header)], _SIZE_DTYPE).tobytes()
        + header
        + zstandard.compress(tails, 3)
    )


def decode_runs(
    encoded_runs: Sequence[bytes], window: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode front-coded runs into concatenated suffixes, their longest common prefix (LCP) array and run offsets."""
    sizes = np.array(
        [np.frombuffer(run, _SIZE_DTYPE, 2) for run in encoded_runs], np.int64
    )
    offsets = lengths_to_offsets(sizes[:, 0])
    width = 2 * window - SEED_BYTES
    rows = np.zeros((offsets[-1], width), np.uint8)
    metadata = np.empty(len(rows), METADATA_DTYPE)
    lcp = np.empty(len(rows), _PREFIX_DTYPE)
    for run, start, (count, header_size) in zip(encoded_runs, offsets, sizes):
        run_slice = slice(start, start + count)
        payload = memoryview(run)[2 * _SIZE_DTYPE.itemsize :]
        columns = (
            np.frombuffer(zstandard.decompress(payload[:header_size]), np.uint8)
            .reshape(-1, count)
            .T
        )
        metadata[run_slice].view(np.uint8).reshape(count, -1)[:] = columns[
            :, : METADATA_DTYPE.itemsize
        ]
        lcp[run_slice].view(np.uint8).reshape(count, -1)[:] = columns[
            :, METADATA_DTYPE.itemsize :
        ]
        tail_mask = _non_padding_mask(metadata[run_slice], window) & ~_prefix_mask(
            lcp[run_slice], width
        )
        rows[run_slice][tail_mask] = np.frombuffer(
            zstandard.decompress(payload[header_size:]), np.uint8
        )

    # Forward-fill each shared prefix byte from the nearest preceding row that stores it explicitly.
    rows_to_fill = np.arange(len(rows))
    for column in range(lcp.max()):
        rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(rows_to_fill, prepend=-1) > 1, rows_to_fill - 1, 0)
        )
        rows[rows_to_fill, column] = rows[source_rows, column]
    return Suffixes(rows, metadata), lcp, offsets


def _select_minimizers(
    data: np.ndarray, num_windows: int, seeds_per_window: int
) -> np.ndarray:
    """Return the position of each window's leftmost lowest-hash seed. The sliding minimum doubles its span each pass."""
    num_seeds = num_windows + seeds_per_window - 1
    words = np.ndarray(num_seeds + 8, "<u8", data, strides=1) * 0x9E3779B97F4A7C15
    min_hashes = ((words[:-8] >> 29) + words[:-8] ^ words[8:]) * 0xBF58476D1CE4E5B9
    min_hashes = min_hashes >> 32 << 32 | np.arange(num_seeds, dtype=np.uint64)
    span = 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return (min_hashes & 0xFFFFFFFF).view(np.int64)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return _prefix_mask_table(width).take(lengths, axis=0)


@cache
def _prefix_mask_table(width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool)


def _non_padding_mask(metadata: np.ndarray, window: int) -> np.ndarray:
    width = 2 * window - SEED_BYTES
    return _prefix_mask(metadata["ahead"], width) | ~_prefix_mask(
        width - metadata["behind"], width
    )
