"""Vectorised conversions between Arrow strings and flat numpy arrays that avoid per-value Python objects."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Tasks process at most this much text at a time, which bounds memory use regardless of the Arrow batch size.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 30_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs over which every column is constant."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each contiguous segment of ``values``. Empty segments reduce to zero."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros(len(is_nonempty), values.dtype)
    reduced[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert non-null integer lists to matrix rows, right-padding shorter lists with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    _, offsets, data = (large_binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert contiguous segments of a flat array of any dtype to Arrow binary values."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each contiguous segment of ``parts`` into one binary value."""
    data, part_offsets = flatten_strings(parts)
    return to_binary_array(data, part_offsets[offsets])


def iter_bounded_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of non-null texts within the byte and row limits. An oversized text gets its own slice."""
    _, offsets = flatten_strings(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


class CharacterClassifier:
    """Labels each byte of UTF-8 text with its character's class, an integer from 1 to 255.

    Results are cached, so ``classify`` is called once per distinct character.
    """

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._known = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")

    def of(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._known[code_points] == 0]):
            self._known[code_point] = self._kind_of(chr(code_point))
        classes[non_ascii_indices] = self._known[code_points][
            np.cumsum(is_char_start(non_ascii_bytes)) - 1
        ]
        return classes


def is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
