"""Fingerprints for identifying which paragraphs differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) over a text's paragraph digests (Eppstein et al.,
"What's the difference? Efficient set reconciliation without prior context"). Subtracting two fingerprints cancels
the shared paragraphs, regardless of text length, and leaves only the symmetric difference.

Each fingerprint also includes the paper's strata estimator: IBLTs over half of the digests, a quarter, and so on.
When the difference is too large for the main table, the sparser strata can still be decoded to estimate its size.
"""

import base64
import struct
from collections.abc import Iterable
from itertools import zip_longest
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from doseledger.llm.runtime import sanitize_text
from doseledger.sources.workspace import distribute_library

# Each digest hashes to one cell in each third of the table. The default size recovers about a dozen differences.
DEFAULT_CELLS = 24

# Cells per estimated difference on the first retry. Decoding needs 1.23; the rest is headroom for estimation error.
CELLS_PER_DIFFERENCE = 2.25

_DIGESTS_TYPE = pa.list_(pa.string())
_DIFFERENCE_TYPE = pa.struct(
    {
        "removed": _DIGESTS_TYPE,
        "added": _DIGESTS_TYPE,
        "likeness": pa.float64(),
        "changes": pa.int64(),
    }
)
_COMPARISON_TYPE = pa.struct(
    [
        ("old", pa.string()),
        ("new", pa.string()),
        *_DIFFERENCE_TYPE,
        ("cells", pa.list_(pa.int32())),
    ]
)
_FOUR_HASHES = struct.Struct("<4I")

# Serialized format: the table size, then the index, count, digest XOR and checksum XOR of each non-empty cell.
_SIZE = struct.Struct("<I")
_CELL = struct.Struct("<IIQI")


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Add a Base64 ``fingerprint`` column. Equal texts have equal fingerprints, and null is treated as empty text.

    Fingerprint length grows logarithmically with the number of paragraphs. Empty input returns no rows.
    """
    _validate_and_ship_library(docs, cells)

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                Fingerprint.of(paragraph_digests(text.as_py()), cells).as_text()
                for text in texts
            ],
            pa.string(),
        )

    return docs.withColumn("fingerprint", fingerprint(sanitize_text(text_col)))


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Compare two fingerprint columns and add a struct of ``removed``, ``added``, ``likeness`` and ``changes``.

    If the difference is too large to decode, ``likeness`` and ``changes`` are estimates and both lists are null.
    The original texts are only needed to recover those lists with ``compare_versions``. The struct is null if
    either fingerprint is null or the two were built with different cell counts.
    """
    distribute_library(df.sparkSession)

    def compute_difference(*fingerprints: str | None) -> Difference | None:
        before, after = (
            Fingerprint.from_text(encoded or "") for encoded in fingerprints
        )
        return (
            before.difference(after)
            if before and after and before.cells == after.cells
            else None
        )

    @arrow_udf(from_arrow_type(_DIFFERENCE_TYPE))
    def compare(old_fingerprints: pa.Array, new_fingerprints: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compute_difference,
                old_fingerprints.to_pylist(),
                new_fingerprints.to_pylist(),
            ),
            _DIFFERENCE_TYPE,
        )

    return df.withColumn(output_col, compare(old_col, new_col))


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "difference",
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Fingerprint two text columns and compute their exact paragraph-level difference.

    If decoding fails, retry with tables sized from the strata estimate, doubling the size until it succeeds. Adds
    a struct with the ``old`` and ``new`` fingerprints; the hex digests of the ``removed`` and ``added`` paragraphs,
    and their total count as ``changes``; ``likeness``, the Jaccard similarity of the two texts' paragraphs; and
    ``cells``, the table size of each attempt.

    Null is treated as empty text, and two texts without paragraphs have likeness 1. Rows are compared independently
    without a shuffle, and empty input returns no rows. Very long texts need a few hundred bytes of memory per line.
    """
    _validate_and_ship_library(df, cells)

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _reconcile(a.as_py(), b.as_py(), cells)
                for a, b in zip(old_texts, new_texts)
            ),
            _COMPARISON_TYPE,
        )

    return df.withColumn(
        output_col, compare(sanitize_text(old_col), sanitize_text(new_col))
    )


def paragraph_digests(text: str) -> list[int]:
    """Return a 64-bit digest of each trimmed, non-blank line. Each occurrence of a duplicate line gets its own digest."""
    occurrences: dict[str, int] = {}
    digests = []
    for line in text.split("\n"):
        if paragraph := line.strip():
            occurrences[paragraph] = occurrence = occurrences.get(paragraph, -1) + 1
            digests.append(xxh3_64_intdigest(paragraph.encode(), occurrence))
    return digests


class Difference(NamedTuple):
    removed: list[str] | None
    added: list[str] | None
    likeness: float
    changes: int

    @classmethod
    def of(
        cls,
        removed: list[str] | None,
        added: list[str] | None,
        changes: int,
        total_paragraphs: int,
    ) -> "Difference":
        """Build a difference. ``total_paragraphs`` is summed over both texts, so shared paragraphs count twice."""
        return cls(
            removed,
            added,
            (
                (total_paragraphs - changes) / (total_paragraphs + changes)
                if total_paragraphs
                else 1.0
            ),
            changes,
        )


class Sketch(NamedTuple):
    """An IBLT. Each cell stores the number of digests hashed to it, their XOR, and the XOR of their checksums."""

    counts: list[int]
    digests: list[int]
    checksums: list[int]

    @classmethod
    def of(cls, members: Iterable[int], cells: int) -> "Sketch":
        counts = [0] * cells
        digests = [0] * cells
        checksums = [0] * cells
        for digest in set(members):
            checksum, cell_indices = _hash_to_cells(digest, cells)
            for cell in cell_indices:
                counts[cell] += 1
                digests[cell] ^= digest
                checksums[cell] ^= checksum
        return cls(counts, digests, checksums)

    @property
    def members(self) -> int:
        return sum(self.counts) // 3

    def difference(self, new: "Sketch") -> Difference | None:
        """Subtract ``new`` and decode the result by peeling pure (single-digest) cells. Return None if decoding fails."""
        counts = [a - b for a, b in zip(self.counts, new.counts)]
        digests = [a ^ b for a, b in zip(self.digests, new.digests)]
        checksums = [a ^ b for a, b in zip(self.checksums, new.checksums)]
        decoded_by_sign: dict[int, list[str]] = {1: [], -1: []}
        pending_cells = [
            cell for cell, count in enumerate(counts) if count in decoded_by_sign
        ]
        while pending_cells:
            cell = pending_cells.pop()
            sign, digest = counts[cell], digests[cell]
            if sign not in decoded_by_sign:
                continue
            checksum, cell_indices = _hash_to_cells(digest, len(counts))
            if checksum == checksums[cell] and cell in cell_indices:
                decoded_by_sign[sign].append(f"{digest:016x}")
                for idx in cell_indices:
                    counts[idx] -= sign
                    digests[idx] ^= digest
                    checksums[idx] ^= checksum
                pending_cells += cell_indices
        if any(counts) or any(digests):
            return None
        removed = sorted(decoded_by_sign[1])
        added = sorted(decoded_by_sign[-1])
        return Difference.of(
            removed, added, len(removed) + len(added), self.members + new.members
        )


class Fingerprint(NamedTuple):
    """An IBLT of all digests (``whole``) plus ``strata``, where stratum n holds those with exactly n trailing zero bits."""

    whole: Sketch
    strata: list[Sketch]

    @classmethod
    def of(cls, digests: list[int], cells: int) -> "Fingerprint":
        digests_by_level: dict[int, list[int]] = {}
        for digest in digests:
            digests_by_level.setdefault(
                (digest ^ digest - 1).bit_length() - 1, []
            ).append(digest)
        strata = [
            Sketch.of(digests_by_level.get(level, ()), cells)
            for level in range(max(digests_by_level, default=-1) + 1)
        ]
        return cls(Sketch.of(digests, cells), strata)

    @classmethod
    def from_text(cls, fingerprint: str) -> "Fingerprint | None":
        data = base64.b64decode(fingerprint)
        if len(data) % _CELL.size != _SIZE.size:
            return None
        (cells,), nonempty_cells = _SIZE.unpack_from(data), list(
            _CELL.iter_unpack(data[_SIZE.size :])
        )
        tables = [
            Sketch.of((), cells)
            for _ in range(nonempty_cells[-1][0] // cells + 1 if nonempty_cells else 1)
        ]
        for idx, *values in nonempty_cells:
            for column, value in zip(tables[idx // cells], values):
                column[idx % cells] = value
        return cls(tables[0], tables[1:])

    @property
    def cells(self) -> int:
        return len(self.whole.counts)

    def as_text(self) -> str:
        indexed_cells = enumerate(
            cell for table in (self.whole, *self.strata) for cell in zip(*table)
        )
        packed_cells = [
            _CELL.pack(idx, *cell) for idx, cell in indexed_cells if cell[0]
        ]
        return base64.b64encode(
            _SIZE.pack(self.cells) + b"".join(packed_cells)
        ).decode()

    def difference(self, new: "Fingerprint") -> Difference:
        return self.whole.difference(new.whole) or self._by_strata(new)

    def _by_strata(self, new: "Fingerprint") -> Difference:
        """Estimate the difference from the decodable strata, a consistent sample of both texts. Exact if all decode."""
        removed = []
        added = []
        num_sampled = 0
        total_paragraphs = self.whole.members + new.whole.members
        for before, after in zip_longest(
            self.strata, new.strata, fillvalue=Sketch.of((), self.cells)
        ):
            if stratum_diff := before.difference(after):
                removed = removed + stratum_diff.removed
                added = added + stratum_diff.added
                num_sampled += before.members + after.members
        changes = len(removed) + len(added)
        if num_sampled == total_paragraphs:
            return Difference.of(
                sorted(removed), sorted(added), changes, total_paragraphs
            )
        # A table that fails to decode holds at least two differing digests.
        estimate = (
            max(round(total_paragraphs * changes / num_sampled), changes + 2)
            if num_sampled
            else total_paragraphs
        )
        return Difference.of(None, None, estimate, total_paragraphs)


def _reconcile(old_text: str, new_text: str, cells: int) -> tuple:
    old_digests = paragraph_digests(old_text)
    new_digests = paragraph_digests(new_text)
    before = Fingerprint.of(old_digests, cells)
    after = Fingerprint.of(new_digests, cells)
    difference = before.difference(after)
    attempted_sizes = [cells]
    while difference.removed is None:
        attempted_sizes.append(
            max(
                2 * attempted_sizes[-1],
                3 * ceil(CELLS_PER_DIFFERENCE * difference.changes / 3),
            )
        )
        difference = (
            Sketch.of(old_digests, attempted_sizes[-1]).difference(
                Sketch.of(new_digests, attempted_sizes[-1])
            )
            or difference
        )
    return before.as_text(), after.as_text(), *difference, attempted_sizes


def _hash_to_cells(digest: int, cells: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's checksum and cell indices. The table size seeds the hash, so retries do not repeat collisions."""
    checksum, a, b, c = _FOUR_HASHES.unpack(xxh3_128_digest(digest.to_bytes(8), cells))
    subtable_size = cells // 3
    return checksum, (
        a % subtable_size,
        subtable_size + b % subtable_size,
        2 * subtable_size + c % subtable_size,
    )


def _layout(cells: int) -> str:
    return f"<{cells}I{cells}Q{cells}I"


def _validate_and_ship_library(df: DataFrame, cells: int) -> None:
    if cells < 3 or cells % 3:
        raise ValueError("The number of cells must be a positive multiple of three.")
    distribute_library(df.sparkSession)
