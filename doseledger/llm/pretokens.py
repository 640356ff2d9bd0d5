"""Pre-tokenisation for byte-level BPE. Merges never cross pre-token boundaries."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from doseledger.llm.arrays import (
    CharacterClassifier,
    to_binary_array,
    flatten_strings,
    expand_ranges,
    is_char_start,
)

LETTER, NUMBER, SYMBOL, WHITE_SPACE = 1, 2, 3, 4

# English contraction suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _kind_of(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
    matches = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
    )
    return next(matches, WHITE_SPACE)


_CHAR_CLASSIFIER = CharacterClassifier(_kind_of)


def split_pretokens(
    texts: pa.Array, special_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returning a flat array of pre-tokens and each text's offsets into it.

    A pre-token is a special token, a contraction, or a run of characters of the same class. When a whitespace
    run is followed by another class, its last character is split off: a space becomes the prefix of the next
    pre-token, and any other whitespace character becomes a separate pre-token.
    """
    data, offsets = flatten_strings(texts)
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate((offsets, special_starts, special_ends))] = True

    char_classes = _CHAR_CLASSIFIER.of(data)
    is_run_end = (char_classes[:-1] != char_classes[1:]) & ~is_boundary[1:-1]
    is_space = data[:-1] == ord(" ")
    is_start = is_boundary.copy()
    is_start[1:-1] |= is_run_end & ~is_space
    is_start[:-2] |= is_run_end & is_space
    whitespace_positions = np.flatnonzero(
        is_run_end & ~is_space & (char_classes[:-1] == WHITE_SPACE)
    )
    while (is_continuation := ~is_char_start(data[whitespace_positions])).any():
        whitespace_positions -= is_continuation
    is_start[whitespace_positions] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[expand_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
