"""Byte-level BPE encoding and token counting, with a fast path for pre-tokens that encode to a single token."""

import json
from collections.abc import Sequence
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doseledger.llm.agenda import merge_by_priority
from doseledger.llm.arrays import (
    to_binary_array,
    concat_segments,
    flatten_strings,
    lengths_to_offsets,
    expand_ranges,
    reduce_segments,
)
from doseledger.llm.pretokens import split_pretokens
from doseledger.llm.runtime import map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Words up to this many bytes are merged in a vectorized batch, one per matrix row. Longer words are merged individually.
MATRIX_WIDTH = 48
SENTINEL_ID = np.iinfo(TOKEN_ID_DTYPE).max


def count_tokens(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, matching the tokenizers library without adding special tokens.

    Pre-tokens verified to encode to a single token are counted directly. The rest go through BPE merging, once per
    distinct pre-token in each batch. A special token that appears in a text counts as one token. Null and empty
    texts have zero tokens. Rows are processed independently without a shuffle, and empty input returns no rows.
    Long texts are not truncated, and a text that is a single word can use up to 50 bytes of memory per input byte.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    return docs.withColumn(
        "n_tokens", map_texts(docs.sparkSession, vocabulary.count, text_col, "long")
    )


@cache
def load_vocabulary(path: str) -> "BytePairVocabulary":
    """Load a vocabulary from a tokenizers library JSON file. Executors do not need access to the file.

    Raises:
        ValueError: if the file configures anything other than plain byte-level BPE.
    """
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

    # The file stores visible Latin-1 bytes as is and maps the other bytes to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_ids = model["vocab"]
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BytePairVocabulary(
        {
            token.translate(codepoint_to_byte).encode("latin-1"): token_ids[token]
            for token in token_ids
            if token not in special_tokens
        },
        [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merge_pairs
        ],
        {token.encode(): token_id for token, token_id in special_tokens.items()},
    )


class BytePairVocabulary:
    """Batch BPE encoder. ``merges`` holds the (left, right, merged) ids of each merge rule, highest priority first."""

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: dict[bytes, int],
    ):
        self._specials = list(special_tokens)
        self._byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], TOKEN_ID_DTYPE
        )
        self._merges = np.array(merges, TOKEN_ID_DTYPE).reshape(-1, 3)
        self._pairs = pd.Index(_pair_keys(self._merges[:, 0], self._merges[:, 1]))

        # A vocabulary entry may not encode to one token: a higher-priority merge can preempt the merges that build it.
        data, offsets = flatten_strings(pa.array(list(tokens), pa.binary()))
        counts = self._merge(self._byte_ids[data], offsets[:-1], np.diff(offsets))
        verified_tokens = {
            token: tokens[token] for token, count in zip(tokens, counts) if count == 1
        } | special_tokens
        self.whole_tokens = pa.array(list(verified_tokens), pa.binary())
        self._whole_ids = np.array(list(verified_tokens.values()), TOKEN_ID_DTYPE)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = split_pretokens(texts, self._specials)
        dict_encoded = pretokens.dictionary_encode()
        _, _, counts = self._encode_words(dict_encoded.dictionary)
        return pa.array(
            reduce_segments(np.add, counts[dict_encoded.indices.to_numpy()], offsets)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into one binary value, using ``TOKEN_ID_DTYPE``."""
        pretokens, offsets = split_pretokens(texts, self._specials)
        dict_encoded = pretokens.dictionary_encode()
        ids, starts, counts = self._encode_words(dict_encoded.dictionary)
        encodings = to_binary_array(
            ids[expand_ranges(starts, counts)], lengths_to_offsets(counts)
        )
        return concat_segments(encodings.take(dict_encoded.indices), offsets)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset in it and token count."""
        data, offsets = flatten_strings(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.ones(len(words), np.int64)
        whole_token_idx = pc.index_in(words, self.whole_tokens).fill_null(-1).to_numpy()
        needs_merge = whole_token_idx < 0
        ids[starts[~needs_merge]] = self._whole_ids[whole_token_idx[~needs_merge]]
        counts[needs_merge] = self._merge(
            ids, starts[needs_merge], np.diff(offsets)[needs_merge]
        )
        return ids, starts, counts

    def _merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges in place to the words in ``ids`` and return their new lengths.

        Each pass applies the highest-priority merge to every word of the current width, so those words join the
        next narrower batch. Rows are padded with ``SENTINEL_ID`` at both ends, so every merge has two adjacent
        pairs to re-rank.
        """
        counts = lengths.copy()
        for word_idx in np.flatnonzero(lengths > MATRIX_WIDTH):
            merged = merge_by_priority(
                ids[starts[word_idx] :][: lengths[word_idx]].tolist(), self._rules.get
            )
            ids[starts[word_idx] :][: len(merged)], counts[word_idx] = merged, len(
                merged
            )

        max_width = int(lengths.max(initial=0, where=lengths <= MATRIX_WIDTH))
        active_words = np.empty(0, np.int64)
        symbols, ranks = np.empty((0, max_width + 2), TOKEN_ID_DTYPE), np.empty(
            (0, max_width + 1), TOKEN_ID_DTYPE
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            new_symbols = np.full(
                (len(new_words), width + 2), SENTINEL_ID, TOKEN_ID_DTYPE
            )
            new_symbols[:, 1:-1] = ids[starts[new_words, None] + columns]
            active_words, symbols = np.concatenate(
                (active_words, new_words)
            ), np.concatenate((symbols, new_symbols))
            ranks = np.concatenate(
                (ranks, self._rank(new_symbols[:, :-1], new_symbols[:, 1:]))
            )

            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(active_words)), merge_pos]
            done = best_rank == SENTINEL_ID
            (
                ids[starts[active_words[done], None] + columns],
                counts[active_words[done]],
            ) = (symbols[done, 1:-1], width)
            active_words, symbols, ranks, merge_pos, best_rank = (
                array[~done]
                for array in (active_words, symbols, ranks, merge_pos, best_rank)
            )

            rows = np.arange(len(active_words))
            is_before = np.arange(width + 1) < merge_pos[:, None]
            symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
            ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            symbols[rows, merge_pos] = merged = self._merges[best_rank, 2]
            ranks[rows, merge_pos - 1] = self._rank(
                symbols[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._rank(merged, symbols[rows, merge_pos + 1])
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs without a rule get -1, which wraps around to ``SENTINEL_ID``."""
        return (
            self._pairs.get_indexer(_pair_keys(left, right).ravel())
            .astype(TOKEN_ID_DTYPE)
            .reshape(left.shape)
        )

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self._merges.tolist())
        }


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into a 64-bit key. The odd multiplier keeps keys unique and spreads them across hash buckets."""
    return (left.astype(np.uint64) << 32 | right) * 0x9E3779B97F4A7C15
