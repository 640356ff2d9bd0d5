"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies."""

import re
from array import array
from functools import cache, cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from doseledger.llm.agenda import merge_by_priority
from doseledger.llm.arrays import (
    to_binary_array,
    concat_segments,
    flatten_strings,
    lengths_to_offsets,
)
from doseledger.llm.runtime import map_texts
from doseledger.sources.workspace import distribute_library

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Limits for each worker's word-to-ids cache: the number of entries and the size of a cached word.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

# Batch sizes for validation against sentencepiece: uncached words per sentence, and ids per segment of a long word.
WORDS_PER_CHECK = 64
IDS_PER_CHECK = 10_000

# An unassigned code point that stops sentencepiece's dummy prefix space from merging with the text after it.
_UNMERGEABLE_CHAR = "\U000e0fff"

# Covers what normalization might alter: extra whitespace and compatibility, control and unassigned characters.
_PROBE_TEXT = "  a\N{LATIN SMALL LIGATURE FI}\t\x01  \U000e0fff "

# Maps the surrogate escapes that Python uses for invalid UTF-8 bytes to U+FFFD, one per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, matching sentencepiece's encoding of the whole text, and ``decoded``, the text they decode to.

    No BOS or EOS ids are added. A null or empty text has no ids and decodes to an empty string. Rows are encoded
    independently, with no shuffle. In each Arrow batch, all uncached words are validated against sentencepiece,
    and any mismatch fails the job. Empty input returns no rows. A very long text is encoded whole, using up to
    50 bytes of memory per input byte if it has no spaces.
    """
    codec = load_codec(model_path)
    result = map_texts(
        docs.sparkSession,
        codec.round_trip,
        text,
        "struct<ids: array<int>, decoded: string>",
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, matching sentencepiece for any valid ids. Null arrays count as empty; null ids are skipped."""
    distribute_library(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(load_codec(model_path))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return df.withColumn("decoded", decode(array_compact(coalesce(ids, F.array()))))


@cache
def load_codec(path: str) -> "PieceCodec":
    """Load a codec from a model file. Executors do not need access to the file.

    Raises:
        ValueError: if the model normalizes text, lacks byte fallback or merges across word boundaries.
    """
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    spans_words = any(map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, pieces))
    preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", SPACE_MARK
    )
    if (
        spans_words
        or not preserves_text
        or processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT
    ):
        raise ValueError(f"{path} is not a lossless vocabulary of pieces within words.")
    return PieceCodec(model)


class PieceCodec:
    """Encodes and decodes Arrow batches. A word is a run of spaces plus the characters up to the next space."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._remembered: dict[bytes, bytes] = {}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._piece_ids: dict[str, int] = {}
        # Each id has two surface forms: mid-text, and at the start of a text, where the dummy prefix is stripped.
        inner_surfaces, initial_surfaces = [], []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surface = initial_surface = bytes([self._byte_ids.index(token_id)])
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surface = initial_surface = processor.decode([token_id]).encode()
            else:
                self._piece_ids[piece] = token_id
                surface, initial_surface = (
                    piece.encode(),
                    piece.removeprefix(" ").encode(),
                )
            inner_surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        self._surfaces = pa.array(inner_surfaces + initial_surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in inner_surfaces])
        self._continues_character = np.isin(
            np.arange(len(processor)), self._byte_ids[0x80:0xC0]
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        encodings = self._encode_words(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, byte_offsets = flatten_strings(
            concat_segments(encodings.take(dict_encoded.indices), offsets)
        )
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(byte_offsets // ids.itemsize, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_empty = self._is_silent[ids]
        nonempty_positions = np.append(np.flatnonzero(~is_empty), len(ids))
        first_nonempty = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_nonempty[first_nonempty < offsets[1:]]] += len(
            self._library
        )
        surfaces = self._surfaces.take(surface_indices)

        # Bytes on either side of a control id must not combine into one character, so decode the segments separately.
        control_positions = np.flatnonzero(is_empty[:-1])
        bounds = np.union1d(
            offsets,
            control_positions[self._continues_character[ids[control_positions + 1]]],
        )
        segments = [
            _decode_bytes(segment)
            for segment in concat_segments(surfaces, bounds).to_pylist()
        ]
        return concat_segments(
            pa.array(segments, pa.string()), np.searchsorted(bounds, offsets)
        ).cast(pa.string())

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        encodings = list(map(self._remembered.get, words))
        cache_misses = [
            index for index, cached in enumerate(encodings) if cached is None
        ]
        for start in range(0, len(cache_misses), WORDS_PER_CHECK):
            batch_indices = cache_misses[start : start + WORDS_PER_CHECK]
            batch_words = [words[index].decode() for index in batch_indices]
            batch_ids = list(map(self._merge, batch_words))
            self._check(batch_words, batch_ids)
            for index, ids in zip(batch_indices, batch_ids):
                encodings[index] = array("i", ids).tobytes()

        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        cacheable = (
            index
            for index in cache_misses
            if len(words[index]) <= MAX_CACHED_WORD_BYTES
        )
        new_entries = {
            words[index]: encodings[index]
            for index in islice(cacheable, REMEMBERED_WORDS)
        }
        while len(self._remembered) + len(new_entries) > REMEMBERED_WORDS:
            self._remembered.popitem()
        self._remembered.update(new_entries)
        return pa.array(encodings, pa.binary())

    def _merge(self, word: str) -> list[int]:
        symbols = list(map(self._piece_ids.get, word))
        if None in symbols:
            char_ids = (
                self._spell(char) if token_id is None else [token_id]
                for char, token_id in zip(word, symbols)
            )
            symbols = list(chain.from_iterable(char_ids))
        return merge_by_priority(symbols, self._rules.get)

    def _spell(self, char: str) -> list[int]:
        return [self._byte_ids[byte] for byte in char.encode()]

    def _check(self, words: list[str], encodings: list[list[int]]) -> None:
        """Validate encodings against sentencepiece.

        Words are checked individually if any is long or contains only spaces, which would merge into the next word.
        """
        has_long_word = max(map(len, encodings)) > IDS_PER_CHECK
        if len(words) > 1 and (
            has_long_word or any(word.endswith(" ") for word in words)
        ):
            for word, ids in zip(words, encodings):
                self._check([word], [ids])
        elif has_long_word:
            self._check_in_stretches(np.array(encodings[0], np.int32))
        elif sentence := "".join(words).removeprefix(" "):
            self._expect(sentence, list(chain.from_iterable(encodings)))

    def _check_in_stretches(self, ids: np.ndarray) -> None:
        """Validate a long word in segments. No merge crosses a final piece boundary, so each encodes the same alone."""
        bounds = np.flatnonzero(~self._continues_character[ids])[::IDS_PER_CHECK]
        prefix_ids = self._library.encode(_UNMERGEABLE_CHAR)
        for segment in np.split(ids, bounds[1:]):
            text = b"".join(self._surfaces.take(segment).to_pylist()).decode()
            self._expect(_UNMERGEABLE_CHAR + text, prefix_ids + segment.tolist())

    def _expect(self, text: str, ids: list[int]) -> None:
        if self._library.encode(text) != ids:
            raise ValueError(
                "The sentencepiece library gives other ids; the model is not a plain merge vocabulary."
            )

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each pair of pieces that concatenates to a third to (priority, merged id). Higher scores merge first."""
        ids = self._piece_ids
        get_score = self._library.get_score
        priorities = {
            score: rank
            for rank, score in enumerate(
                sorted(set(map(get_score, ids.values())), reverse=True)
            )
        }
        return {
            (ids[piece[:split]], ids[piece[split:]]): (
                priorities[get_score(token_id)],
                token_id,
            )
            for piece, token_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it, returning all words and each text's word offsets."""
    data, offsets = flatten_strings(pc.replace_substring(texts, SPACE_MARK, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
