"""Pack tokenised documents into training sequences using sum-of-squares bin packing."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from doseledger.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
)
from doseledger.llm.byte_pairs import (
    TOKEN_ID_DTYPE,
    BytePairVocabulary,
    load_vocabulary,
)
from doseledger.llm.runtime import map_texts
from doseledger.sources.workspace import distribute_library

# Documents per independent packer. Lower values add parallelism, but each packer leaves its last sequences underfilled.
DOCUMENTS_PER_STREAM = 16_384


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int,
    end_id: int,
    text: str = "text",
    doc_id: str = "doc_id",
    stream_documents: int = DOCUMENTS_PER_STREAM,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens, returning one row per chunk.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are split, into
    full-length chunks and a remainder. Chunks are hash-partitioned into streams, and each stream is packed online
    by ``SumOfSquaresPacker`` in descending order of length. The result is deterministic regardless of input order
    or partitioning.

    A null or empty text produces only ``end_id``. Rows with null or duplicate document ids are all packed, and
    empty input returns no rows. See ``count_tokens`` for the cost of very long texts. If ``keep_ids`` is false,
    only the layout is computed and the token ids are dropped before the shuffle.

    Returns:
        ``doc_id``, ``start`` and ``length`` (the chunk's token range within its document), ``doc_tokens``,
        ``token_ids`` (little-endian uint32) and their checksum ``ids_crc32``, ``sequence_id`` (unique per sequence
        but not consecutive) and ``offset``.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    chunk_texts = partial(
        _tokenize_and_split, load_vocabulary(vocabulary_path), capacity, end_id
    )
    chunks_type = (
        "array<struct<start: long, length: long, doc_tokens: long, token_ids: binary>>"
    )
    chunks_df = docs.select(
        col(doc_id).alias("doc_id"),
        inline(map_texts(docs.sparkSession, chunk_texts, text, chunks_type)),
    )
    chunks_df = chunks_df.withColumn("ids_crc32", crc32("token_ids"))
    streams = max(1, ceil(docs.count() / stream_documents))
    return place_pieces(
        chunks_df if keep_ids else chunks_df.drop("token_ids"), capacity, streams
    )


def place_pieces(chunks_df: DataFrame, capacity: int, streams: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. ``length`` must be between 1 and ``capacity`` inclusive."""
    distribute_library(chunks_df.sparkSession)
    df = chunks_df.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    df = df.withColumn("draw", xxhash64("piece")).withColumn(
        "stream", pmod("draw", lit(streams))
    )
    partitioned_df = df.repartitionById(streams, col("stream").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions(
        desc("piece.length"), "draw", "piece"
    )
    schema = (
        StructType([df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sorted_df.mapInArrow(partial(_pack_stream, capacity, streams), schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``pack_documents`` chunks into one row per sequence, with unpadded ``token_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Online bin packing based on Csirik et al., "On the sum-of-squares algorithm for bin packing".

    Each item goes into the bin that minimises the sum, over fill levels, of the squared number of partially
    filled bins at that level. Ties go to the fullest bin. Balancing the bin counts across levels means
    that most later items find an exact fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._windows_at: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a bin leaves or enters each level. Empty and full bins are excluded.
        self._leaving = np.array([0, *[np.inf] * capacity])
        self._entering = np.array([*[1.0] * capacity, 0])

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        max_level = self._capacity - length
        cost_deltas = self._leaving[: max_level + 1] + self._entering[length:]
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            bin_id = self._windows_at[level].pop()
            self._recount(level)
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._windows_at[level + length].append(bin_id)
            self._recount(level + length)
        return bin_id, level

    def _recount(self, level: int) -> None:
        count = len(self._windows_at[level])
        self._entering[level] = 2 * count + 1
        self._leaving[level] = 1 - 2 * count if count else np.inf


def _tokenize_and_split(
    vocabulary: BytePairVocabulary, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    data, offsets = flatten_strings(vocabulary.encode(texts))
    offsets = offsets // TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    starts = capacity * expand_ranges(np.zeros_like(doc_lengths), chunk_counts)
    doc_lengths = doc_lengths[segment_ids(chunk_counts)]
    lengths = np.minimum(doc_lengths - starts, capacity)
    columns = [
        starts,
        lengths,
        doc_lengths,
        to_binary_array(token_ids, lengths_to_offsets(lengths)),
    ]
    chunks = pa.StructArray.from_arrays(
        columns, ["start", "length", "doc_tokens", "token_ids"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(chunk_counts), chunks)


def _pack_stream(
    capacity: int, streams: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        placements = [
            packer.place(length)
            for length in batch["piece"].field("length").to_pylist()
        ]
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        sequence_ids = bin_ids * streams + batch["stream"].to_numpy()
        yield pa.record_batch(
            {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )
