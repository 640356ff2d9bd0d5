"""Count the keys in texts, and sum their weights from a lookup table that is too large to broadcast.

A key is a 64-bit integer that represents a feature such as a word or an n-gram. Texts are processed in chunks of
bounded size, and keys are deduplicated within a chunk, so a key found in every text costs one entry per chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from doseledger.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    find_runs,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    reduce_segments,
)
from doseledger.llm.runtime import with_partition_cleanup, sanitize_text, release_memory
from doseledger.settings import SHUFFLE_PARTITIONS
from doseledger.sources.workspace import distribute_library

# Per-task memory limits: text bytes per chunk, weights per page, and key counts buffered for merging.
CHUNK_BYTES = 32 << 20
PAGE_KEYS = 2_000_000
TALLY_KEYS = 3_000_000

_ROW_BYTES = 100
_NO_CHUNK = -1
_MESSAGE_SCHEMA = "page int, chunk int, keys binary, weights binary"
_SUM_FIELDS = ["keys", "found", "weight"]


class KeyBatch(NamedTuple):
    """A batch of keys of one kind, concatenated across texts, with per-text offsets. Kinds never share a key."""

    kind: int
    values: np.ndarray
    offsets: np.ndarray


KeyReader = Callable[[pa.Array], Iterator[KeyBatch]]
KeyCounts = tuple[np.ndarray, np.ndarray]


def count_keys(
    docs: DataFrame, read_keys: KeyReader, is_counted: Column, text: str
) -> DataFrame:
    """Return every ``key`` found in any text, with its ``count`` over the rows where ``is_counted`` is true."""
    distribute_library(docs.sparkSession)
    texts = docs.select(
        sanitize_text(text).alias("text"),
        is_counted.eqNullSafe(True).alias("is_counted"),
    )
    partial_counts = texts.mapInArrow(
        with_partition_cleanup(partial(_count_partition_keys, read_keys)),
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_weights(
    docs: DataFrame, read_keys: KeyReader, num_kinds: int, weights: DataFrame, text: str
) -> DataFrame:
    """Sum the weights of each text's keys, using a materialized table of distinct ``key`` and ``weight``.

    The table is hash-partitioned into pages. Each chunk sends one batched lookup request to each page and receives
    one response, and a page serves its requests as a stream. Texts are shuffled once.

    Returns:
        ``row``, a struct of the input columns, and ``sums``: for each kind, the number of ``keys`` in the text,
        how many of them were ``found``, and their total ``weight``.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    total_bytes = (
        docs.agg(
            F.sum(zeroifnull(octet_length(text)).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    chunks = max(1, ceil(total_bytes / CHUNK_BYTES))
    pages = max(
        ceil(weights.count() / PAGE_KEYS), min(chunks, SHUFFLE_PARTITIONS.of(spark))
    )

    # Shuffle each text only once, inside its row. Only null or invalid UTF-8 texts need a sanitized copy.
    other_columns_json = to_json(col("row").withField(f"`{text}`", lit(None)))
    rows = docs.select(struct("*").alias("row"), col(text).alias("text")).select(
        "row",
        when(~is_valid_utf8("text").eqNullSafe(True), sanitize_text("text")).alias(
            "mended"
        ),
        pmod(xxhash64("text", other_columns_json), lit(chunks))
        .cast("int")
        .alias("chunk"),
    )
    chunked = rows.repartitionById(chunks, "chunk").groupBy("chunk")
    requests = chunked.applyInArrow(
        lambda chunk: _build_lookup_requests(read_keys, pages, text, chunk),
        _MESSAGE_SCHEMA,
    )
    page_weights = weights.select("key", "weight").mapInArrow(
        partial(_partition_weights, pages), _MESSAGE_SCHEMA
    )
    messages = (
        page_weights.union(requests)
        .repartitionById(pages, "page")
        .sortWithinPartitions("chunk")
    )
    responses = (
        messages.mapInArrow(
            with_partition_cleanup(_serve_lookup_requests), _MESSAGE_SCHEMA
        )
        .repartitionById(chunks, "chunk")
        .groupBy("chunk")
    )

    sums_type = DataType.fromDDL(
        "array<struct<keys: long, found: long, weight: double>>"
    )
    schema = StructType([rows.schema["row"]]).add("sums", sums_type)
    return chunked.cogroup(responses).applyInArrow(
        lambda chunk_rows, chunk_responses: _sum_chunk_weights(
            read_keys, num_kinds, text, chunk_rows, chunk_responses
        ),
        schema,
    )


def _count_partition_keys(
    read_keys: KeyReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_slice_counts() -> Iterator[KeyCounts]:
        for batch in batches:
            for is_counted in (True, False):
                texts = batch["text"].filter(pc.equal(batch["is_counted"], is_counted))
                yield from (
                    (keys, counts * is_counted)
                    for keys, counts in _count_slice_keys(read_keys, texts)
                )

    for keys, counts in _merge_counts(iter_slice_counts()):
        yield pa.record_batch({"key": keys, "count": counts})


def _count_slice_keys(read_keys: KeyReader, texts: pa.Array) -> Iterator[KeyCounts]:
    for text_slice in iter_bounded_slices(texts):
        for keys in read_keys(texts[text_slice]):
            yield np.unique(keys.values, return_counts=True)


def _merge_counts(partial_counts: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Merge partial counts by key, flushing the buffer whenever it reaches ``TALLY_KEYS`` keys."""
    keys = counts = np.empty(0, np.int64)
    for new_keys, new_counts in partial_counts:
        keys = np.concatenate((keys, new_keys))
        counts = np.concatenate((counts, new_counts))
        # A stable sort detects the two sorted runs and merges them in one pass.
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_runs(keys[order])
        keys = keys[order[starts]]
        counts = reduce_segments(np.add, counts[order], lengths_to_offsets(sizes))
        if len(keys) >= TALLY_KEYS:
            yield keys, counts
            keys = counts = np.empty(0, np.int64)
    yield keys, counts


def _get_chunk_texts(chunk: pa.Table, text: str) -> pa.Array:
    return pc.coalesce(
        chunk["mended"], pc.struct_field(chunk["row"], text)
    ).combine_chunks()


def _build_lookup_requests(
    read_keys: KeyReader, pages: int, text: str, chunk: pa.Table
) -> pa.Table:
    key_counts = _merge_counts(
        _count_slice_keys(read_keys, _get_chunk_texts(chunk, text))
    )
    requests = [
        _partition_by_page(pages, chunk["chunk"][0].as_py(), keys, None)
        for keys, _ in key_counts
    ]
    release_memory()
    return pa.Table.from_batches(requests)


def _partition_weights(
    pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _partition_by_page(
            pages, _NO_CHUNK, batch["key"].to_numpy(), batch["weight"].to_numpy()
        )


def _partition_by_page(
    pages: int, chunk: int, keys: np.ndarray, weights: np.ndarray | None
) -> pa.RecordBatch:
    page_ids = (mix64(keys.view(np.uint64)) % pages).astype(np.min_scalar_type(pages))
    order = np.argsort(page_ids, kind="stable")
    starts, sizes = find_runs(page_ids[order])
    offsets = lengths_to_offsets(sizes)
    columns = {
        "page": page_ids[order[starts]].astype(np.int32),
        "chunk": np.full(len(starts), chunk, np.int32),
        "keys": to_binary_array(keys[order], offsets),
        "weights": (
            pa.nulls(len(starts), pa.binary())
            if weights is None
            else to_binary_array(weights[order], offsets)
        ),
    }
    return pa.record_batch(columns)


def _build_weight_index(messages: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Return an index of the messages' keys, and their weights with a trailing zero for missing keys."""
    keys, weights = (
        flatten_strings(messages[name].combine_chunks())[0]
        for name in ("keys", "weights")
    )
    index = pd.Index(keys.view(np.int64))
    weights = weights.view(np.float64)
    if not index.is_unique:
        is_first = ~index.duplicated()
        index = index[is_first]
        weights = weights[is_first]
    return index, np.append(weights, 0.0)


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Respond to each request with its matching keys and weights. The page's weights must precede all requests."""
    weight_batches, index, weights = [], None, None
    for batch in batches:
        is_request = pc.not_equal(batch["chunk"], _NO_CHUNK)
        requests = batch.filter(is_request)
        if index is None:
            weight_batches.append(batch.filter(pc.invert(is_request)))
            if not len(requests):
                continue
            index, weights = _build_weight_index(pa.Table.from_batches(weight_batches))
        data, offsets = flatten_strings(requests["keys"])
        keys = data.view(np.int64)
        positions = index.get_indexer(keys)
        found = np.flatnonzero(positions >= 0)
        offsets = np.searchsorted(found, offsets // keys.itemsize)
        response_columns = to_binary_array(keys[found], offsets), to_binary_array(
            weights[positions[found]], offsets
        )
        yield pa.record_batch(
            [requests["page"], requests["chunk"], *response_columns], batch.schema.names
        )


def _sum_chunk_weights(
    read_keys: KeyReader,
    num_kinds: int,
    text: str,
    chunk: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    (index, weights), texts = _build_weight_index(responses), _get_chunk_texts(
        chunk, text
    )
    key_counts, found_counts, weight_sums = (
        np.zeros((len(texts), num_kinds), dtype)
        for dtype in (np.int64, np.int64, np.float64)
    )
    for text_slice in iter_bounded_slices(texts):
        for kind, keys, offsets in read_keys(texts[text_slice]):
            positions = index.get_indexer(keys)
            key_counts[text_slice, kind] += np.diff(offsets)
            found_counts[text_slice, kind] += np.diff(
                offsets - np.searchsorted(np.flatnonzero(positions < 0), offsets)
            )
            weight_sums[text_slice, kind] += reduce_segments(
                np.add, weights[positions], offsets
            )
    sums = pa.StructArray.from_arrays(
        [key_counts.ravel(), found_counts.ravel(), weight_sums.ravel()], _SUM_FIELDS
    )
    release_memory()
    return pa.table(
        {
            "row": chunk["row"],
            "sums": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * num_kinds, sums
            ),
        }
    )
