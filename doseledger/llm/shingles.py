"""Build each document's set of word shingles, keeping only those shared with another document, rarest first.

Nearly every shingle occurs once, so counting them as rows would cost far more than their eight bytes each.
Instead, each chunk of documents pre-aggregates its shingles and sends one packed binary message (a parcel) to each
hash bucket's counting task. A message lists each shingle once, and the response covers only the shared shingles.

The numbers of chunks and buckets both grow with the corpus, so messages would shrink to single shingles. Large
corpora therefore use two-level aggregation through relays. Each relay combines the counts from a group of chunks for
a region (a range of buckets) and acts as their proxy. This limits fan-out to about the square root of the task count.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from doseledger.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    find_runs,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
)
from doseledger.llm.runtime import (
    with_group_cleanup,
    with_partition_cleanup,
    sanitize_text,
)
from doseledger.sources.workspace import Store

# Bytes of text per bucket, which is about a million shingles.
BUCKET_BYTES = 6 << 20

# Maximum number of buckets a chunk sends to without relays. At this limit, a message holds about 20 shingles.
DIRECT_BUCKETS = 32_768

# Message record types. In a TALLY (partial count), ``holder`` is the index of the chunk row containing the shingle,
# or the negated row count if there are several. Those rows are then listed as postings, keyed to the chunk itself.
# Relay records are the same, except that ``holder`` packs the chunk id above the chunk-level ``holder`` value.
DOCUMENT, POSTING, TALLY, ANSWER, RELAY_POSTING, RELAY_TALLY, RELAY_ANSWER = range(7)
RECORD_DTYPES = {
    DOCUMENT: np.dtype([("id", "<i8"), ("has_id", "?"), ("size", "<i8")]),
    POSTING: np.dtype([("shingle", "<u8"), ("holder", "<i2")]),
    TALLY: np.dtype([("shingle", "<u8"), ("holder", "<i2")]),
    ANSWER: np.dtype([("shingle", "<u8"), ("holder", "<i2"), ("documents", "<f4")]),
    RELAY_POSTING: np.dtype([("shingle", "<u8"), ("holder", "<i8")]),
    RELAY_TALLY: np.dtype([("shingle", "<u8"), ("holder", "<i8")]),
    RELAY_ANSWER: np.dtype(
        [("shingle", "<u8"), ("holder", "<i8"), ("documents", "<f4")]
    ),
}

# Bit widths of ``holder`` within a chunk and of a chunk within its partition. A long has 24 left for the partition id.
_HOLDER_BITS, _CHUNK_BITS = 16, 23

_MESSAGE_SCHEMA = "bucket long, chunk long, kind long, records binary"
_SET_SCHEMA = "id long, size long, shared array<long>, digest binary, commonness double"


def build_shingle_sets(
    texts: DataFrame, words: int, least_shared: Fraction, store: Store
) -> DataFrame:
    """Build the shingle set for each row of ``id`` and ``text``. Shingles are identified by 64-bit hashes.

    Returns:
        ``id`` and ``size``. If the row has an id and at least ``least_shared`` of its set occurs in other rows, also
        ``shared``: those shingles, in a global order of ascending document frequency; ``digest``, which is
        identical for identical sets; and ``commonness``, the mean log document frequency of its shingles.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    # Sort so that a retried task builds the same chunks regardless of input row order.
    sorted_df = texts.select(
        "id", sanitize_text("text").alias("text")
    ).sortWithinPartitions("id", "text")
    buckets = ceil(total_bytes / BUCKET_BYTES)
    regions = buckets if buckets <= DIRECT_BUCKETS else isqrt(buckets)
    messages_df = sorted_df.mapInArrow(
        with_partition_cleanup(partial(_emit_shingle_counts, words, regions)),
        _MESSAGE_SCHEMA,
    )
    responses_df = (
        store(_apply_by_key(messages_df, "bucket", _build_responses))
        if regions == buckets
        else _aggregate_via_relays(messages_df, regions, buckets, store)
    )
    assemble = with_group_cleanup(partial(_assemble_sets, least_shared=least_shared))
    return store(responses_df.groupBy("chunk").applyInArrow(assemble, _SET_SCHEMA))


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, text index) pairs as two parallel arrays."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    dict_encoded = tokens.dictionary_encode()
    unique_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_tokens), np.uint64)[
        dict_encoded.indices.to_numpy()[is_word]
    ]
    word_counts = np.bincount(
        token_lists.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )

    # Zero-pad texts shorter than the shingle size so that each yields exactly one shingle.
    lengths = np.where(word_counts > 0, np.maximum(word_counts, words), 0)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        shingles = mix64(shingles + padded[offset:][: len(shingles)])
    counts = np.maximum(lengths - words + 1, 0)
    shingles = shingles[expand_ranges(starts[:-1], counts)]
    row_indices = segment_ids(counts)
    order = np.argsort(shingles, kind="stable")
    distinct = order[find_runs(shingles[order], row_indices[order])[0]]
    return shingles[distinct], row_indices[distinct]


def _apply_by_key(
    parcels: DataFrame, key_col: str, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return parcels.groupBy(key_col).applyInArrow(
        with_group_cleanup(func), _MESSAGE_SCHEMA
    )


def _aggregate_via_relays(
    messages_df: DataFrame, regions: int, buckets: int, store: Store
) -> DataFrame:
    """Route region-keyed counts to their buckets and return the responses. A relay gets as much data as a bucket."""
    chunk_group = pmod(xxhash64("chunk"), lit(ceil(buckets / regions)))
    relay_id = col("bucket") + when(
        col("kind") == TALLY, chunk_group * regions
    ).otherwise(0)
    combined_df = _apply_by_key(
        messages_df.withColumn("bucket", relay_id),
        "bucket",
        partial(_combine_counts, buckets=buckets),
    )
    responses_df = store(_apply_by_key(combined_df, "bucket", _build_responses))
    is_for_relay = col("kind") >= RELAY_POSTING
    return _apply_by_key(
        responses_df.filter(is_for_relay), "chunk", _fan_out_responses
    ).union(responses_df.filter(~is_for_relay))


def _emit_shingle_counts(
    words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(batch["text"])
    )
    for chunk, docs in enumerate(
        chunks, TaskContext.get().partitionId() << _CHUNK_BITS
    ):
        shingles, row_indices = hash_shingles(docs["text"], words)
        starts, counts = find_runs(shingles)
        partial_counts = _records(
            TALLY, shingles[starts], np.where(counts == 1, row_indices[starts], -counts)
        )
        yield _partition_by_bucket(TALLY, partial_counts, buckets, chunk)

        is_shared = np.repeat(counts > 1, counts)
        postings = _records(POSTING, shingles[is_shared], row_indices[is_shared])
        set_sizes = np.bincount(row_indices, minlength=len(docs))
        doc_records = _records(
            DOCUMENT, docs["id"].fill_null(0), docs["id"].is_valid(), set_sizes
        )
        for kind, records in ((POSTING, postings), (DOCUMENT, doc_records)):
            yield _parcels(kind, records, [len(records)], -1 - chunk, chunk)


def _combine_counts(parcels: pa.Table, buckets: int) -> pa.Table:
    """Combine a chunk group's partial counts, so a shingle found in every chunk reaches its bucket once per group."""
    relay_id = parcels["bucket"][0].as_py()
    if relay_id < 0:
        return parcels
    data, offsets = flatten_strings(parcels["records"].combine_chunks())
    partial_counts = data.view(RECORD_DTYPES[TALLY])
    chunk_ids = np.repeat(
        parcels["chunk"].to_numpy(), np.diff(offsets) // partial_counts.itemsize
    )
    order = np.argsort(partial_counts["shingle"])
    shingles = partial_counts["shingle"][order]
    local_refs = partial_counts["holder"][order]
    global_refs = chunk_ids[order] << _HOLDER_BITS | local_refs.view(np.uint16)

    starts, sizes = find_runs(shingles)
    counts = np.add.reduceat(np.maximum(-local_refs, 1), starts, dtype=np.int64)
    combined_counts = _records(
        RELAY_TALLY,
        shingles[starts],
        np.where(counts == 1, global_refs[starts], -counts),
    )
    is_shared = np.repeat(counts > 1, sizes)
    postings = _records(RELAY_POSTING, shingles[is_shared], global_refs[is_shared])
    postings_batch = _parcels(
        RELAY_POSTING, postings, [len(postings)], -1 - relay_id, relay_id
    )
    return pa.Table.from_batches(
        [
            _partition_by_bucket(RELAY_TALLY, combined_counts, buckets, relay_id),
            postings_batch,
        ]
    )


def _build_responses(parcels: pa.Table) -> pa.Table:
    bucket = parcels["bucket"][0].as_py()
    kind = parcels["kind"][0].as_py()
    if bucket < 0:
        return parcels
    data, offsets = flatten_strings(parcels["records"].combine_chunks())
    partial_counts = data.view(RECORD_DTYPES[kind])
    response_kind = ANSWER if kind == TALLY else RELAY_ANSWER
    _, shingle_indices = np.unique(partial_counts["shingle"], return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, np.maximum(-partial_counts["holder"], 1))[
        shingle_indices
    ]
    shared = np.flatnonzero(doc_freqs > 1)
    responses = _records(
        response_kind,
        partial_counts["shingle"][shared],
        partial_counts["holder"][shared],
        doc_freqs[shared],
    )
    sizes = np.diff(np.searchsorted(shared, offsets // partial_counts.itemsize))
    return pa.table(
        _parcels(
            response_kind,
            responses,
            sizes[sizes > 0],
            bucket,
            parcels["chunk"].to_numpy()[sizes > 0],
        )
    )


def _fan_out_responses(parcels: pa.Table) -> pa.Table:
    """Convert a relay's responses into the ones its chunks would have received directly from the buckets."""
    expanded = _expand_responses(parcels, RELAY_POSTING, RELAY_ANSWER)
    expanded = expanded[np.argsort(expanded["holder"])]
    chunk_ids = expanded["holder"] >> _HOLDER_BITS
    starts, sizes = find_runs(chunk_ids)
    responses = _records(
        ANSWER,
        expanded["shingle"],
        expanded["holder"].astype(np.int16),
        expanded["documents"],
    )
    return pa.table(
        _parcels(
            ANSWER, responses, sizes, parcels["chunk"][0].as_py(), chunk_ids[starts]
        )
    )


def _expand_responses(
    parcels: pa.Table, posting_kind: int, response_kind: int
) -> np.ndarray:
    """Return the responses, expanding each one that covers multiple rows into one record per posting."""
    postings = _decode_records(parcels, posting_kind)
    responses = _decode_records(parcels, response_kind)
    multi_row = responses[responses["holder"] < 0]
    multi_row = multi_row[np.argsort(multi_row["shingle"])]
    doc_freqs = multi_row["documents"][
        np.searchsorted(multi_row["shingle"], postings["shingle"])
    ]
    expanded = _records(
        response_kind, postings["shingle"], postings["holder"], doc_freqs
    )
    return np.concatenate((responses[responses["holder"] >= 0], expanded))


def _assemble_sets(parcels: pa.Table, least_shared: Fraction) -> pa.Table:
    docs = _decode_records(parcels, DOCUMENT)
    shared = _expand_responses(parcels, POSTING, ANSWER)
    counts = np.bincount(shared["holder"], minlength=len(docs))
    sizes = docs["size"].copy()
    is_candidate = (
        docs["has_id"]
        & (counts > 0)
        & (counts * least_shared.denominator >= sizes * least_shared.numerator)
    )
    shared = shared[is_candidate[shared["holder"]]]
    shared = shared[
        np.lexsort((shared["shingle"], shared["documents"], shared["holder"]))
    ]
    shingles = shared["shingle"].astype(np.int64)
    offsets = lengths_to_offsets(counts * is_candidate)
    digests: list[bytes | None] = [None] * len(docs)
    for row in np.flatnonzero(is_candidate):
        # A set with unshared shingles cannot equal another set, so salt its digest with the document record.
        salt = docs[row].tobytes() if counts[row] < sizes[row] else b""
        digests[row] = xxh3_128_digest(
            shingles[offsets[row] : offsets[row + 1]].tobytes() + salt
        )
    columns = {
        "id": pa.array(docs["id"].copy(), mask=~docs["has_id"]),
        "size": sizes,
        "shared": pa.ListArray.from_arrays(offsets, shingles),
        "digest": pa.array(digests, pa.binary()),
        "commonness": np.bincount(
            shared["holder"], np.log(shared["documents"]), len(docs)
        )
        / np.maximum(sizes, 1),
    }
    return pa.table(columns)


def _records(kind: int, *columns: np.ndarray | pa.Array) -> np.ndarray:
    records = np.empty(len(columns[0]), RECORD_DTYPES[kind])
    for name, column in zip(records.dtype.names, columns):
        records[name] = column
    return records


def _partition_by_bucket(
    kind: int, partial_counts: np.ndarray, buckets: int, sender_id: int
) -> pa.RecordBatch:
    """Split sorted counts into one message per bucket. Buckets are equal hash ranges, so a region is a run of them."""
    bucket = ((partial_counts["shingle"] >> 32) * buckets >> 32).astype(np.int64)
    starts, sizes = find_runs(bucket)
    return _parcels(kind, partial_counts, sizes, bucket[starts], sender_id)


def _parcels(
    kind: int,
    records: np.ndarray,
    sizes: np.ndarray | list[int],
    bucket: np.ndarray | int,
    chunk: np.ndarray | int,
) -> pa.RecordBatch:
    header_cols = [
        np.full(len(sizes), value, np.int64) for value in (bucket, chunk, kind)
    ]
    return pa.record_batch(
        [*header_cols, to_binary_array(records, lengths_to_offsets(sizes))],
        ["bucket", "chunk", "kind", "records"],
    )


def _decode_records(parcels: pa.Table, kind: int) -> np.ndarray:
    data, _ = flatten_strings(
        parcels["records"].filter(pc.equal(parcels["kind"], kind)).combine_chunks()
    )
    return data.view(RECORD_DTYPES[kind])
