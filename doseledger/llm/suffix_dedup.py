"""Deduplicate exact substrings across documents using a distributed merge sort of suffixes.

Each task sorts the suffixes of its own texts and shuffles them as front-coded runs. Receiving tasks merge the runs
with loser trees, which also yields the longest common prefix (LCP) of adjacent suffixes, used to detect duplicates.
This follows Bingmann, Sanders and Schimek, "Communication-efficient string sorting". Only suffixes with the same
leading bytes can match, so the suffix array is hash-partitioned on those bytes and needs no splitters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from doseledger.llm.arrays import (
    to_binary_array,
    find_runs,
    flatten_strings,
    lengths_to_offsets,
)
from doseledger.llm.loser_trees import (
    as_byte_strings,
    common_prefix_lengths,
    merge_runs,
)
from doseledger.llm.runtime import (
    with_group_cleanup,
    with_partition_cleanup,
    sanitize_text,
)
from doseledger.llm.suffix_matches import (
    MATCH_DTYPE,
    deduplicate_suffixes,
    merge_covered_spans,
    find_shared_windows,
)
from doseledger.llm.suffixes import (
    SEED_BYTES,
    SEED_SLOTS,
    Suffixes,
    TextBatch,
    build_anchored_suffixes,
    decode_runs,
    front_encode,
)
from doseledger.sources.workspace import distribute_library, stored

MAX_WINDOW = 1000

# Number of windows per anchor-selection block, small enough to fit in the CPU cache.
WINDOWS_PER_BLOCK = 1 << 16

# A seed is hot if it accounts for this fraction of a task's suffixes. The sampling rate is chosen so that such a
# seed appears about SAMPLES_PER_HOT_SEED times in the sample.
HOT_SEED_FRACTION = 0.25
SAMPLES_PER_HOT_SEED = 16

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"group": pa.int64(), "run": pa.binary(), "findings": pa.binary()}
)
_MESSAGE_SCHEMA = "group long, run binary, findings binary"
_MATCH_SCHEMA = "doc long, variant long, start int, count int, source int"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeats(
    docs: DataFrame,
    window: int = 50,
    text: str = "text",
    doc_id: str = "doc_id",
    task_suffixes: int = 300_000,
    fan_out: int = 256,
) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges covered by ``window``-byte substrings also found under a smaller id.

    Matching compares bytes, not hashes. Matches never span document boundaries and are evaluated against the
    original input, so the first document containing a passage keeps it. Null texts and texts shorter than a window
    have no repeats. Rows with the same id are not deduplicated against each other, and null ids sort last. Empty
    input returns no rows. A very long text is read in full by one task, which sorts its suffixes in batches as usual.

    Exact copies of a passage are deduplicated during the local sort, so each run carries one suffix regardless of
    the number of copies. Hot seeds, which occur in many different contexts, are detected by sampling and their
    windows are spread across all tasks. The sample only affects partitioning, not the result.

    Args:
        task_suffixes: approximate number of suffixes a task sorts or merges at once, which bounds its memory use.
        fan_out: maximum number of runs a sorted batch is split into. A corpus that needs more merge tasks than
            this is shuffled in multiple levels to keep the runs long.
    """
    if not SEED_BYTES <= window <= MAX_WINDOW or fan_out < 2:
        raise ValueError(
            f"The window must be from {SEED_BYTES} to {MAX_WINDOW} bytes, and the fan-out at least 2."
        )
    distribute_library(docs.sparkSession)
    doc = coalesce(col(doc_id).cast("long"), lit(np.iinfo(np.int64).max)).alias("doc")
    stats_by_id = docs.groupBy(doc).agg(
        count("*").alias("rows"), F.sum(octet_length(text)).alias("bytes")
    )
    max_rows_per_id, total_bytes = stats_by_id.agg(
        F.max("rows"), F.sum("bytes")
    ).first()
    # Distinguish texts with the same id by their hash. If ids are unique, use zero, which is free to shuffle.
    variant = (
        xxhash64(sanitize_text(text))
        if (max_rows_per_id or 0) > 1
        else lit(0).cast("long")
    ).alias("variant")
    texts = docs.select(doc, variant, sanitize_text(text).alias("text"))

    expected_suffixes = (total_bytes or 0) * 2 / (window - SEED_BYTES + 2)
    merge_sort = MergeSort.sized(
        window, task_suffixes, ceil(expected_suffixes / task_suffixes), fan_out
    )
    matches = stored(merge_sort.findings(texts))
    matches_by_text = matches.groupBy("doc", "variant").agg(
        collect_list(struct("start", "count", "source")).alias("all")
    )
    spans = matches_by_text.select(
        "doc", "variant", _matches_to_spans(window, col("all")).alias("repeats")
    )
    keyed_docs = docs.drop("repeats").select(doc, variant, struct("*").alias("row"))
    repeats = coalesce("repeats", array().cast(_SPANS_TYPE)).alias("repeats")
    return keyed_docs.join(spans, ["doc", "variant"], "left").select("row.*", repeats)


def count_repeated_bytes(repeats: Column | str = "repeats") -> Column:
    """Return the number of bytes covered by the ranges from ``find_repeats``."""
    return aggregate(
        repeats,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_repeated_bytes(
    text: Column | str, repeats: Column | str = "repeats"
) -> Column:
    """Return the UTF-8 bytes outside the ranges from ``find_repeats``. A range may split a multi-byte character."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_unrepeated_parts(texts, spans)), pa.binary()
        )

    return remove_spans(sanitize_text(text), repeats)


def remove_repeated_text(
    text: Column | str, repeats: Column | str = "repeats"
) -> Column:
    """Return the text outside the ranges from ``find_repeats``. Partially covered characters are also removed."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        deduplicated = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_unrepeated_parts(texts, spans)
        )
        return pa.array(deduplicated, pa.string())

    return remove_spans(sanitize_text(text), repeats)


@dataclass(frozen=True)
class MergeSort:
    """Multi-level merge sort whose shuffle at level n (1-based) partitions suffixes into ``branching ** n`` buckets.

    Before the last level, a bucket is too large for one task, so senders spread it across several groups.
    """

    window: int
    task_suffixes: int
    levels: int
    branching: int

    @classmethod
    def sized(
        cls, window: int, task_suffixes: int, num_groups: int, fan_out: int
    ) -> "MergeSort":
        levels = 1
        while fan_out**levels < num_groups:
            levels += 1
        return cls(
            window, task_suffixes, levels, max(1, ceil(num_groups ** (1 / levels)))
        )

    def findings(self, texts: DataFrame) -> DataFrame:
        hot_slots = texts.sparkSession.sparkContext.broadcast(self.crowded_slots(texts))
        # Sort so that a retried task builds the same batches regardless of input row order.
        sorted_texts = texts.sortWithinPartitions("doc", "variant")
        messages = sorted_texts.mapInArrow(
            with_partition_cleanup(partial(self._sort, hot_slots)), _MESSAGE_SCHEMA
        )
        for level in range(1, self.levels):
            messages = self._pass_on(messages, level)
        return messages.groupBy("group").applyInArrow(
            with_group_cleanup(self._conclude), _MATCH_SCHEMA
        )

    def crowded_slots(self, texts: DataFrame) -> np.ndarray:
        def extract_seed_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in self._batches_of_suffixes(batches, np.empty(0, np.int64)):
                rows = to_binary_array(
                    as_byte_strings(suffixes.rows), np.arange(len(suffixes.rows) + 1)
                )
                yield pa.record_batch(
                    {"slot": suffixes.hashes() % SEED_SLOTS, "row": rows}
                )

        sample_modulus = max(
            1, int(self.task_suffixes * HOT_SEED_FRACTION / SAMPLES_PER_HOT_SEED)
        )
        sampled = texts.filter(
            xxhash64("doc", "variant") % sample_modulus == 0
        ).mapInArrow(extract_seed_slots, "slot long, row binary")
        counts = sampled.distinct().groupBy("slot").count()
        return np.sort(
            counts.filter(col("count") >= SAMPLES_PER_HOT_SEED)
            .toArrow()["slot"]
            .to_numpy()
        )

    def _batches_of_suffixes(
        self, batches: Iterator[pa.RecordBatch], hot_slots: np.ndarray
    ) -> Iterator[Suffixes]:
        buffer: list[Suffixes] = []

        def flush_buffer() -> Suffixes:
            combined = Suffixes(*map(np.concatenate, zip(*buffer)))
            buffer.clear()
            return combined

        block_size = min(WINDOWS_PER_BLOCK, SEED_BYTES * self.task_suffixes)
        for batch in batches:
            texts = TextBatch(
                *flatten_strings(batch["text"]),
                batch["doc"].to_numpy(),
                batch["variant"].to_numpy(),
            )
            for start in range(0, len(texts.data), block_size):
                suffixes = build_anchored_suffixes(
                    texts,
                    start,
                    min(start + block_size, len(texts.data)),
                    self.window,
                    hot_slots,
                )
                if len(suffixes.rows):
                    buffer.append(suffixes)
                if sum(len(buffered.rows) for buffered in buffer) >= self.task_suffixes:
                    yield flush_buffer()
        if buffer:
            yield flush_buffer()

    def _sort(
        self, hot_slots: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Give each partition a widely spaced range of sender ids so that tasks favour different groups.
        first_sender_id = TaskContext.get().partitionId() * 1_000_003
        for sender_id, suffixes in enumerate(
            self._batches_of_suffixes(batches, hot_slots.value), first_sender_id
        ):
            order = np.argsort(as_byte_strings(suffixes.rows))
            order, _, matches = deduplicate_suffixes(
                suffixes,
                order,
                common_prefix_lengths(suffixes.rows.take(order, axis=0)),
            )
            yield self._parcels(suffixes, order, matches, 1, sender_id)

    def _pass_on(self, messages: DataFrame, level: int) -> DataFrame:
        def merge_and_repartition(group: pa.Table) -> pa.Table:
            suffixes, order, _, matches = self._merge(group)
            sender_id = group["group"][0].as_py() // self.branching**level
            return pa.table(
                self._parcels(suffixes, order, matches, level + 1, sender_id)
            )

        return messages.groupBy("group").applyInArrow(
            with_group_cleanup(merge_and_repartition), _MESSAGE_SCHEMA
        )

    def _conclude(self, group: pa.Table) -> pa.Table:
        suffixes, order, lcp, matches = self._merge(group)
        matches = np.concatenate((matches, find_shared_windows(suffixes, order, lcp)))
        doc_order = np.argsort(matches["doc"])
        return pa.table({name: matches[name][doc_order] for name in MATCH_DTYPE.names})

    def _merge(
        self, group: pa.Table
    ) -> tuple[Suffixes, np.ndarray, np.ndarray, np.ndarray]:
        suffixes, lcp, offsets = decode_runs(
            [run.as_buffer() for run in group["run"]], self.window
        )
        order, lcp, matches = deduplicate_suffixes(
            suffixes, *merge_runs(suffixes.rows, lcp, offsets)
        )
        upstream_matches = np.frombuffer(
            b"".join(group["findings"].to_pylist()), MATCH_DTYPE
        )
        return suffixes, order, lcp, np.concatenate((upstream_matches, matches))

    def _parcels(
        self,
        suffixes: Suffixes,
        order: np.ndarray,
        matches: np.ndarray,
        level: int,
        sender_id: int,
    ) -> pa.RecordBatch:
        """Build one shuffle message per bucket, holding its sorted run and an equal share of the matches so far."""
        num_buckets = self.branching**level
        groups_per_bucket = self.branching ** (self.levels - level)
        bucket_ids = suffixes.hashes()[order] % num_buckets
        bucket_order = np.argsort(bucket_ids, kind="stable")
        starts, _ = find_runs(bucket_ids[bucket_order])
        runs = map(suffixes.take, np.split(order[bucket_order], starts[1:]))
        columns = [
            bucket_ids[bucket_order[starts]]
            + num_buckets * (sender_id % groups_per_bucket),
            [front_encode(run, common_prefix_lengths(run.rows)) for run in runs],
            [chunk.tobytes() for chunk in np.array_split(matches, len(starts))],
        ]
        return pa.record_batch(columns, _MESSAGE_ARROW_SCHEMA)


def _matches_to_spans(window: int, matches: Column) -> Column:
    @arrow_udf(_SPANS_TYPE)
    def compute_spans(match_lists: pa.Array) -> pa.Array:
        columns = np.array(
            [field.to_numpy() for field in match_lists.flatten().flatten()]
        )
        offsets = lengths_to_offsets(match_lists.value_lengths().to_numpy())
        spans_by_text = [
            merge_covered_spans(*columns[:, start:end], window)
            for start, end in zip(offsets, offsets[1:])
        ]
        starts, ends = np.concatenate([np.empty((0, 2), np.int64), *spans_by_text]).T
        span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(spans) for spans in spans_by_text]), span_structs
        )

    return compute_spans(matches)


def _iter_unrepeated_parts(texts: pa.Array, repeats: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.cast(pa.large_binary()), repeats.to_pylist()):
        data = text.as_py()
        starts, ends = [0, *(span["end"] for span in spans)], [
            *(span["start"] for span in spans),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(starts, ends)]
