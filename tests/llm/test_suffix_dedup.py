import random
import re
from collections import Counter
from hashlib import sha256
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from doseledger.llm.arrays import lengths_to_offsets
from doseledger.llm.loser_trees import (
    as_byte_strings,
    common_prefix_lengths,
    merge_runs,
)
from doseledger.llm.queries import repeated_passages
from doseledger.llm.suffix_dedup import (
    MergeSort,
    find_repeats,
    remove_repeated_bytes,
    remove_repeated_text,
)
from doseledger.llm.suffixes import (
    TextBatch,
    build_anchored_suffixes,
    decode_runs,
    front_encode,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    generate_prose,
    read_sample_rows,
    collect_sorted,
)


def brute_force_repeated_spans(docs, window):
    """Yield the repeated byte spans of each document by indexing every sliding window."""
    ranked_docs = [
        (inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs, reverse=True):
        min_rank_by_window.update(
            (data[start : start + window], rank)
            for start in range(len(data) - window + 1)
        )
    for rank, data in ranked_docs:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                repeat_mask[start : start + window] = b"x" * window
        yield tuple(match.span() for match in re.finditer(b"x+", repeat_mask))


def assert_matches_brute_force(spark, docs, window=50, **settings):
    conflicting_df = make_docs_df(spark, docs).withColumns(
        {name: lit(name) for name in ("doc", "variant", "row", "repeats")}
    )
    rows = find_repeats(conflicting_df, window, **settings).collect()
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.repeats))) for row in rows
    )
    assert actual == Counter(
        (*doc, spans)
        for doc, spans in zip(docs, brute_force_repeated_spans(docs, window))
    )
    assert all(row[2:5] == ("doc", "variant", "row") for row in rows)


def make_overlapping_texts(seed, count):
    """Build texts from roughly window-sized slices of one source, so that matches end at arbitrary offsets."""
    rng = random.Random(seed)
    source = generate_prose(seed, 1500) + "ab" * 90 + "-" * 150
    starts_per_text = [
        rng.choices(range(len(source)), k=rng.randrange(9)) for _ in range(count)
    ]
    texts = [
        "".join(source[start : start + rng.randint(20, 110)] for start in starts)
        for starts in starts_per_text
    ]
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize(
    "sizes", [[1], [700], [1, 1, 1], [900, 3, 1200, 40, 1], [60] * 33]
)
def test_loser_tree_merge_returns_sorted_order_and_common_prefix_lengths(sizes):
    rng = np.random.default_rng(len(sizes))
    runs = [rng.choice(np.array([0, 1, 200], np.uint8), (size, 7)) for size in sizes]
    rows = np.concatenate([run[np.argsort(as_byte_strings(run))] for run in runs])
    order, prefix_lengths = merge_runs(
        rows, common_prefix_lengths(rows), lengths_to_offsets(sizes)
    )
    assert sorted(order) == list(range(len(rows)))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert prefix_lengths.tolist() == common_prefix_lengths(rows[order]).tolist()


def test_front_coding_round_trip():
    data = np.frombuffer(
        "".join(text for _, text in make_overlapping_texts(0, 60)).encode(), np.uint8
    )
    batch = TextBatch(
        data, np.array([0, 500, len(data)]), np.array([7, -(2**40)]), np.array([0, 5])
    )
    suffixes = build_anchored_suffixes(batch, 0, len(data), 50, np.empty(0, int))
    assert len(suffixes.rows) < len(data) / 10
    runs = [
        suffixes.take(np.argsort(as_byte_strings(suffixes.rows))[parity::2])
        for parity in (0, 1)
    ]
    decoded, _, offsets = decode_runs(
        [front_encode(run, common_prefix_lengths(run.rows)) for run in runs], 50
    )
    for run, start, end in zip(runs, offsets, offsets[1:]):
        assert np.array_equal(decoded.rows[start:end], run.rows) and np.array_equal(
            decoded.facts[start:end], run.facts
        )


def test_matches_require_full_window_and_do_not_cross_documents(spark):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    docs = [
        (5, letters),
        (6, f"<{letters[:50]}>"),
        (7, f"({letters[:49]}"),
        (8, letters[49:]),
        (9, letters),
    ]
    deduplicated_df = find_repeats(make_docs_df(spark, docs)).select(
        "doc_id", remove_repeated_text("text")
    )
    assert collect_sorted(deduplicated_df) == [
        docs[0],
        (6, "<>"),
        docs[2],
        docs[3],
        (9, ""),
    ]


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (50, {}),
        (16, {}),
        (50, {"task_suffixes": 200}),
        (33, {"task_suffixes": 300, "fan_out": 3}),
    ],
)
def test_finds_partial_overlaps_at_any_merge_depth(spark, window, settings):
    assert_matches_brute_force(
        spark, make_overlapping_texts(window, 250), window, **settings
    )


def test_handles_edge_case_rows(spark):
    passage = generate_prose(1, 30)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (None, passage),
        (50, passage * 3),
        (50, passage * 3),
    ]
    docs += [
        (50, "=" * 60 + passage),
        (51, "\x00" * 70),
        (52, "\x00" * 55),
        (49, passage[:90]),
    ]
    assert_matches_brute_force(spark, docs)
    assert_matches_brute_force(spark, docs, task_suffixes=400, fan_out=3)
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "short")])


def test_handles_very_long_text(spark):
    assert_matches_brute_force(
        spark,
        [
            (1, generate_long_text(9000)[5000:]),
            (2, generate_long_text(1_000_000)),
            (3, generate_long_text(300)),
        ],
    )


def test_frequent_passage_triggers_skew_handling_and_is_still_found(spark):
    docs = [
        (
            n,
            f"{generate_prose(n, 6)} {generate_prose(-1, 10 + n % 3)} {generate_prose(n + 999, 6)}",
        )
        for n in range(300)
    ]
    texts_df = make_docs_df(spark, docs).select(
        col("doc_id").alias("doc"), lit(0).alias("variant"), "text"
    )
    assert_matches_brute_force(spark, docs, task_suffixes=256)
    assert len(MergeSort(50, 256, 1, 4).crowded_slots(texts_df)) > 0


def test_handles_span_ending_inside_multibyte_character(spark):
    passage = "0123456789" * 5
    repeats_df = find_repeats(
        make_docs_df(spark, [(1, f"{passage}é"), (2, f"x{passage}èy")])
    ).filter("doc_id = 2")
    assert tuple(
        repeats_df.select(
            remove_repeated_bytes("text"), remove_repeated_text("text")
        ).first()
    ) == (b"x\xa8y", "xy")


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)]
    expected = []
    for (doc_id, text), spans in zip(docs, brute_force_repeated_spans(docs, 50)):
        deduplicated = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted(repeated_passages(spark, sample_dir)) == sorted(expected)
