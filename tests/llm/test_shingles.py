"""Test that shingle sets are the same whether counts are shuffled directly to buckets or pre-aggregated by relays."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from doseledger.llm import shingles
from doseledger.sources.workspace import interim_tables, distribute_library
from tests.sessions import create_session

SHINGLE_SIZE = 5


def make_synthetic_texts() -> list[str | None]:
    """Generate texts with a common footer, adjacent and distant duplicates, near-duplicates and edge cases."""
    rng = random.Random(1)
    bodies = [
        " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 40)))
        for _ in range(40)
    ]
    with_footer = [f"{body} the same footer ends every single page" for body in bodies]
    unique_text = " ".join(f"only{i}" for i in range(300))
    return [
        *with_footer,
        *[with_footer[0]] * 25,
        *bodies[:20],
        None,
        "",
        " ",
        "two words",
        "two words",
        unique_text,
    ]


def plain_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {
        tuple(words[start : start + SHINGLE_SIZE])
        for start in range(max(len(words) - SHINGLE_SIZE, 0) + 1)
    } - {()}


def test_relayed_and_direct_shuffles_produce_same_shingle_sets(spark, monkeypatch):
    session = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8})
    texts = make_synthetic_texts()
    distribute_library(session)
    docs_df = session.createDataFrame(
        pa.table({"id": range(len(texts)), "text": texts})
    ).repartition(2, "id")
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 1000)

    def collect_shingle_sets(direct_buckets):
        monkeypatch.setattr(shingles, "DIRECT_BUCKETS", direct_buckets)
        with interim_tables(session) as store:
            return (
                shingles.build_shingle_sets(docs_df, SHINGLE_SIZE, Fraction(0), store)
                .toArrow()
                .sort_by("id")
                .to_pylist()
            )

    relayed_rows = collect_shingle_sets(1)
    expected_sets = list(map(plain_set, texts))
    counts = Counter(
        shingle for shingle_set in expected_sets for shingle in shingle_set
    )
    assert [(row["size"], len(row["shared"])) for row in relayed_rows] == [
        (len(shingle_set), sum(counts[shingle] > 1 for shingle in shingle_set))
        for shingle_set in expected_sets
    ]
    mean_log_counts = [
        sum(np.log(counts[shingle]) for shingle in shingle_set)
        / max(len(shingle_set), 1)
        for shingle_set in expected_sets
    ]
    assert [row["commonness"] for row in relayed_rows] == pytest.approx(
        mean_log_counts, abs=1e-5
    )
    assert relayed_rows == collect_shingle_sets(1000)


def test_relay_deduplicates_shared_shingle_and_responds_to_every_chunk():
    shared_shingle = 2**63
    last_chunk = (1 << 63 - shingles._HOLDER_BITS) - 1
    holders = {0: 0, 7: -30_000, last_chunk - 1: 29_999, last_chunk: -2}

    def make_count_batch(chunk):
        counts = shingles._records(
            shingles.TALLY,
            np.array([chunk, shared_shingle], np.uint64),
            [3, holders[chunk]],
        )
        return shingles._partition_by_bucket(shingles.TALLY, counts, 1, chunk)

    combined = shingles._combine_counts(
        pa.Table.from_batches(map(make_count_batch, holders)), buckets=2
    )
    assert shingles._decode_records(combined, shingles.RELAY_TALLY)[
        "shingle"
    ].tolist() == [*holders, shared_shingle]

    bucket_responses = pa.concat_tables(
        shingles._build_responses(combined.slice(i, 1)) for i in range(len(combined))
    )
    chunk_responses = shingles._fan_out_responses(bucket_responses)
    assert chunk_responses["chunk"].to_pylist() == list(holders)
    records = shingles._decode_records(chunk_responses, shingles.ANSWER)
    assert records.tolist() == [
        (shared_shingle, holder, 30_004) for holder in holders.values()
    ]


def test_relay_returns_no_responses_without_shared_shingles():
    counts = shingles._records(shingles.TALLY, np.array([1, 2], np.uint64), [0, 1])
    combined = shingles._combine_counts(
        pa.table(shingles._partition_by_bucket(shingles.TALLY, counts, 1, 0)), buckets=1
    )
    bucket_responses = pa.concat_tables(
        shingles._build_responses(combined.slice(i, 1)) for i in range(len(combined))
    )
    assert len(shingles._fan_out_responses(bucket_responses)) == 0
