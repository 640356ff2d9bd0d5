import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from doseledger.llm.queries import document_shards
from doseledger.llm.sharding import interleave_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    get_executed_plan,
    read_sample_rows,
    collect_sorted,
)
from tests.sessions import create_session


def make_mixed_source_docs(spark, num_rows=6000):
    source = expr(
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 3 = 0 THEN 'books' WHEN id % 5 = 0 THEN 'code' END"
    )
    return spark.range(num_rows).select(
        col("id").alias("doc_id"), source.alias("source")
    )


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_every_shard_matches_source_distribution(spark):
    rows = interleave_shards(make_mixed_source_docs(spark), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(shard_source_counts[shard, source] - total / 7) < 2
            for shard in range(7)
        )


def test_order_matches_reference_fractional_ranks(spark):
    def hash_to_uniform(hash_value):
        return (hash_value % 2**64 >> 11) / 2**53

    seed = lit(5)
    docs_df = make_mixed_source_docs(spark, 1003)
    hashes = docs_df.select(
        "*", xxhash64(seed, "doc_id"), xxhash64(seed, "source")
    ).collect()
    fractional_ranks = []
    for source in {row.source for row in hashes}:
        source_docs = sorted(
            (hash_to_uniform(doc_hash), hash_to_uniform(source_hash), doc_id)
            for doc_id, doc_source, doc_hash, source_hash in hashes
            if doc_source == source
        )
        fractional_ranks += [
            ((rank + offset) / len(source_docs), doc_id)
            for rank, (_, offset, doc_id) in enumerate(source_docs)
        ]
    expected = [
        (doc_id, pos * 7 // len(fractional_ranks))
        for pos, (_, doc_id) in enumerate(sorted(fractional_ranks))
    ]
    rows = sorted(
        interleave_shards(docs_df, 7, seed=5).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [(row.doc_id, row.shard) for row in rows] == expected


def test_computes_size_and_checksum_for_null_empty_and_long_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(3_000_000)]
    make_docs_df(spark, enumerate(texts)).withColumn(
        "source", lit("web")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert [
        row[:3] for row in collect_sorted(document_shards(spark, str(tmp_path)))
    ] == expected


def test_order_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_sorted(interleave_shards(make_mixed_source_docs(spark, 500), 4))
    repartitioned_df = make_mixed_source_docs(
        create_session(spark, {"spark.sql.shuffle.partitions": 3}), 500
    ).repartition(5)
    assert collect_sorted(interleave_shards(repartitioned_df, 4)) == baseline
    assert (
        collect_sorted(interleave_shards(make_mixed_source_docs(spark, 500), 4, seed=1))
        != baseline
    )
    assert len({shard for _, _, shard, _ in baseline[:30]}) == 4


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    input_rows = [(1, "a", 9, 9, "x")] * 3 + [
        (None, None, None, 9, "y"),
        (None, None, 1, 9, "z"),
        (1, "b", 2, 9, None),
    ]
    docs_df = spark.createDataFrame(
        input_rows,
        "doc_id long, source string, rank int, shard int, `row.slice` string",
    )
    rows = interleave_shards(docs_df, 40).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert Counter(row[:4] for row in rows) == Counter(
        (*row[:3], row[4]) for row in input_rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert interleave_shards(make_mixed_source_docs(spark, 0), 3).collect() == []
    with pytest.raises(ValueError):
        interleave_shards(make_mixed_source_docs(spark), 0)


def test_query_shards_every_document_without_python_udfs(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = result_df.collect()
    assert_balanced_and_contiguous(rows, 40)
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(sample_dir)
    }
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
