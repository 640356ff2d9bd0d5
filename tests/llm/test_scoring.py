import re
import zlib
from collections import Counter, defaultdict
from math import exp, lgamma, log, log10, pi
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, length, lit, shiftright

from doseledger.llm import context_trees, key_weights, scoring
from doseledger.llm.context_trees import compute_code_lengths, kt_log_probability
from doseledger.llm.queries import WORD_SCORES_SQL, document_scores
from doseledger.llm.scoring import score_documents
from doseledger.sources.workspace import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    generate_prose,
    read_sample_rows,
    run_duckdb_query,
)

END_TOKEN = b"\xff"


def tokenize_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = (
        END_TOKEN * depth
        + b"".join(word + b" " for word in tokenize_words(text))
        + END_TOKEN
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def exact_estimate(zeros, ones):
    return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)


def ctw_log_probability(observations, depth):
    """Compute the CTW log probability of one tree's (context, bit) pairs using the recursive definition."""
    kt_estimate = exact_estimate(
        *(sum(bit == value for _, bit in observations) for value in (0, 1))
    )
    if not depth:
        return kt_estimate
    branches = defaultdict(list)
    for context, bit in observations:
        branches[context[0]].append((context[1:], bit))
    return log(
        (
            exp(kt_estimate)
            + exp(
                sum(
                    ctw_log_probability(branch, depth - 1)
                    for branch in branches.values()
                )
            )
        )
        / 2
    )


def reference_ctw_scores(train_texts, texts, depth):
    """Yield each text's log10 probability, scoring each bit as P(training bits + bit) / P(training bits)."""
    trees = defaultdict(list)
    for tree, context, bit in (
        decision for text in train_texts for decision in iter_bit_contexts(text, depth)
    ):
        trees[tree].append((context, bit))
    train_log_probs = defaultdict(
        float,
        {
            tree: ctw_log_probability(observations, depth)
            for tree, observations in trees.items()
        },
    )
    for text in texts:
        bit_log_probs = (
            ctw_log_probability([*trees[tree], tuple(observation)], depth)
            - train_log_probs[tree]
            for tree, *observation in iter_bit_contexts(text, depth)
        )
        yield sum(bit_log_probs) / log(10)


def reference_word_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), END_TOKEN]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_words(text), END_TOKEN]]
        base_score = sum(
            log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            base_score, rel=1e-9, abs=1e-9
        )


def extract_word_score_columns(rows):
    return [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in rows
    ]


def test_kt_estimate_matches_gamma_function():
    zeros = np.array([0, 1, 0, 3, 500, 10**9])
    ones = np.array([0, 0, 2, 4, 1, 10**8])
    assert kt_log_probability(zeros, ones) == pytest.approx(
        list(map(exact_estimate, zeros, ones)), rel=1e-12, abs=1e-9
    )


@pytest.mark.parametrize("depth", [3, 6])
def test_scores_match_reference_across_many_chunks_pages_and_subtrees(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(key_weights, "CHUNK_BYTES", 400)
    monkeypatch.setattr(key_weights, "PAGE_KEYS", 30)
    monkeypatch.setattr(context_trees, "GROUP_GRAMS", 30)
    train_texts = [
        "the cat sat",
        "The  cat\tsat\n",
        "the hat on the mat",
        "ÉTÉ été",
        None,
        "a\x00b",
        "the cat sat",
    ]
    texts = [*train_texts, "the mat sat", "zebra 日", "", " \n"]
    docs_df = make_docs_df(spark, enumerate(texts))
    rows = sorted(
        score_documents(docs_df, col("doc_id") < len(train_texts), depth).collect()
    )
    assert [row.text for row in rows] == texts
    assert [row.score for row in rows] == pytest.approx(
        list(reference_ctw_scores(train_texts, texts, depth)), rel=1e-8
    )
    assert extract_word_score_columns(rows) == list(
        reference_word_scores(train_texts, texts)
    )


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    rng = np.random.default_rng(0)
    contexts = {0x61626364: 900, 0x61626365: 9, 0x61780000: 1, 0x7A7A7A7A: 0}
    grams = [
        (context << 8 | byte, int(rng.poisson(mean_count * (byte % 50 == 0))))
        for context, mean_count in contexts.items()
        for byte in range(256)
    ]
    code_lengths_df = compute_code_lengths(
        spark.createDataFrame(grams, "gram long, count long"), 4, stored
    )
    totals = (
        code_lengths_df.groupBy(shiftright("gram", 8))
        .agg(F.sum(F.pow(lit(2), -col("bits"))))
        .collect()
    )
    assert dict(totals) == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(5_000_000)]
    conflicting_columns = {
        name: lit("theirs") for name in ("score", "row", "chunk", "sums", "mended")
    }
    docs_df = make_docs_df(spark, [(None, text) for text in texts]).withColumns(
        conflicting_columns
    )
    rows = score_documents(
        docs_df.withColumn("tags", create_map("row", "chunk")), length("text") % 2 == 0
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    train_texts = [text for text in texts if text is not None and len(text) % 2 == 0]
    assert extract_word_score_columns(rows) == list(
        reference_word_scores(train_texts, [row.text for row in rows])
    )
    assert all(
        row.score < 0 < row.bits_per_byte and row.row == row.chunk == "theirs"
        for row in rows
    )


def test_key_counts_are_independent_of_step_and_buffer_sizes(monkeypatch):
    def count_keys():
        total = Counter()
        texts = pa.array([generate_prose(1, 30), "", "a", generate_prose(2, 9)])
        for keys, counts in key_weights._merge_counts(
            key_weights._count_slice_keys(lambda t: scoring._extract_keys(5, t), texts)
        ):
            total.update(dict(zip(keys, counts)))
        return total

    expected = count_keys()
    monkeypatch.setattr(scoring, "STEP_BYTES", 7)
    monkeypatch.setattr(key_weights, "TALLY_KEYS", 20)
    assert count_keys() == expected


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = spark.range(1).select(
        lit(b"some \xff bytes").cast("string").alias("text")
    )
    (row,) = score_documents(docs_df, lit(False), depth=3).drop("text").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (4, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(docs_df.limit(0), lit(True), depth=3).collect() == []
    with pytest.raises(ValueError):
        score_documents(docs_df, lit(True), depth=9)


def test_query_scores_held_out_documents_with_low_bits_per_byte(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir)}
    rows = sorted(document_scores(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1) for doc_id in sorted(texts)
    ]
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    assert extract_word_score_columns(rows) == list(
        reference_word_scores(train_texts, [texts[row.doc_id] for row in rows])
    )
    assert mean(row.bits_per_byte for row in rows if row.held_out) < 2.6
    duckdb_rows = run_duckdb_query(sample_dir, "documents", WORD_SCORES_SQL)
    assert [row[:6] for row in rows] == [
        (*counts, pytest.approx(base_score)) for *counts, base_score in duckdb_rows
    ]
