import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from doseledger.llm.byte_pairs import (
    TOKEN_ID_DTYPE,
    BytePairVocabulary,
    count_tokens,
    load_vocabulary,
)
from doseledger.llm.queries import BYTE_VOCABULARY, token_counts
from doseledger.llm.runtime import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_executed_plan,
    read_sample_rows,
    collect_sorted,
)

TOKENIZER_PATH = get_tokenizer_path(BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t 　'stdm1!é",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
    "aaaa" * 13,
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(texts):
    vocabulary = load_vocabulary(TOKENIZER_PATH)
    batch = pa.array(["ignored", *texts])[1:]
    expected = list(map(library_ids, texts))
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in vocabulary.encode(batch).to_pylist()
    ] == expected
    assert vocabulary.count(batch).to_pylist() == list(map(len, expected))


def test_fast_path_excludes_tokens_unreachable_by_merges():
    a, b, c = b"abc"
    tokens = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    vocabulary = BytePairVocabulary(
        tokens, [(b, c, 256), (a, b, 257), (257, c, 258)], {}
    )
    assert set(tokens) - set(vocabulary.whole_tokens.to_pylist()) == {b"abc"}
    assert vocabulary.count(pa.array(["abc", "ab", "bc"])).to_pylist() == [2, 1, 1]


def test_counts_edge_case_rows_in_input_order(spark):
    docs_df = make_docs_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS]
    ).withColumn("n_tokens", lit("replaced"))
    assert [
        row.n_tokens for row in count_tokens(docs_df, TOKENIZER_PATH).collect()
    ] == [len(library_ids(t)) for t in EDGE_CASE_TEXTS]
    assert count_tokens(make_docs_df(spark, []), TOKENIZER_PATH).collect() == []


def test_handles_oversized_text_and_invalid_utf8(spark):
    docs_df = spark.sql(
        "SELECT repeat(' word', 1000000) AS text UNION ALL SELECT CAST(X'61FF' AS string)"
    )
    counts_df = count_tokens(docs_df, TOKENIZER_PATH).select("n_tokens")
    assert collect_sorted(counts_df) == [(len(library_ids("a�")),), (1_000_000,)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected_counts = [
        (d["doc_id"], len(d["text"].encode()), len(library_ids(d["text"])))
        for d in read_sample_rows(sample_dir)
    ]
    result_df = token_counts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted(result_df) == sorted(
        (*row, row[2] > 1024) for row in expected_counts
    )
