from hashlib import sha256
import tracemalloc
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from doseledger.llm import agenda, sentence_pieces
from doseledger.llm.agenda import merge_by_priority
from doseledger.llm.queries import PIECE_VOCABULARY, piece_round_trips
from doseledger.llm.runtime import get_tokenizer_path
from doseledger.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    get_executed_plan,
    generate_prose,
    read_sample_rows,
    collect_sorted,
)

MODEL_PATH = get_tokenizer_path(PIECE_VOCABULARY)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
CODEC = PieceCodec(Path(MODEL_PATH).read_bytes())
FRAGMENTS = [
    *" \n\t▁1é😀",
    " " * 7,
    " " * 16,
    "the",
    "ing",
    "aaaa",
    "<s>",
    "<unk>",
    "<0x41>",
]


def test_merges_highest_priority_pair_and_breaks_ties_leftmost():
    rules = {(1, 1): (5, 2), (1, 3): (0, 4), (2, 4): (9, 0)}
    assert merge_by_priority([1, 1, 1], rules.get) == [2, 1]
    assert merge_by_priority([1, 1, 3], rules.get) == [1, 4]
    assert merge_by_priority([1, 1, 1, 3], rules.get) == [0]
    assert merge_by_priority([], rules.get) == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer(texts):
    assert CODEC.encode(pa.array(["ignored", *texts])[1:]).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )


# Control ids, the unknown id, the space piece, a word, and the byte pieces for a space and a euro sign.
EDGE_CASE_IDS = [
    0,
    1,
    2,
    *REFERENCE_TOKENIZER.piece_to_id(
        ["▁", "▁the", "<0x20>", "<0xE2>", "<0x82>", "<0xAC>"]
    ),
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_IDS)
            | st.integers(0, len(REFERENCE_TOKENIZER) - 1)
        ),
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(id_lists):
    decoded = CODEC.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


@given(
    st.lists(st.integers(0, 3)),
    st.dictionaries(*[st.tuples(st.integers(0, 3), st.integers(0, 3))] * 2),
)
def test_compact_merge_matches_heap_merge(word, rules):
    with patch.object(agenda, "LONG_WORD", 0):
        merged = merge_by_priority(word, rules.get)
    assert list(merged) == merge_by_priority(word, rules.get)


def test_encodes_long_texts_and_words_with_low_peak_memory():
    word = generate_long_text(200_000).replace(" ", "").replace("é", "😀")
    texts = [generate_long_text(2_000_000), word, " " * 200_000]
    assert CODEC.encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )
    tracemalloc.start()
    CODEC.encode(pa.array([word]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * len(word.encode())


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", 50)
    for text in (generate_prose(1, 30), generate_prose(2, 200), generate_prose(1, 60)):
        assert CODEC.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text)
        ]
        assert len(CODEC._remembered) <= 50


def test_encode_raises_on_mismatch_with_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(CODEC, "_rules", {})
    with pytest.raises(ValueError, match="other ids"):
        CODEC.encode(pa.array(["unremembered wording"]))


def test_edge_case_rows_round_trip(spark):
    docs_df = make_docs_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS]
    ).withColumn("ids", lit("replaced"))
    encoded_df = encode_pieces(docs_df, MODEL_PATH)
    expected = [REFERENCE_TOKENIZER.encode(text or "") for text in EDGE_CASE_TEXTS]
    assert [(row.ids, row.decoded) for row in encoded_df.collect()] == list(
        zip(expected, REFERENCE_TOKENIZER.decode(expected))
    )
    assert encode_pieces(make_docs_df(spark, []), MODEL_PATH).collect() == []
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, *REFERENCE_TOKENIZER.encode("two words")],)],
        "ids array<int>",
    )
    assert [row.decoded for row in decode_pieces(ids_df, MODEL_PATH).collect()] == [
        "",
        "",
        "two words",
    ]


def test_query_matches_reference_tokenizer(spark, sample_dir):
    def compute_digests(ids):
        return (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )

    ids_by_doc = {
        doc["doc_id"]: REFERENCE_TOKENIZER.encode(doc["text"])
        for doc in read_sample_rows(sample_dir)
    }
    result_df = piece_round_trips(spark, sample_dir)
    assert get_executed_plan(result_df).count("in_slices(") == 1
    assert collect_sorted(result_df) == sorted(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in ids_by_doc.items()
    )
