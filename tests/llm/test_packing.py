import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import lit

from doseledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from doseledger.llm.queries import packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    get_executed_plan,
    generate_prose,
    read_sample_rows,
    collect_sorted,
)
from tests.llm.test_byte_pairs import TOKENIZER_PATH, library_ids


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


def reference_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = np.array([*library_ids(text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def test_each_placement_minimises_the_sum_of_squares():
    capacity, rng = 12, random.Random(0)
    packer, levels = SumOfSquaresPacker(capacity), []

    def cost(bin_index, length):
        new_levels = [
            level + length * (i == bin_index) for i, level in enumerate([*levels, 0])
        ]
        return sum(
            count**2
            for level, count in Counter(new_levels).items()
            if 0 < level < capacity
        )

    for length in rng.choices(range(1, capacity + 1), k=300):
        best = min(
            (cost(i, length), -level)
            for i, level in enumerate([*levels, 0])
            if level + length <= capacity
        )
        bin_index, offset = packer.place(length)
        assert (cost(bin_index, length), -offset) == best
        levels += [0] * (bin_index == len(levels))
        assert levels[bin_index] == offset
        levels[bin_index] += length


def test_packs_edge_case_rows_without_losing_tokens(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "another"),
        (None, "no id"),
        (99, generate_long_text(1_000_000)),
    ]
    conflicting_df = make_docs_df(spark, docs).withColumns(
        {"length": lit(7), "offset": lit("x")}
    )
    pieces = pack_documents(
        conflicting_df, TOKENIZER_PATH, 16, 0, stream_documents=5
    ).collect()
    get_sequence_lengths(pieces, 16)
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.token_ids))
        for piece in pieces
    )
    assert actual == Counter(reference_chunks(docs, 16))
    assert (
        pack_documents(make_docs_df(spark, []), TOKENIZER_PATH, 16, 0).collect() == []
    )


def test_packing_is_independent_of_partitioning_and_assembles_into_sequences(spark):
    docs_df = make_docs_df(spark, [(n, generate_prose(n, n % 40)) for n in range(200)])
    packed_df = pack_documents(docs_df, TOKENIZER_PATH, 64, 0, stream_documents=70)
    assert collect_sorted(packed_df) == collect_sorted(
        pack_documents(
            docs_df.repartition(7), TOKENIZER_PATH, 64, 0, stream_documents=70
        )
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == get_sequence_lengths(pieces, 64)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.token_ids)
        for piece in pieces
    )


def test_layout_only_packing_does_not_shuffle_token_ids(spark):
    docs = [(n, generate_prose(n, n % 40)) for n in range(50)]
    layout_df = pack_documents(
        make_docs_df(spark, docs),
        TOKENIZER_PATH,
        64,
        0,
        stream_documents=20,
        keep_ids=False,
    )
    (shuffled_struct,) = re.findall(
        r"struct\(doc_id.* AS piece", get_executed_plan(layout_df)
    )
    assert " token_ids," not in shuffled_struct and "token_ids" not in layout_df.columns
    expected = [
        (doc_id, start, zlib.crc32(ids))
        for doc_id, start, _, ids in reference_chunks(docs, 64)
    ]
    assert collect_sorted(layout_df.select("doc_id", "start", "ids_crc32")) == expected


def test_query_packs_with_little_padding(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    lengths = get_sequence_lengths(pieces, 1024)
    assert sum(lengths.values()) / (1024 * len(lengths)) > 0.97
    expected = reference_chunks(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)], 1024
    )
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.length, piece.ids_crc32)
        for piece in pieces
    ]
    assert sorted(actual) == sorted(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
