import random
from collections import Counter
from pathlib import Path
from string import ascii_lowercase
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error

import corpus_pipeline
from doseledger.llm.queries import read_table
from doseledger.sources.workspace import interim_tables, stored
from tests.llm.corpus import generate_long_text, generate_prose
from tests.llm.test_byte_pairs import REFERENCE_TOKENIZER
from tests.llm.test_packing import get_sequence_lengths

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeats int, doc string, score int"
FIRST = generate_prose(1, 900)
SECOND = generate_prose(2, 80)
THIRD = generate_prose(3, 80)
TEXTS = {
    1: FIRST,
    2: FIRST,
    3: f"{FIRST} and a new ending",
    4: f"{SECOND}#{FIRST[:400]}#",
    5: THIRD,
    6: None,
    7: "12345 !!!",
    8: FIRST[1000:1200],
    9: "",
    None: generate_prose(4, 20),
}
EXPECTED_CLEANED_TEXTS = {1: FIRST, 4: f"{SECOND}##", 5: THIRD, None: TEXTS[None]}


def documents(spark, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 5 else "xx",
            None,
            len(text or ""),
            1,
            "kept",
            2,
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMA)


def test_each_stage_filters_documents_and_preserves_schema(spark):
    docs_df = input_df = documents(spark, [*TEXTS.items(), (5, THIRD)])
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [[0, 1, 2, 3, 4, 5, 5, 8], [0, 1, 4, 5, 8], [0, 1, 4, 5]]
    assert set(docs_df.collect()) == set(
        documents(spark, EXPECTED_CLEANED_TEXTS.items()).collect()
    )


def test_failed_run_resumes_and_packed_ids_decode_to_cleaned_texts(spark, tmp_path):
    def run_with_failing_stages(*stage_names):
        stages = [
            (name, failing_stage if name in stage_names else stage)
            for name, stage in corpus_pipeline.STAGES
        ]
        with patch.object(corpus_pipeline, "STAGES", stages):
            return corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error("stopped for the test").cast("string")
        )

    long_texts = {10: generate_long_text(1_000_000)}
    documents(spark, (TEXTS | long_texts).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_with_failing_stages("suffix_dedup")
    pieces = (
        run_with_failing_stages("language_id", "jaccard_join")
        .orderBy("start")
        .collect()
    )
    get_sequence_lengths(pieces, 1024)
    ids_by_doc = {
        doc_id: b"".join(p.token_ids for p in pieces if p.doc_id == doc_id)
        for doc_id in {piece.doc_id for piece in pieces}
    }
    assert {
        doc_id: REFERENCE_TOKENIZER.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    } == EXPECTED_CLEANED_TEXTS | long_texts
    with pytest.raises(ValueError, match="other languages"):
        corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out", languages=["yy"])


def test_downstream_stages_keep_null_and_empty_texts(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, ""), (4, SECOND)])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert sorted(row.doc_id for row in stage(spark, docs_df, "").collect()) == [
            1,
            2,
            3,
            4,
        ]


def test_language_stage_drops_gibberish_and_untrained_or_excluded_languages(
    spark, sample_dir
):
    sample_df = read_table(spark, sample_dir, "documents").select(
        "text", "lang", col("lang").alias("source")
    )
    random_texts = [
        "".join(
            random.Random(n).choices(ascii_lowercase + " " * (n % 5), k=100 + 5 * n)
        )
        for n in range(200)
    ]
    gibberish_df = spark.createDataFrame(
        [(text, "en", "random") for text in random_texts], sample_df.schema
    )
    docs_df = sample_df.withColumn("lang", nullif("lang", lit("es"))).union(
        gibberish_df
    )
    input_counts = Counter(row.source for row in docs_df.select("source").collect())
    for languages, expected in ((None, {"de", "en", "fr"}), (["de"], {"de"})):
        output_counts = Counter(
            row.source
            for row in corpus_pipeline.drop_unidentified(
                spark, docs_df, "", languages
            ).collect()
        )
        assert all(
            output_counts[source] >= 0.99 * input_counts[source] for source in expected
        )
        assert (
            all(
                output_counts[source] <= 0.02 * input_counts[source]
                for source in input_counts.keys() - expected
            )
            and not output_counts["random"]
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interim_tables_are_deleted_and_stored_tables_persist(spark):
    with interim_tables(spark) as store:
        interim_df = store(spark.range(5))
        stored_df = stored(interim_df)
        files = [Path(urlparse(uri).path) for uri in interim_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert stored_df.count() == 5
