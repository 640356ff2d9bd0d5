"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

Each stage takes the session, the previous stage's output, and the input folder. Its result is written to the
shared folder and read back, so losing an executor only recomputes part of the current stage. All stages but the
last preserve their input columns, regardless of name. Empty input produces empty output, and very long texts
are not truncated. An interrupted run resumes from the stage that was in progress.
"""

import argparse
import uuid
from collections.abc import Collection
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, struct, when

from doseledger.llm.jaccard_join import deduplicate_by_group, find_similar_groups
from doseledger.llm.language import fit_language_model, filter_by_language
from doseledger.llm.queries import read_table, training_pieces
from doseledger.llm.runtime import sanitize_text
from doseledger.llm.suffix_dedup import (
    find_repeats,
    remove_repeated_text,
    count_repeated_bytes,
)
from doseledger.session import get_or_create_session
from doseledger.sources.files import FolderClient, Folder
from doseledger.sources.workspace import resolve_output_folder, stored


def drop_unidentified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train a language classifier on the document labels and keep documents in the requested languages.

    ``languages`` defaults to all languages the model learned. Gibberish, other languages, null or empty texts and
    texts with no letters are dropped. Filtering depends only on the text, not on the document's own label.
    """
    return filter_by_language(docs, fit_language_model(docs), languages)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with no words or a null id are never grouped with other rows and are always kept.
    """
    return deduplicate_by_group(docs, find_similar_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id, and update ``n_chars``.

    Documents made up entirely of such passages are dropped. Those with none are unchanged, even if null or empty.
    """
    repeats_df = find_repeats(
        docs.select(struct("*").alias("doc")), text="doc.text", doc_id="doc.doc_id"
    )
    has_no_repeats = size("repeats") == 0
    retained_df = repeats_df.filter(
        has_no_repeats
        | (count_repeated_bytes() < octet_length(sanitize_text("doc.text")))
    )
    cleaned_df = retained_df.withColumn("kept", remove_repeated_text("doc.text"))
    updated_doc = col("doc").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("kept").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(
        when(has_no_repeats, col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return training_pieces(docs)


STAGES = [
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: Folder | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to its own subfolder of ``output_dir`` and is skipped if it has already completed there.

    Raises:
        ValueError: if ``output_dir`` holds a run with different input files or different ``languages``.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, output_dir)
    folder_client = FolderClient(spark, folder)
    fingerprint = sha256(
        repr((sorted(docs.inputFiles()), languages and sorted(languages))).encode()
    ).hexdigest()
    if folder_client.settle("request", lambda: fingerprint) != fingerprint:
        raise ValueError(
            f"{folder} holds a run over other files or for other languages."
        )
    for name, stage in STAGES:
        if success_markers := folder_client.matching(f"{name}/*/_SUCCESS"):
            docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
        else:
            stage_fn = (
                partial(stage, languages=languages)
                if stage is drop_unidentified
                else stage
            )
            docs = stored(
                stage_fn(spark, docs, sf_dir),
                f"{folder}/{name}/attempt-{uuid.uuid4().hex}",
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for the stages' results; the packed pieces go to its 'packing'",
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep (default: all that are learned)",
    )
    args = parser.parse_args()
    run(
        get_or_create_session("corpus pipeline"),
        args.input,
        args.output,
        args.languages,
    )


if __name__ == "__main__":
    main()
