"""Operators with their production settings, each run over one full table in a directory of Parquet tables."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    try_sum,
    zeroifnull,
)

from doseledger.llm.byte_pairs import count_tokens
from doseledger.llm.jaccard_join import find_similar_groups
from doseledger.llm.language import fit_language_model, identify_languages
from doseledger.llm.main_text import extract_main_text, fit_block_classifier
from doseledger.llm.packing import pack_documents
from doseledger.llm.page_layouts import generate_pages
from doseledger.llm.runtime import sanitize_text, get_tokenizer_path
from doseledger.llm.scoring import score_documents
from doseledger.llm.sentence_pieces import encode_pieces
from doseledger.llm.sharding import interleave_shards
from doseledger.llm.suffix_dedup import (
    find_repeats,
    remove_repeated_bytes,
    count_repeated_bytes,
)
from doseledger.llm.top_k import quantised, top_inner_products
from doseledger.llm.vector_codes import encode_vectors, train_codebooks
from doseledger.operators.lookups import lookup_join
from doseledger.sources.workspace import stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
NEIGHBOURS = 20
QUERY_ID_STEP = 20
VECTOR_SCALE = 64
CODE_SCALE = 256
CODE_PARTS = 16
CODE_ENTRIES = 64
CODE_ROUNDS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents as held out of training for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        1
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and stratified by source."""
    text_bytes = sanitize_text("text").cast("binary")
    size = (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size, crc32(text_bytes).alias("text_crc32")
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = interleave_shards(docs, SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def training_pieces(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Pack documents into training sequences, returning each segment's token id checksum and optionally its ids."""
    segments_df = pack_documents(
        docs,
        get_tokenizer_path(BYTE_VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        keep_ids=keep_ids,
    )
    output_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return segments_df.select([*output_cols, "token_ids"] if keep_ids else output_cols)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents"), keep_ids=False)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than one training sequence."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_VOCABULARY)
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out(3)))
    )
    return predictions_df.select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_classifier(generate_pages(spark)))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector id by quantised inner product, excluding self-matches."""
    embedding = quantised("embedding", VECTOR_SCALE).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", embedding)
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_ID_STEP} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from an earlier document, and hash the remaining text."""
    docs = find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        count_repeated_bytes().alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        sha2(remove_repeated_bytes("text"), 256).alias("kept_sha256"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, get_tokenizer_path(PIECE_VOCABULARY)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words
    WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's context-tree and unigram log probabilities, holding a fifth out of training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(5).alias("held_out"), "text"
    )
    return score_documents(docs, learn_from=~col("held_out")).drop("text")


# SQL for the unigram columns of ``document_scores``. Words are never empty, so the empty string is the end token.
WORD_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS c, sum(c) OVER () AS total, count_if(c > 0) OVER () AS vocabulary
    FROM tokens
    GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known, total::BIGINT AS train_tokens,
    sum(log10((c + 0.5) / (total + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY ALL
"""


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantise embeddings to 16 bytes, with per-vector and per-label errors and a digest of the codebooks."""
    embedding = quantised("embedding", CODE_SCALE).alias("embedding")
    # Wrap the join key in a struct for a null-safe join, so unlabelled rows match as one group.
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", struct("label").alias("label"), embedding
    )
    codebooks = train_codebooks(vectors, CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS)
    encoded_df = stored(encode_vectors(vectors, codebooks).drop("embedding"))
    label_errors_df = stored(
        encoded_df.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    return lookup_join(encoded_df, label_errors_df, "label", "inner").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


VECTOR_CODES_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS number
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS (
    SELECT vec_id, number, place * {CODE_PARTS} // len(embedding) AS part, place,
        floor({CODE_SCALE} * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM vectors)
), codebooks AS (
    SELECT 0 AS step, part, number AS entry, place, x AS centre FROM components WHERE number < {CODE_ENTRIES}
    UNION ALL
    SELECT step + 1, part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, centre)
    FROM codebooks
    LEFT JOIN (
        SELECT vec_id, part, entry
        FROM components JOIN codebooks USING (part, place)
        GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY sum((x - centre) * (x - centre)), entry) = 1
    ) USING (part, entry)
    LEFT JOIN components USING (vec_id, part, place)
    WHERE step < {CODE_ROUNDS}
    GROUP BY step, part, entry, place, centre
), trained AS (
    SELECT * FROM codebooks WHERE step = {CODE_ROUNDS}
), nearest AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN trained USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM trained) AS codebooks_sha256
FROM nearest JOIN vectors USING (vec_id)
GROUP BY vec_id, label
"""
