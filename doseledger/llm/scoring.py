"""Score text likelihood with a byte-level context-tree model and a word unigram model."""

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from xxhash import xxh3_64_intdigest

from doseledger.llm.arrays import flatten_strings, lengths_to_offsets
from doseledger.llm.context_trees import DEPTHS, compute_code_lengths
from doseledger.llm.key_weights import KeyBatch, count_keys, sum_weights
from doseledger.sources.workspace import interim_tables, stored

# Additive smoothing pseudocount, applied to every word and to one extra out-of-vocabulary (OOV) token.
SMOOTHING = 0.5

# This byte never occurs in UTF-8. It marks the end of a text and left-pads contexts at the start of one.
BOUNDARY_BYTE = 0xFF

# Maximum number of n-grams extracted per batch, regardless of text length.
STEP_BYTES = 2 << 20

# Word keys are negative; n-gram keys are non-negative.
_WORD, _GRAM = range(2)


def score_documents(
    docs: DataFrame, learn_from: Column, depth: int = 5, text: str = "text"
) -> DataFrame:
    """Train unigram and context-tree models on the rows where ``learn_from`` is true, and score every row with both.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The context-tree model
    reads the bytes of those words, each followed by a space, and then the end token. Neither model is pruned
    or broadcast: both are tables that grow with the corpus. Words are identified by 63-bit hashes.

    Adds:
        n_tokens, n_known: the text's token count, and how many of those tokens occur in the training data.
        train_tokens: the total number of training tokens.
        base_score: the text's log10 probability under the smoothed unigram model.
        score: its log10 probability under context-tree weighting with up to ``depth`` bytes of context.
        bits_per_byte: ``score`` as a code length per byte. High for gibberish and low for boilerplate.

    A null or empty text has only the end token. Duplicate rows each count in training and are each scored. With
    no training rows, every byte costs eight bits. Empty input returns no rows. A very long text needs about
    eight bytes of memory per input byte in the task that reads it.
    """
    if depth not in DEPTHS:
        raise ValueError(f"The depth must be from {DEPTHS[0]} to {DEPTHS[-1]}.")
    extract_keys = partial(_extract_keys, depth)
    is_word = col("key") < 0
    with interim_tables(docs.sparkSession) as store:
        counts = store(count_keys(docs, extract_keys, learn_from, text))
        word_counts = counts.filter(is_word & (col("count") > 0))
        train_tokens, vocab_size = word_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        word_weights = word_counts.select(
            "key", F.log10(col("count") / SMOOTHING + 1).alias("weight")
        )
        ngram_weights = compute_code_lengths(
            counts.filter(~is_word).withColumnRenamed("key", "gram"), depth, store
        )
        weights = stored(word_weights.union(ngram_weights))

    oov_log_prob = log10(SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1)))
    word_sums = col("sums")[_WORD]
    ngram_sums = col("sums")[_GRAM]
    score_cols = {
        "n_tokens": word_sums["keys"],
        "n_known": word_sums["found"],
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": word_sums["weight"] + word_sums["keys"] * oov_log_prob,
        "score": ngram_sums["weight"] * -log10(2),
        "bits_per_byte": ngram_sums["weight"] / ngram_sums["keys"],
    }
    sums_df = sum_weights(docs.drop(*score_cols), extract_keys, 2, weights, text)
    return sums_df.select(
        "row.*", *(value.alias(name) for name, value in score_cols.items())
    )


def _extract_keys(depth: int, texts: pa.Array) -> Iterator[KeyBatch]:
    # Append a space so the split yields a trailing empty string, which serves as the end token.
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    dict_encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_keys = (hashes | 1 << 63).view(np.int64)[dict_encoded.indices.to_numpy()]
    yield KeyBatch(
        _WORD, word_keys, lengths_to_offsets(tokens.value_lengths().to_numpy())
    )

    terminated = pc.binary_join_element_wise(
        pc.binary_join(tokens, " ").cast(pa.binary()), bytes([BOUNDARY_BYTE]), b""
    )
    yield from _extract_ngrams(depth, *flatten_strings(terminated))


def _extract_ngrams(
    depth: int, data: np.ndarray, offsets: np.ndarray
) -> Iterator[KeyBatch]:
    # Read the bytes before each position as a little-endian integer, so the most recent is the most significant.
    windows = np.ndarray(len(data), "<i8", np.pad(data, (depth, 8)), strides=1)
    for start in range(0, len(data), STEP_BYTES):
        contexts = windows[start : start + STEP_BYTES] & (1 << 8 * depth) - 1
        for prefix_len in range(depth):
            positions = offsets[:-1][np.diff(offsets) > prefix_len] + prefix_len - start
            contexts[positions[(positions >= 0) & (positions < len(contexts))]] |= (
                1 << 8 * (depth - prefix_len)
            ) - 1
        yield KeyBatch(
            _GRAM,
            contexts << 8 | data[start : start + STEP_BYTES],
            (offsets - start).clip(0, len(contexts)),
        )
