"""Word-based language identification with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI, a word-based backoff method for language identification".
HeLI only ranks the trained languages. To detect a text that is in none of them, its out-of-vocabulary (OOV) rate
is also compared with that of the top language's training texts.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from doseledger.llm.arrays import (
    CharacterClassifier,
    to_binary_array,
    iter_bounded_slices,
    find_runs,
    flatten_strings,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
    reduce_segments,
    is_char_start,
)
from doseledger.llm.runtime import with_partition_cleanup, map_texts, sanitize_text
from doseledger.sources.workspace import interim_tables, distribute_library

UNDETERMINED = "und"

# Feature kinds in backoff order: the whole word, then its n-grams from longest to shortest.
WHOLE_WORD, LONGEST_GRAM = 0, 4
BACKOFF = (WHOLE_WORD, *range(LONGEST_GRAM, 0, -1))

# The frequency assigned to a feature that was not seen in a language.
UNSEEN_FREQUENCY = 1e-8

# A word is OOV for a language unless each of its longest n-grams occurs in at least this many of its texts.
# This stops a training text, which may be mislabelled, from making its own words count as in-vocabulary.
MIN_DOC_FREQUENCY = 2

# In the OOV rate, a word is weighted by its length in units of this many bytes, rounded up.
WORD_BYTES = 16

# Per-text overhead charged against the sample budget, which bounds the number of sampled texts.
TEXT_OVERHEAD_BYTES = 100

# Training texts are counted in slices of this size because all of their n-grams are materialized.
COUNT_SLICE_BYTES = 1 << 20

_OTHER, _MARK, _LETTER = 1, 2, 3
_CHAR_CLASSIFIER = CharacterClassifier(
    lambda character: {"L": _LETTER, "M": _MARK}.get(
        unicodedata.category(character)[0], _OTHER
    )
)
_COUNTS_SCHEMA = "lang string, kind int, feature binary, count long, texts long"


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_bytes: int = 16_000_000,
) -> "LanguageModel":
    """Fit a model from word and n-gram counts in a sample of the labelled texts. Unlabelled rows are ignored.

    ``sample_bytes`` is split equally among all labels. Each label's distinct texts are sampled whole, in ascending
    hash order, until its budget is used up; a text larger than the budget is skipped. The model is therefore
    independent of duplicates and row order, and the sample size keeps it small enough to broadcast. Empty input
    returns a model with no languages.
    """
    distribute_library(docs.sparkSession)
    labelled = docs.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    labelled = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", "lang"), 1)
    )
    size = (octet_length("text").cast("long") + TEXT_OVERHEAD_BYTES).alias("size")
    with interim_tables(docs.sparkSession) as store:
        texts = store(labelled.select("lang", "draw", size).distinct())
        budget_bytes = sample_bytes // max(texts.select("lang").distinct().count(), 1)
        sampled_hashes = store(
            _sample_per_language(
                texts.filter(col("size") <= budget_bytes), budget_bytes
            )
        )
        sample = (
            labelled.join(broadcast(sampled_hashes), "draw", "semi")
            .select("lang", "text")
            .distinct()
        )
        counts = sample.mapInArrow(
            with_partition_cleanup(_count_features), _COUNTS_SCHEMA
        ).groupBy("lang", "kind", "feature")
        return LanguageModel.of(
            counts.agg(
                *(F.sum(name).alias(name) for name in ("count", "texts"))
            ).toArrow()
        )


def identify_languages(
    docs: DataFrame, model: "LanguageModel", text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full text of each row.

    A word seen in any language is scored by its log frequency in each. Any other word is scored by the mean over
    its longest n-grams seen in any language. ``score`` is the top language's probability among the trained
    languages, multiplied by the fraction of the text consistent with it. That fraction excludes OOV words in
    excess of the language's expected OOV rate, so random letters and untrained languages score low.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model has no languages.
    Ties, such as for an entirely unknown script, resolve to the first language alphabetically. Rows are scored
    independently without a shuffle, and empty input returns no rows. A very long text needs about 20 bytes of
    memory per input byte, or 100 if it is a single word.
    """
    prediction = _predict_language(docs, model, text)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: "LanguageModel",
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep the rows, unchanged, that are in one of ``languages`` (default: all trained) with at least ``min_score``.

    If ``languages`` is None and the model has no languages, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    prediction = _predict_language(docs, model, text)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


class LanguageProfile(NamedTuple):
    """A language's feature ids, their log frequencies relative to unseen features, and their document frequencies."""

    numbers: np.ndarray
    gains: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A feature vocabulary and per-language profiles. Feature ids run across all kinds, in ``BACKOFF`` order.

    ``strange_shares`` holds each language's expected OOV rate on new text.
    """

    features: dict[int, pa.Array]
    languages: dict[str, LanguageProfile]
    strange_shares: dict[str, float]

    @classmethod
    def of(cls, counts: pa.Table) -> "LanguageModel":
        features, indexed_entries = {}, []
        for kind in BACKOFF:
            entries = counts.filter(pc.equal(counts["kind"], kind)).sort_by("feature")
            encoded = (
                entries["feature"]
                .combine_chunks()
                .cast(pa.binary())
                .dictionary_encode()
            )
            indexed_entries.append(
                entries.append_column(
                    "number", pc.add(encoded.indices, sum(map(len, features.values())))
                )
            )
            features[kind] = encoded.dictionary
        entries = pa.concat_tables(indexed_entries).sort_by("lang")
        labels = entries["lang"].combine_chunks().dictionary_encode()
        model = cls(features, {}, {})
        for language, start, length in zip(
            labels.dictionary.to_pylist(), *find_runs(labels.indices.to_numpy())
        ):
            language_entries = entries.slice(start, length)
            model._learn(
                language,
                *(
                    language_entries[column].to_numpy()
                    for column in ("kind", "number", "count", "texts")
                ),
            )
        return model

    def predict(self, texts: pa.Array) -> pa.Array:
        words, token_ids, offsets, has_letter = _split_words(texts)
        scored_words, feature_ids, weights = self._evidence(words)
        best_ids, max_logits, log_normalizer = np.full(
            len(texts), len(self.languages)
        ), *np.full((2, len(texts)), -np.inf)
        for language_id, profile in enumerate(self.languages.values()):
            word_scores = np.bincount(
                scored_words,
                self._spread(profile, profile.gains)[feature_ids] * weights,
                len(words),
            )
            logits = reduce_segments(np.add, word_scores[token_ids], offsets)
            best_ids[has_letter & (logits > max_logits)] = language_id
            max_logits = np.maximum(max_logits, logits)
            log_normalizer = np.logaddexp(log_normalizer, logits)

        def sum_per_text(word_values: np.ndarray | int) -> np.ndarray:
            return reduce_segments(
                np.add, (word_values * word_sizes)[token_ids], offsets
            )

        labels = [*self.languages, UNDETERMINED]
        scores = np.zeros(len(texts))
        word_sizes = _word_size_units(words)
        ngrams = self._numbers(words, LONGEST_GRAM)
        is_scored = np.bincount(scored_words, minlength=len(words)) > 0
        # Add-one smoothing keeps a single OOV word from getting a text rejected.
        scored_size = sum_per_text(is_scored) + 1
        total_size = sum_per_text(1) + 1
        for language_id in np.unique(best_ids[best_ids < len(self.languages)]):
            language = labels[language_id]
            is_predicted = best_ids == language_id
            is_oov = self._strange(language, *ngrams, len(words), MIN_DOC_FREQUENCY)
            excess_oov = sum_per_text(
                (is_oov - self.strange_shares[language]) * is_scored
            ).clip(0)
            scores[is_predicted] = (
                np.exp(max_logits - log_normalizer)
                * (scored_size - excess_oov)
                / total_size
            )[is_predicted]
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(best_ids), scores], ["lang_pred", "score"]
        )

    def _learn(
        self,
        language: str,
        kinds: np.ndarray,
        feature_ids: np.ndarray,
        counts: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> None:
        """Fit a language's profile and expected OOV rate.

        A training text counts towards the document frequency of its own n-grams, so raising the threshold by one
        gives a leave-one-out estimate for new text.
        """
        log_ratios = np.log(
            counts / np.bincount(kinds, counts)[kinds] / UNSEEN_FREQUENCY
        ).clip(0)
        self.languages[language] = LanguageProfile(
            feature_ids.astype(np.int32),
            log_ratios.astype(np.float32),
            doc_freqs.astype(np.int32),
        )
        words = self.features[WHOLE_WORD].take(feature_ids[kinds == WHOLE_WORD])
        word_counts = counts[kinds == WHOLE_WORD]
        is_oov = self._strange(
            language,
            *self._numbers(words, LONGEST_GRAM),
            len(words),
            MIN_DOC_FREQUENCY + 1,
        )
        self.strange_shares[language] = np.average(
            is_oov, weights=word_counts * _word_size_units(words)
        )

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return word ids, feature ids and weights for each word's known features at its first matching backoff level."""
        unmatched, matches = np.arange(len(words)), []
        for kind in BACKOFF:
            feature_ids, word_ids = self._numbers(words.take(unmatched), kind)
            feature_ids, word_ids = (
                feature_ids[feature_ids >= 0],
                word_ids[feature_ids >= 0],
            )
            match_counts = np.bincount(word_ids, minlength=len(unmatched))
            matches.append(
                (unmatched[word_ids], feature_ids, 1 / match_counts[word_ids])
            )
            unmatched = unmatched[match_counts == 0]
        return tuple(map(np.concatenate, zip(*matches)))

    def _numbers(self, words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the words' features of one kind (-1 if unknown) and the word id of each feature."""
        features, word_ids = _extract_features(words, kind)
        id_offset = sum(
            len(self.features[earlier_kind])
            for earlier_kind in BACKOFF[: BACKOFF.index(kind)]
        )
        return (
            pc.add(pc.index_in(features, self.features[kind]), id_offset)
            .fill_null(-1)
            .to_numpy(),
            word_ids,
        )

    def _strange(
        self,
        language: str,
        ngram_ids: np.ndarray,
        word_ids: np.ndarray,
        num_words: int,
        min_doc_freq: int,
    ) -> np.ndarray:
        profile = self.languages[language]
        return (
            np.bincount(
                word_ids[
                    self._spread(profile, profile.texts)[ngram_ids] < min_doc_freq
                ],
                minlength=num_words,
            )
            > 0
        )

    def _spread(self, profile: LanguageProfile, values: np.ndarray) -> np.ndarray:
        """Scatter a language's values into a dense array by feature id, with zeros for absent features and id -1."""
        dense = np.zeros(sum(map(len, self.features.values())) + 1, values.dtype)
        dense[profile.numbers] = values
        return dense


def _sample_per_language(texts: DataFrame, budget_bytes: int) -> DataFrame:
    """Select each language's smallest text hashes (``draw``) whose cumulative size fits its budget.

    Sizes are pre-aggregated into power-of-two hash buckets, so only about twice the budget is ever sorted.
    """
    bucketed = texts.withColumn("band", floor(log2(col("draw") + 1.0)))
    language_window = Window.partitionBy("lang")
    bucket_sizes = bucketed.groupBy("lang", "band").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(language_window.orderBy("band")) - col("size")
    # Every selected bucket contains a text, so the sample size bounds the number of buckets to broadcast.
    selected_buckets = (
        bucket_sizes.withColumn("before", preceding_size)
        .filter(col("before") < budget_bytes)
        .select("lang", "band")
    )
    candidates = bucketed.join(broadcast(selected_buckets), ["lang", "band"], "semi")
    cumulative_size = F.sum("size").over(language_window.orderBy("draw"))
    return (
        candidates.withColumn("filled", cumulative_size)
        .filter(col("filled") <= budget_bytes)
        .select("draw")
    )


def _word_size_units(words: pa.Array) -> np.ndarray:
    return -(-pc.binary_length(words).to_numpy().astype(np.int64) // WORD_BYTES)


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    return map_texts(
        docs.sparkSession,
        model.predict,
        text,
        "struct<lang_pred: string, score: double>",
    )


def _split_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into runs of letters and combining marks.

    Returns:
        The distinct words, lowercased after deduplication; each token's index into those words; the offsets of
        each text's tokens; and whether each text contains a letter.
    """
    data, offsets = flatten_strings(texts)
    char_classes = _CHAR_CLASSIFIER.of(data)
    in_word = char_classes != _OTHER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    encoded = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary.cast(pa.string())).cast(pa.binary())
    has_letter = reduce_segments(np.maximum, char_classes, offsets) == _LETTER
    return (
        words,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_word], offsets),
        has_letter,
    )


def _extract_features(words: pa.Array, kind: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features of one kind and the word id of each. For n > 1, words are space-padded on both sides."""
    if kind == WHOLE_WORD:
        return words, np.arange(len(words))
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(b" ", words, b" ", b"") if kind > 1 else words
    )
    char_offsets = np.append(np.flatnonzero(is_char_start(data)), len(data))
    word_bounds = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_bounds) - kind + 1, 0)
    ngram_starts = expand_ranges(word_bounds[:-1], ngram_counts)
    lengths = char_offsets[ngram_starts + kind] - char_offsets[ngram_starts]
    return to_binary_array(
        data[expand_ranges(char_offsets[ngram_starts], lengths)],
        lengths_to_offsets(lengths),
    ), segment_ids(ngram_counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_bounded_slices(texts, COUNT_SLICE_BYTES):
                yield from _count_slice_features(language, texts[text_slice])


def _count_slice_features(
    language: pa.Scalar, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    words, token_ids, offsets, _ = _split_words(texts)
    word_text_pairs, pair_counts = np.unique(
        segment_ids(np.diff(offsets)) + token_ids.astype(np.int64) * len(texts),
        return_counts=True,
    )
    words = words.take(word_text_pairs // len(texts))
    text_ids = word_text_pairs % len(texts)
    for kind in BACKOFF:
        features, pair_ids = _extract_features(words, kind)
        encoded = features.dictionary_encode()
        feature_ids = encoded.indices.to_numpy().astype(np.int64)
        feature_text_pairs, _ = np.unique(
            feature_ids * len(texts) + text_ids[pair_ids], return_counts=True
        )
        columns = {
            "lang": pa.repeat(language, len(encoded.dictionary)),
            "kind": np.full(len(encoded.dictionary), kind, np.int32),
            "feature": encoded.dictionary,
            "count": np.bincount(feature_ids, pair_counts[pair_ids]).astype(np.int64),
            "texts": np.bincount(feature_text_pairs // len(texts)),
        }
        yield pa.record_batch(columns)
