import zlib
from collections import Counter
from math import exp, log

import pytest
import regex
from pyspark.sql.functions import lit

from doseledger.llm.language import (
    BACKOFF,
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from doseledger.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_long_text,
    get_executed_plan,
    generate_prose,
    read_sample_rows,
)

TRAINING_TEXTS = {
    "de": "Der Hund schläft und die Katze schleicht durch die Küche",
    "en": "The dog is sleeping and the cat is walking through the kitchen",
    "ru": "Собака спит а кошка ходит по кухне",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_TEXTS.items(),
        *TRAINING_TEXTS.items(),
        (None, "unlabelled words"),
        ("en", None),
        ("de", "123"),
    ]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def size(words):
    return sum(-(-len(word.encode()) // 16) for word in words)


def unknown_word_size(words):
    """Return the total size of the words that count as unknown.

    With one training text per language, no n-gram has a document frequency of two, so every word that
    contains a 4-gram is unknown.
    """
    return size(word for word in words if features(word, 4))


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force(text):
    counts = {
        (language, order): Counter(
            feature
            for word in tokenize(training_text)
            for feature in features(word, order)
        )
        for language, training_text in TRAINING_TEXTS.items()
        for order in BACKOFF
    }
    log_likelihoods = dict.fromkeys(TRAINING_TEXTS, 0.0)
    unseen_frequency = UNSEEN_FREQUENCY
    scored_words = []
    for word, occurrences in Counter(tokenize(text)).items():
        for order in BACKOFF:
            if known_features := [
                feature
                for feature in features(word, order)
                if any(counts[language, order][feature] for language in TRAINING_TEXTS)
            ]:
                for language in TRAINING_TEXTS:
                    feature_counts = counts[language, order]
                    log_likelihoods[language] += (
                        occurrences
                        * sum(
                            log(
                                feature_counts[feature] / feature_counts.total()
                                or unseen_frequency
                            )
                            for feature in known_features
                        )
                        / len(known_features)
                    )
                scored_words += [word] * occurrences
                break
    best_language = max(log_likelihoods, key=log_likelihoods.get)
    normalizer = sum(
        exp(log_likelihood - log_likelihoods[best_language])
        for log_likelihood in log_likelihoods.values()
    )
    baseline_unknown_rate = unknown_word_size(
        tokenize(TRAINING_TEXTS[best_language])
    ) / size(tokenize(TRAINING_TEXTS[best_language]))
    excess_unknown_size = max(
        unknown_word_size(scored_words) - baseline_unknown_rate * size(scored_words), 0
    )
    return (
        best_language,
        (size(scored_words) + 1 - excess_unknown_size)
        / (size(tokenize(text)) + 1)
        / normalizer,
    )


def test_scores_match_brute_force(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "THE DOG",
        "talking",
        "schlicht",
        "собаки",
        "die dog",
        "ü",
        "́",
        "12 + 3",
    ]
    texts.append(generate_long_text(2_000_000))
    docs_df = make_docs_df(spark, [(1, text) for text in texts]).withColumn(
        "score", lit("replaced")
    )
    for row in identify_languages(docs_df, model).collect():
        language, score = (
            brute_force(row.text)
            if regex.search(r"\p{L}", row.text or "")
            else ("und", 0)
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(score, abs=1e-4),
        ), row.text


def test_unseen_words_back_off_to_character_ngrams(spark, model):
    docs_df = make_docs_df(spark, enumerate(["talking", "schlicht", "собаки"]))
    assert [row.lang_pred for row in identify_languages(docs_df, model).collect()] == [
        "en",
        "de",
        "ru",
    ]


def test_filter_drops_only_unidentifiable_documents(spark, model):
    filtered_df = filter_by_language(
        make_docs_df(spark, enumerate(["the cat", None, "42", "日本語", "die Katze"])),
        model,
    )
    assert get_executed_plan(filtered_df).count("in_slices(") == 1
    assert [row.doc_id for row in filtered_df.collect()] == [0, 4]


def get_model_state(model):
    vocabulary = [
        feature for order in BACKOFF for feature in model.features[order].to_pylist()
    ]
    profiles = {
        language: sorted(zip(*map(list, profile)))
        for language, profile in model.languages.items()
    }
    return vocabulary, profiles, model.strange_shares


def test_training_sample_is_bounded_and_ignores_duplicates(spark):
    rows = [(["de", "en"][n % 2], generate_prose(n, 20)) for n in range(400)] + [
        ("de", generate_prose(0, 5000))
    ]
    training_df = spark.createDataFrame(rows, "lang string, text string")
    duplicates_df = spark.range(30_000).select(*map(lit, rows[0]))
    model = fit_language_model(training_df, sample_bytes=20_000)
    assert get_model_state(
        fit_language_model(training_df.union(duplicates_df), sample_bytes=20_000)
    ) == get_model_state(model)
    known_words = {word.decode() for word in model.features[0].to_pylist()}
    sampled_rows = [
        (language, text)
        for language, text in rows
        if known_words.issuperset(text.split())
    ]
    assert known_words == {word for _, text in sampled_rows for word in text.split()}
    for label in ("de", "en"):
        assert (
            9_700
            < sum(
                len(text.encode()) + 100
                for language, text in sampled_rows
                if language == label
            )
            <= 10_000
        )


def test_supports_many_labels(spark):
    docs_df = spark.createDataFrame(
        [(f"l{n}", generate_prose(n, 12)) for n in range(600)],
        "lang string, text string",
    ).coalesce(2)
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    )


def test_score_tracks_fraction_of_text_in_language(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    english_words = max(
        (doc["text"] for doc in read_sample_rows(sample_dir) if doc["lang"] == "en"),
        key=len,
    ).split()
    mixed_docs = [
        (n, f"{' '.join(english_words[:n])} {generate_prose(n, 400 - n)}")
        for n in (400, 300, 200, 100)
    ]
    rows = identify_languages(
        make_docs_df(spark, mixed_docs), fit_language_model(docs_df)
    ).collect()
    assert [row.score for row in rows] == pytest.approx([1, 0.75, 0.5, 0.25], abs=0.06)


def test_handles_unlabelled_or_empty_training_data(spark):
    docs_df = make_docs_df(spark, [(1, "words"), (2, "42")]).withColumn(
        "lang", lit(None).cast("string")
    )
    for training_df in (docs_df, docs_df.limit(0)):
        model = fit_language_model(training_df)
        assert {row[-2:] for row in identify_languages(docs_df, model).collect()} == {
            ("und", 0)
        }
        assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
            1
        ]


def test_held_out_accuracy(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)
