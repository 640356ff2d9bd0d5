import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence

from doseledger.llm import spellings
from doseledger.llm.spellings import group_spellings, explode_words
from tests.llm.corpus import make_docs_df, collect_sorted
from tests.sessions import recording_plans


def brute_force_corrections(counts, min_length=5, min_count=3):
    """Compute the expected corrections by trying every single-character edit of every word."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + skipped :])
            for pos in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        neighbours[word] = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } & counts.keys()
        neighbours[word].discard(word)
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            w,
            correction,
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(correction),
        )
        for w, correction in corrections.items()
    )


def make_word_occurrences(spark, counts):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).coalesce(2)
    return counts_df.withColumn("rest", explode(sequence(lit(1), "n")))


def test_oversized_buckets_are_split_without_losing_pairs(large_spark, monkeypatch):
    monkeypatch.setattr(spellings, "BUCKET_GRAMS", 4)
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(1500)]
    words += ["common" + word for word in words[:500]]
    counts = {word: rng.choice([1, 2, 2, 3, 4, 8, 16, 40]) for word in words}
    result_df = group_spellings(
        make_word_occurrences(large_spark, counts), min_length=1, min_count=2
    )
    assert collect_sorted(result_df) == brute_force_corrections(
        counts, min_length=1, min_count=2
    )


def test_handles_correction_chains_ties_and_thresholds(spark):
    chain_counts = {
        "stone": 96,
        "store": 48,
        "stare": 24,
        "share": 12,
        "shark": 6,
        "sharks": 3,
    }
    other_counts = {
        "plane": 9,
        "plané": 9,
        "plant": 4,
        "plank": 5,
        "rare": 50,
        "stome": 2,
        "lonely": 3,
        "loneyl": 7,
    }
    rows = collect_sorted(
        group_spellings(make_word_occurrences(spark, chain_counts | other_counts))
    )
    assert rows == brute_force_corrections(chain_counts | other_counts)
    assert ("sharks", "shark", "stone", 3, 1, 6) in rows and (
        "plant",
        "plane",
        "plane",
        4,
        3,
        9,
    ) in rows
    assert ("plank", None, "plank", 5, 3, None) in rows and (
        "lonely",
        None,
        "lonely",
        3,
        0,
        None,
    ) in rows


def test_vocabulary_sized_tables_are_not_broadcast(spark):
    counts = {"stone": 12, "store": 6, "stare": 3}
    with recording_plans(spark) as plans:
        result_df = group_spellings(make_word_occurrences(spark, counts))
    assert collect_sorted(result_df) == brute_force_corrections(counts)
    assert any("Join" in plan for plan in plans) and not any(
        "BroadcastExchange" in plan for plan in plans
    )


def test_handles_very_long_words_and_nulls(spark):
    word = "ab" * 2000
    typo = word[:1234] + word[1235:]
    distant_word = f"x{word[1:-1]}x"
    rows = collect_sorted(
        group_spellings(
            make_word_occurrences(
                spark, {word: 6, typo: 3, distant_word: 3, None: 9, "": 9}
            )
        )
    )
    assert rows == [
        (word, None, word, 6, 1, None),
        (typo, word, word, 3, 1, 6),
        (distant_word, None, distant_word, 3, 0, None),
    ]


def test_explode_words_extracts_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "12 日本",
        "It's ÉTÉ, naïve×ÿĀb",
        "same",
        "same",
        "word " * 400_000,
    ]
    docs_df = make_docs_df(spark, [(None, text) for text in texts]).withColumn(
        "word", lit(0)
    )
    expected = Counter(["it", "s", "ÉtÉ", "naïve×ÿ", "b", "same", "same"]) + Counter(
        word=400_000
    )
    assert dict(explode_words(docs_df).groupBy("word").count().collect()) == expected


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert group_spellings(explode_words(make_docs_df(spark, []))).collect() == []
    with pytest.raises(ValueError):
        group_spellings(make_word_occurrences(spark, {}), ratio=1)
