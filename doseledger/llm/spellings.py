"""Group rare spelling variants under more frequent words at edit distance 1.

The similarity join uses the asymmetric signatures of Qin et al., "Efficient exact edit similarity query
processing with the asymmetric signature scheme". One word of a pair is split into two disjoint chunks. A single
edit affects only one chunk, so the other matches a positional q-gram of the second word, shifted by at most 1.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    left,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    stack,
    struct,
    substr,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from doseledger.llm.runtime import sanitize_text
from doseledger.operators.joins import hashed_join, prevent_broadcast, union_all
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.sources.workspace import Store, interim_tables, stored

# Matches ASCII letters and the upper range of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Limits on q-grams per bucket and characters compared during verification. Buckets over either are split again.
BUCKET_GRAMS = 64
MAX_VERIFY_LENGTH = 32

# Words in a bucket have the ``shared`` characters in common. Inserting ``rest`` into them at offset ``start``
# rebuilds the word. ``rest`` has length ``span`` on the chunk side, and ``span`` or ``span - 1`` on the q-gram side.
_BUCKET_KEY = ["shared", "start", "span"]


def explode_words(
    docs: DataFrame, text: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return one row per match of ``pattern`` in the full text, adding the match as ``word`` with A-Z lowercased.

    Null, empty and non-matching texts produce no rows. Each text is tokenized in a single task, however long it is.
    """
    words = docs.withColumn(
        "word", explode(regexp_extract_all(sanitize_text(text), lit(pattern), 0))
    )
    # lower() is much faster than translate(), and is safe for pure ASCII words and words it leaves unchanged.
    can_use_lower = (octet_length("word") == F.length("word")) | (
        lower("word") == col("word")
    )
    lowercased = when(can_use_lower, lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return words.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
) -> DataFrame:
    """Count words and map each one to the more frequent spelling it is likely a variant of.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point. Null words are ignored, duplicate
    rows are each counted, and empty input returns no rows. Comparison time is linear in word length.

    Returns:
        word, n: the word and its occurrence count.
        n_near: the number of neighbours.
        form, form_n: the most frequent neighbour (ties broken by code-point order) and its occurrence count;
            both null unless that count is at least ``ratio`` times ``n``.
        root: the last word in the chain of ``form`` links, or the word itself if it has no form.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "A form must be commoner than its variant, and a word must have a letter."
        )
    words = occurrences.select(col(word).alias("word")).filter(
        F.length("word") >= min_length
    )
    word_counts = (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    with interim_tables(occurrences.sparkSession) as store:
        vocabulary = store(word_counts)
        most_frequent = F.min(
            struct((-col("other_n")).alias("minus_n"), "other")
        ).alias("commonest")
        neighbours = (
            find_one_edit_pairs(vocabulary, store)
            .groupBy("word")
            .agg(count("*").alias("n_near"), most_frequent)
        )
        form_n = -col("commonest.minus_n")
        has_form = form_n >= col("n") * ratio
        forms = store(
            vocabulary.join(prevent_broadcast(neighbours), "word", "left").select(
                "word",
                when(has_form, col("commonest.other")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(has_form, form_n).alias("form_n"),
            )
        )
        roots = prevent_broadcast(_roots(forms, store))
        with_roots = forms.join(roots, "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
        return stored(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_one_edit_pairs(vocabulary: DataFrame, store: Store) -> DataFrame:
    """Return (``word``, ``other``, ``other_n``) for all pairs at edit distance 1, given distinct ``word`` and ``n``.

    A chunk shared by many words, such as a common suffix, creates a hot bucket. The edit must then be in the
    remainder of the word, so the remainder is recursively split into chunks and q-grams until the bucket is small.
    No pairs are lost. Single-character remainders are not split: all their pairs match, and the alphabet size
    bounds their number.
    """
    length = F.length("word")
    join_sides = stack(
        lit(3), lit(True), length, lit(False), length, lit(False), length + 1
    )
    pending = vocabulary.select(
        col("word").alias("rest"), "n", join_sides.alias("is_chunk", "span")
    )
    pending = pending.withColumns({"shared": lit(""), "start": lit(0)})
    final_signatures = []
    while not final_signatures or not pending.isEmpty():
        signatures = store(_flag_hot_buckets(_generate_signatures(pending)))
        final_signatures.append(signatures.filter(~col("is_crowded")))
        pending = signatures.filter("is_crowded")

    pairs = _find_verified_pairs(union_all(final_signatures)).distinct()
    symmetric_pairs = stack(lit(2), "word", "other", "other_n", "other", "word", "n")
    return pairs.select(symmetric_pairs.alias("word", "other", "other_n"))


def _generate_signatures(df: DataFrame) -> DataFrame:
    """Emit one row per chunk or candidate q-gram of ``rest``, moving that substring into ``shared``.

    A positional q-gram can only match a chunk within one position of it. The lengths determine which of the three
    shifts a single edit could cause, so the other q-grams are filtered out before the shuffle.
    """
    span, chunk_pos, size, gram_pos = map(col, ("span", "at", "size", "place"))
    half = shiftright(span, 1)
    chunks = df.select(
        "*", stack(lit(2), lit(0), span - half, span - half, half).alias("at", "size")
    )
    max_shift = when(col("is_chunk"), 0).otherwise(1)
    grams = chunks.withColumn(
        "place", explode(sequence(chunk_pos - max_shift, chunk_pos + max_shift))
    )
    is_first = chunk_pos == 0
    substring = substr("rest", gram_pos + 1, size)
    return grams.filter(
        gram_pos - chunk_pos == when(is_first, 0).otherwise(F.length("rest") - span)
    ).select(
        concat(
            left("shared", "start"), substring, substr("shared", col("start") + 1)
        ).alias("shared"),
        (col("start") + when(is_first, size).otherwise(0)).alias("start"),
        (span - size).alias("span"),
        when(is_first, substr("rest", size + 1))
        .otherwise(left("rest", gram_pos))
        .alias("rest"),
        "n",
        "is_chunk",
    )


def _flag_hot_buckets(signatures: DataFrame) -> DataFrame:
    """Drop buckets where no chunk matches another word's q-gram, and flag those to split again as ``is_crowded``.

    Buckets are counted by key hash. A collision can only cause a bucket to be kept or split unnecessarily.
    """
    hashed = signatures.withColumn("bucket", xxhash64(*_BUCKET_KEY))
    gram_count = count_if(~col("is_chunk")).alias("grams")
    bucket_stats = hashed.groupBy("bucket").agg(
        bool_or("is_chunk").alias("has_chunk"), gram_count
    )
    candidates = bucket_stats.filter(col("has_chunk") & (col("grams") > 1)).select(
        "bucket", "grams"
    )
    joined = salted_join(
        hashed,
        prevent_broadcast(candidates),
        ["bucket"],
        "inner",
        build_hot_key_condition(hashed, ["bucket"]),
    )
    is_hot = (col("span") > 1) & (
        (col("grams") > BUCKET_GRAMS) | (col("span") > MAX_VERIFY_LENGTH)
    )
    return joined.select(*signatures.columns, is_hot.alias("is_crowded"))


def _find_verified_pairs(signatures: DataFrame) -> DataFrame:
    """Join chunks to q-grams and keep the pairs at edit distance 1. The result may contain duplicates.

    Words in a bucket differ only in ``rest``, so comparing that column gives their edit distance.
    """
    chunks = signatures.filter("is_chunk").select(*_BUCKET_KEY, "rest", "n")
    grams = (
        signatures.filter(~col("is_chunk"))
        .select(*_BUCKET_KEY, "rest", "n")
        .toDF(*_BUCKET_KEY, "other_rest", "other_n")
    )
    grams = grams.withColumn("is_shorter", F.length("other_rest") < col("span"))
    candidates = hashed_join(chunks, prevent_broadcast(grams), _BUCKET_KEY)
    # Equal-length words join in both directions, so keep only one ordering.
    is_canonical_order = col("is_shorter") | (col("rest") < col("other_rest"))
    prefix = left("shared", "start")
    suffix = substr("shared", col("start") + 1)
    word, other = (
        concat(prefix, rest_col, suffix) for rest_col in ("rest", "other_rest")
    )
    verified = candidates.filter(
        is_canonical_order & (levenshtein("rest", "other_rest", 1) == 1)
    )
    return verified.select(word.alias("word"), "n", other.alias("other"), "other_n")


def _roots(forms: DataFrame, store: Store) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Each iteration doubles the number of links followed. Counts increase along every link, so there are no cycles.
    """
    roots = forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    )
    while not roots.filter("moved").isEmpty():
        next_hops = roots.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = salted_join(
            roots,
            prevent_broadcast(next_hops),
            ["root"],
            "left",
            build_hot_key_condition(roots, ["root"]),
        )
        root_changed = isnotnull("further").alias("moved")
        roots = store(
            joined.select(
                "word", coalesce("further", "root").alias("root"), root_changed
            )
        )
    return roots.drop("moved")
