"""Record linkage: match observations recorded under the placeholder patient ID to real patients."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    levenshtein,
    lit,
    lower,
    nullif,
    replace,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doseledger.operators.joins import union_all
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.plans.snapshot import Snapshot, is_live
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows

BIRTH = "date_of_birth"
GIVEN = "given_name"
FAMILY = "family_name"
POSTCODE = "postcode"
PRACTICE = "practice_id"
MIN_MATCH_SCORE = 4

# Any four of the five fields include one of these groups, so only pairs that share a blocking key need scoring.
BLOCKING_FIELDS = (
    (BIRTH, POSTCODE, GIVEN),
    (BIRTH, POSTCODE, FAMILY),
    (BIRTH, PRACTICE, GIVEN, FAMILY),
    (POSTCODE, PRACTICE, GIVEN, FAMILY),
)

# Maximum length of the name prefix or suffix used in a blocking key.
FRAGMENT_LENGTH = 3


def placeholder_record_matching(
    spark: SparkSession, source: Source, placeholder: str = "P000000000000"
) -> DataFrame:
    """Suggest a patient for each non-deleted record under the ``placeholder`` ID, using its demographic details.

    Non-deleted patients of any age score one point each for matching the birth date, postcode, given name and
    family name (names within edit distance 1), and for being registered at the recording practice on the event
    date. Former names and postcodes also match; case and spaces are ignored. ``candidates`` counts patients
    scoring at least four. A record is matched if one candidate has the top score, and ambiguous if several tie.
    No records are reassigned: the suggestions are for manual review.
    """
    snapshot = Snapshot(spark, source)
    records = snapshot.table(
        "observation",
        "observation_id",
        "patient_id",
        "clinical_effective_date",
        "is_deleted",
    )
    records = records.filter(is_live() & (col("patient_id") == placeholder))
    records = records.select(
        "observation_id", col("clinical_effective_date").alias("day")
    ).distinct()
    details = _normalise_spelling(snapshot.table("unmatched_details")).distinct()
    records = checkpoint_rows(records.join(details, "observation_id", "left"))

    field_values = checkpoint_rows(_patient_field_values(snapshot, placeholder))
    record_keys = union_all(
        _build_blocking_keys(records, block, "observation_id")
        for block in BLOCKING_FIELDS
    )
    patient_keys = union_all(
        _build_blocking_keys(
            _field_combinations(field_values, block), block, "patient_id"
        )
        for block in BLOCKING_FIELDS
    )
    pairs = (
        salted_join(
            record_keys,
            patient_keys,
            ["key"],
            "inner",
            build_hot_key_condition(record_keys, ["key"]),
        )
        .drop("key")
        .distinct()
    )

    candidates = _score_pairs(
        checkpoint_rows(pairs.join(records, "observation_id")), field_values
    ).filter(col("score") >= MIN_MATCH_SCORE)
    score_counts = candidates.groupBy("observation_id", "score").agg(
        count("*").alias("tied"), F.min("patient_id").alias("id")
    )
    best_matches = score_counts.groupBy("observation_id").agg(
        F.max(struct("score", "tied", "id")).alias("best"),
        F.sum("tied").alias("candidates"),
    )
    tie_count = col("best.tied")
    return records.join(best_matches, "observation_id", "left").select(
        "observation_id",
        when(tie_count == 1, "matched")
        .when(tie_count > 1, "ambiguous")
        .otherwise("unmatched")
        .alias("match_state"),
        when(tie_count == 1, col("best.id")).alias("suggested_patient_id"),
        col("best.score").alias("best_score"),
        zeroifnull("candidates").alias("candidates"),
    )


def _normalise_spelling(df: DataFrame) -> DataFrame:
    normalised = {
        name: nullif(lower(replace(name, lit(" "))), lit(""))
        for name in (GIVEN, FAMILY, POSTCODE)
    }
    return df.withColumns(normalised)


def _patient_field_values(snapshot: Snapshot, placeholder: str) -> DataFrame:
    """Return one row per non-deleted patient and known field value, with the other fields' columns null."""
    patients = snapshot.table(
        "patient_identifiable", "patient_id", BIRTH, "is_deleted"
    ).filter(is_live())
    identities = _normalise_spelling(snapshot.table("patient_identity"))
    registrations = snapshot.table(
        "practice_registration", "patient_id", PRACTICE, "start_date", "end_date"
    )
    identity_dfs = (
        identities.select("patient_id", field) for field in (GIVEN, FAMILY, POSTCODE)
    )
    field_values = reduce(
        lambda a, b: a.unionByName(b, True),
        (patients.drop("is_deleted"), *identity_dfs, registrations),
    )
    non_placeholder_values = field_values.filter(
        col("patient_id") != placeholder
    ).distinct()
    return non_placeholder_values.join(
        patients.select("patient_id").distinct(), "patient_id", "semi"
    )


def _field_combinations(field_values: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_dfs = (
        field_values.select("patient_id", field).dropna().distinct() for field in fields
    )
    return reduce(lambda acc, df: acc.join(df, "patient_id"), field_dfs)


def _build_blocking_keys(
    df: DataFrame, fields: Sequence[str], id_column: str
) -> DataFrame:
    df = df.dropna(subset=list(fields))
    for name in (GIVEN, FAMILY):
        if name in fields:
            df = df.withColumn(name, explode(_name_fragments(col(name))))
    return df.select(id_column, xxhash64(lit(" ".join(fields)), *fields).alias("key"))


def _name_fragments(name: Column) -> Column:
    """Return prefixes and suffixes such that names within edit distance 1 share at least one.

    A single edit leaves the first or last half of the shorter name intact, and either name may be the shorter.
    """
    lengths = [
        least(shiftright(F.length(name) - length_diff, 1), lit(FRAGMENT_LENGTH))
        for length_diff in (0, 1)
    ]
    prefixes = (concat(left(name, length), lit(" ")) for length in lengths)
    return array_distinct(
        array(*prefixes, *(right(name, length) for length in lengths))
    )


def _score_pairs(pairs: DataFrame, field_values: DataFrame) -> DataFrame:
    known_values = field_values.select("patient_id", struct("*").alias("known"))
    joined = salted_join(
        pairs,
        known_values,
        ["patient_id"],
        "inner",
        build_hot_key_condition(pairs, ["patient_id"]),
    )
    is_registered = col("day").between(
        col("known.start_date"), coalesce("known.end_date", "day")
    )
    match_conditions = [
        *(col(field) == col("known")[field] for field in (BIRTH, POSTCODE)),
        *(levenshtein(field, col("known")[field]) <= 1 for field in (GIVEN, FAMILY)),
        (col(PRACTICE) == col("known")[PRACTICE]) & is_registered,
    ]
    score = sum(
        F.max(condition.eqNullSafe(True).cast("int")) for condition in match_conditions
    )
    return joined.groupBy("observation_id", "patient_id").agg(score.alias("score"))
