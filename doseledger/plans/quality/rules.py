"""Validation of the current and proposed schedule editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    count_distinct,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from doseledger.functions.codes import incompatible_codes, rule_codes
from doseledger.operators.chains import traverse_links
from doseledger.operators.joins import union_all
from doseledger.operators.lookups import materialize_lookup, materialize_table
from doseledger.plans.snapshot import Snapshot
from doseledger.sources.csv_lines import accepted_rules, parse_schedule_lines
from doseledger.sources.tables import Source


def schedule_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``validate_schedule_editions`` on the current edition and the one proposed in ``schedule_file``."""
    snapshot = Snapshot(spark, source)
    proposed_rules = accepted_rules(
        parse_schedule_lines(snapshot.table("schedule_file"))
    )
    return validate_schedule_editions(
        {"current": snapshot.schedule.table, "proposed": proposed_rules},
        snapshot.schedule.known_codes,
    )


def validate_schedule_editions(
    editions: dict[str, DataFrame], known_codes: DataFrame
) -> DataFrame:
    """Validate each edition independently and return one row per ``edition``, rule and ``finding``.

    - reversed_window: the lower bound of an age range exceeds its upper bound.
    - window_mismatch: the eligibility window shown to users does not end at the maximum age.
    - missing_next, next_cycle: the next-dose link references a missing rule, or cycles back to this one.
    - unknown_code, unknown_incompatible: one of the rule's own or incompatible codes is not in the lookup.
    - own_code_incompatible, repeated_incompatible: an incompatible code is the rule's own code, or a duplicate.
    - no_lockout: the rule lists incompatible codes but has no lockout period.
    """
    rules = materialize_table(
        union_all(
            edition.withColumn("edition", lit(name))
            for name, edition in editions.items()
        )
    )
    return (
        _find_inconsistent_rules(rules)
        .union(_find_broken_links(rules))
        .union(_find_unknown_codes(rules, known_codes))
    )


def _find_inconsistent_rules(rules: DataFrame) -> DataFrame:
    incompatible = incompatible_codes()
    checks = {
        "reversed_window": (col("minimum_age_days") > col("maximum_age_days"))
        | (col("eligible_age_from_days") > col("eligible_age_to_days")),
        "window_mismatch": col("eligible_age_to_days") != col("maximum_age_days"),
        "own_code_incompatible": arrays_overlap(incompatible, rule_codes()),
        "repeated_incompatible": size(array_distinct(incompatible))
        < size(incompatible),
        "no_lockout": (size(incompatible) > 0)
        & (zeroifnull("ineligibility_period_months") < 1),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return rules.select("edition", "vaccine_id", explode(findings).alias("finding"))


def _find_broken_links(rules: DataFrame) -> DataFrame:
    link_col = "next_dose_vaccine_id"
    link_targets = rules.select("edition", col("vaccine_id").alias(link_col))
    dangling_rules = rules.filter(isnotnull(link_col)).join(
        link_targets, ["edition", link_col], "anti"
    )
    chains = traverse_links(rules, "vaccine_id", link_col, within=["edition"])
    cyclic_rules = chains.filter(col("loops_to") == col("vaccine_id"))
    return dangling_rules.select("edition", "vaccine_id", lit("missing_next")).union(
        cyclic_rules.select("edition", "vaccine_id", lit("next_cycle"))
    )


def _find_unknown_codes(rules: DataFrame, known_codes: DataFrame) -> DataFrame:
    codes_by_finding = create_map(
        lit("unknown_code"),
        array_compact(rule_codes()),
        lit("unknown_incompatible"),
        incompatible_codes(),
    )
    return (
        rules.select(
            "edition", "vaccine_id", explode(codes_by_finding).alias("finding", "codes")
        )
        .withColumn("code_used", explode("codes"))
        .join(known_codes, "code_used", "anti")
        .select("edition", "vaccine_id", "finding")
        .distinct()
    )


def incompatible_code_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per entry in each rule's incompatible code list, with record and patient counts.

    Dose-level events only match a rule's own known codes, so any other entry is not ``detectable`` at
    that level and appears only in the series-level jobs.
    """
    snapshot = Snapshot(spark, source)
    code = col("code")
    known_codes = snapshot.schedule.known_codes.distinct()
    incompatible_entries = materialize_table(
        snapshot.schedule.table.select(
            "*", posexplode(incompatible_codes()).alias("place", "code")
        )
        .join(known_codes, code == col("code_used"), "left")
        .withColumn(
            "detectable",
            array_contains(rule_codes(), col("code_used")).eqNullSafe(True),
        )
    )
    usage_counts = (
        snapshot.coded_records(
            materialize_lookup(incompatible_entries.select("code")), ["observation_id"]
        )
        .groupBy(code)
        .agg(
            count_distinct("observation_id").alias("records"),
            count_distinct("patient_id").alias("patients"),
        )
    )
    return incompatible_entries.join(usage_counts, "code", "left").select(
        "vaccine_id",
        (col("place") + 1).alias("item_no"),
        "vaccine_name",
        "dose_number",
        code.alias("incompatible_cluster_id"),
        "detectable",
        zeroifnull("records").alias("records"),
        zeroifnull("patients").alias("patients"),
    )
