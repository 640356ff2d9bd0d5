"""Impact analysis of a proposed schedule edition on the current cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, struct, when

from doseledger.functions.events import YES
from doseledger.operators.lookups import materialize_table
from doseledger.plans.doses.eligibility import dose_eligibility
from doseledger.plans.doses.events import DOSE_KEY
from doseledger.plans.quality.rules import validate_schedule_editions
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.csv_lines import (
    accepted_rules,
    parse_schedule_lines,
    rejected_rule_lines,
)
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import resolve_output_folder


def schedule_change_impact(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the patients who gain or lose current eligibility under the proposal, per rule in either edition.

    ``rule_change`` is added, removed, changed or same. Events and lockouts are evaluated under each
    edition's own rules. A rule whose CSV line is rejected appears as removed, so review the result alongside
    the ``proposed_schedule_quarantine`` and ``proposed_schedule_findings`` tables. The current schedule
    is not modified.
    """
    snapshot = Snapshot(spark, source, as_of)
    proposed_rules = _load_and_check_proposal(
        snapshot, resolve_output_folder(spark, output_dir)
    )

    eligible_now = col("now")
    eligible_proposed = col("proposed")
    counts = (
        _eligible_patients(snapshot, is_proposal=False)
        .union(
            _eligible_patients(
                snapshot.replacing(immunisation_schedule=proposed_rules),
                is_proposal=True,
            )
        )
        .groupBy(DOSE_KEY)
        .agg(
            bool_or(~col("is_proposal")).alias("now"),
            bool_or("is_proposal").alias("proposed"),
        )
        .groupBy("vaccine_id")
        .agg(
            count_if(eligible_now).alias("eligible_now"),
            count_if(eligible_proposed).alias("eligible_proposed"),
            count_if(~eligible_now).alias("gained"),
            count_if(~eligible_proposed).alias("lost"),
        )
    )
    return (
        _diff_rules(snapshot.schedule.table, proposed_rules)
        .join(counts, "vaccine_id", "left")
        .fillna(0)
    )


def _load_and_check_proposal(snapshot: Snapshot, output_dir: str) -> DataFrame:
    parsed_lines = materialize_table(
        parse_schedule_lines(snapshot.table("schedule_file"))
    )
    proposed_rules = accepted_rules(parsed_lines)
    findings = validate_schedule_editions(
        {"proposed": proposed_rules}, snapshot.schedule.known_codes
    )
    StoredTable(snapshot.spark, f"{output_dir}/proposed_schedule_quarantine").replace(
        rejected_rule_lines(parsed_lines)
    )
    StoredTable(snapshot.spark, f"{output_dir}/proposed_schedule_findings").replace(
        findings
    )
    return proposed_rules


def _eligible_patients(snapshot: Snapshot, is_proposal: bool) -> DataFrame:
    eligibility = dose_eligibility(snapshot)
    eligible = eligibility.filter(
        (col("currently_eligible") == YES) & isnotnull("patient_id")
    )
    return eligible.select(*DOSE_KEY, lit(is_proposal).alias("is_proposal"))


def _diff_rules(current_rules: DataFrame, proposed_rules: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return (
        current_rules.select("vaccine_id", struct("*").alias("old"))
        .join(
            proposed_rules.select("vaccine_id", struct("*").alias("new")),
            "vaccine_id",
            "full",
        )
        .select("vaccine_id", change_type.alias("rule_change"))
    )
