"""Group patients into households, so one contact covers every family member with doses due."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    replace,
    zeroifnull,
)

from doseledger.functions.events import is_refusal
from doseledger.operators.components import connected_components
from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.plans.outreach.recall import patients_to_invite
from doseledger.plans.series.events import series_records
from doseledger.plans.snapshot import Snapshot, is_live
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source
from doseledger.sources.workspace import interim_tables, stored

ADDRESS_KEY = ["family_name", "postcode"]

# Placeholder postcode for patients with no fixed address, in normalised form (lowercase, no spaces).
NO_FIXED_ADDRESS_POSTCODE = "qzz00000"


def household_outreach(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every non-deleted patient, of any age, with their household's outreach totals.

    Patients are linked if they share a current or former family name and postcode, ignoring case and spaces.
    The no-fixed-address postcode is excluded from matching. A household is a connected component of these links,
    identified by its smallest patient ID. ``members_due``, ``doses_due`` and the earliest ``deadline`` match
    ``recall_list``, and ``members_refusing`` counts members under the age limit who have ever declined a vaccine.

    No household is collected into a single task, so heavily skewed addresses are handled safely.
    """
    snapshot = Snapshot(spark, source, as_of)
    register_df = snapshot.table("patient_identifiable", "patient_id", "is_deleted")
    patients_df = register_df.filter(is_live()).select("patient_id").dropna().distinct()
    due_df = patients_to_invite(snapshot).select("patient_id", "doses_due", "deadline")
    refusals_df = (
        series_records(snapshot, only=is_refusal()).select("patient_id").distinct()
    )
    cohort_refusals_df = refusals_df.join(
        snapshot.cohort, "patient_id", "semi"
    ).withColumn("refuses", lit(True))
    with interim_tables(spark) as materialize:
        components_df = connected_components(
            _links(materialize(_addresses(snapshot, patients_df))), materialize
        ).toDF("patient_id", "root")
        assignments_df = patients_df.join(
            components_df, "patient_id", "left"
        ).withColumn("household_id", coalesce("root", "patient_id"))
        members_df = stored(
            assignments_df.join(due_df, "patient_id", "left").join(
                cohort_refusals_df, "patient_id", "left"
            )
        )

    households_df = members_df.groupBy("household_id").agg(
        count("*").alias("members"),
        count("doses_due").alias("members_due"),
        zeroifnull(F.sum("doses_due")).alias("doses_due"),
        F.min("deadline").alias("deadline"),
        count("refuses").alias("members_refusing"),
    )
    member_ids_df = members_df.select("patient_id", "household_id")
    is_hot_key = build_hot_key_condition(members_df, ["household_id"])
    return salted_join(
        member_ids_df, households_df, ["household_id"], "inner", is_hot_key
    ).select("patient_id", *households_df.columns)


def _addresses(snapshot: Snapshot, patients_df: DataFrame) -> DataFrame:
    normalised_cols = {
        name: nullif(lower(replace(name, lit(" "))), lit("")) for name in ADDRESS_KEY
    }
    identities_df = (
        snapshot.table("patient_identity", "patient_id", *ADDRESS_KEY)
        .withColumns(normalised_cols)
        .dropna()
    )
    return (
        identities_df.filter(col("postcode") != NO_FIXED_ADDRESS_POSTCODE)
        .distinct()
        .join(patients_df, "patient_id", "semi")
    )


def _links(addresses_df: DataFrame) -> DataFrame:
    """Build edges from each patient to the smallest ID at their address, giving the same components as all pairs."""
    roots_df = addresses_df.groupBy(ADDRESS_KEY).agg(F.min("patient_id").alias("root"))
    joined_df = salted_join(
        addresses_df,
        roots_df,
        ADDRESS_KEY,
        "inner",
        build_hot_key_condition(addresses_df, ADDRESS_KEY),
    )
    return joined_df.filter(col("patient_id") != col("root")).select(
        col("patient_id").alias("id"), "root"
    )
