"""Age-based dose eligibility for each register row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_element_at

from doseledger.functions.events import is_wrong_product, lockout_end_date
from doseledger.functions.status import eligibility_columns
from doseledger.operators.joins import hashed_join
from doseledger.operators.nesting import nest_by
from doseledger.operators.skew import build_hot_key_condition, skew_split_join
from doseledger.plans.doses.events import DOSE_KEY
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source

ELIGIBILITY_VIEW = "eligible_vaccinations"


def eligible_vaccinations(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every dose whose starting age a patient has reached, with its date range and current eligibility.

    A dose is ``currently_eligible`` up to its maximum age, except during a wrong-product lockout.
    Expired doses are included, and administrations and refusals do not affect eligibility. The result
    is also registered as the temporary view ``eligible_vaccinations``.
    """
    eligibility = dose_eligibility(Snapshot(spark, source, as_of))
    eligibility.createOrReplaceTempView(ELIGIBILITY_VIEW)
    return eligibility


def dose_eligibility(snapshot: Snapshot) -> DataFrame:
    """Build the ``eligible_vaccinations`` DataFrame from a snapshot.

    Lockouts are joined to the register as one map per patient to avoid shuffling the much larger set of dose rows.
    """
    wrong_products = hashed_join(
        snapshot.live_records(),
        snapshot.schedule.dose_index(is_wrong_product()),
        "code",
    )
    lockouts = wrong_products.groupBy(DOSE_KEY).agg(
        F.max(lockout_end_date()).alias("eligible_again_date")
    )
    lockouts_by_patient = nest_by(lockouts, *DOSE_KEY, "locks")

    patients = snapshot.registrations()
    is_hot_key = (
        None
        if snapshot.register_fits_broadcast
        else build_hot_key_condition(patients, ["patient_id"])
    )
    patients = skew_split_join(
        patients, lockouts_by_patient, ["patient_id"], "left", is_hot_key
    )
    return (
        snapshot.join_by_age(patients, snapshot.schedule.dose_rules)
        .withColumn(
            "eligible_again_date",
            try_element_at("locks", "vaccine_id")["eligible_again_date"],
        )
        .withColumns(eligibility_columns(snapshot.as_of))
        .select(
            *DOSE_KEY,
            "vaccine_name",
            "dose_number",
            "eligible_from_date",
            "eligible_to_date",
            "maximum_age_days",
            "currently_eligible",
            "eligible_again_date",
        )
    )
