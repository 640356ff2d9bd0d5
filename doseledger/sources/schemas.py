"""Schemas of the input tables. All columns are nullable unless a comment says otherwise."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _change_feed_schema(table_schema: StructType) -> StructType:
    """Build a change feed schema. Each change is a full row image; the highest ``change_id`` is the latest."""
    return StructType([StructField("change_id", BIGINT), *table_schema])


PATIENT_SCHEMA = _build_schema(
    patient_id=TEXT,
    date_of_birth=DATE,
    is_deleted=INT,
    practice_id=BIGINT,
    updated_at=TIMESTAMP,
)

# observation_id is never null, and rows with the same id are exact duplicates.
OBSERVATION_SCHEMA = _build_schema(
    observation_id=BIGINT,
    patient_id=TEXT,
    core_concept_id=TEXT,
    clinical_effective_date=DATE,
    is_deleted=INT,
    recorded_at=TIMESTAMP,
    note=TEXT,
)

# The observation columns that events and statuses depend on.
RECORD_COLUMNS = (
    "observation_id",
    "patient_id",
    "core_concept_id",
    "clinical_effective_date",
    "is_deleted",
)

# One rule per scheduled dose. vaccine_id identifies the rule, not the vaccine.
SCHEDULE_SCHEMA = _build_schema(
    vaccine_id=BIGINT,
    vaccine_name=TEXT,
    dose_number=TEXT,
    diseases_protected_against=TEXT,
    vaccine_code=TEXT,
    trade_name=TEXT,
    administration_route=TEXT,
    schedule_age=TEXT,
    minimum_age_days=INT,
    maximum_age_days=INT,
    minimum_interval_days=INT,
    next_dose_vaccine_id=BIGINT,
    eligible_age_from_days=INT,
    eligible_age_to_days=INT,
    administered_cluster_id=TEXT,
    drug_cluster_id=TEXT,
    declined_cluster_id=TEXT,
    contraindicated_cluster_id=TEXT,
    incompatible_cluster_ids=TEXT,
    ineligibility_period_months=INT,
    incompatible_explanation=TEXT,
)

# Columns that must be non-null for a rule to be applied.
MANDATORY_RULE_COLUMNS = (
    "vaccine_id",
    "vaccine_name",
    "dose_number",
    "minimum_age_days",
    "maximum_age_days",
    "minimum_interval_days",
    "eligible_age_from_days",
    "eligible_age_to_days",
    "administered_cluster_id",
)

TABLE_SCHEMAS = {
    "patient_identifiable": PATIENT_SCHEMA,
    "patient_changes": _change_feed_schema(PATIENT_SCHEMA),
    "observation": OBSERVATION_SCHEMA,
    "observation_changes": _change_feed_schema(OBSERVATION_SCHEMA),
    "observation_extract": _build_schema(
        line_id=BIGINT, file_name=TEXT, line_text=TEXT
    ),
    "codes_lut": _build_schema(cluster_id=TEXT, cluster_description=TEXT),
    "immunisation_schedule": SCHEDULE_SCHEMA,
    "schedule_file": _build_schema(line_no=BIGINT, line_text=TEXT),
    "vaccine_property": _build_schema(
        vaccine_id=BIGINT, is_live=BooleanType(), is_injected=BooleanType()
    ),
    "vaccine_conflict": _build_schema(vaccine_id_a=BIGINT, vaccine_id_b=BIGINT),
    "practice": _build_schema(
        practice_id=BIGINT, practice_name=TEXT, district_name=TEXT, region_name=TEXT
    ),
    "practice_registration": _build_schema(
        registration_id=BIGINT,
        patient_id=TEXT,
        practice_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
    ),
    "patient_identity": _build_schema(
        patient_id=TEXT, given_name=TEXT, family_name=TEXT, postcode=TEXT
    ),
    "unmatched_details": _build_schema(
        observation_id=BIGINT,
        given_name=TEXT,
        family_name=TEXT,
        date_of_birth=DATE,
        postcode=TEXT,
        practice_id=BIGINT,
    ),
}
