"""A small synthetic immunisation schedule for tests with hand-computed expected results."""

from pathlib import Path

from tests.builders import (
    get_schedule_codes,
    make_code_lookup,
    make_rule,
    write_tables,
    make_incompatibility_fields,
)

TRIO_INCOMPATIBILITY = make_incompatibility_fields(
    "PAIR_GIVEN,TRIO_DRUG", 6, "Repeat with the full product."
)

CLINIC_SCHEDULE = [
    make_rule(
        1,
        "Trio",
        "1",
        50,
        400,
        minimum_age_days=45,
        next_dose_vaccine_id=3,
        **TRIO_INCOMPATIBILITY
    ),
    make_rule(
        2, "Drops", "1", 50, 100, eligible_age_to_days=90, next_dose_vaccine_id=4
    ),
    make_rule(
        3,
        "Trio",
        "2",
        80,
        400,
        minimum_interval_days=30,
        next_dose_vaccine_id=5,
        **TRIO_INCOMPATIBILITY
    ),
    make_rule(4, "Drops", "2", 80, 170, minimum_interval_days=30),
    make_rule(
        5,
        "Trio",
        "3",
        110,
        400,
        minimum_interval_days=30,
        next_dose_vaccine_id=6,
        **TRIO_INCOMPATIBILITY
    ),
    make_rule(6, "Pair", "Booster", 380, 9200),
    make_rule(7, "Mist", "Annual", 700, 1500),
]


def write_clinic_tables(
    data_dir: Path,
    patients: list[dict],
    records: list[dict],
    **extra_tables: list[dict]
) -> str:
    tables = {
        "immunisation_schedule": CLINIC_SCHEDULE,
        "codes_lut": make_code_lookup(get_schedule_codes(CLINIC_SCHEDULE)),
        "patient_identifiable": patients,
        "observation": records,
    }
    return write_tables(data_dir, **tables | extra_tables)
