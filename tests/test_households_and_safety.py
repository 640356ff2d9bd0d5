"""Tests for household outreach and the post-dose safety screen against hand-computed results."""

import random

import doseledger
from tests.builders import (
    get_schedule_codes,
    days_ago,
    make_code_lookup,
    make_patient,
    make_observation,
    rows,
)
from tests.clinic import CLINIC_SCHEDULE, write_clinic_tables


def identity(patient_id, family_name, postcode):
    return {"patient_id": patient_id, "family_name": family_name, "postcode": postcode}


def test_households_link_via_former_addresses_but_not_deleted_patients_or_missing_addresses(
    spark, tmp_path
):
    baby = make_patient("baby", 60)
    parent = make_patient("parent", 12_000)
    others = [
        make_patient(name, 10_000) for name in ("aunt", "drifter", "stranger")
    ] + [make_patient("gone", 60, is_deleted=1)]
    identities = [
        identity("baby", "Van Öst", "QA1 2"),
        identity("parent", "VANÖST", " qa12"),
        identity("parent", "Reed", "QB3"),
        identity("aunt", "reed", "QB 3"),
        identity("gone", "Reed", "QB3"),
        identity("gone", "Reed", "QC4"),
        identity("stranger", "Reed", "QC4"),
        *(
            identity(name, "Reed", postcode)
            for name in ("aunt", "drifter")
            for postcode in ("QZZ 00000", " ", None)
        ),
    ]
    records = [
        make_observation(baby, "DROPS_REFUSED", 55),
        make_observation(parent, "TRIO_REFUSED", 55),
    ]
    input_dir = write_clinic_tables(
        tmp_path, [baby, parent, *others], records, patient_identity=identities
    )
    household_values = ("aunt", 3, 1, 1, days_ago(60 - 400), 1)
    singleton_rows = [
        (name, name, 1, 0, 0, None, 0) for name in ("drifter", "stranger")
    ]
    expected = sorted(
        [
            *((name, *household_values) for name in ("aunt", "baby", "parent")),
            *singleton_rows,
        ]
    )
    assert rows(doseledger.household_outreach(spark, input_dir)) == expected


def test_long_address_chain_and_hot_address_form_one_household(large_spark, tmp_path):
    ids = random.Random(0).sample([f"p{i:03}" for i in range(160)], 160)
    chain_rows = [
        identity(name, "Reed", f"Q{i + offset}")
        for i, name in enumerate(ids[:60])
        for offset in (0, 1)
    ]
    hot_address_rows = [identity(name, "Reed", "Q0") for name in ids[60:]]
    input_dir = write_clinic_tables(
        tmp_path,
        [make_patient(name, 10_000) for name in ids],
        [],
        patient_identity=chain_rows + hot_address_rows,
    )
    assert (
        rows(
            doseledger.household_outreach(large_spark, input_dir),
            "household_id",
            "members",
        )
        == [("p000", 160)] * 160
    )


def test_findings_count_only_when_exclusively_before_or_after_observable_doses(
    spark, tmp_path
):
    child = make_patient("child", 500)
    doses = [
        make_observation(child, "TRIO_GIVEN", age) for age in (27, 100, 200, 220, 473)
    ]
    fevers = [
        make_observation(child, "FEVER", age)
        for age in (30, 71, 72, 100, 101, 101, 128, 129, 210, 220, 474, None)
    ]
    rashes = [make_observation(child, "RASH", age) for age in range(101, 118)] + [
        make_observation(child, "RASH", 99, is_deleted=1)
    ]
    ignored = [
        make_observation(child, code, 101) for code in ("DROPS_REFUSED", "UNKNOWN")
    ]
    code_lookup = make_code_lookup(
        [*get_schedule_codes(CLINIC_SCHEDULE), "FEVER", "FEVER", "RASH"]
    )
    input_dir = write_clinic_tables(
        tmp_path, [child], doses + fevers + rashes + ignored, codes_lut=code_lookup
    )
    screen_df = doseledger.post_dose_safety_screen(spark, input_dir)
    assert rows(screen_df) == [
        (1, "FEVER", 3, 1, 1, 1.0, False),
        (1, "RASH", 17, 0, 1, 17 / 17**0.5, True),
    ]
