"""Tests for dose-level outputs against hand-computed results, with one patient per business rule."""

from collections import Counter
from datetime import date

import pytest

import doseledger
from doseledger.settings import AGE_LIMIT_DAYS
from tests.builders import (
    get_schedule_codes,
    days_ago,
    make_code_lookup,
    make_patient,
    make_observation,
    rows,
)
from tests.clinic import CLINIC_SCHEDULE, write_clinic_tables
from tests.sessions import create_session

AGES = {
    "too young": 49,
    "just of age": 50,
    "last day": 100,
    "day after": 101,
    "oldest": 9124,
    "too old": 9125,
}
AGES |= {"boosted": 400, "no birth date": None}

# Observations per patient as (code, age in days). Patients are 200 days old unless listed in AGES.
HISTORIES = {
    "too old": [("TRIO_GIVEN", 60)],
    "one dose": [("TRIO_GIVEN", 60)],
    "three doses": [("TRIO_GIVEN", 60), ("TRIO_GIVEN", 90), ("TRIO_GIVEN", 120)],
    "two codes in a day": [("DROPS_DRUG", 60), ("DROPS_GIVEN", 60)],
    "drug code last": [("DROPS_GIVEN", 60), ("DROPS_DRUG", 190)],
    "on the limit": [("DROPS_GIVEN", 100)],
    "a day late": [("DROPS_GIVEN", 101)],
    "changed mind": [("DROPS_REFUSED", 55), ("DROPS_GIVEN", 70)],
    "refused and barred": [("DROPS_REFUSED", None), ("DROPS_BARRED", None)],
    "undated": [("DROPS_GIVEN", None)],
    "in the future": [("TRIO_GIVEN", 300)],
    "unknown codes": [
        ("trio_given", 60),
        ("TRIO_GIVEN ", 60),
        (" TRIO_GIVEN", 60),
        (None, 60),
    ],
    "other series' product": [("PAIR_GIVEN", 60)],
    "boosted": [("PAIR_GIVEN", 390)],
    "lockout over": [("TRIO_DRUG", 16)],
    "locked out": [("TRIO_DRUG", 17)],
    "locked at month end": [("TRIO_DRUG", 47), ("TRIO_GIVEN", 40)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    patients = {
        name: make_patient(name, AGES.get(name, 200)) for name in AGES | HISTORIES
    }
    patients["deleted"] = make_patient("deleted", 200, is_deleted=1)
    records = [
        make_observation(patients[name], code, age)
        for name, history in HISTORIES.items()
        for code, age in history
    ]
    records.append(make_observation(patients["deleted"], "TRIO_GIVEN", 60))
    records += [
        make_observation(patients["just of age"], "TRIO_GIVEN", 50, is_deleted=flag)
        for flag in (1, None)
    ]
    return write_clinic_tables(
        tmp_path_factory.mktemp("clinic"), list(patients.values()), records
    )


def by_patient(df):
    """Return a function that counts the given columns' values for one patient, optionally filtered by vaccine."""
    collected_rows = df.collect()

    def count_values(patient_id, *columns, vaccine=None):
        patient_rows = (
            row
            for row in collected_rows
            if row.patient_id == patient_id and vaccine in (None, row.vaccine_name)
        )
        return Counter(
            tuple(row[column] for column in columns) if columns[1:] else row[columns[0]]
            for row in patient_rows
        )

    return count_values


@pytest.fixture(scope="module")
def events(spark, folder):
    return by_patient(doseledger.vaccine_events(spark, folder))


@pytest.fixture(scope="module")
def eligibility(spark, folder):
    return by_patient(doseledger.eligible_vaccinations(spark, folder))


@pytest.fixture(scope="module")
def report(spark, folder):
    return by_patient(doseledger.vaccination_status_report(spark, folder))


@pytest.mark.parametrize("name", ["too young", "too old", "deleted", "no birth date"])
def test_out_of_scope_patients_are_excluded(events, eligibility, report, name):
    assert (
        not events(name, "vaccine_name")
        + eligibility(name, "vaccine_name")
        + report(name, "vaccine_name")
    )


def test_dose_is_listed_from_first_eligible_day_with_display_window(eligibility):
    windows = eligibility(
        "just of age",
        "vaccine_id",
        "eligible_from_date",
        "eligible_to_date",
        "currently_eligible",
    )
    assert set(windows) == {
        (1, days_ago(0), days_ago(-350), "Yes"),
        (2, days_ago(0), days_ago(-40), "Yes"),
    }


def test_eligibility_ends_after_max_age_but_dose_stays_due(eligibility, report):
    assert (2, "Yes") in eligibility("last day", "vaccine_id", "currently_eligible")
    assert (2, "No") in eligibility("day after", "vaccine_id", "currently_eligible")
    assert eligibility("oldest", "currently_eligible") == {"Yes": 1, "No": 6}
    assert report("oldest", "vaccination_status") == {"Eligible and Due": 7}


@pytest.mark.parametrize("name", ["just of age", "unknown codes"])
def test_deleted_records_and_unknown_codes_produce_no_events(events, name):
    assert not events(name, "vaccine_id")


def test_record_produces_one_event_per_rule_matching_its_code(events, report):
    assert events("one dose", "vaccine_id") == {1: 1, 3: 1, 5: 1}
    assert report("one dose", "vaccination_status", vaccine="Trio") == {
        "Completed": 1,
        "Missed": 2,
    }


def test_report_has_one_row_per_dose_and_administration(report):
    statuses = report(
        "three doses", "vaccination_status", "date_vaccinated", vaccine="Trio"
    )
    assert statuses == {("Completed", days_ago(80)): 9}


def test_same_day_records_count_separately_and_report_max_code(report):
    statuses = report(
        "two codes in a day", "vaccination_status", "code_used", vaccine="Drops"
    )
    assert statuses == {("Completed", "DROPS_GIVEN"): 4}


def test_latest_code_is_reported_and_drug_code_is_never_out_of_schedule(report):
    assert report(
        "drug code last", "code_used", "out_of_schedule", vaccine="Drops"
    ) == {("DROPS_DRUG", "No"): 4}


def test_out_of_schedule_is_evaluated_per_rule(events):
    assert events("on the limit", "out_of_schedule") == {"No": 2}
    assert set(events("a day late", "vaccine_id", "out_of_schedule")) == {
        (2, "Yes"),
        (4, "No"),
    }


def test_refusal_overrides_later_dose_but_dose_code_is_reported(report):
    statuses = report(
        "changed mind",
        "vaccination_status",
        "date_vaccinated",
        "code_used",
        vaccine="Drops",
    )
    assert statuses == {("Declined", days_ago(130), "DROPS_GIVEN"): 2}


def test_contraindication_overrides_refusal_but_refusal_code_is_reported(report):
    statuses = report(
        "refused and barred", "vaccination_status", "code_used", vaccine="Drops"
    )
    assert statuses == {("Contraindicated", "DROPS_REFUSED"): 2}


def test_undated_and_future_doses_count_as_completed(report):
    assert ("Completed", None, None) in report(
        "undated", "vaccination_status", "date_vaccinated", "code_used"
    )
    assert ("Completed", days_ago(-100)) in report(
        "in the future", "vaccination_status", "date_vaccinated"
    )


def test_labelled_dose_requires_one_administration(report):
    assert report("boosted", "vaccination_status", vaccine="Pair") == {"Completed": 1}


def test_incorrect_product_matches_only_rules_that_own_its_code(events, report):
    assert events("other series' product", "vaccine_id", "incorrect_vaccine") == {
        (6, "No"): 1
    }
    assert report("other series' product", "vaccination_status") == {
        "Eligible and Due": 5
    }


def test_lockout_expires_on_end_date_and_course_stays_incomplete(eligibility, report):
    columns = ("currently_eligible", "eligible_again_date")
    assert eligibility("lockout over", *columns, vaccine="Trio") == {
        ("Yes", date(2024, 1, 31)): 3
    }
    assert eligibility("locked out", *columns, vaccine="Trio") == {
        ("No", date(2024, 2, 1)): 3
    }
    statuses = report(
        "lockout over", "vaccination_status", "incomplete_reason", vaccine="Trio"
    )
    assert statuses == {("Incomplete Course", "Repeat with the full product."): 3}


def test_lockout_clamps_to_month_end_and_correct_dose_sets_date_vaccinated(report):
    details = report(
        "locked at month end",
        "next_eligible_date",
        "date_vaccinated",
        "code_used",
        vaccine="Trio",
    )
    assert details == {(date(2024, 2, 29), days_ago(160), "TRIO_DRUG"): 6}


def test_loose_matching_ignores_only_case_and_trailing_spaces(spark, folder):
    loose_events = by_patient(doseledger.vaccine_events_loose_codes(spark, folder))
    assert loose_events("unknown codes", "code_used") == {"TRIO_GIVEN": 6}


def test_duplicate_observation_lookup_and_patient_rows_fan_out(spark, tmp_path):
    patient = make_patient("twice", 400)
    codes = make_code_lookup([*get_schedule_codes(CLINIC_SCHEDULE), "PAIR_GIVEN"])
    input_dir = write_clinic_tables(
        tmp_path,
        [patient] * 2,
        [make_observation(patient, "PAIR_GIVEN", 390)] * 2,
        codes_lut=codes,
    )
    assert doseledger.vaccine_events(spark, input_dir).count() == 8
    assert (
        doseledger.vaccination_status_report(spark, input_dir)
        .filter("vaccine_name = 'Pair'")
        .count()
        == 16
    )


def test_as_of_date_and_age_limit_are_configurable(spark, folder):
    next_day_eligibility = by_patient(
        doseledger.eligible_vaccinations(spark, folder, as_of=date(2024, 2, 1))
    )
    assert next_day_eligibility("too young", "vaccine_id") == {1: 1, 2: 1}
    assert next_day_eligibility("locked out", "currently_eligible", vaccine="Trio") == {
        "Yes": 3
    }
    assert not next_day_eligibility("oldest", "vaccine_id")

    infants_df = doseledger.eligible_vaccinations(
        create_session(spark, {AGE_LIMIT_DAYS.key: 101}), folder
    )
    assert set(rows(infants_df, "patient_id")) == {("just of age",), ("last day",)}


def test_report_is_sorted_by_patient_and_vaccine(spark, sample_dir):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    report_df = doseledger.vaccination_status_report(session, sample_dir)
    keys = [(row.patient_id or "", row.vaccine_name) for row in report_df.collect()]
    assert keys == sorted(keys)


def test_published_views_are_queryable_and_replaced_on_republish(
    spark, folder, sample_dir
):
    session = spark.newSession()
    doseledger.publish_views(session, sample_dir)
    doseledger.publish_views(session, folder)
    for name in (
        "vaccine_events",
        "eligible_vaccinations",
        "vaccination_status_report",
    ):
        assert rows(session.sql(f"SELECT * FROM {name}")) == rows(
            getattr(doseledger, name)(spark, folder)
        )
