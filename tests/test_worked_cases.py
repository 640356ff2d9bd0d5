"""One hand-calculated boundary case per report, with a reference date of 31 January 2024."""

from datetime import date
from hashlib import sha256

import pytest

import doseledger
from tests.builders import (
    get_schedule_codes,
    days_ago,
    make_code_lookup,
    at_noon,
    make_patient,
    make_observation,
    rows,
    make_rule,
)
from tests.clinic import write_clinic_tables

TRIO, DROPS, PAIR, MIST = 1, 2, 6, 7
CHILD = make_patient("child", 200)

DISEASE_RULES = [
    make_rule(1, "A", "1", 50, 400, diseases_protected_against="Pox, pox ,Gripe"),
    make_rule(2, "B", "1", 200, 400, diseases_protected_against="GRIPE,"),
    make_rule(3, "C", "1", 201, 400, diseases_protected_against="pox"),
]
DISEASE_TABLES = {
    "immunisation_schedule": DISEASE_RULES,
    "codes_lut": make_code_lookup(get_schedule_codes(DISEASE_RULES)),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, patients, records=(), **tables: job(
        spark, write_clinic_tables(tmp_path, patients, [*records], **tables)
    )


def make_dose_history(patient, code, *ages):
    return [make_observation(patient, code, age) for age in ages]


def test_administered_doses_counts_undated_doses_and_breaks_ties_by_max_code(run):
    records = (
        make_dose_history(CHILD, "MIST_GIVEN", None)
        + make_dose_history(CHILD, "DROPS_GIVEN", 55)
        + make_dose_history(CHILD, "DROPS_DRUG", 55, None)
    )
    assert rows(run(doseledger.administered_doses, [CHILD], records)) == [
        ("child", 2, 3, days_ago(145), "DROPS_GIVEN"),
        ("child", 4, 3, days_ago(145), "DROPS_GIVEN"),
        ("child", MIST, 1, None, None),
    ]


def test_lockout_ends_on_eligible_again_date(run):
    unlocked_patient = make_patient("free", 250)
    locked_patient = make_patient("locked", 250)
    records = [
        make_observation(unlocked_patient, "TRIO_DRUG", 66),
        make_observation(locked_patient, "TRIO_DRUG", 67),
    ]
    result = run(
        doseledger.incorrect_vaccines, [unlocked_patient, locked_patient], records
    ).filter("vaccine_id = 1")
    assert rows(
        result, "patient_id", "last_incorrect_date", "eligible_again_date", "locked_out"
    ) == [
        ("free", date(2023, 7, 31), date(2024, 1, 31), False),
        ("locked", date(2023, 8, 1), date(2024, 2, 1), True),
    ]


def test_undated_contraindication_takes_precedence_over_refusal_and_later_dose(run):
    age_by_code = {
        "MIST_BARRED": None,
        "MIST_REFUSED": 10,
        "MIST_GIVEN": 20,
        "PAIR_REFUSED": None,
    }
    assert rows(
        run(
            doseledger.vaccine_exemptions,
            [CHILD],
            (
                make_observation(CHILD, *code_and_age)
                for code_and_age in age_by_code.items()
            ),
        )
    ) == [
        ("child", PAIR, "Declined", "PAIR_REFUSED", None, None),
        (
            "child",
            MIST,
            "Contraindicated",
            "MIST_REFUSED",
            "MIST_BARRED",
            days_ago(190),
        ),
    ]


def test_record_can_be_late_for_one_dose_and_on_time_for_the_next(run):
    result = run(
        doseledger.dose_status_detail,
        [CHILD, CHILD],
        make_dose_history(CHILD, "DROPS_GIVEN", 101),
    )
    drops_df = result.filter("vaccine_name = 'Drops'")
    # The duplicate patient row doubles the record count, then doubles the report row count again.
    assert rows(
        drops_df,
        "vaccine_id",
        "required_records",
        "given_records",
        "late_records",
        "report_rows",
    ) == [
        (2, 1, 2, 2, 4),
        (4, 2, 2, 0, 4),
    ]


def test_duplicate_record_yields_one_incorrect_and_one_correct_vaccine_event(run):
    child = make_patient("child", 600)
    result = run(
        doseledger.series_events,
        [child],
        make_dose_history(child, "PAIR_GIVEN", 447) * 2,
    )
    assert rows(
        result, "series_id", "event_date", "incorrect_vaccine", "eligible_again_date"
    ) == [
        (TRIO, date(2023, 8, 31), "Yes", date(2024, 2, 29)),
        (PAIR, date(2023, 8, 31), "No", None),
    ]


def test_eligibility_includes_max_age_unless_series_is_locked_out(run):
    locked_patient = make_patient("locked", 100)
    older_patient = make_patient("older", 101)
    result = run(
        doseledger.series_eligibility,
        [locked_patient, older_patient],
        make_dose_history(locked_patient, "PAIR_GIVEN", 60),
    )
    eligible_rows = rows(
        result.filter("currently_eligible = 'Yes'"), "patient_id", "vaccine_id"
    )
    assert eligible_rows == [
        ("locked", 2),
        ("locked", 4),
        ("older", 1),
        ("older", 3),
        ("older", 4),
    ]


def test_missing_dose_lapses_the_day_after_max_age(run):
    at_max_age = make_patient("edge", 100)
    over_max_age = make_patient("late", 101)
    under_min_age = make_patient("young", 49)
    assert rows(
        run(
            doseledger.up_to_date_for_age,
            [at_max_age, over_max_age, under_min_age],
            make_dose_history(at_max_age, "TRIO_GIVEN", 50),
        )
    ) == [
        ("edge", 4, 1, 3, 0, False, days_ago(50)),
        ("late", 4, 0, 3, 1, False, days_ago(51)),
        ("young", 0, 0, 0, 0, True, None),
    ]


def test_zero_dose_requires_age_one_and_no_administered_vaccine(run):
    under_one = make_patient("young", 364)
    unvaccinated = make_patient("none", 365)
    wrong_vaccine_patient = make_patient("wrong", 400)
    records = (
        make_dose_history(unvaccinated, "TRIO_REFUSED", 60, 70)
        + make_dose_history(unvaccinated, "VISIT", 365, 366)
        + make_dose_history(wrong_vaccine_patient, "TRIO_DRUG", None)
    )
    assert rows(
        run(
            doseledger.zero_dose_patients,
            [under_one, unvaccinated, wrong_vaccine_patient],
            records,
        )
    ) == [("none", 1, 365, 1, 0, days_ago(0))]


def test_dose_on_refusal_date_is_not_a_reversal(run):
    records = make_dose_history(
        CHILD, "DROPS_REFUSED", 50, 60, 60, None, 201
    ) + make_dose_history(CHILD, "DROPS_GIVEN", 60, 70)
    assert rows(run(doseledger.refusal_reversals, [CHILD], records)) == [
        ("child", DROPS, days_ago(150), days_ago(140), 2, days_ago(130), 10)
    ]


def test_doses_after_contraindication_includes_same_day_dose(run):
    contraindications = [
        make_observation(CHILD, "DROPS_BARRED", age, observation_id=-i)
        for i, age in enumerate((None, 60, 60), 1)
    ]
    result = run(
        doseledger.doses_after_contraindication,
        [CHILD],
        contraindications + make_dose_history(CHILD, "DROPS_GIVEN", 59, 60, 90),
    )
    assert rows(result, "dose_date", "contraindication_id", "days_since") == [
        (days_ago(140), -2, 0),
        (days_ago(110), -2, 30),
    ]


def test_course_progress_spans_series_and_stops_at_first_missing_dose(run):
    child = make_patient("child", 380)
    records = [
        make_observation(child, "TRIO_GIVEN", 50),
        make_observation(child, "PAIR_DRUG", 380),
    ]
    assert rows(run(doseledger.course_progress, [child], records)) == [
        ("child", 1, 4, 4, 1, 3, 1),
        ("child", 2, 2, 2, 0, 2, 0),
    ]


def test_upcoming_demand_covers_tomorrow_through_end_of_april(run):
    declined_patient = make_patient("refuser", 699)
    patients = [
        declined_patient,
        *(make_patient(str(age), age) for age in (700, 699, 610, 609)),
    ]
    assert rows(
        run(
            doseledger.upcoming_dose_demand,
            patients,
            make_dose_history(declined_patient, "MIST_REFUSED", None),
        )
    ) == [
        (1, MIST, date(2024, 1, 29), 2, 1, 0, 1),
        (1, MIST, date(2024, 4, 29), 1, 0, 0, 1),
    ]


def test_eligibility_rollover_includes_first_and_last_day_of_february(run):
    assert rows(
        run(
            doseledger.eligibility_rollover,
            [make_patient(str(age), age) for age in (1500, 670, 671, 9124)],
        )
    ) == [
        ("1500", MIST, date(2024, 2, 1), "No", "window_closed"),
        ("671", MIST, date(2024, 2, 29), "Yes", "window_opened"),
        ("9124", PAIR, date(2024, 2, 1), "No", "left_cohort"),
    ]


def test_dose_interval_equal_to_minimum_is_not_a_violation(run):
    result = run(
        doseledger.dose_interval_violations,
        [CHILD],
        make_dose_history(CHILD, "TRIO_GIVEN", 50, 80, 109, 109),
    )
    assert rows(result) == [("child", TRIO, days_ago(91), 5, days_ago(120), 29, 1)]


def test_milestone_coverage_includes_dose_on_birthday(run):
    one_year_old = make_patient("birthday", 365)
    records = make_dose_history(one_year_old, "DROPS_GIVEN", 60, 365)
    assert rows(
        run(
            doseledger.coverage_at_age_milestones,
            [one_year_old, make_patient("eve", 364)],
            records,
        )
    ) == [
        (12, date(2024, 1, 1), TRIO, 1, 0, 0.0),
        (12, date(2024, 1, 1), DROPS, 1, 1, 1.0),
    ]


def test_dropout_only_includes_patients_over_max_age(run):
    no_doses = make_patient("none", 171)
    one_dose = make_patient("one", 171)
    two_doses = make_patient("two", 171)
    at_max_age = make_patient("young", 170)
    records = (
        make_dose_history(one_dose, "DROPS_GIVEN", 60)
        + make_dose_history(two_doses, "DROPS_GIVEN", 60, 171)
        + make_dose_history(at_max_age, "DROPS_GIVEN", 60)
    )
    assert rows(
        run(
            doseledger.series_dropout,
            [no_doses, one_dose, two_doses, at_max_age],
            records,
        )
    ) == [(4, 2023, 3, 2, 2, 1, 0.5)]


def test_doses_at_min_and_max_age_are_timely(run):
    patients_by_dose_age = {
        age: make_patient(str(age), 395) for age in (49, 50, 100, 101)
    }
    records = (
        make_observation(patient, "DROPS_DRUG", age)
        for age, patient in patients_by_dose_age.items()
    )
    assert rows(
        run(doseledger.dose_timeliness, [*patients_by_dose_age.values()], records)
    ) == [(2, 2023, 4, 1, 1, 25.0, 0, 51)]


def test_patient_is_at_risk_on_censoring_date(run):
    other_patient = make_patient("other", 200)
    patients = [
        CHILD,
        other_patient,
        make_patient("censored", 50),
        make_patient("never", 200),
        make_patient("unborn", -1),
    ]
    records = [
        make_observation(CHILD, "DROPS_GIVEN", 50),
        make_observation(other_patient, "DROPS_GIVEN", 60),
    ]
    assert rows(run(doseledger.uptake_curve, patients, records)) == [
        (2, 50, 4, 1, pytest.approx(0.25)),
        (2, 60, 2, 1, pytest.approx(0.625)),
    ]


@pytest.mark.parametrize(
    ("size", "verdicts"), [(9, ["within", "within"]), (10, ["high", "low"])]
)
def test_exactly_three_standard_deviations_is_not_an_outlier(run, size, verdicts):
    patients = [
        make_patient(str(i), 400, practice_id=i // size) for i in range(2 * size)
    ]
    records = (
        make_observation(patient, "PAIR_DRUG", 390) for patient in patients[:size]
    )
    result = run(doseledger.practice_coverage_outliers, patients, records).filter(
        f"series_id = {PAIR}"
    )
    assert rows(result, "practice_id", "expected", "outlier") == [
        (0, size / 2, verdicts[0]),
        (1, size / 2, verdicts[1]),
    ]


def test_disease_protection_normalises_names_and_aggregates_rules_with_min_age_reached(
    run,
):
    assert rows(
        run(
            doseledger.disease_protection,
            [CHILD],
            make_dose_history(CHILD, "A_GIVEN", 60),
            **DISEASE_TABLES,
        )
    ) == [
        ("child", "gripe", 2, 1, days_ago(140), "partial"),
        ("child", "pox", 1, 1, days_ago(140), "full"),
    ]


def test_immunity_shortfall_is_minimum_needed_to_reach_target(run):
    patients = [make_patient(str(i), 200) for i in range(20)]
    practice_rows = [{"practice_id": 1, "region_name": "North", "district_name": "Mid"}]
    records = (make_observation(patient, "A_GIVEN", 60) for patient in patients[:18])
    assert rows(
        run(
            doseledger.immunity_gaps,
            patients,
            records,
            practice=practice_rows,
            **DISEASE_TABLES,
        )
    ) == [
        ("North", "Mid", "gripe", 20, 0, 18, 2, 19),
        ("North", "Mid", "pox", 20, 18, 0, 2, 1),
    ]


def test_rolling_12_month_window_excludes_previous_january(run):
    child = make_patient("child", 500)
    records = make_dose_history(
        child, "DROPS_GIVEN", 135, 136, 500
    ) + make_dose_history(child, "DROPS_REFUSED", 498, 499)
    monthly_rows = rows(
        run(doseledger.monthly_activity, [child], records).filter(
            f"series_id = {DROPS}"
        )
    )
    assert monthly_rows[0] == (DROPS, date(1999, 2, 1), 0, 0, 0, 0, None)
    assert monthly_rows[-1] == (DROPS, date(2024, 1, 1), 1, 1, 0, 2, 1)


def test_coadministration_only_pairs_same_day_doses(run):
    records = make_dose_history(CHILD, "TRIO_GIVEN", 50, 80) + make_dose_history(
        CHILD, "DROPS_GIVEN", 50, 50, 81
    )
    assert rows(run(doseledger.coadministration_pairs, [CHILD], records)) == [
        (TRIO, DROPS, 1, 1, 2, 2, 1 / 3)
    ]


def test_empty_code_is_unknown_and_padded_code_gets_suggested_cluster(run):
    records = (
        make_dose_history(CHILD, " trio_given ", 1, 2) * 2
        + make_dose_history(CHILD, "", 1)
        + make_dose_history(CHILD, None, 1)
    )
    result = run(doseledger.unknown_code_report, [], records)
    assert rows(
        result, "core_concept_id", "records", "patients", "suggested_cluster_id"
    ) == [
        ("", 1, 1, None),
        (" trio_given ", 2, 1, "TRIO_GIVEN"),
    ]


def test_recording_quality_classifies_records_by_first_failed_check(run):
    recorded_age_by_dose_age = {None: 0, -1: -5, 50: 49, 0: 0, 60: 64}
    records = (
        make_observation(
            CHILD,
            "DROPS_GIVEN",
            dose_age,
            recorded_at=at_noon(days_ago(200 - recorded_age)),
        )
        for dose_age, recorded_age in recorded_age_by_dose_age.items()
    )
    assert rows(run(doseledger.practice_recording_quality, [CHILD], records)) == [
        (1, 5, 1, 1, 1, 2, 1, 2.0, 4)
    ]


def test_recording_lag_counts_month_boundaries_to_earliest_entry(run):
    entries = [
        (169, date(2024, 1, 1)),
        (139, date(2023, 12, 31)),
        (139, date(2024, 1, 20)),
    ]
    records = (
        make_observation(CHILD, "DROPS_GIVEN", age, recorded_at=at_noon(recorded_date))
        for age, recorded_date in entries
    )
    assert rows(run(doseledger.late_recording_revisions, [CHILD], records)) == [
        (date(2023, 12, 1), 0, 1, 1, 0.5),
        (date(2023, 12, 1), 1, 1, 2, 1.0),
    ]


def test_incompatible_code_is_detectable_only_if_mapped_to_same_rule(run):
    records = [
        *make_dose_history(CHILD, "TRIO_DRUG", 60) * 2,
        make_observation(CHILD, "TRIO_DRUG", 60, patient_id=None),
    ]
    assert rows(
        run(doseledger.incompatible_code_usage, [], records).filter("vaccine_id = 1")
    ) == [
        (1, 1, "Trio", "1", "PAIR_GIVEN", False, 0, 0),
        (1, 2, "Trio", "1", "TRIO_DRUG", True, 2, 1),
    ]


def test_reconciliation_flags_status_mismatch_for_partially_completed_series(run):
    assert rows(
        run(
            doseledger.status_report_reconciliation,
            [CHILD],
            make_dose_history(CHILD, "DROPS_GIVEN", 60),
        )
    ) == [
        ("Drops", "Completed|Missed", "Missed", 1, False),
        ("Trio", "Eligible and Due", "Eligible and Due", 1, True),
    ]


def test_prior_year_status_only_uses_records_entered_by_that_date(run):
    previously_eligible = make_patient("opened", 415)
    result = run(
        doseledger.status_transitions,
        [previously_eligible, make_patient("young", 414)],
        make_dose_history(previously_eligible, "DROPS_GIVEN", 50, 51),
    )
    assert rows(result.filter(f"series_id = {DROPS}")) == [
        (DROPS, None, "Eligible and Due", 1),
        (DROPS, "Missed", "Completed", 1),
    ]


def test_audit_sample_excludes_highest_hash_in_stratum_of_21(run):
    ids_in_hash_order = sorted(
        map(str, range(21)),
        key=lambda patient_id: sha256(f"{patient_id}:Drops".encode()).hexdigest(),
    )
    result = run(
        doseledger.status_audit_sample,
        [make_patient(patient_id, 50) for patient_id in ids_in_hash_order],
    ).filter(f"series_id = {DROPS}")
    assert rows(result, "draw_order", "patient_id", "stratum_size", "weight") == [
        (draw_order, patient_id, 21, 1.05)
        for draw_order, patient_id in enumerate(ids_in_hash_order[:20], 1)
    ]
