"""Hand-computed test cases for timelines, coverage flows and identity matching. All names and postcodes are fictional."""

from datetime import date

import doseledger
from doseledger.sources.store import StoredTable
from tests.builders import days_ago, make_patient, make_observation, rows
from tests.clinic import write_clinic_tables


def period(registration_id, practice_id, start_date, end_date, patient_id="child"):
    columns = ("registration_id", "patient_id", "practice_id", "start_date", "end_date")
    return dict(
        zip(columns, (registration_id, patient_id, practice_id, start_date, end_date))
    )


def test_timeline_resumes_older_registration_and_fills_gaps_with_null_practice(
    spark, tmp_path
):
    periods = [
        period(1, 10, days_ago(100), days_ago(30)),
        period(2, 20, days_ago(80), days_ago(60)),
        period(3, 30, days_ago(80), days_ago(70)),
        period(4, 10, days_ago(29), days_ago(20)),
        period(5, 40, days_ago(0), None),
        period(6, 50, days_ago(-1), None),
        period(7, 60, days_ago(5), days_ago(6)),
        period(8, None, days_ago(5), None),
    ]
    source = write_clinic_tables(
        tmp_path / "in", [], [], practice_registration=periods * 2
    )
    assert rows(
        doseledger.registration_timeline(spark, source, tmp_path).drop("patient_id")
    ) == [
        (1, 10, days_ago(100), days_ago(81)),
        (2, 30, days_ago(80), days_ago(70)),
        (3, 20, days_ago(69), days_ago(60)),
        (4, 10, days_ago(59), days_ago(20)),
        (5, None, days_ago(19), days_ago(1)),
        (6, 40, days_ago(0), days_ago(0)),
    ]
    quarantine_df = (
        StoredTable(spark, tmp_path / "registration_quarantine").read().distinct()
    )
    assert rows(quarantine_df, "registration_id", "reason") == [
        (7, "ends_before_start"),
        (8, "no_practice"),
    ]


def test_coverage_flows_track_adult_patient_history_across_two_practices(
    spark, tmp_path
):
    adult = make_patient("child", None, date_of_birth=date(1997, 6, 1))
    periods = [
        period(1, 10, date(1997, 6, 1), None),
        period(2, 20, date(2000, 12, 31), None),
    ]
    source = write_clinic_tables(
        tmp_path,
        [adult],
        [make_observation(adult, "PAIR_DRUG", 700)],
        practice_registration=periods,
    )
    flows_df = doseledger.practice_coverage_flows(spark, source).filter(
        "flow <> 'stayed'"
    )
    assert rows(flows_df) == [
        (10, 6, 1999, "caught_up", 1, 0, 1),
        (10, 6, 2000, "moved_out", 1, 1, 0),
        (10, 7, 1999, "aged_in", 1, 0, 0),
        (10, 7, 2000, "moved_out", 1, 0, 0),
        (20, 6, 2000, "moved_in", 1, 0, 1),
        (20, 6, 2022, "aged_out", 1, 1, 0),
        (20, 7, 2000, "moved_in", 1, 0, 0),
        (20, 7, 2001, "aged_out", 1, 0, 0),
    ]


def test_given_name_within_edit_distance_one_disambiguates_twins(spark, tmp_path):
    placeholder = make_patient("P000000000000", 900)
    twins = {"zoe": "Zoë", "max": "Maximilian"}
    shared_details = {
        "family_name": "Van Dorp",
        "postcode": "QA 1",
        "date_of_birth": days_ago(200),
        "practice_id": 10,
    }
    submitted_details = [
        {"given_name": "ZOE", "family_name": "vandorp "},
        {"given_name": "aximilian", "postcode": " "},
        {"given_name": "Maxmillian"},
        {"given_name": "Zoë", "postcode": None, "practice_id": 11},
    ]
    source = write_clinic_tables(
        tmp_path,
        [placeholder, *(make_patient(patient_id, 200) for patient_id in twins)],
        [
            make_observation(placeholder, "VISIT", 800, observation_id=i)
            for i in range(5)
        ],
        patient_identity=[
            shared_details | {"patient_id": patient_id, "given_name": given_name}
            for patient_id, given_name in twins.items()
        ],
        practice_registration=[
            period(i, 10, days_ago(200), days_ago(100), patient_id)
            for i, patient_id in enumerate(twins)
        ],
        unmatched_details=[
            shared_details | details | {"observation_id": i}
            for i, details in enumerate(submitted_details)
        ],
    )
    assert rows(doseledger.placeholder_record_matching(spark, source)) == [
        (0, "matched", "zoe", 5, 2),
        (1, "matched", "max", 4, 1),
        (2, "ambiguous", None, 4, 2),
        (3, "unmatched", None, None, 0),
        (4, "unmatched", None, None, 0),
    ]
