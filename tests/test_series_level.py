"""Hand-computed test cases for series-level results and their downstream reports."""

from datetime import date

import pytest

import doseledger
from tests.builders import days_ago, make_patient, make_observation, rows
from tests.clinic import write_clinic_tables


@pytest.fixture
def run_for(spark, tmp_path_factory):
    """Run a job on one patient of the given age with (code, age) records."""

    def run(job, age_days, *history):
        child = make_patient("child", age_days)
        records = [make_observation(child, code, age) for code, age in history]
        return job(
            spark,
            write_clinic_tables(tmp_path_factory.mktemp("clinic"), [child], records),
        )

    return run


def test_series_status_accounts_for_all_required_doses(run_for):
    history = [("TRIO_GIVEN", 60), ("TRIO_GIVEN", 90), ("DROPS_REFUSED", None)]
    report_df = run_for(doseledger.series_status_report, 200, *history)
    assert rows(report_df, "vaccine_name", "vaccination_status", "given_records") == [
        ("Drops", "Declined", 0),
        ("Trio", "Missed", 2),
    ]


def test_incorrect_product_locks_out_one_series_and_counts_towards_its_own(run_for):
    report_df = run_for(doseledger.series_status_report, 400, ("PAIR_GIVEN", 100))
    assert rows(
        report_df,
        "vaccine_name",
        "vaccination_status",
        "out_of_schedule",
        "next_eligible_date",
    ) == [
        ("Drops", "Eligible and Due", "No", None),
        ("Pair", "Completed", "Yes", None),
        ("Trio", "Incomplete Course", "No", date(2023, 10, 6)),
    ]


def test_same_day_duplicate_maps_to_second_rule_and_is_flagged_early(run_for):
    history = [("DROPS_GIVEN", 60), ("DROPS_GIVEN", 60)]
    early_df = run_for(doseledger.early_or_late_doses, 200, *history)
    assert rows(early_df, "vaccine_id", "timing", "days_outside") == [(4, "early", 20)]
    report_df = run_for(doseledger.series_status_report, 200, *history)
    assert ("Drops", "Completed", "Yes") in rows(
        report_df, "vaccine_name", "vaccination_status", "out_of_schedule"
    )
    duplicates_df = run_for(doseledger.same_day_duplicate_doses, 200, *history)
    assert rows(duplicates_df, "records", "duplicate_kind", "inflates_status") == [
        (2, "same_code", True)
    ]


def test_extra_records_map_to_last_rule_and_null_dates_rank_last(run_for):
    history = [
        ("DROPS_GIVEN", None),
        ("DROPS_GIVEN", 90),
        ("DROPS_DRUG", 60),
        ("DROPS_REFUSED", 95),
    ]
    assert rows(
        run_for(doseledger.dose_sequence, 200, *history),
        "dose_rank",
        "event_date",
        "vaccine_id",
    ) == [
        (None, days_ago(105), 2),
        (1, days_ago(140), 2),
        (2, days_ago(110), 4),
        (3, None, 4),
    ]


@pytest.mark.parametrize(
    ("age", "expected"), [(170, ("Eligible and Due", None)), (171, ("Missed", 1))]
)
def test_unstarted_series_is_missed_from_day_after_window_closes(
    run_for, age, expected
):
    report_df = run_for(doseledger.overdue_status_report, age).filter("series_id = 2")
    assert rows(report_df, "vaccination_status", "days_overdue") == [expected]


def test_dose_history_excludes_null_and_out_of_range_dates(run_for):
    ages = [None, -1, 0, 0, 200, 201]
    history_df = run_for(
        doseledger.dose_history, 200, *[("TRIO_GIVEN", age) for age in ages]
    )
    assert rows(history_df, "dose_rank", "age_days", "gap_days", "records") == [
        (1, 0, None, 2),
        (2, 200, 200, 1),
    ]


def test_invalid_doses_do_not_advance_target_or_reset_interval(run_for):
    ages = [44, 60, 85, 90, 120, 121]
    verdicts_df = run_for(
        doseledger.valid_dose_evaluation, 200, *[("TRIO_GIVEN", age) for age in ages]
    )
    assert [
        row[1:]
        for row in rows(
            verdicts_df, "dose_date", "target_vaccine_id", "verdict", "valid_doses"
        )
    ] == [
        (1, "too_young", 0),
        (1, "valid", 1),
        (3, "too_soon", 1),
        (3, "valid", 2),
        (5, "valid", 3),
        (None, "extra", 3),
    ]


def test_dose_evaluation_does_not_truncate_long_daily_history(run_for):
    verdicts_df = run_for(
        doseledger.valid_dose_evaluation,
        9124,
        *[("MIST_GIVEN", age) for age in range(9125)]
    )
    assert rows(verdicts_df.groupBy("verdict").count()) == [
        ("too_young", 700),
        ("valid", 8425),
    ]


def test_catch_up_plan_respects_intervals_and_deadlines(run_for):
    plan_df = run_for(doseledger.catch_up_plan, 150, ("TRIO_GIVEN", 140))
    assert rows(plan_df, "vaccine_id", "planned_date") == [
        (2, None),
        (3, days_ago(-20)),
        (4, None),
        (5, days_ago(-50)),
    ]


def test_adjacent_lockout_periods_are_merged(run_for):
    history = [
        ("TRIO_DRUG", 100),
        ("PAIR_GIVEN", 283),
        ("TRIO_GIVEN", 300),
        ("TRIO_DRUG", None),
    ]
    periods_df = run_for(doseledger.lockout_periods, 400, *history)
    assert rows(
        periods_df, "locked_from", "eligible_again_date", "wrong_events", "doses_during"
    ) == [(date(2023, 4, 6), date(2024, 4, 6), 2, 1)]


def test_missed_opportunity_counts_only_after_minimum_interval(run_for):
    history = [
        ("VISIT", 49),
        ("VISIT", 55),
        ("TRIO_GIVEN", 70),
        ("VISIT", 99),
        ("VISIT", 100),
        ("DROPS_BARRED", None),
    ]
    missed_df = run_for(doseledger.missed_opportunities, 200, *history)
    assert rows(
        missed_df, "vaccine_id", "missed_days", "first_missed_date", "given_date"
    ) == [
        (1, 1, days_ago(145), days_ago(130)),
        (3, 1, days_ago(100), None),
    ]


def test_seasons_are_evaluated_independently(run_for):
    seasons_df = run_for(
        doseledger.annual_season_status,
        1600,
        ("MIST_REFUSED", 705),
        ("MIST_GIVEN", 800),
    )
    assert rows(seasons_df, "season", "season_status") == [
        (2020, "Declined"),
        (2021, "Completed"),
        (2022, "Missed"),
        (2023, "Eligible and Due"),
    ]


def test_next_dose_can_belong_to_another_series(run_for):
    history = [("TRIO_GIVEN", age) for age in (60, 90, 120)] + [("DROPS_GIVEN", 60)]
    assert rows(
        run_for(doseledger.next_dose_due, 200, *history),
        "next_vaccine_id",
        "due_date",
        "due_state",
    ) == [
        (4, days_ago(110), "expired"),
        (6, days_ago(-180), "upcoming"),
    ]
