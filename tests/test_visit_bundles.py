"""Tests that visit bundles satisfy the schedule and visit policy, and are optimal among feasible plans."""

from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import doseledger
from doseledger.definitions import build_definition_sql
from doseledger.plans.planning.booking import Dose, VisitPolicy, schedule_doses
from doseledger.settings import DEFAULT_AS_OF
from tests.builders import (
    get_schedule_codes,
    make_code_lookup,
    make_patient,
    rows,
    make_rule,
)
from tests.clinic import write_clinic_tables
from tests.compare import query_tables

DOSES_SQL = f"""
SELECT patient_id, series_id, dose_position AS position, vaccine_id, minimum_interval_days AS interval,
       planned_date - DATE '{DEFAULT_AS_OF}' AS earliest, deadline - DATE '{DEFAULT_AS_OF}' AS latest,
       vaccine_id IN (SELECT vaccine_id FROM vaccine_property WHERE is_live) AS is_live,
       ARRAY(SELECT vaccine_id_a + vaccine_id_b - vaccine_id FROM vaccine_conflict
             WHERE vaccine_id IN (vaccine_id_a, vaccine_id_b)) AS conflicts
FROM ({build_definition_sql("catch_up_plan")}) JOIN immunisation_schedule USING (vaccine_id)
WHERE planned_date IS NOT NULL
ORDER BY series_id, position
"""


def get_earliest_dose_day(dose, doses, visits, policy):
    """Return the earliest day for a dose after the given (day, doses) visits, or None if its prior dose is unbooked."""
    lower_bounds = [dose.earliest]
    for day, visit_doses in visits:
        is_live_pair = dose.is_live and any(other.is_live for other in visit_doses)
        lower_bounds += (
            day + policy.min_days_apart,
            day + policy.live_days_apart * is_live_pair,
        )
    for previous_dose in (
        other for other in doses if (other.series_id, other.position + 1) == dose[:2]
    ):
        if not any(previous_dose in visit_doses for _, visit_doses in visits):
            return None
        lower_bounds += (
            day + dose.interval
            for day, visit_doses in visits
            if previous_dose in visit_doses
        )
    return max(lower_bounds)


def is_feasible_plan(visits, doses, policy):
    for i, (day, visit_doses) in enumerate(visits):
        earliest_days = [
            get_earliest_dose_day(dose, doses, visits[:i], policy)
            for dose in visit_doses
        ]
        pending_earliest_days = (
            get_earliest_dose_day(dose, doses, visits[:i], policy)
            for _, bundle in visits[i:]
            for dose in bundle
        )
        if (
            None in earliest_days
            or day != max(earliest_days)
            or day > min(dose.latest for dose in visit_doses)
            or len(visit_doses) > policy.max_doses
            or any(
                dose_a.vaccine_id in dose_b.conflicts
                for dose_a, dose_b in combinations(visit_doses, 2)
            )
            or any(
                earliest is not None and day > earliest + policy.max_wait_days
                for earliest in pending_earliest_days
            )
        ):
            return False
    return True


def brute_force_best_score(doses, policy, visits=()):
    """Return the maximum (booked dose count, -visit count) over all feasible plans that extend ``visits``."""
    unbooked_doses = [
        dose for dose in doses if not any(dose in bundle for _, bundle in visits)
    ]
    best_score = len(doses) - len(unbooked_doses), -len(visits)
    for visit_doses in (
        bundle
        for size in range(len(unbooked_doses))
        for bundle in combinations(unbooked_doses, size + 1)
    ):
        earliest_days = [
            get_earliest_dose_day(dose, doses, visits, policy) for dose in visit_doses
        ]
        if None not in earliest_days and is_feasible_plan(
            extended_visits := (*visits, (max(earliest_days), visit_doses)),
            doses,
            policy,
        ):
            best_score = max(
                best_score, brute_force_best_score(doses, policy, extended_visits)
            )
    return best_score


def assert_plan_is_optimal(days, doses, policy):
    visits = [
        (day, [dose for dose, dose_day in zip(doses, days) if dose_day == day])
        for day in sorted(set(days) - {None})
    ]
    assert is_feasible_plan(visits, doses, policy)
    if len(doses) <= 7:
        assert (len(days) - days.count(None), -len(visits)) == brute_force_best_score(
            doses, policy
        )


@settings(max_examples=400, deadline=None)
@given(st.randoms(use_true_random=True))
def test_schedule_doses_matches_brute_force_optimum(rng):
    series_ids = sorted(rng.choices(range(4), k=rng.randint(0, 6)))
    conflict_pairs = [
        set(pair)
        for pair in combinations(range(len(series_ids)), 2)
        if rng.random() < 0.25
    ]
    doses = []
    for i, series_id in enumerate(series_ids):
        earliest = rng.choice([0, 0, 3, 14, 15, 30, 45])
        interval = rng.choice([0, 10, 28])
        latest = earliest + rng.choice([0, 6, 7, 20, 28, 60, 900])
        conflicts = [j for j in range(len(series_ids)) if {i, j} in conflict_pairs]
        doses.append(
            Dose(
                series_id,
                i,
                i,
                earliest,
                latest,
                interval,
                rng.random() < 0.4,
                conflicts,
            )
        )
    policy = VisitPolicy(max_doses=rng.choice([1, 2, 4]))
    assert_plan_is_optimal(schedule_doses(doses, policy), doses, policy)


@pytest.mark.parametrize(
    ("tables", "policy"),
    [("larger_sample_dir", VisitPolicy()), ("awkward_dir", VisitPolicy(max_doses=2))],
)
def test_every_patient_plan_is_feasible_and_optimal(spark, request, tables, policy):
    source_dir = request.getfixturevalue(tables)
    doses_by_patient = defaultdict(list)
    for row in query_tables(source_dir, DOSES_SQL).to_pylist():
        doses_by_patient[row.pop("patient_id")].append(Dose(**row))
    result = doseledger.catch_up_visit_bundles(
        spark, source_dir, policy=policy
    ).collect()
    bookings = {(row.patient_id, row.vaccine_id): row for row in result}
    assert len(result) == sum(map(len, doses_by_patient.values()))
    for patient_id, doses in doses_by_patient.items():
        patient_bookings = [bookings[patient_id, dose.vaccine_id] for dose in doses]
        days = [
            row.visit_date and (row.visit_date - DEFAULT_AS_OF).days
            for row in patient_bookings
        ]
        assert {row[3:] for row in patient_bookings} == {
            (len(days) - days.count(None), len(set(days) - {None}))
        }
        assert_plan_is_optimal(days, doses, policy)


def get_booked_days(spark, source_dir, schedule, policy=VisitPolicy(), **tables):
    """Return each dose's booking as days after the as-of date (None if unbooked) for a 100-day-old patient."""
    tables |= {
        "immunisation_schedule": schedule,
        "codes_lut": make_code_lookup(get_schedule_codes(schedule)),
    }
    source = write_clinic_tables(source_dir, [make_patient("child", 100)], [], **tables)
    bundles_df = doseledger.catch_up_visit_bundles(spark, source, policy=policy)
    return [
        visit_date and (visit_date - DEFAULT_AS_OF).days
        for _, visit_date in rows(bundles_df, "vaccine_id", "visit_date")
    ]


def test_short_delay_combines_visits_without_optional_tables(spark, tmp_path):
    schedule = [
        make_rule(1, "A", "1", 50, 140),
        make_rule(2, "A", "2", 50, 140, minimum_interval_days=20),
        make_rule(3, "B", "1", 50, 140),
        make_rule(4, "B", "2", 50, 140, minimum_interval_days=30),
    ]
    assert get_booked_days(spark, tmp_path, schedule) == [0, 30, 0, 30]


def test_least_urgent_dose_is_deferred_when_visit_is_full(spark, tmp_path):
    schedule = [
        make_rule(1, "A", "1", 50, 900),
        make_rule(2, "B", "1", 50, 101),
        make_rule(3, "C", "1", 50, 140),
    ]
    assert get_booked_days(spark, tmp_path, schedule, VisitPolicy(max_doses=2)) == [
        7,
        0,
        0,
    ]


def test_dose_stays_unbooked_rather_than_exceed_max_doses(spark, tmp_path):
    schedule = [
        make_rule(vaccine_id, name, "1", 50, 100)
        for vaccine_id, name in enumerate("ABC", 1)
    ]
    assert get_booked_days(spark, tmp_path, schedule, VisitPolicy(max_doses=2)) == [
        0,
        0,
        None,
    ]


@pytest.mark.parametrize(("second_is_live", "gap"), [(True, 28), (None, 7)])
def test_reversed_conflict_pair_separates_doses_with_longer_gap_for_live_vaccines(
    spark, tmp_path, second_is_live, gap
):
    conflict_pairs = [(2, 1), (2, 1), (3, 3), (3, None), (404, 3)]
    tables = {
        "vaccine_conflict": [
            {"vaccine_id_a": a, "vaccine_id_b": b} for a, b in conflict_pairs
        ],
        "vaccine_property": [
            {"vaccine_id": 1, "is_live": True},
            {"vaccine_id": 2, "is_live": second_is_live},
        ],
    }
    schedule = [
        make_rule(1, "A", "1", 50, 101),
        make_rule(2, "B", "1", 50, 400),
        make_rule(3, "C", "1", 50, 400),
    ]
    assert get_booked_days(spark, tmp_path, schedule, **tables) == [0, gap, 0]
