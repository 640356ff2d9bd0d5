"""Tests that status report task counts scale with input size, regardless of the session's shuffle partitions."""

import re

import pytest

import doseledger
from doseledger.plans.doses.summaries import counted_events, registration_counts
from doseledger.plans.series.status import series_report
from doseledger.plans.snapshot import DAY_KEY, Snapshot
from doseledger.settings import TASK_ROWS
from tests.builders import (
    get_schedule_codes,
    make_code_lookup,
    make_patient,
    make_observation,
    make_rule,
    write_tables,
)
from tests.compare import assert_matches_reference
from tests.sessions import counting_tasks, recording_plans, create_session

NUM_TASKS = 5


@pytest.fixture(scope="module")
def session(spark, awkward_dir):
    """Return a session sized so that the observations alone require ``NUM_TASKS`` tasks."""
    observation_count = spark.read.parquet(f"{awkward_dir}/observation.parquet").count()
    return create_session(
        spark,
        {
            TASK_ROWS.key: observation_count // NUM_TASKS,
            "spark.sql.shuffle.partitions": 2,
        },
    )


def get_status_stage_task_counts(session, source, job_name):
    """Run a job and return the task count of each dose status stage, identified by its window over birth dates."""
    with counting_tasks(session, "Window") as task_counts:
        assert_matches_reference(
            getattr(doseledger, job_name)(session, source), source, job_name
        )
    return task_counts


def test_refresh_evaluates_doses_with_bounded_task_size(session, awkward_dir):
    assert (
        min(get_status_stage_task_counts(session, awkward_dir, "full_refresh"))
        >= NUM_TASKS
    )


def test_status_view_is_built_and_read_with_bounded_task_size(session, awkward_dir):
    assert (
        min(get_status_stage_task_counts(session, awkward_dir, "publish_views"))
        >= NUM_TASKS
    )
    assert (
        session.table("vaccination_status_report").rdd.getNumPartitions() >= NUM_TASKS
    )


def test_initial_report_and_large_update_scale_beyond_shuffle_partitions(
    session, awkward_dir
):
    initial_tasks, update_tasks = get_status_stage_task_counts(
        session, awkward_dir, "status_report_incremental"
    )
    assert initial_tasks >= NUM_TASKS and update_tasks > 2


def test_series_report_from_daily_counts_scales_beyond_shuffle_partitions(
    session, awkward_dir
):
    snapshot = Snapshot(session, awkward_dir)
    daily_counts_df = (
        snapshot.live_records("observation_id").distinct().groupBy(DAY_KEY).count()
    )
    report_df = series_report(snapshot, daily_counts_df)
    assert report_df.rdd.getNumPartitions() >= NUM_TASKS
    assert_matches_reference(report_df, awkward_dir, "series_status_report")


def test_report_is_built_and_sorted_with_bounded_task_size(session, awkward_dir):
    assert (
        min(
            get_status_stage_task_counts(
                session, awkward_dir, "vaccination_status_report"
            )
        )
        >= NUM_TASKS
    )
    report_df = session.table("vaccination_status_report")
    sort_keys = [
        (row.patient_id is not None, row.patient_id or "", row.vaccine_name)
        for row in report_df.collect()
    ]
    assert (
        sort_keys == sorted(sort_keys) and report_df.rdd.getNumPartitions() >= NUM_TASKS
    )


def test_dose_status_detail_is_built_with_bounded_task_size(session, awkward_dir):
    assert (
        min(get_status_stage_task_counts(session, awkward_dir, "dose_status_detail"))
        >= NUM_TASKS
    )


@pytest.mark.parametrize("name", ["dose_status_detail", "administered_doses"])
def test_record_and_registration_aggregations_scale_with_input_size(
    spark, tmp_path, name
):
    schedule = [make_rule(1, "Drops", "1", 50, 200)]
    children = [make_patient(f"CHILD{i}", 300) for i in range(20)]
    records = [
        make_observation(child, "DROPS_GIVEN", age)
        for child in children
        for age in (100, 100, None)
    ]
    register = [
        *children,
        children[0],
        make_patient("CHILD1", 400),
        make_patient(None, 300),
    ]
    source = write_tables(
        tmp_path,
        immunisation_schedule=schedule,
        codes_lut=make_code_lookup(get_schedule_codes(schedule)),
        patient_identifiable=register,
        observation=records,
    )
    session = create_session(
        spark,
        {TASK_ROWS.key: len(register) // NUM_TASKS, "spark.sql.shuffle.partitions": 2},
    )
    result_df = getattr(doseledger, name)(session, source)
    # Whole-stage codegen would hide which stages aggregate.
    session.conf.set("spark.sql.codegen.wholeStage", False)
    with counting_tasks(session, "HashAggregate") as task_counts:
        assert_matches_reference(result_df, source, name)
    assert min(task_counts) >= NUM_TASKS


def test_register_is_not_broadcast_when_joined_to_records(session, awkward_dir):
    snapshot = Snapshot(session, awkward_dir)
    events_df = counted_events(snapshot, registration_counts(snapshot))
    with recording_plans(session) as plans:
        assert events_df.collect()
    assert plans and not any(
        re.search(r"BroadcastHashJoin.*\nLeft keys \[1\]: \[patient_id", plan)
        for plan in plans
    )


def test_reports_are_reconciled_with_bounded_task_size(session, awkward_dir):
    # Use max because the small schedule table is also numbered with window functions.
    assert (
        max(
            get_status_stage_task_counts(
                session, awkward_dir, "status_report_reconciliation"
            )
        )
        >= NUM_TASKS
    )
