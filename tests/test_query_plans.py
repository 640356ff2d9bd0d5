"""Tests that physical plans scale to large tables: shuffle counts, filter pushdown and pruning."""

import io
import re
from contextlib import redirect_stdout

import pytest

import doseledger
from doseledger.definitions import build_definition_sql
from doseledger.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.compare import (
    assert_matches_reference,
    assert_matches_sql,
    get_reference_rows,
)
from tests.sessions import LARGE_TABLE_SETTINGS, create_session

PLACEHOLDER_PATIENT_ID = "P000000000000"

# Expected number of shuffles per job when only the schedule lookup tables are broadcast.
SHUFFLE_COUNTS = {
    "eligible_vaccinations": 3,
    "vaccination_status_report": 8,
    "series_status_report": 5,
    "dose_history": 4,
    "dose_interval_violations": 3,
    "up_to_date_for_age": 4,
    "catch_up_visit_bundles": 4,
    "disease_protection": 4,
}

# The schedule lookup tables stay under the broadcast threshold, as they do at any scale; the patient register exceeds it.
LARGE_REGISTER_SETTINGS = LARGE_TABLE_SETTINGS | {
    BROADCAST_ROWS.key: 500,
    HOT_KEY_ROWS.key: 1000,
}


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }

    def explain(job_name, large_register=False):
        session = create_session(
            spark, settings | (LARGE_REGISTER_SETTINGS if large_register else {})
        )
        return get_explain_output(getattr(doseledger, job_name)(session, sample_dir))

    return explain


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def assert_distributed(plan, job_name):
    """Assert that the plan has no cartesian or nested loop joins, pandas operators or single-partition stages.

    The only Python UDF allowed is the appointment search in catch_up_visit_bundles, which must appear once.
    """
    assert not re.search("Cartesian|NestedLoop|Pandas|SinglePartition", plan)
    assert re.findall(r"\w*Python", plan) == ["ArrowEvalPython"] * (
        job_name == "catch_up_visit_bundles"
    )


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_observations_are_scanned_once_and_all_joins_are_equi_joins(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_file_scans(plan, "observation")
    assert (
        "EqualTo(is_deleted,0)" in scan
        and "note" not in scan
        and "recorded_at" not in scan
    )
    assert_distributed(plan, name)
    assert len(re.findall(r"\bExchange ", plan)) == SHUFFLE_COUNTS[name]


@pytest.mark.parametrize("name", [*SHUFFLE_COUNTS, "series_events"])
def test_large_register_prunes_columns_and_salts_only_event_level_joins(plan_of, name):
    plan = plan_of(name, large_register=True)
    (scan,) = find_file_scans(plan, "observation")
    assert (
        "EqualTo(is_deleted,0)" in scan
        and "note" not in scan
        and "recorded_at" not in scan
    )
    assert_distributed(plan, name)
    assert ("_salt" in plan) == name.endswith("_events")


def test_large_register_does_not_shuffle_placeholder_patient_events(plan_of):
    plan = plan_of("vaccine_events", large_register=True)
    assert_distributed(plan, "vaccine_events")
    regular_scan, hot_key_scan = scans = find_file_scans(plan, "observation")
    assert all(
        "EqualTo(is_deleted,0)" in scan
        and "note" not in scan
        and "recorded_at" not in scan
        for scan in scans
    )
    assert (
        f"Not(EqualTo(patient_id,{PLACEHOLDER_PATIENT_ID}))" in regular_scan
        and f" EqualTo(patient_id,{PLACEHOLDER_PATIENT_ID})" in hot_key_scan
    )
    assert len(re.findall(r"\bExchange ", plan)) == 2 and "_salt" not in plan


@pytest.mark.parametrize(
    "settings", [LARGE_TABLE_SETTINGS | {HOT_KEY_ROWS.key: 3}, LARGE_REGISTER_SETTINGS]
)
def test_patient_filter_is_pushed_down_through_each_view(spark, sample_dir, settings):
    session = create_session(
        spark, settings | {"spark.sql.maxMetadataStringLength": 100_000}
    )
    doseledger.publish_views(session, sample_dir)
    patient_id = max(
        row["patient_id"]
        for row in get_reference_rows(sample_dir, "incorrect_vaccines")
    )
    for view in (
        "vaccine_events",
        "eligible_vaccinations",
        "vaccination_status_report",
    ):
        filtered_df = session.sql(
            f"SELECT * FROM {view} WHERE patient_id = '{patient_id}'"
        )
        scans = find_file_scans(get_explain_output(filtered_df), "observation")
        if settings is LARGE_REGISTER_SETTINGS:
            scans += find_file_scans(
                get_explain_output(filtered_df), "patient_identifiable"
            )
        assert scans and all(
            f"EqualTo(patient_id,{patient_id})" in scan for scan in scans
        ), view
        assert_matches_sql(
            filtered_df,
            sample_dir,
            f"{build_definition_sql(view)} WHERE patient_id = '{patient_id}'",
        )


def test_bucketed_inputs_avoid_shuffle_and_allow_bucket_pruning(
    spark, sample_dir, awkward_dir, tmp_path
):
    session = create_session(spark, LARGE_REGISTER_SETTINGS)
    source = [tmp_path, sample_dir]
    for input_dir in (awkward_dir, sample_dir):
        doseledger.bucketed_vaccine_events(session, input_dir, tmp_path)
    # sample_dir is now the latest edition. Simulate a later, uncommitted edition and lost catalog entries.
    (tmp_path / "bucketed/edition=9/observation").mkdir(parents=True)
    for table in session.catalog.listTables(pattern="doseledger_*"):
        session.sql(f"DROP TABLE {table.name}")

    events_df = doseledger.vaccine_events(session, source)
    assert not re.search(
        r"\bExchange ", get_explain_output(events_df)
    ) and "SortMergeJoin" in get_explain_output(events_df)
    assert_matches_reference(events_df, sample_dir, "vaccine_events")
    assert_matches_reference(
        doseledger.publish_views(session, source), sample_dir, "publish_views"
    )
    for view in (
        "vaccine_events",
        "eligible_vaccinations",
        "vaccination_status_report",
    ):
        plan = get_explain_output(
            session.sql(f"SELECT * FROM {view} WHERE patient_id = 'anyone'")
        )
        assert set(re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan)) == {
            "1"
        }, view


def test_age_limit_filter_is_pushed_down(plan_of):
    (scan,) = find_file_scans(plan_of("vaccine_events"), "patient_identifiable")
    assert "GreaterThanOrEqual(date_of_birth,1999-02-07)" in scan


def test_observation_id_is_pruned_when_records_are_not_counted(plan_of):
    (scan,) = find_file_scans(plan_of("series_dropout"), "observation")
    assert "observation_id" not in scan


def test_stratified_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("status_audit_sample"))
