"""Tests for batch job outputs, idempotent reruns and recovery from interrupted writes."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

import doseledger
from doseledger.jobs.record_book import RecordStore
from doseledger.jobs.refresh import RESULT_TABLES, SUMMARY_TABLE, get_refreshed_table
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.schemas import OBSERVATION_SCHEMA
from doseledger.sources.store import PAGE_ROWS, StoredTable
from doseledger.sources.tables import InputError, create_table_reader
from tests.builders import make_patient, make_observation, rows, write_tables
from tests.clinic import write_clinic_tables
from tests.compare import assert_matches_reference, get_reference_rows
from tests.sessions import measuring, stopping_while_writing, unreadable


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, tmp_path / name)


def test_refresh_validates_inputs_before_writing(spark, awkward_dir, tmp_path):
    register_df = create_table_reader(spark, awkward_dir)("patient_identifiable").drop(
        "date_of_birth"
    )
    with pytest.raises(InputError):
        doseledger.full_refresh(
            spark,
            create_table_reader(spark, awkward_dir, patient_identifiable=register_df),
            tmp_path,
        )
    assert list(tmp_path.iterdir()) == []


def test_interrupted_first_refresh_publishes_no_tables_until_rerun(
    spark, awkward_dir, tmp_path
):
    def get_table(name):
        return get_refreshed_table(spark, tmp_path, name, DEFAULT_AS_OF)

    with stopping_while_writing("eligible_vaccinations"):
        doseledger.full_refresh(spark, awkward_dir, tmp_path)
    assert not any(get_table(name).exists() for name in (*RESULT_TABLES, SUMMARY_TABLE))

    assert_matches_reference(
        doseledger.full_refresh(spark, awkward_dir, tmp_path),
        awkward_dir,
        "full_refresh",
    )
    for name in RESULT_TABLES:
        assert_matches_reference(
            get_table(name).read().drop("as_of_date"), awkward_dir, name
        )


def test_interrupted_rerun_preserves_previous_output_and_restarts_from_new_inputs(
    spark, tmp_path
):
    def read_outputs(output_name):
        names = (*RESULT_TABLES, SUMMARY_TABLE)
        return [
            rows(
                get_refreshed_table(
                    spark, tmp_path / output_name, name, DEFAULT_AS_OF
                ).read()
            )
            for name in names
        ]

    child = make_patient("child", 200)
    source = write_clinic_tables(
        tmp_path / "in", [child], [make_observation(child, "TRIO_GIVEN", 60)]
    )
    doseledger.full_refresh(spark, source, tmp_path / "out")
    previous_outputs = read_outputs("out")
    write_tables(
        tmp_path / "in", observation=[make_observation(child, "TRIO_GIVEN", 90)]
    )
    with stopping_while_writing("eligible_vaccinations"):
        doseledger.full_refresh(spark, source, tmp_path / "out")
    assert read_outputs("out") == previous_outputs

    write_tables(
        tmp_path / "in", observation=[make_observation(child, "TRIO_GIVEN", 120)]
    )
    for output_name in ("out", "clean"):
        doseledger.full_refresh(spark, source, tmp_path / output_name)
    assert read_outputs("out") == read_outputs("clean") != previous_outputs


def test_refresh_overwrites_only_its_own_as_of_date(spark, tmp_path):
    child = make_patient("child", 200)
    output_dir = tmp_path / "out"
    other_as_of = date(2024, 2, 1)
    source = write_clinic_tables(
        tmp_path / "in", [child], [make_observation(child, "TRIO_GIVEN", 60)]
    )
    doseledger.full_refresh(spark, source, output_dir)
    doseledger.full_refresh(spark, source, output_dir, as_of=other_as_of)
    write_tables(
        tmp_path / "in", observation=[make_observation(child, "TRIO_GIVEN", 90)]
    )
    doseledger.full_refresh(spark, source, output_dir)

    for as_of, event_count in {DEFAULT_AS_OF: 6, other_as_of: 3}.items():
        assert (
            rows(
                get_refreshed_table(spark, output_dir, "vaccine_events", as_of).read(),
                "as_of_date",
            )
            == [(as_of,)] * event_count
        )


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("observation_merge", "observation_changes", "observation"),
        ("patient_merge", "patient_changes", "patient_identifiable"),
    ],
)
def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path, name, feed, table
):
    changes_df = create_table_reader(spark, awkward_dir)(feed)

    def merge_batch(batch_id):
        batch_df = changes_df.filter(pmod("change_id", lit(3)) == batch_id)
        return getattr(doseledger, name)(
            spark, create_table_reader(spark, awkward_dir, **{feed: batch_df}), tmp_path
        )

    rows_after_first_batch = rows(merge_batch(2))
    with stopping_while_writing(table):
        merge_batch(0)
    assert rows(StoredTable(spark, tmp_path / table).read()) == rows_after_first_batch
    merge_batch(0)
    merge_batch(1)
    assert_matches_reference(merge_batch(2), awkward_dir, name)


def test_register_rows_with_null_patient_id_are_quarantined(
    spark, awkward_dir, tmp_path, stored
):
    doseledger.patient_merge(spark, awkward_dir, tmp_path)
    null_id_df = create_table_reader(spark, awkward_dir)("patient_identifiable").filter(
        "patient_id IS NULL"
    )
    assert rows(stored("patient_quarantine").read()) == rows(null_id_df) != []


def test_merged_table_can_be_used_as_input(spark, awkward_dir, tmp_path):
    doseledger.observation_merge(spark, awkward_dir, tmp_path)
    report_df = doseledger.series_status_report(spark, [tmp_path, awkward_dir])
    assert_matches_reference(report_df, awkward_dir, "stream_series_status")


def test_incremental_update_writes_only_affected_patients(spark, tmp_path):
    wrong_patient, correct_patient, deleted_patient, new_patient, unaffected_patient = (
        make_patient(name, 60)
        for name in ("donor", "receiver", "leaver", "newcomer", "bystander")
    )
    misfiled_observation = make_observation(wrong_patient, "TRIO_GIVEN", 55)
    source = write_clinic_tables(
        tmp_path / "in",
        [wrong_patient, correct_patient, deleted_patient, unaffected_patient],
        [
            misfiled_observation,
            make_observation(new_patient, "TRIO_GIVEN", 55),
            make_observation(unaffected_patient, "TRIO_GIVEN", 55),
        ],
        observation_changes=[
            misfiled_observation | {"change_id": 1, "patient_id": "receiver"},
            make_observation(unaffected_patient, "VISIT", 58, change_id=2),
        ],
        patient_changes=[
            deleted_patient | {"change_id": 1, "is_deleted": 1},
            new_patient | {"change_id": 2},
        ],
    )
    report_df = doseledger.status_report_incremental(spark, source, tmp_path / "out")

    assert rows(
        report_df.filter("vaccine_name = 'Trio'"), "patient_id", "vaccination_status"
    ) == [
        ("bystander", "Completed"),
        ("donor", "Eligible and Due"),
        ("newcomer", "Completed"),
        ("receiver", "Completed"),
    ]
    doseledger.status_report_incremental(spark, source, tmp_path / "out")
    table = StoredTable(
        spark, tmp_path / "out/incremental/2024-01-31/vaccination_status_report"
    )
    written_patient_ids = [
        set(pq.read_table(folder)["patient_id"].to_pylist())
        for folder in table.folders()[1:]
    ]
    assert written_patient_ids == [{"donor", "receiver", "leaver", "newcomer"}]


def test_subsequent_update_skips_base_tables_and_unaffected_buckets(spark, tmp_path):
    children = [make_patient(str(i), 60) for i in range(40)]
    records = [make_observation(child, "TRIO_GIVEN", 55) for child in children]
    source = write_clinic_tables(
        tmp_path / "in", children, records, observation_changes=[], patient_changes=[]
    )
    doseledger.status_report_incremental(spark, source, tmp_path / "out")
    write_tables(
        tmp_path / "in",
        observation_changes=[records[0] | {"change_id": 1, "is_deleted": 1}],
    )

    store_files = tmp_path.glob("out/**/record_book/**/*.parquet")
    other_bucket_files = [
        file
        for file in store_files
        if "0" not in pq.ParquetFile(file).read()["patient_id"].to_pylist()
    ]
    with unreadable(
        [
            *other_bucket_files,
            *tmp_path.glob("in/observation.parquet/*"),
            *tmp_path.glob("in/*able.parquet/*"),
        ]
    ):
        for _ in range(2):
            report_df = doseledger.status_report_incremental(
                spark, source, tmp_path / "out"
            )
    assert rows(
        report_df.filter("vaccine_name = 'Trio' AND vaccination_status <> 'Completed'"),
        "patient_id",
    ) == [("0",)]


def test_scattered_changes_read_few_pages_each_regardless_of_bucket_count(
    spark, larger_sample_dir, tmp_path
):
    snapshot = Snapshot(spark, larger_sample_dir)
    record_store = RecordStore(
        snapshot, str(tmp_path), snapshot.schedule.dose_index(), count_copies=True
    )
    records_df = snapshot.table("observation").filter("patient_id <> 'P000000000000'")
    sampled_df = records_df.orderBy(xxhash64("observation_id", lit(1))).limit(100)
    changes_df = spark.createDataFrame(
        sampled_df.withColumns({"change_id": lit(1), "is_deleted": lit(1)}).toArrow()
    )
    with measuring(spark) as metrics:
        record_store.apply(
            changes_df,
            lambda affected: (
                record_store.days_of(affected),
                record_store.register_of(affected),
            ),
        )
    assert 0 < metrics["read"] < 100 * 3 * PAGE_ROWS and 0 < metrics["written"] <= 200


def test_merge_does_not_reread_ranges_for_already_applied_changes(
    spark, awkward_dir, tmp_path
):
    doseledger.observation_merge(spark, awkward_dir, tmp_path)
    with unreadable(tmp_path.glob("observation/**/*.parquet")):
        merged_df = doseledger.observation_merge(spark, awkward_dir, tmp_path)
    assert_matches_reference(merged_df, awkward_dir, "observation_merge")


def test_update_of_high_volume_patient_writes_no_duplicate_rows(spark, tmp_path):
    high_volume_patient = make_patient("busy", 60)
    records = [
        make_observation(high_volume_patient, "TRIO_GIVEN", 55) for _ in range(3000)
    ]
    feeds = {
        "observation_changes": [records[0] | {"change_id": 1, "is_deleted": 1}],
        "patient_changes": [],
    }
    source = write_clinic_tables(
        tmp_path / "in", [high_volume_patient], records, **feeds
    )
    report_df = doseledger.status_report_incremental(spark, source, tmp_path)
    assert rows(report_df.groupBy("vaccine_name").count()) == [
        ("Drops", 1),
        ("Trio", 2999),
    ]
    assert (
        StoredTable(
            spark, tmp_path / "incremental/2024-01-31/vaccination_status_report"
        )
        .read()
        .count()
        == 2
    )


def test_reading_merged_observations_requires_no_shuffle(
    large_spark, awkward_dir, tmp_path
):
    merged_df = doseledger.observation_merge(large_spark, awkward_dir, tmp_path)
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()


def test_incremental_report_applies_new_changes_after_interruptions(
    spark, awkward_dir, tmp_path
):
    read_table = create_table_reader(spark, awkward_dir)
    initial_feeds = {
        "observation_changes": read_table("observation_changes").filter(
            "change_id < 300"
        ),
        "patient_changes": read_table("patient_changes").filter("change_id < 40"),
    }
    doseledger.status_report_incremental(
        spark, create_table_reader(spark, read_table, **initial_feeds), tmp_path
    )
    partial_feed_df = read_table("observation_changes").filter("change_id < 450")
    with stopping_while_writing("records"):
        doseledger.status_report_incremental(
            spark,
            create_table_reader(spark, read_table, observation_changes=partial_feed_df),
            tmp_path,
        )
    with stopping_while_writing("applied_changes"):
        doseledger.status_report_incremental(spark, awkward_dir, tmp_path)
    for _ in range(2):
        report_df = doseledger.status_report_incremental(spark, awkward_dir, tmp_path)
        assert_matches_reference(report_df, awkward_dir, "status_report_incremental")


def test_schedule_load_accounts_for_every_record_and_feeds_downstream_jobs(
    spark, sample_dir, tmp_path, stored
):
    for _ in range(2):
        loaded_df = doseledger.schedule_file_load(spark, sample_dir, tmp_path)
    lines_df = create_table_reader(spark, sample_dir)("schedule_file")
    records_df = lines_df.filter(
        "line_text <> '' AND NOT startswith(line_text, 'vaccine_id')"
    )
    assert (
        loaded_df.count() + stored("schedule_quarantine").read().count()
        == records_df.count()
    )
    assert rows(
        doseledger.vaccine_series(spark, [tmp_path, sample_dir]), "vaccine_id"
    ) == rows(loaded_df, "vaccine_id")


def test_extract_lines_land_exactly_once_across_overlapping_and_interrupted_loads(
    spark, awkward_dir, tmp_path, stored
):
    partial_extract_df = create_table_reader(spark, awkward_dir)(
        "observation_extract"
    ).filter("line_id < 400")
    initial_source = create_table_reader(
        spark, awkward_dir, observation_extract=partial_extract_df
    )
    doseledger.observation_extract_load(spark, initial_source, tmp_path)
    for table in ("landed_lines", "extract_quarantine"):
        with stopping_while_writing(table):
            doseledger.observation_extract_load(spark, awkward_dir, tmp_path)
    outcomes_df = doseledger.observation_extract_load(spark, awkward_dir, tmp_path)

    assert_matches_reference(outcomes_df, awkward_dir, "observation_extract_load")
    landed_df = create_table_reader(spark, tmp_path / "landed")("observation")
    assert landed_df.columns == OBSERVATION_SCHEMA.names
    assert rows(landed_df) == rows(
        outcomes_df.filter("reject_reason IS NULL"), *OBSERVATION_SCHEMA.names
    )
    get_events = doseledger.vaccine_events
    assert (
        0
        < get_events(spark, [tmp_path / "landed", awkward_dir]).count()
        < get_events(spark, awkward_dir).count()
    )
    assert (
        stored("extract_quarantine").read().dropna().count()
        == outcomes_df.dropna(subset="reject_reason").count()
    )


def test_invalid_observations_are_quarantined_with_all_columns(
    spark, awkward_dir, tmp_path, stored
):
    audit_df = doseledger.observation_exclusion_audit(spark, awkward_dir, tmp_path)
    quarantine_df = stored("observation_quarantine").read()
    invalid_df = audit_df.filter(
        "outcome IN ('no_code', 'unknown_code', 'no_patient', 'unregistered')"
    )
    assert quarantine_df.columns == [*OBSERVATION_SCHEMA.names, "outcome"]
    assert rows(quarantine_df.groupBy("outcome").count()) == rows(
        invalid_df.groupBy("outcome").sum("row_count")
    )


@pytest.mark.parametrize("name", ["recall_list", "patient_register_history"])
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, name):
    getattr(doseledger, name)(spark, awkward_dir, tmp_path)
    assert_matches_reference(
        getattr(doseledger, name)(spark, awkward_dir, tmp_path), awkward_dir, name
    )


def test_recall_list_is_partitioned_by_practice_and_sorted_by_call_order(
    large_spark, sample_dir, tmp_path, stored
):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    recall_df = doseledger.recall_list(large_spark, sample_dir, tmp_path)
    partition_dirs = list(Path(*stored("recall_list").folders()).glob("practice_id=*"))
    assert len(partition_dirs) == recall_df.select("practice_id").distinct().count()
    for partition_dir in partition_dirs:
        files = sorted(partition_dir.glob("*.parquet"))
        call_order = [
            position
            for file in files
            for position in pq.ParquetFile(file).read()["call_order"].to_pylist()
        ]
        assert call_order == list(range(1, len(call_order) + 1))


def test_backfill_adds_only_missing_months(spark, awkward_dir, tmp_path, stored):
    doseledger.coverage_month_ends(spark, awkward_dir, tmp_path, months=3)
    with stopping_while_writing("coverage_month_ends"):
        doseledger.coverage_month_ends(spark, awkward_dir, tmp_path)
    for _ in range(2):
        snapshots_df = doseledger.coverage_month_ends(spark, awkward_dir, tmp_path)
    assert_matches_reference(snapshots_df, awkward_dir, "coverage_month_ends")
    folders = stored("coverage_month_ends").folders()
    assert [len(list(Path(folder).glob("month_end=*"))) for folder in folders] == [
        3,
        21,
    ]


def test_incomplete_month_has_no_snapshot(spark, awkward_dir):
    snapshots_df = doseledger.coverage_month_ends(
        spark, awkward_dir, as_of=date(2024, 3, 30), months=2
    )
    assert set(rows(snapshots_df, "month_end")) == {
        (date(2024, 1, 31),),
        (date(2024, 2, 29),),
    }


def test_exported_documents_contain_patient_statuses_and_doses(
    spark, awkward_dir, sample_dir, tmp_path, stored
):
    doseledger.patient_record_export(spark, sample_dir, tmp_path)
    actual = (
        doseledger.patient_record_export(spark, awkward_dir, tmp_path)
        .toArrow()
        .to_pylist()
    )

    doses = sorted(
        get_reference_rows(awkward_dir, "dose_history"),
        key=lambda dose: dose["dose_date"],
    )
    patient_columns = ("patient_id", "date_of_birth", "practice_id")
    expected = {
        row["patient_id"]: {name: row[name] for name in patient_columns}
        | {"vaccines": []}
        for row in get_reference_rows(awkward_dir, "cohort_patients")
    }
    for row in sorted(
        get_reference_rows(awkward_dir, "series_status_report"),
        key=lambda row: row["series_id"],
    ):
        series_doses = [
            d
            for d in doses
            if (d["patient_id"], d["series_id"])
            == (row["patient_id"], row["series_id"])
        ]
        vaccine = {
            name: row[name]
            for name in ("series_id", "vaccine_name", "vaccination_status")
        }
        expected[row["patient_id"]]["vaccines"].append(
            vaccine | {"dose_dates": [dose["dose_date"] for dose in series_doses]}
        )
    assert (
        len(actual) == len(expected)
        and {row["patient_id"]: row for row in actual} == expected
    )

    files = Path(*stored("patient_records").folders()).glob("part-*.json")
    documents = [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert {doc["patient_id"]: doc for doc in documents} == json.loads(
        json.dumps(expected, default=str)
    )


def test_schedule_change_impact_stores_findings_and_publishes_no_views(
    spark, sample_dir, tmp_path, stored
):
    session = spark.newSession()
    doseledger.schedule_change_impact(session, sample_dir, tmp_path)
    findings = [
        tuple(row.values())
        for row in get_reference_rows(sample_dir, "schedule_validation")
    ]
    assert rows(stored("proposed_schedule_findings").read()) == sorted(
        row for row in findings if row[0] == "proposed"
    )
    assert stored("proposed_schedule_quarantine").read().count() > 0
    assert session.catalog.listTables() == []


def test_research_extract_contains_no_patient_identifiers(
    spark, sample_dir, tmp_path, stored
):
    # These secrets are dummy test values.
    first_rows, second_rows = (
        doseledger.pseudonymised_research_extract(
            spark, sample_dir, tmp_path, secret=secret, least_group=9
        ).collect()
        for secret in ("first-secret", "second-secret")
    )
    assert len(first_rows) == len(second_rows) and not {
        row.study_id for row in first_rows
    } & {row.study_id for row in second_rows}
    group_sizes = Counter(row[1:6] for row in second_rows)
    assert all(row.group_size == group_sizes[row[1:6]] >= 9 for row in second_rows)
    written_table = pq.read_table(
        *stored("research_extract").folders(), partitioning=None
    )
    assert written_table.column_names == list(
        second_rows[0].asDict()
    ) and "date" not in str(written_table.schema.remove_metadata())
    assert not any(
        b"-secret" in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )
