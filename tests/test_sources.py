"""Tests for input table discovery, schema validation and CSV parsing. The malformed lines are synthetic."""

import csv
import io
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

import doseledger
from doseledger.sources.csv_lines import parse_observation_lines, parse_schedule_lines
from doseledger.sources.schemas import SCHEDULE_SCHEMA
from doseledger.sources.tables import (
    InputError,
    read_schedule_csv,
    snake_case_columns,
    create_table_reader,
)
from tests.builders import make_patient, make_observation, rows, make_rule, write_tables
from tests.clinic import CLINIC_SCHEDULE, write_clinic_tables


def format_csv_line(values, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def rule_line(columns):
    return format_csv_line([columns.get(name) for name in SCHEDULE_SCHEMA.names])


@pytest.fixture
def clinic(tmp_path):
    child = make_patient("child", 200)
    return write_clinic_tables(
        tmp_path, [child], [make_observation(child, "TRIO_GIVEN", 60)]
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, clinic):
    observations_df = create_table_reader(spark, clinic)("observation")
    invalid_df = observations_df.drop("is_deleted").withColumn(
        "clinical_effective_date", lit("2024-01-01")
    )
    with pytest.raises(
        InputError,
        match="observation.*clinical_effective_date should be date.*is_deleted.*missing",
    ):
        doseledger.vaccine_events(
            spark, create_table_reader(spark, clinic, observation=invalid_df)
        )


@pytest.mark.parametrize(
    "column", ["is_deleted", "patient_id", "clinical_effective_date"]
)
def test_schema_error_identifies_later_file_missing_required_column(
    spark, clinic, column
):
    table_dir = f"{clinic}/observation.parquet"
    pq.write_table(
        pq.read_table(table_dir).drop_columns(column), f"{table_dir}/second.parquet"
    )
    with pytest.raises(InputError, match=f"{column} is missing from .*second.parquet"):
        doseledger.vaccine_events(spark, clinic)


def test_tolerates_files_with_missing_unused_columns_nulls_and_extreme_values(
    spark, clinic, tmp_path
):
    table_dir = f"{clinic}/observation.parquet"
    child = make_patient("child", 200)
    pq.write_table(
        pq.read_table(table_dir).drop_columns(["note", "recorded_at"]),
        f"{table_dir}/second.parquet",
    )
    write_tables(
        tmp_path,
        observation=[
            make_observation(child, "TRIO_GIVEN", 60, is_deleted=flag)
            for flag in (None, -2147483641)
        ],
    )
    assert doseledger.vaccine_events(spark, clinic).count() == 6


def test_missing_table_error_includes_table_name(spark, clinic):
    with pytest.raises(InputError, match="practice was not found"):
        doseledger.patient_register_audit(spark, clinic)


def test_warehouse_tables_require_only_columns_used_by_job(spark, clinic, tmp_path):
    read_table = create_table_reader(spark, clinic)
    patients_df = read_table("patient_identifiable").selectExpr(
        "patient_id AS PersonKey",
        "timestamp(date_of_birth) AS DateOfBirth",
        "boolean(is_deleted) AS IsDeleted",
    )
    schedule_file = tmp_path / "schedule.csv"
    schedule_file.write_text(
        "\n".join([",".join(SCHEDULE_SCHEMA.names), *map(rule_line, CLINIC_SCHEDULE)])
    )
    warehouse_tables = {
        "patient_identifiable": snake_case_columns(patients_df, PersonKey="patient_id"),
        "observation": read_table("observation").drop(
            "observation_id", "recorded_at", "note"
        ),
        "codes_lut": snake_case_columns(
            read_table("codes_lut").selectExpr("cluster_id AS ClusterID")
        ),
        "immunisation_schedule": read_schedule_csv(spark, str(schedule_file)),
    }
    run_report = doseledger.vaccination_status_report
    assert rows(run_report(spark, warehouse_tables.get)) == rows(
        run_report(spark, clinic)
    )


def parse_observations(spark, lines):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line_text string"
    )
    return parse_observation_lines(lines_df).orderBy("line_id").toArrow().to_pylist()


def test_observation_line_gets_first_applicable_reject_reason(spark):
    expected_reasons = {
        "1,p,c,2024-02-29,0,2024-02-29 23:59:59,": None,
        '"007",,NULL,"","NULL","2024-02-29 00:00:00","a, ""b"""': None,
        "1,p,c,2024-02-29,0,2024-02-29 23:59:59": "bad_fields",
        "1,p,c,2024-02-29,0,2024-02-29 23:59:59,,": "bad_fields",
        '1,p,c,2024-02-29,0,2024-02-29 23:59:59,"cut off': "bad_fields",
        '1,p,c,2024-02-29,0,2024-02-29 23:59:59,1" needle': "bad_fields",
        '1,p,c,2024-02-29,0,2024-02-29 23:59:59,note,"': "bad_fields",
        ",p,c,never,9,never,": "bad_id",
        "1234567890123456789,p,c,,0,2024-02-29 23:59:59,": "bad_id",
        "1,p,c,2023-02-29,9,never,": "bad_date",
        "1,p,c,2024-2-9,0,2024-02-29 23:59:59,": "bad_date",
        "1,p,c,,00,never,": "bad_flag",
        "1,p,c,,1,2024-02-29 24:00:00,": "bad_time",
        "1,p,c,,1,2024-02-29,": "bad_time",
        "1,p,c,,1,NULL,": "bad_time",
    }
    parsed = parse_observations(
        spark, [*expected_reasons, None, "", "observation_id,patient_id"]
    )
    assert {
        line["line_text"]: line["reject_reason"] for line in parsed
    } == expected_reasons
    assert parsed[0]["clinical_effective_date"] == date(2024, 2, 29)
    assert parsed[0]["recorded_at"] == datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    assert (
        parsed[1]["observation_id"],
        parsed[1]["is_deleted"],
        parsed[1]["note"],
    ) == (7, None, 'a, "b"')
    assert all(line["patient_id"] is None for line in parsed if line["reject_reason"])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(',"\\ \n\tNULé\U0001f489', min_size=1).filter("NULL".__ne__),
        min_size=40,
        max_size=40,
    )
)
def test_notes_round_trip_through_csv(spark, notes):
    notes = [*notes, 'a, "long" one ' * 20_000]
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        format_csv_line([1, "p", "c", "", 0, "2024-02-01 10:00:00", note], quoting=mode)
        for mode in quoting_modes
        for note in notes
    ]
    assert [line["note"] for line in parse_observations(spark, lines)] == notes * 2


def test_schedule_parser_keeps_first_valid_line_per_rule(spark):
    valid_rule = make_rule(1, " Trio ", "1", 50, 400)
    cases = [
        (rule_line(valid_rule | {"maximum_age_days": "a year"}), "bad_number"),
        (rule_line(valid_rule | {"maximum_age_days": 2**31}), "bad_number"),
        (rule_line(valid_rule | {"ineligibility_period_months": -1}), "bad_number"),
        (rule_line(valid_rule | {"dose_number": "NULL"}), "missing_value"),
        (rule_line(valid_rule) + ",", "bad_fields"),
        (rule_line(valid_rule), None),
        (rule_line(valid_rule | {"vaccine_id": "01"}), "repeated_id"),
    ]
    numbered_lines = [(line_no, text) for line_no, (text, _) in enumerate(cases)]
    parsed_df = parse_schedule_lines(
        spark.createDataFrame(numbered_lines, "line_no long, line_text string")
    )
    assert [reason for _, reason in rows(parsed_df, "line_no", "reject_reason")] == [
        reason for _, reason in cases
    ]
    assert rows(
        parsed_df.filter("reject_reason IS NULL"), "vaccine_name", "maximum_age_days"
    ) == [(" Trio ", 400)]
