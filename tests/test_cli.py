"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

import doseledger
from doseledger.cli import build_parser, main
from doseledger.sources.store import StoredTable
from tests.builders import make_patient, rows
from tests.clinic import write_clinic_tables


@pytest.fixture
def source(spark, tmp_path):
    return write_clinic_tables(
        tmp_path / "in", [make_patient("child", 200)], [], patient_changes=[]
    )


def test_every_job_is_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in doseledger.__all__
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_result_is_printed_by_default_and_written_when_output_is_set(
    spark, source, tmp_path, capsys
):
    main(["cohort_patients", "--input", source])
    assert "|child " in capsys.readouterr().out
    main(
        [
            "cohort_patients",
            "--input",
            source,
            "--output",
            str(tmp_path),
            "--as-of",
            "2024-02-10",
        ]
    )
    assert rows(
        StoredTable(spark, tmp_path / "cohort_patients").read(),
        "patient_id",
        "age_days",
    ) == [("child", 210)]


def test_stateful_job_requires_output_directory(spark, source, tmp_path):
    with pytest.raises(SystemExit):
        main(["patient_merge", "--input", source])
    main(["patient_merge", "--input", source, "--output", str(tmp_path)])
    assert StoredTable(spark, tmp_path / "patient_identifiable").read().count() == 1


def test_as_of_accepts_today():
    before = date.today()
    args = build_parser().parse_args(
        ["vaccine_events", "--input", "anywhere", "--as-of", "today"]
    )
    assert before <= args.as_of <= date.today()


def test_missing_input_table_exits_with_error_message(source, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["patient_register_audit", "--input", source])
    assert (
        exc_info.value.code == 1 and "practice was not found" in capsys.readouterr().err
    )
