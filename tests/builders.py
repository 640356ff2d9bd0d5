"""Builders for small test input tables. All patients, vaccines and codes are synthetic."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from doseledger.functions.codes import KIND_BY_CODE_COLUMN
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.schemas import TABLE_SCHEMAS

_observation_ids = count(1)


def days_ago(days: int) -> date:
    return DEFAULT_AS_OF - timedelta(days=days)


def at_noon(day: date) -> datetime:
    return datetime.combine(day, time(12), UTC)


def make_rule(
    vaccine_id: int,
    name: str,
    dose: str,
    min_age: int,
    max_age: int,
    **overrides: object,
) -> dict:
    """Build a schedule rule whose codes are the uppercase name plus _GIVEN, _DRUG, _REFUSED and _BARRED."""
    code_prefix = name.upper()
    return {
        "vaccine_id": vaccine_id,
        "vaccine_name": name,
        "dose_number": dose,
        "minimum_age_days": min_age,
        "maximum_age_days": max_age,
        "minimum_interval_days": 0,
        "eligible_age_from_days": min_age,
        "eligible_age_to_days": max_age,
        "administered_cluster_id": f"{code_prefix}_GIVEN",
        "drug_cluster_id": f"{code_prefix}_DRUG",
        "declined_cluster_id": f"{code_prefix}_REFUSED",
        "contraindicated_cluster_id": f"{code_prefix}_BARRED",
        **overrides,
    }


def make_incompatibility_fields(
    codes: str, months: int | None, explanation: str | None
) -> dict:
    return {
        "incompatible_cluster_ids": codes,
        "ineligibility_period_months": months,
        "incompatible_explanation": explanation,
    }


def get_schedule_codes(schedule: list[dict]) -> list[str]:
    """Return the distinct codes referenced by the schedule rules, sorted."""
    rule_codes = {rule[column] for rule in schedule for column in KIND_BY_CODE_COLUMN}
    incompatible_codes = {
        code
        for rule in schedule
        for code in (rule.get("incompatible_cluster_ids") or "").split(",")
    }
    return sorted((rule_codes | incompatible_codes) - {None, ""})


def make_code_lookup(codes: list[str | None]) -> list[dict]:
    return [{"cluster_id": code} for code in codes]


def make_patient(
    patient_id: str | None, age_days: int | None, **overrides: object
) -> dict:
    return {
        "patient_id": patient_id,
        "date_of_birth": None if age_days is None else days_ago(age_days),
        "is_deleted": 0,
        "practice_id": 1,
        "updated_at": at_noon(DEFAULT_AS_OF),
        **overrides,
    }


def make_observation(
    patient: dict, code: str | None, age_days: int | None, **overrides: object
) -> dict:
    """Build a non-deleted observation for ``patient`` at the given age, recorded on the event date."""
    event_date = (
        None
        if age_days is None
        else patient["date_of_birth"] + timedelta(days=age_days)
    )
    return {
        "observation_id": next(_observation_ids),
        "patient_id": patient["patient_id"],
        "core_concept_id": code,
        "clinical_effective_date": event_date,
        "is_deleted": 0,
        "recorded_at": at_noon(event_date or DEFAULT_AS_OF),
        **overrides,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``folder``. Columns missing from a row are null."""
    for name, table_rows in tables.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        part_path = (
            table_folder / f"part-{len(list(table_folder.iterdir())):03}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(table_rows, to_arrow_schema(TABLE_SCHEMAS[name])),
            part_path,
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) from ``df`` as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
