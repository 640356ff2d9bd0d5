"""Tests that approximate aggregates are within tolerance of exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import pytest

import doseledger
from doseledger.sources.store import StoredTable
from tests.builders import make_patient, make_observation, rows, write_tables
from tests.compare import get_reference_rows, query_tables


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_patients_reached_is_within_tolerance(spark, folder, tmp_path):
    patients_by_group = defaultdict(list)
    for dose in get_reference_rows(folder, "dose_history"):
        for group in product((dose["series_id"], None), (dose["dose_date"].year, None)):
            patients_by_group[group].append(dose["patient_id"])

    estimates = rows(doseledger.approx_patients_reached(spark, folder, tmp_path))
    assert len(estimates) == len(patients_by_group)
    for series_id, year, dose_count, estimate in estimates:
        assert dose_count == len(patients_by_group[series_id, year])
        assert estimate == pytest.approx(
            len(set(patients_by_group[series_id, year])), rel=0.03, abs=1
        )
    sketches = rows(StoredTable(spark, tmp_path / "patient_sketches").read(), "sketch")
    assert len(sketches) == sum(None not in group for group in patients_by_group)


def test_approx_dose_age_quantiles_are_within_tolerance(spark, folder):
    region_by_practice = {
        row["practice_id"]: row["region_name"]
        for row in query_tables(folder, "FROM practice").to_pylist()
    }
    region_by_patient = {
        row["patient_id"]: region_by_practice.get(row["practice_id"])
        for row in get_reference_rows(folder, "cohort_patients")
    }
    ages_by_group = defaultdict(list)
    for dose in get_reference_rows(folder, "dose_history"):
        ages_by_group[dose["vaccine_id"], region_by_patient[dose["patient_id"]]].append(
            dose["age_days"]
        )

    estimates = rows(doseledger.approx_dose_age_quantiles(spark, folder))
    assert len(estimates) == 4 * len(ages_by_group)
    for vaccine_id, region, percentile, dose_count, estimate in estimates:
        ages = sorted(ages_by_group[vaccine_id, region])
        assert dose_count == len(ages) and estimate in ages
        assert bisect_left(ages, estimate) <= (percentile + 1) / 100 * dose_count + 1
        assert bisect_right(ages, estimate) >= (percentile - 1) / 100 * dose_count - 1


def test_dominant_value_threshold_is_one_percent_inclusive(spark, tmp_path):
    ids = (
        ["on the limit"] * 10
        + ["below it"] * 9
        + [None] * 400
        + [f"p{i}" for i in range(581)]
    )
    input_dir = write_tables(
        tmp_path,
        observation=[
            make_observation(make_patient(patient_id, 100), None, 5, is_deleted=1)
            for patient_id in ids
        ],
    )
    assert rows(doseledger.approx_dominant_values(spark, input_dir)) == [
        ("patient_id", "on the limit", 10, 1000)
    ]
