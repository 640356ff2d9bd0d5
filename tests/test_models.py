"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

import doseledger
from doseledger.functions.dates import shift_months
from doseledger.plans.models.segments import SHARE_COLUMNS
from doseledger.sources.tables import create_table_reader
from tests.builders import make_patient, make_observation, rows
from tests.clinic import write_clinic_tables
from tests.compare import get_reference_rows


def roc_auc(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (1 - outcomes).sum()
    return (scores.rank()[outcomes == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def brute_force_child_features(data_dir: str) -> pd.DataFrame:
    dose_ages = defaultdict(list)
    for dose in get_reference_rows(data_dir, "dose_history"):
        dose_ages[dose["patient_id"]].append(dose["age_days"])
    children = (
        pd.DataFrame(get_reference_rows(data_dir, "cohort_patients"))
        .query("age_days >= 365")
        .set_index("patient_id")
    )
    retained = pd.Series(
        {
            patient_id: any(365 <= age < 730 for age in dose_ages[patient_id])
            for patient_id in children.index
        }
    )
    return children.assign(
        is_training=children.date_of_birth < date(2018, 1, 1),
        first_year_doses=[
            sum(age < 365 for age in dose_ages[patient_id])
            for patient_id in children.index
        ],
        dropped_out=(1 - retained).where(children.age_days >= 730),
    ).sort_index()


def test_dropout_labels_and_dose_counts_match_brute_force(spark, awkward_dir):
    scored = (
        doseledger.second_year_dropout_risk(spark, awkward_dir)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    expected = brute_force_child_features(awkward_dir).query("not is_training")
    columns = ["first_year_doses", "dropped_out"]
    pd.testing.assert_frame_equal(scored[columns], expected[columns], check_dtype=False)
    assert scored.risk.between(0, 1).all()


def test_dropout_risk_generalises_to_held_out_children(spark, larger_sample_dir):
    scored = (
        doseledger.second_year_dropout_risk(spark, larger_sample_dir)
        .dropna()
        .toPandas()
    )
    outcomes = scored.dropped_out
    training_rate = (
        brute_force_child_features(larger_sample_dir)
        .query("is_training")
        .dropped_out.mean()
    )
    assert (
        roc_auc(outcomes, scored.risk)
        >= roc_auc(outcomes, -scored.first_year_doses) - 0.02
    )
    assert ((scored.risk - outcomes) ** 2).mean() < (
        (training_rate - outcomes) ** 2
    ).mean()


def test_dropout_risk_does_not_leak_second_year_data(spark, tmp_path):
    patients, records = [], []
    for i in range(12):
        training_child = make_patient(f"older {i}", 3000)
        patients.append(training_child)
        records += [
            make_observation(training_child, "TRIO_GIVEN", age)
            for age in (60, 130, 390)[: i % 4]
        ]
    retained, dropout, unvaccinated = (
        make_patient(patient_id, 800) for patient_id in ("stays", "leaves", "absent")
    )
    records += [
        make_observation(child, "TRIO_GIVEN", age)
        for child in (retained, dropout)
        for age in (60, 130)
    ]
    records += [
        make_observation(retained, "TRIO_GIVEN", 365),
        make_observation(dropout, "TRIO_REFUSED", 365),
    ]
    source = write_clinic_tables(
        tmp_path, [*patients, retained, dropout, unvaccinated], records
    )
    risk = dict(
        rows(doseledger.second_year_dropout_risk(spark, source), "patient_id", "risk")
    )
    assert risk["stays"] == risk["leaves"] < risk["absent"]


@pytest.mark.parametrize(
    ("older_ages", "expected"), [([], 0.5), ([60], 1.0), ([400], 0.0)]
)
def test_dropout_risk_with_empty_or_single_class_training_set(
    spark, tmp_path, older_ages, expected
):
    training_children = [make_patient("older", 3000) for _ in older_ages]
    records = [
        make_observation(child, "TRIO_GIVEN", age)
        for child, age in zip(training_children, older_ages)
    ]
    source = write_clinic_tables(
        tmp_path, [*training_children, make_patient("young", 400)], records
    )
    assert rows(doseledger.second_year_dropout_risk(spark, source), "risk") == [
        (expected,)
    ]


def within_cluster_sum_of_squares(
    points: pd.DataFrame, cluster_labels: pd.Series
) -> float:
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_use_reference_shares_and_beat_equal_width_bins(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = (
        doseledger.patient_uptake_segments(spark, data_dir)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    points = result[SHARE_COLUMNS]

    statuses = (
        pd.DataFrame(get_reference_rows(data_dir, "series_status_report"))
        .set_index("patient_id")
        .vaccination_status
    )
    eligible_ages = {
        rule["vaccine_id"]: rule["eligible_age_from_days"]
        for rule in get_reference_rows(data_dir, "series_rules")
    }
    first_doses = (
        pd.DataFrame(get_reference_rows(data_dir, "dose_history"))
        .query("dose_rank == 1")
        .set_index("patient_id")
    )
    flags = (
        statuses == "Completed",
        statuses == "Declined",
        first_doses.age_days > first_doses.vaccine_id.map(eligible_ages) + 30,
    )
    expected = pd.DataFrame(
        {
            name: flag.groupby("patient_id").mean()
            for name, flag in zip(SHARE_COLUMNS, flags)
        }
    )
    pd.testing.assert_frame_equal(
        points, expected.dropna(subset="completed_share").fillna(0).sort_index()
    )

    centroids = points.groupby(result.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert within_cluster_sum_of_squares(
        points, result.segment
    ) <= within_cluster_sum_of_squares(
        points, (points.completed_share * 4).astype(int).clip(upper=3)
    )


@pytest.fixture(scope="module")
def forecast(spark, sample_dir):
    return (
        doseledger.monthly_dose_forecast(spark, sample_dir)
        .orderBy("series_id", "month_start")
        .toPandas()
    )


def test_forecast_beats_seasonal_naive_baseline(forecast):
    error = (forecast.forecast_doses - forecast.actual_doses).abs().sum()
    assert (
        error <= 0.95 * (forecast.doses_year_before - forecast.actual_doses).abs().sum()
    )


def test_forecast_does_not_leak_holdout_year(spark, sample_dir, forecast):
    history_df = create_table_reader(spark, sample_dir)("observation").filter(
        col("clinical_effective_date") < date(2023, 2, 1)
    )
    history_only = doseledger.monthly_dose_forecast(
        spark, create_table_reader(spark, sample_dir, observation=history_df)
    )
    history_only = history_only.orderBy("series_id", "month_start").toPandas()
    assert history_only.actual_doses.sum() == 0
    np.testing.assert_allclose(history_only.forecast_doses, forecast.forecast_doses)


def test_forecast_covers_every_series_and_month_with_reference_counts(
    spark, awkward_dir
):
    doses = get_reference_rows(awkward_dir, "dose_history")
    dose_counts = Counter(
        (dose["series_id"], dose["dose_date"].replace(day=1)) for dose in doses
    )
    series_ids = sorted(
        {rule["series_id"] for rule in get_reference_rows(awkward_dir, "series_rules")}
    )
    months = [shift_months(date(2023, 2, 1), offset) for offset in range(12)]
    result = rows(doseledger.monthly_dose_forecast(spark, awkward_dir))
    assert [row[:4] for row in result] == [
        (
            series_id,
            month,
            dose_counts[series_id, month],
            dose_counts[series_id, shift_months(month, -12)],
        )
        for series_id in series_ids
        for month in months
    ]
    assert all(0 <= row[4] < float("inf") for row in result)


def test_refusal_pattern_min_support_is_inclusive(spark, tmp_path):
    refusals = (
        [["TRIO", "DROPS", "PAIR"]] * 3 + [["TRIO", "MIST"]] * 2 + [["MIST"]] * 55
    )
    patients = [make_patient(f"p{i}", 900) for i in range(len(refusals))]
    records = [
        make_observation(patient, f"{name}_REFUSED", None)
        for patient, names in zip(patients, refusals)
        for name in names * 2
    ]
    patterns_df = doseledger.refusal_patterns(
        spark, write_clinic_tables(tmp_path, patients, records)
    )
    itemsets = [",".join(ids) for size in (2, 3) for ids in combinations("126", size)]
    assert rows(patterns_df, "series_ids", "patients", "support") == [
        (ids, 3, 0.05) for ids in sorted(itemsets)
    ]
