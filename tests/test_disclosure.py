"""Tests that published coverage tables resist differencing attacks (adding and subtracting published rows)."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import doseledger
from doseledger.plans.coverage.areas import AREA_COLUMNS, AREA_LEVELS, roll_up_areas
from doseledger.plans.coverage.disclosure import suppress_areas
from tests.compare import get_reference_rows

MIN_COUNT = 5


def place(row) -> tuple:
    return tuple(
        row[column] for column in AREA_COLUMNS[: AREA_LEVELS.index(row["area_level"])]
    )


def meets_min_count(patients: int, completed: int) -> bool:
    return min(completed, patients - completed) >= MIN_COUNT


def group_by_series(rows) -> list[list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["series_id"]].append(row)
    return list(groups.values())


class DifferencingAttacker:
    """Models an attacker who can derive any linear combination of the unsuppressed rows of one series."""

    def __init__(self, rows: list):
        self.practices = [row for row in rows if row["area_level"] == "practice"]
        published_vectors = [self.members(row) for row in rows if not row["suppressed"]]
        membership_matrix = np.array(published_vectors).reshape(
            len(published_vectors), len(self.practices)
        )
        self._projection = (
            np.linalg.pinv(membership_matrix, rcond=1e-9) @ membership_matrix
        )

    def members(self, area) -> np.ndarray:
        return np.array(
            [
                place(practice)[: len(place(area))] == place(area)
                for practice in self.practices
            ],
            float,
        )

    def can_work_out(self, *areas) -> bool:
        total = sum(map(self.members, areas))
        return np.allclose(self._projection @ total, total, atol=1e-6)


def test_suppressed_rows_and_practice_sums_below_min_count_cannot_be_derived(spark):
    rng = random.Random(0)
    sizes = [0, 1, 4, 5, 6, 30, 30, 30, 30, 30]
    practices = []
    for series_id in range(150):
        for practice_id in [None, *range(rng.randrange(9))]:
            completed, incomplete = rng.choices(sizes, k=2)
            area = (
                rng.choice(["north", "south", None]),
                rng.choice(["mid", None]),
                practice_id,
            )
            practices.append(
                (
                    *area,
                    series_id,
                    completed + max(incomplete, not completed),
                    completed,
                )
            )
    columns = [*AREA_COLUMNS, "series_id", "patients", "completed"]
    areas_df = roll_up_areas(
        spark.createDataFrame(practices, columns), "patients", "completed"
    )
    coverage_rows = suppress_areas(areas_df, MIN_COUNT).collect()
    assert any(
        row.suppressed and meets_min_count(row.patients, row.completed)
        for row in coverage_rows
    )

    for series_rows in group_by_series(coverage_rows):
        attacker = DifferencingAttacker(series_rows)
        assert not any(
            attacker.can_work_out(row) for row in series_rows if row.suppressed
        )
        for size in range(1, len(attacker.practices) + 1):
            for subset in combinations(attacker.practices, size):
                if not meets_min_count(
                    sum(row.patients for row in subset),
                    sum(row.completed for row in subset),
                ):
                    assert not attacker.can_work_out(*subset)
        if all(meets_min_count(row.patients, row.completed) for row in series_rows):
            assert not any(row.suppressed for row in series_rows)


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_published_figures_match_reference_and_are_non_disclosive(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    reference = {
        (row["series_id"], place(row)): row
        for row in get_reference_rows(input_dir, "coverage_by_area")
    }
    coverage_rows = doseledger.publishable_coverage_tables(spark, input_dir).collect()
    assert {row.suppressed for row in coverage_rows} == {True, False}

    for row in coverage_rows:
        figures = (row.patients, row.completed, row.coverage)
        if row.suppressed:
            assert figures == (None, None, None)
            continue
        assert meets_min_count(row.patients, row.completed)
        if place(row) != (None, None, None):
            expected = reference[row.series_id, place(row)]
            assert figures == (
                expected["patients"],
                expected["completed"],
                expected["coverage"],
            )
    for series_rows in group_by_series(coverage_rows):
        attacker = DifferencingAttacker(series_rows)
        assert not any(
            attacker.can_work_out(row) for row in series_rows if row.suppressed
        )


def test_combining_series_does_not_disclose_small_counts(spark, larger_sample_dir):
    """Series that open at the same age share a cohort, so a patient count published for one is known for all."""
    opening_ages = {
        row["series_id"]: row["opens_days"]
        for row in get_reference_rows(larger_sample_dir, "vaccine_series")
    }
    reference = {
        (row["series_id"], place(row)): row
        for row in get_reference_rows(larger_sample_dir, "coverage_by_area")
    }
    coverage_rows = doseledger.publishable_coverage_tables(
        spark, larger_sample_dir
    ).collect()
    published_keys = {
        (opening_ages[row.series_id], place(row))
        for row in coverage_rows
        if not row.suppressed
    }
    for series_rows in group_by_series(coverage_rows):
        pooled_rows = [
            row.asDict()
            | {
                "suppressed": (opening_ages[row.series_id], place(row))
                not in published_keys
            }
            for row in series_rows
        ]
        attacker = DifferencingAttacker(pooled_rows)
        for row in series_rows:
            if attacker.can_work_out(row) and place(row) != (None, None, None):
                assert reference[row.series_id, place(row)]["patients"] >= MIN_COUNT
