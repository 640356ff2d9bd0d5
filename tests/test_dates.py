"""Tests for date arithmetic at day, month and season boundaries."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from doseledger.functions.dates import (
    calendar_months_between,
    days_in_next_months,
    season_start_year,
    shift_months,
    utc_date,
)
from tests.sessions import create_session


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 1, 31), 1, date(2024, 2, 29)),
        (date(2024, 2, 29), -12, date(2023, 2, 28)),
        (date(2024, 1, 15), -1, date(2023, 12, 15)),
    ],
)
def test_shift_months_clamps_to_month_end(day, months, expected):
    assert shift_months(day, months) == expected


def test_days_in_next_months_counts_full_calendar_months_from_month_end():
    assert days_in_next_months(date(2024, 2, 29), 1) == 31
    assert days_in_next_months(date(2024, 1, 31), 3) == 90


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    session = create_session(spark, {"spark.sql.session.timeZone": zone})
    dates = (
        session.range(1)
        .select(*(utc_date(timestamp_micros(lit(micros))) for micros in (-1, 0)))
        .first()
    )
    assert tuple(dates) == (date(1969, 12, 31), date(1970, 1, 1))


def test_month_and_season_roll_over_on_september_first(spark):
    aug_31 = lit(date(2023, 8, 31))
    sep_1 = lit(date(2023, 9, 1))
    values = (
        spark.range(1)
        .select(
            season_start_year(aug_31),
            season_start_year(sep_1),
            calendar_months_between(aug_31, sep_1),
        )
        .first()
    )
    assert tuple(values) == (2022, 2023, 1)
