"""Tests that streaming jobs produce the same tables regardless of file arrival order, batching or interruptions."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import doseledger
from doseledger.settings import STREAM_FILES_PER_BATCH, STREAM_INTERVAL_SECONDS
from doseledger.sources.tables import InputError
from doseledger.streaming import alerts, feeds
from doseledger.streaming.feeds import STATE_STORE_OPTIONS
from tests.builders import make_patient, make_observation, rows, write_tables
from tests.clinic import write_clinic_tables
from tests.compare import assert_matches_reference
from tests.sessions import create_session, stopping_while_writing, unreadable


class StreamingSourceSimulator:
    """A copy of the input tables in which one feed starts empty and receives its files on demand."""

    def __init__(self, tables_dir: str, feed: str, target_dir: Path):
        self.source = shutil.copytree(
            tables_dir, target_dir, ignore=shutil.ignore_patterns(f"{feed}.parquet")
        )
        self.inbox = target_dir / f"{feed}.parquet"
        self.inbox.mkdir()
        self.waiting = sorted(Path(tables_dir, f"{feed}.parquet").iterdir())

    def deliver(self, num_files: int) -> None:
        """Add files to the feed, each with an mtime a year older than the last, as if restored from a backup."""
        for _ in range(num_files):
            mtime = len(self.waiting) * 365 * 86_400
            staged_file = Path(shutil.copy(self.waiting.pop(), self.source))
            os.utime(staged_file, (mtime, mtime))
            # A hard link makes the file appear atomically, as a running stream requires.
            (self.inbox / staged_file.name).hardlink_to(staged_file)


@pytest.fixture
def session(spark):
    return create_session(
        spark, {STREAM_FILES_PER_BATCH.key: 1, "spark.sql.shuffle.partitions": 2}
    )


@pytest.mark.parametrize(
    ("name", "feed", "stopped_table"),
    [
        ("stream_daily_activity", "observation", "daily_activity"),
        ("stream_wrong_product_alerts", "observation_changes", "wrong_product_alerts"),
        ("stream_series_status", "observation_changes", "records"),
        ("stream_unconfirmed_drug_records", "observation", "unconfirmed_drug_records"),
    ],
)
def test_output_is_unaffected_by_batching_and_interruption(
    session, awkward_dir, tmp_path, name, feed, stopped_table
):
    simulator = StreamingSourceSimulator(awkward_dir, feed, tmp_path / "in")

    def run_stream():
        return getattr(doseledger, name)(session, simulator.source, tmp_path / "out")

    simulator.deliver(1)
    assert_matches_reference(run_stream(), simulator.source, name)
    simulator.deliver(2)
    with stopping_while_writing(stopped_table):
        run_stream()
    assert_matches_reference(run_stream(), awkward_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in doseledger.__all__ if name.startswith("stream_")]
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    session = create_session(
        spark, {STREAM_FILES_PER_BATCH.key: 2, "spark.sql.shuffle.partitions": 2}
    )
    getattr(doseledger, name)(session, awkward_dir, tmp_path)
    (commits_dir,) = tmp_path.glob("*_checkpoint/commits")
    for last_commit_file in ("1", ".1.crc"):
        (commits_dir / last_commit_file).unlink()
    assert_matches_reference(
        getattr(doseledger, name)(session, awkward_dir, tmp_path), awkward_dir, name
    )
    assert (commits_dir / "1").exists()


def test_stream_can_start_empty_and_deduplicates_across_runs(
    session, awkward_dir, tmp_path
):
    simulator = StreamingSourceSimulator(awkward_dir, "observation", tmp_path / "in")
    assert (
        doseledger.stream_vaccine_events(
            session, simulator.source, tmp_path / "out"
        ).count()
        == 0
    )
    for num_files in (2, 1):
        simulator.deliver(num_files)
        events_df = doseledger.stream_vaccine_events(
            session, simulator.source, tmp_path / "out"
        )
    assert_matches_reference(events_df, awkward_dir, "stream_vaccine_events")
    assert session.conf.getAll.keys().isdisjoint(STATE_STORE_OPTIONS)


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("stream_vaccine_events", "observation"),
        ("stream_wrong_product_alerts", "observation_changes"),
    ],
)
def test_stream_with_large_register_requires_only_its_own_feed(
    large_spark, awkward_dir, tmp_path, name, feed
):
    source = shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns("observation*")
    )
    (source / f"{feed}.parquet").mkdir()
    assert getattr(doseledger, name)(large_spark, source).count() == 0


def test_stream_with_trigger_interval_runs_until_stopped(
    session, awkward_dir, tmp_path
):
    session.conf.set(STREAM_INTERVAL_SECONDS.key, 1)
    simulator = StreamingSourceSimulator(awkward_dir, "observation", tmp_path / "in")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            doseledger.stream_daily_activity,
            session,
            simulator.source,
            tmp_path / "out",
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            simulator.deliver(3)
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
        assert_matches_reference(future.result(), awkward_dir, "stream_daily_activity")


def test_alert_reflects_latest_change_regardless_of_arrival_order(session, tmp_path):
    child = make_patient("child", 200)
    wrong_product_record = make_observation(child, "TRIO_DRUG", 60)
    source = write_clinic_tables(tmp_path / "in", [child], [])

    def apply_change_and_get_alerts(change):
        write_tables(
            tmp_path / "in", observation_changes=[wrong_product_record | change]
        )
        alerts_df = doseledger.stream_wrong_product_alerts(
            session, source, tmp_path / "out"
        )
        return rows(alerts_df, "first_change_id", "alert_state")

    assert (
        apply_change_and_get_alerts({"change_id": 3, "core_concept_id": "TRIO_GIVEN"})
        == []
    )
    assert apply_change_and_get_alerts({"change_id": 2}) == [(2, "withdrawn")]
    assert apply_change_and_get_alerts({"change_id": 4}) == [(2, "open")]
    assert apply_change_and_get_alerts({"change_id": 5, "is_deleted": 1}) == [
        (2, "withdrawn")
    ]


def test_drug_record_is_confirmed_by_administration_within_a_week(session, tmp_path):
    children = {
        (age, gap): make_patient(f"{age}/{gap}", 200)
        for age in range(60, 68)
        for gap in (-8, -7, 0, 7, 8)
    }
    drug_records = [
        make_observation(child, "DROPS_DRUG", age)
        for (age, _), child in children.items()
    ]
    source = write_clinic_tables(tmp_path / "in", [], drug_records)
    assert doseledger.stream_unconfirmed_drug_records(
        session, source, tmp_path / "out"
    ).count() == len(drug_records)

    administrations = [
        make_observation(child, "DROPS_GIVEN", age + gap)
        for (age, gap), child in children.items()
    ]
    write_tables(tmp_path / "in", observation=administrations)
    write_tables(tmp_path / "in", observation=drug_records)
    unconfirmed_df = doseledger.stream_unconfirmed_drug_records(
        session, source, tmp_path / "out"
    )
    assert rows(unconfirmed_df, "patient_id") == sorted(
        (f"{age}/{gap}",) for age, gap in children if abs(gap) == 8
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_vaccine_events",
        "stream_daily_activity",
        "stream_unconfirmed_drug_records",
    ],
)
def test_batch_with_over_a_thousand_dates_skips_unaffected_month_partitions(
    session, tmp_path, name
):
    child = make_patient("child", 2000)
    early_records = [
        make_observation(child, code, age)
        for code, age in (("DROPS_DRUG", 10), ("DROPS_GIVEN", 50))
    ]
    source = write_clinic_tables(tmp_path / "in", [child], early_records)
    getattr(doseledger, name)(session, source, tmp_path / "out")
    early_files = set(tmp_path.glob("out/*/*/month=2018-*/*.parquet"))

    later_records = [
        make_observation(child, "DROPS_DRUG" if age % 20 else "DROPS_GIVEN", age)
        for age in range(900, 2000)
    ]
    write_tables(tmp_path / "in", observation=later_records)
    with unreadable(early_files):
        result_df = getattr(doseledger, name)(session, source, tmp_path / "out")
    assert set(tmp_path.glob("out/*/*/month=2018-*/*.parquet")) == early_files
    assert_matches_reference(result_df, source, name)


@pytest.mark.parametrize(
    "name",
    ["stream_vaccine_events", "stream_series_status", "stream_wrong_product_alerts"],
)
def test_stream_rejects_restart_with_different_as_of_date(session, tmp_path, name):
    source = write_clinic_tables(
        tmp_path / "in", [make_patient("child", 200)], [], observation_changes=[]
    )
    getattr(doseledger, name)(session, source, tmp_path / "out")
    with pytest.raises(InputError, match="kept as of 2024-01-31"):
        getattr(doseledger, name)(
            session, source, tmp_path / "out", as_of=date(2024, 2, 1)
        )


def test_file_with_missing_column_fails_stream_at_startup_or_runtime(session, tmp_path):
    source = write_clinic_tables(
        tmp_path / "in",
        [],
        [make_observation(make_patient("child", 200), "DROPS_GIVEN", 60)],
    )
    feed_dir = tmp_path / "in/observation.parquet"
    pq.write_table(
        pq.read_table(feed_dir).drop_columns("is_deleted"), feed_dir / "second.parquet"
    )
    with pytest.raises(InputError, match="is_deleted is missing from .*second.parquet"):
        doseledger.stream_daily_activity(session, source)
    with patch.object(feeds, "_check_present_files"), pytest.raises(
        StreamingQueryException, match="is_deleted is miss"
    ):
        doseledger.stream_daily_activity(session, source)


def test_alerts_salt_skewed_key_that_first_appears_in_later_batch(
    large_spark, tmp_path
):
    large_spark.conf.set(STREAM_FILES_PER_BATCH.key, 1)
    placeholder = make_patient("placeholder", 200)
    source = write_clinic_tables(tmp_path, [placeholder], [], observation_changes=[])
    os.utime(next(tmp_path.glob("observation_changes.parquet/*")), (1, 1))
    write_tables(
        tmp_path,
        observation_changes=[
            make_observation(placeholder, "TRIO_DRUG", 60, change_id=n)
            for n in range(50)
        ],
    )
    with patch.object(alerts, "salted_join", wraps=alerts.salted_join) as join_spy:
        assert doseledger.stream_wrong_product_alerts(large_spark, source).count() == 50
    assert [call.args[-1] is not None for call in join_spy.call_args_list] == [
        False,
        True,
    ]
