"""Session settings, fault injection and metrics helpers shared across test modules."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from doseledger.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from doseledger.sources.store import StoredTable

# Disable broadcast joins and lower the hot key threshold so that small inputs take the large-table code paths.
LARGE_TABLE_SETTINGS = {
    BROADCAST_ROWS.key: 0,
    HOT_KEY_ROWS.key: 15,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_session(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def stopping_while_writing(table_name: str, after_writes: int = 0) -> Iterator[None]:
    """Inject a failure after a table version is written but before it is committed, and expect the job to raise."""
    original_finish = StoredTable._finish
    write_counter = count()

    def finish_or_fail(table: StoredTable, *args: object) -> None:
        if table_name in table.path.split("/") and next(write_counter) == after_writes:
            raise RuntimeError("stopped for the test")
        original_finish(table, *args)

    with patch.object(StoredTable, "_finish", finish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads one of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def measuring(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read``, ``written`` and ``shuffled`` within the block, populated on exit."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they processed no rows, so ignoring them is safe.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list of the physical plans of the queries run within the block, populated on exit."""
    sc = spark.sparkContext
    plans = []
    description = uuid4().hex
    sc.setJobDescription(description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if execution.description() == description:
            plans.append(execution.physicalPlanDescription())


@contextmanager
def counting_tasks(spark: SparkSession, operator: str) -> Iterator[list[int]]:
    """Yield a list of task counts, one per stage that ran ``operator`` within the block, populated on exit."""
    sc = spark.sparkContext
    task_counts = []
    job_group = uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    make_dot_file = sc._jvm.org.apache.spark.ui.scope.RDDOperationGraph.makeDotFile
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        stage = sc.statusTracker().getStageInfo(stage_id)
        if stage and stage.numCompletedTasks:
            if f'label="{operator}"' in make_dot_file(
                sc._jsc.sc().statusStore().operationGraphForStage(stage_id)
            ):
                task_counts.append(stage.numTasks)
