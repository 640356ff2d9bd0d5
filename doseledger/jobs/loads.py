"""Jobs that load CSV text into typed tables and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans.snapshot import Snapshot
from doseledger.sources.csv_lines import (
    accepted_rules,
    is_accepted,
    parse_observation_lines,
    parse_schedule_lines,
    rejected_rule_lines,
)
from doseledger.sources.files import Folder
from doseledger.sources.schemas import OBSERVATION_SCHEMA
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder


def schedule_file_load(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Load the schedule edition in ``schedule_file`` and return its valid rules.

    Valid rules are written to the ``immunisation_schedule`` table, which any job can use as its schedule.
    Rejected lines go to ``schedule_quarantine`` with their line number and reason. A rerun overwrites both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = checkpoint_rows(
        parse_schedule_lines(Snapshot(spark, source).table("schedule_file"))
    )

    StoredTable(spark, f"{folder}/schedule_quarantine").replace(
        rejected_rule_lines(lines)
    )
    schedule = StoredTable(spark, f"{folder}/immunisation_schedule")
    schedule.replace(accepted_rules(lines))
    return schedule.read()


def observation_extract_load(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Ingest ``observation_extract`` and return the outcome of every line ingested so far.

    Valid lines are appended to the ``observation`` table in the ``landed`` folder, which any job can use as a
    source; ``landed_lines`` stores the same values with their ``line_id``. Invalid lines are appended to
    ``extract_quarantine`` with their file name, text and reject reason. Previously ingested lines are skipped.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = checkpoint_rows(
        parse_observation_lines(Snapshot(spark, source).table("observation_extract"))
    )
    accepted, rejected = (
        StoredTable(spark, f"{folder}/{name}")
        for name in ("landed_lines", "extract_quarantine")
    )

    valid_df = _filter_new_lines(
        accepted,
        lines.filter(is_accepted()).select(*OBSERVATION_SCHEMA.names, "line_id"),
    )
    # If the job fails before landed_lines is written, the next run reuses this label and overwrites the batch.
    batch_label = str(int(accepted.last_version().label or 0) + 1)
    StoredTable(spark, f"{folder}/landed/observation").append(
        valid_df.drop("line_id"), label=batch_label
    )
    accepted.append(valid_df, label=batch_label)
    invalid_df = lines.filter(~is_accepted()).select(
        "line_id", "file_name", "line_text", "reject_reason"
    )
    rejected.append(_filter_new_lines(rejected, invalid_df))

    outcomes = accepted.read().unionByName(rejected.read(), allowMissingColumns=True)
    return outcomes.select("line_id", "reject_reason", *OBSERVATION_SCHEMA.names)


def _filter_new_lines(table: StoredTable, lines: DataFrame) -> DataFrame:
    return (
        lines.join(table.read(), "line_id", "anti").select(lines.columns)
        if table.exists()
        else lines
    )
