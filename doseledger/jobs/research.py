"""Pseudonymised research extract of dose histories, with generalised quasi-identifiers."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    month,
    sha2,
    sort_array,
    struct,
    when,
    year,
)

from doseledger.operators.lookups import lookup_join
from doseledger.plans.series.history import ranked_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.files import Folder
from doseledger.sources.store import StoredTable
from doseledger.sources.tables import Source
from doseledger.sources.workspace import checkpoint_rows, resolve_output_folder

log = logging.getLogger(__name__)

# For demos only. Anyone who knows the secret can link patient ids to pseudonyms.
EXAMPLE_SECRET = "study-2024"

# Quasi-identifier columns released at each generalisation level, most detailed first.
DETAIL_LEVELS = (
    ("birth_year", "birth_month", "region_name", "district_name"),
    ("birth_year", "region_name", "district_name"),
    ("birth_year", "region_name"),
    ("birth_year",),
)
DETAIL_COLUMNS = DETAIL_LEVELS[0]


def pseudonymised_research_extract(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date = DEFAULT_AS_OF,
    secret: str = EXAMPLE_SECRET,
    least_group: int = 5,
) -> DataFrame:
    """Write and return each cohort patient's doses, with k-anonymous quasi-identifiers (k = ``least_group``).

    Level 1 releases birth year, birth month, region and district. Patients whose group is too small are
    generalised to level 2 (drops month), 3 (also district) and 4 (also region), and are suppressed if the group
    is still too small. A null area is grouped like any other value. ``study_id`` is the SHA-256 hash of
    ``<secret>:<patient_id>``, and dose dates are replaced by age in whole weeks.

    The ``research_extract`` table contains no patient id, practice, exact date or secret, and is sorted only by
    pseudonym. Use a different ``secret`` per study. It appears in Spark query plans, so restrict event log access.
    """
    if secret == EXAMPLE_SECRET:
        log.warning(
            "The pseudonyms are made with the example secret, and protect nobody"
        )
    snapshot = Snapshot(spark, source, as_of)
    areas = snapshot.table("practice", "practice_id", "region_name", "district_name")
    birth_columns = {
        "birth_year": year("date_of_birth"),
        "birth_month": month("date_of_birth"),
    }
    enriched_cohort = lookup_join(
        snapshot.cohort, areas, "practice_id", "left"
    ).withColumns(birth_columns)
    # Struct equality is null-safe per field, so cells with a null area still match in the join.
    patients = checkpoint_rows(
        enriched_cohort.select("patient_id", struct(*DETAIL_COLUMNS).alias("cell"))
    )
    cells = checkpoint_rows(
        _get_releasable_cells(patients.groupBy("cell").count(), least_group)
    )

    dose = struct(
        "series_id",
        "dose_rank",
        floor(col("dose_age_days") / 7).cast("int").alias("age_weeks"),
    )
    histories = (
        ranked_doses(snapshot)
        .groupBy("patient_id")
        .agg(sort_array(collect_list(dose)).alias("doses"))
    )
    released = lookup_join(patients, cells, "cell", "inner").join(
        histories, "patient_id", "left"
    )
    extract = released.select(
        sha2(concat(lit(f"{secret}:"), "patient_id"), 256).alias("study_id"),
        "detail_level",
        *DETAIL_COLUMNS,
        "group_size",
        coalesce("doses", array()).alias("doses"),
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/research_extract"
    )
    table.replace(extract.repartition("study_id").sortWithinPartitions("study_id"))
    return table.read()


def _get_releasable_cells(counts: DataFrame, least_group: int) -> DataFrame:
    """Assign levels from the counts per birth month and district, since all patients in a cell get the same one."""
    cells = counts.select("*", "cell.*").withColumns(
        {"detail_level": lit(None), "group_size": lit(None)}
    )
    is_unassigned = isnull("detail_level")
    for level, columns in enumerate(DETAIL_LEVELS, 1):
        unassigned_count = F.sum(when(is_unassigned, col("count"))).over(
            Window.partitionBy(*columns)
        )
        cells = cells.withColumn(
            "group_size",
            when(is_unassigned, unassigned_count).otherwise(col("group_size")),
        )
        qualifying_level = when(col("group_size") >= least_group, level)
        cells = cells.withColumn(
            "detail_level", coalesce("detail_level", qualifying_level)
        )
    max_levels = {
        name: sum(name in columns for columns in DETAIL_LEVELS)
        for name in DETAIL_COLUMNS
    }
    masked = {
        name: when(col("detail_level") <= level, col(name))
        for name, level in max_levels.items()
    }
    return cells.filter(~is_unassigned).withColumns(masked).drop("count")
