"""Bundle the doses of a catch-up plan into appointments."""

import json
from collections.abc import Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    date_add,
    datediff,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    to_json,
)

from doseledger.operators.lookups import materialize_lookup
from doseledger.plans.planning.booking import Dose, VisitPolicy, schedule_doses
from doseledger.plans.planning.catch_up import planned_doses
from doseledger.plans.snapshot import Snapshot
from doseledger.settings import DEFAULT_AS_OF
from doseledger.sources.tables import Source
from doseledger.sources.workspace import distribute_library

DEFAULT_POLICY = VisitPolicy()

# Maximum number of solver results in each task's LRU cache.
MAX_CACHED_CASES = 100_000


def catch_up_visit_bundles(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: VisitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign the dated doses of ``catch_up_plan`` to visits, maximising doses and then minimising visits.

    A dose is booked between its planned date and deadline (inclusive), and at least its minimum interval after the
    previous dose in its series; if that is infeasible, ``visit_date`` is null. By default a visit has at most four
    doses, and visits are at least 7 days apart, or 28 if both include live vaccines. Rules paired in
    ``vaccine_conflict`` never share a visit. Each visit is on the earliest date valid for all its doses, and at most
    14 days after any dose booked on or after that date could have been given. ``booked_doses`` and ``visits`` are
    per-patient totals.

    The ``vaccine_property`` and ``vaccine_conflict`` tables are optional. Vaccines are non-live by default.
    """
    snapshot = Snapshot(spark, source, as_of)
    patient_doses_df = (
        _build_dose_inputs(snapshot, policy)
        .groupBy("patient_id")
        .agg(sort_array(collect_list("dose")).alias("doses"))
    )
    booked_df = patient_doses_df.withColumn(
        "days", _booked_days(spark, to_json("doses"), policy)
    )
    return booked_df.select(
        "patient_id",
        "days",
        posexplode("doses.vaccine_id").alias("number", "vaccine_id"),
    ).select(
        "patient_id",
        "vaccine_id",
        date_add(lit(as_of), get("days", "number")).alias("visit_date"),
        size(array_compact("days")).alias("booked_doses"),
        size(array_distinct(array_compact("days"))).alias("visits"),
    )


def _build_dose_inputs(snapshot: Snapshot, policy: VisitPolicy) -> DataFrame:
    """Build a ``dose`` struct matching ``Dose`` for each dated dose, with dates as day offsets from ``as_of``.

    The longest possible plan has one visit per dose, each after the largest required gap. Deadlines are capped at
    that horizon, so patients of different ages who lack the same doses usually produce identical solver inputs.
    """
    patient_window = Window.partitionBy("patient_id")
    as_of_date = lit(snapshot.as_of)
    earliest = datediff("planned_date", as_of_date)
    longest_gap = greatest(
        "gap_days", lit(max(policy.min_days_apart, policy.live_days_apart))
    )
    horizon = F.max(earliest).over(patient_window) + F.sum(longest_gap).over(
        patient_window
    )
    fields = {
        "position": col("dose_position"),
        "earliest": earliest,
        "latest": least(datediff("deadline", as_of_date), horizon),
        "interval": col("gap_days"),
    }
    planned_df = (
        planned_doses(snapshot)
        .filter(isnotnull("planned_date"))
        .join(_product_constraints(snapshot), "vaccine_id")
    )
    return planned_df.withColumns(fields).select(
        "patient_id", struct(*Dose._fields).alias("dose")
    )


def _product_constraints(snapshot: Snapshot) -> DataFrame:
    """Return each rule's ``is_live`` flag and ``conflicts`` list, treating conflict pairs as symmetric."""
    properties_df = snapshot.optional_table("vaccine_property", "vaccine_id", "is_live")
    col_a, col_b = "vaccine_id_a", "vaccine_id_b"
    symmetric_pairs = stack(lit(2), col_a, col_b, col_b, col_a).alias(
        "vaccine_id", "other"
    )
    constraints_df = snapshot.schedule.table.select("vaccine_id")
    for optional_df in (
        properties_df,
        snapshot.optional_table("vaccine_conflict").select(symmetric_pairs),
    ):
        constraints_df = constraints_df.unionByName(
            optional_df, allowMissingColumns=True
        )
    is_live = bool_or("is_live").eqNullSafe(True)
    conflicts = sort_array(collect_set("other"))
    return materialize_lookup(
        constraints_df.groupBy("vaccine_id").agg(
            is_live.alias("is_live"), conflicts.alias("conflicts")
        )
    )


def _booked_days(
    spark: SparkSession, doses_json: Column, policy: VisitPolicy
) -> Column:
    """Return each dose's booked day offset using an Arrow UDF.

    The solver runs once per distinct input in a task, not once per patient. An input has at most one dose per rule.
    """
    distribute_library(spark)

    @arrow_udf("array<int>")
    def booked_days(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(MAX_CACHED_CASES)
        def solve(payload: str) -> list[int | None]:
            return schedule_doses(
                [Dose(**dose) for dose in json.loads(payload)], policy
            )

        for batch in batches:
            encoded = batch.dictionary_encode()
            yield pa.array(
                map(solve, encoded.dictionary.to_pylist()), pa.list_(pa.int32())
            ).take(encoded.indices)

    return booked_days(doses_json)
