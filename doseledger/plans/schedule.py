"""Lookup tables derived from the vaccination schedule.

Matching an observation against a rule's four code columns and its list of wrong products would require a
nested-loop join. Instead, the schedule is exploded into an inverted index keyed by code, and every value
that depends only on the rule and the code is precomputed on that small table.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    last,
    least,
    min_by,
    nullifzero,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from doseledger.functions.codes import (
    dose_sequence_number,
    exact_spelling,
    incompatible_codes,
    kind_at_position,
    rule_codes,
    required_records,
)
from doseledger.functions.events import EventKind, kind_label_columns
from doseledger.operators.lookups import materialize_lookup
from doseledger.sources.tables import TableReader, conform_to_schema


class Schedule:
    """One version of the schedule rules and known codes. Each lookup is built lazily and cached."""

    def __init__(self, read_table: TableReader):
        self._read_table = read_table

    @cached_property
    def table(self) -> DataFrame:
        return conform_to_schema(
            self._read_table("immunisation_schedule"), "immunisation_schedule"
        )

    @cached_property
    def known_codes(self) -> DataFrame:
        """The code lookup as a single ``code_used`` column, including duplicates."""
        return conform_to_schema(
            self._read_table("codes_lut"), "codes_lut", ["cluster_id"]
        ).toDF("code_used")

    @cached_property
    def dose_rules(self) -> DataFrame:
        """One row per scheduled dose, independent of its series."""
        return materialize_lookup(with_dose_metadata(self.table))

    @cached_property
    def rules(self) -> DataFrame:
        """One row per scheduled dose, with its position in its series."""
        return materialize_lookup(with_series_metadata(self.table))

    @cached_property
    def series(self) -> DataFrame:
        """One row per series."""
        columns = (
            "series_id",
            "vaccine_name",
            "required_doses",
            "opens_days",
            "closes_days",
            "codes",
            "reasons",
        )
        return self.rules.filter(col("dose_position") == 1).select(*columns)

    def dose_index(self, only: Column | None = None) -> DataFrame:
        """Return the ``build_dose_code_index`` lookup. ``only`` filters event kinds before any shuffle."""
        return self._dose_index if only is None else self._dose_index.filter(only)

    def series_index(self, only: Column | None = None) -> DataFrame:
        """Return the ``build_series_code_index`` lookup, filtered as in ``dose_index``."""
        return self._series_index if only is None else self._series_index.filter(only)

    @cached_property
    def _dose_index(self) -> DataFrame:
        return materialize_lookup(build_dose_code_index(self.table, self.known_codes))

    @cached_property
    def _series_index(self) -> DataFrame:
        return materialize_lookup(build_series_code_index(self.table, self.known_codes))


def with_dose_metadata(schedule: DataFrame) -> DataFrame:
    """Add each rule's ``required_records`` and the sorted ``codes`` and ``reasons`` its events can have."""
    return schedule.withColumns(
        {
            "required_records": required_records(),
            "codes": sort_array(rule_codes()),
            "reasons": array("incompatible_explanation"),
        }
    )


def with_series_metadata(schedule: DataFrame) -> DataFrame:
    """Add series-level columns to each rule. A series is all rules with the same ``vaccine_name``."""
    dose_window = Window.partitionBy("vaccine_name").orderBy("dose_count", "vaccine_id")
    series_window = dose_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    named_codes = array_union(rule_codes(), incompatible_codes())
    return schedule.withColumns(
        {"dose_count": dose_sequence_number(), "named_codes": named_codes}
    ).withColumns(
        {
            "series_id": F.min("vaccine_id").over(series_window),
            "dose_position": row_number().over(dose_window),
            "last_position": count("*").over(series_window).cast("int"),
            "required_doses": F.max("dose_count").over(series_window),
            "opens_days": F.min("eligible_age_from_days").over(series_window),
            "closes_days": last("maximum_age_days").over(series_window),
            "codes": sort_array(
                array_distinct(flatten(collect_list("named_codes").over(series_window)))
            ),
            "reasons": sort_array(
                collect_set("incompatible_explanation").over(series_window)
            ),
        }
    )


def build_dose_code_index(
    schedule: DataFrame,
    known_codes: DataFrame,
    normalise_code: Callable[[Column], Column] = exact_spelling,
) -> DataFrame:
    """Return one row for each dose-level event produced by an observation of ``code``.

    A code produces an event for every rule that has it in one of its four code columns, repeated for
    each occurrence in the lookup and for each time the rule also lists it as a wrong product.
    Codes are compared after applying ``normalise_code``.
    """
    code = col("code")
    rules = with_dose_metadata(schedule).withColumns(
        {
            "own": transform(rule_codes(), normalise_code),
            "wrong": transform(incompatible_codes(), normalise_code),
        }
    )
    matches = (
        rules.withColumn("code", explode(array_distinct("own")))
        .withColumn(
            "listing", explode_outer(F.filter("wrong", lambda item: item == code))
        )
        .join(known_codes, code == normalise_code(col("code_used")))
    )
    code_position = array_position("own", code)
    is_incompatible = isnotnull("listing")
    code_mappings = matches.withColumns(
        {
            "kind": kind_at_position(code_position)
            + when(is_incompatible, EventKind.WRONG_PRODUCT.value).otherwise(0),
            "terms": when(is_incompatible, _lockout_terms()),
            # Only the administered code can be late: a drug record does not say when the dose was given.
            "late_after_days": when(code_position == 1, col("maximum_age_days")),
        }
    )
    return _select_index_columns(
        code_mappings, "vaccine_id", "dose_number", "late_after_days"
    )


def build_series_code_index(schedule: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return one row per known ``code`` and series that references it, as a rule code or a wrong product.

    A wrong product counts as an incorrect administration of the intended series, with the lockout
    terms of the first rule in that series that lists it.
    """
    code = col("code")
    incompatible_dose_position = when(
        array_contains(incompatible_codes(), code), col("dose_position")
    )
    wrong_product_kind = EventKind.ADMINISTRATION | EventKind.WRONG_PRODUCT
    code_mappings = (
        with_series_metadata(schedule)
        .withColumn("code", explode("named_codes"))
        .groupBy("vaccine_name", "series_id", "codes", "reasons", code)
        .agg(
            F.min(nullifzero(array_position(rule_codes(), code))).alias("place"),
            min_by(_lockout_terms(), incompatible_dose_position).alias("terms"),
        )
        .join(known_codes, code == col("code_used"), "semi")
        .withColumn(
            "kind",
            when(isnotnull("terms"), wrong_product_kind.value).otherwise(
                kind_at_position(col("place"))
            ),
        )
        .withColumn("code_used", code)
    )
    return _select_index_columns(code_mappings, "series_id")


def dose_position_for_rank(rank: Column | str) -> Column:
    """Map a dose's rank in its series to a ``dose_position``, capped at the last position."""
    return least(rank, "last_position")


def _lockout_terms() -> Column:
    """Return a struct of the lockout period and reason that a rule applies after a wrong product."""
    months = zeroifnull("ineligibility_period_months").alias("lockout_months")
    return struct(months, col("incompatible_explanation").alias("incomplete_reason"))


def _select_index_columns(code_mappings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns common to both indexes, plus ``extra_columns``.

    ``lockout_months`` and ``incomplete_reason`` are null unless the code is a wrong product. ``code_no``
    and ``reason_no`` are positions in the sorted ``codes`` and ``reasons`` of the rule or series: they
    preserve the sort order of the strings and replace them in shuffles.
    """
    return code_mappings.select(
        "code",
        "code_used",
        "vaccine_name",
        "kind",
        "terms.*",
        array_position("codes", col("code")).cast("int").alias("code_no"),
        array_position("reasons", col("terms.incomplete_reason"))
        .cast("int")
        .alias("reason_no"),
        *extra_columns,
    ).withColumns(kind_label_columns())
