"""Immunisation analytics on Apache Spark.

Every name exported here is a job: a function that takes a Spark session and the source of the input
tables, and returns a DataFrame. ``python -m doseledger`` runs the same jobs from the command line.
"""

from doseledger.jobs.bucketing import bucketed_vaccine_events
from doseledger.jobs.export import patient_record_export
from doseledger.jobs.incremental import status_report_incremental
from doseledger.jobs.loads import observation_extract_load, schedule_file_load
from doseledger.jobs.merges import (
    observation_merge,
    patient_merge,
    patient_register_history,
)
from doseledger.jobs.refresh import full_refresh
from doseledger.jobs.research import pseudonymised_research_extract
from doseledger.plans.coverage.ages import (
    coverage_at_age_milestones,
    dose_timeliness,
    series_dropout,
    uptake_curve,
)
from doseledger.plans.coverage.areas import coverage_by_area, practice_coverage_outliers
from doseledger.plans.coverage.disclosure import publishable_coverage_tables
from doseledger.plans.coverage.diseases import disease_protection, immunity_gaps
from doseledger.plans.coverage.months import coverage_month_ends, monthly_activity
from doseledger.plans.coverage.sketches import (
    approx_dose_age_quantiles,
    approx_patients_reached,
)
from doseledger.plans.coverage.visits import coadministration_pairs
from doseledger.plans.doses.eligibility import eligible_vaccinations
from doseledger.plans.doses.events import vaccine_events, vaccine_events_loose_codes
from doseledger.plans.doses.status import dose_status_detail, vaccination_status_report
from doseledger.plans.doses.summaries import (
    administered_doses,
    incorrect_vaccines,
    vaccine_exemptions,
)
from doseledger.plans.doses.views import publish_views
from doseledger.plans.models.dropout import second_year_dropout_risk
from doseledger.plans.models.forecast import monthly_dose_forecast
from doseledger.plans.models.refusals import refusal_patterns
from doseledger.plans.models.safety import post_dose_safety_screen
from doseledger.plans.models.segments import patient_uptake_segments
from doseledger.plans.outreach.contacts import missed_opportunities, zero_dose_patients
from doseledger.plans.outreach.follow_up import (
    doses_after_contraindication,
    lockout_periods,
    refusal_reversals,
)
from doseledger.plans.outreach.households import household_outreach
from doseledger.plans.outreach.recall import recall_list
from doseledger.plans.planning.appointments import catch_up_visit_bundles
from doseledger.plans.planning.catch_up import catch_up_plan
from doseledger.plans.planning.courses import course_progress, next_dose_due
from doseledger.plans.planning.outlook import eligibility_rollover, upcoming_dose_demand
from doseledger.plans.planning.seasons import annual_season_status
from doseledger.plans.planning.validity import (
    dose_interval_violations,
    valid_dose_evaluation,
)
from doseledger.plans.quality.observations import (
    approx_dominant_values,
    observation_exclusion_audit,
    unknown_code_report,
)
from doseledger.plans.quality.proposals import schedule_change_impact
from doseledger.plans.quality.recording import (
    late_recording_revisions,
    practice_recording_quality,
    same_day_duplicate_doses,
)
from doseledger.plans.quality.register import patient_register_audit
from doseledger.plans.quality.rules import incompatible_code_usage, schedule_validation
from doseledger.plans.quality.statuses import (
    status_audit_sample,
    status_report_reconciliation,
    status_transitions,
)
from doseledger.plans.registers.flows import practice_coverage_flows
from doseledger.plans.registers.matching import placeholder_record_matching
from doseledger.plans.registers.timeline import registration_timeline
from doseledger.plans.series.events import series_events
from doseledger.plans.series.history import dose_history, up_to_date_for_age
from doseledger.plans.series.population import cohort_patients, vaccine_series
from doseledger.plans.series.sequence import dose_sequence, early_or_late_doses
from doseledger.plans.series.status import (
    overdue_status_report,
    series_eligibility,
    series_status_report,
)
from doseledger.streaming.alerts import stream_wrong_product_alerts
from doseledger.streaming.drug_records import stream_unconfirmed_drug_records
from doseledger.streaming.events import stream_daily_activity, stream_vaccine_events
from doseledger.streaming.statuses import stream_series_status

__all__ = [
    # Dose level
    "eligible_vaccinations",
    "vaccine_events",
    "vaccine_events_loose_codes",
    "vaccination_status_report",
    "dose_status_detail",
    "administered_doses",
    "incorrect_vaccines",
    "vaccine_exemptions",
    "publish_views",
    # Series level
    "series_events",
    "dose_history",
    "up_to_date_for_age",
    "cohort_patients",
    "vaccine_series",
    "dose_sequence",
    "early_or_late_doses",
    "series_eligibility",
    "series_status_report",
    "overdue_status_report",
    # Outreach
    "zero_dose_patients",
    "missed_opportunities",
    "refusal_reversals",
    "doses_after_contraindication",
    "lockout_periods",
    "recall_list",
    "household_outreach",
    # Planning
    "catch_up_visit_bundles",
    "catch_up_plan",
    "next_dose_due",
    "course_progress",
    "upcoming_dose_demand",
    "eligibility_rollover",
    "annual_season_status",
    "dose_interval_violations",
    "valid_dose_evaluation",
    # Coverage
    "coverage_at_age_milestones",
    "series_dropout",
    "dose_timeliness",
    "uptake_curve",
    "coverage_by_area",
    "practice_coverage_outliers",
    "publishable_coverage_tables",
    "disease_protection",
    "immunity_gaps",
    "coverage_month_ends",
    "monthly_activity",
    "approx_patients_reached",
    "approx_dose_age_quantiles",
    "coadministration_pairs",
    # Practice registration and record linkage
    "registration_timeline",
    "practice_coverage_flows",
    "placeholder_record_matching",
    # Data quality
    "observation_exclusion_audit",
    "unknown_code_report",
    "approx_dominant_values",
    "schedule_change_impact",
    "same_day_duplicate_doses",
    "practice_recording_quality",
    "late_recording_revisions",
    "patient_register_audit",
    "schedule_validation",
    "incompatible_code_usage",
    "status_report_reconciliation",
    "status_transitions",
    "status_audit_sample",
    # Models
    "second_year_dropout_risk",
    "monthly_dose_forecast",
    "refusal_patterns",
    "patient_uptake_segments",
    "post_dose_safety_screen",
    # Loads, merges and materialised outputs
    "patient_record_export",
    "status_report_incremental",
    "schedule_file_load",
    "observation_extract_load",
    "observation_merge",
    "patient_merge",
    "patient_register_history",
    "full_refresh",
    "bucketed_vaccine_events",
    "pseudonymised_research_extract",
    # Streaming
    "stream_wrong_product_alerts",
    "stream_unconfirmed_drug_records",
    "stream_vaccine_events",
    "stream_daily_activity",
    "stream_series_status",
]
