"""Data-quality checks on the raw tables and on the logs of earlier runs."""

from rollbook.plans.quality.arrivals import survey_late_arrivals
from rollbook.plans.quality.ids import (
    centre_zone_lookup,
    duplicate_id_conflicts,
    orphan_references,
    quarantine_ids,
)
from rollbook.plans.quality.profile import column_profile, table_fingerprints
from rollbook.plans.quality.run_history import run_issue_trend, run_log_audit
from rollbook.plans.quality.values import (
    coerce_dates,
    out_of_range_values,
    standardise_phones,
    state_spellings,
)

__all__ = [
    "centre_zone_lookup",
    "coerce_dates",
    "column_profile",
    "duplicate_id_conflicts",
    "orphan_references",
    "out_of_range_values",
    "quarantine_ids",
    "run_issue_trend",
    "run_log_audit",
    "standardise_phones",
    "state_spellings",
    "survey_late_arrivals",
    "table_fingerprints",
]
