"""Idempotent, order-independent merges of incremental batches into stored tables."""

from rollbook.plans.merges.roster import roster_status_history, roster_upsert
from rollbook.plans.merges.survey import survey_file_merge

__all__ = [
    "roster_status_history",
    "roster_upsert",
    "survey_file_merge",
]
