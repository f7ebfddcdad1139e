"""Data cleaning for the four sources: rules, run audits and the jobs that write cleaned tables."""

from rollbook.plans.cleaning.jobs import (
    clean_engagements,
    clean_roster,
    clean_roster_earliest,
    clean_survey,
    clean_weekly_log,
    roster_run_log,
)
from rollbook.plans.cleaning.publish import csv_sink, publish_clean_tables
from rollbook.plans.cleaning.trail import cleaning_change_trail

__all__ = [
    "clean_engagements",
    "clean_roster",
    "clean_roster_earliest",
    "clean_survey",
    "clean_weekly_log",
    "cleaning_change_trail",
    "csv_sink",
    "publish_clean_tables",
    "roster_run_log",
]
