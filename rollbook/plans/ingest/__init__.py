"""Ingestion jobs that parse, validate and load input files, deduplicating them by content."""

from rollbook.plans.ingest.archive import ingest_resume
from rollbook.plans.ingest.load import cleaned_csv_handoff, ingest_inbox
from rollbook.plans.ingest.roster_files import clean_roster_files
from rollbook.plans.ingest.scans import csv_scan, workbook_scan
from rollbook.plans.ingest.triage import (
    csv_record_errors,
    detect_table_type,
    file_fingerprints,
    load_preview,
    missing_column_counts,
    rejected_files,
)

__all__ = [
    "clean_roster_files",
    "cleaned_csv_handoff",
    "csv_record_errors",
    "csv_scan",
    "detect_table_type",
    "file_fingerprints",
    "ingest_inbox",
    "ingest_resume",
    "load_preview",
    "missing_column_counts",
    "rejected_files",
    "workbook_scan",
]
