"""Read multiple input files into one typed table, skipping unreadable files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schemas import INBOX, POSITION_COLUMN, ROSTER, SURVEY
from rollbook.sources.inbox import (
    CSV,
    XLSX,
    matches_source_schema,
    open_files,
    records,
    source_records,
)
from rollbook.sources.tables import read_table


def scan_roster_files(inbox: DataFrame) -> DataFrame:
    """Read the records of every roster CSV file, regardless of column order and quoting."""
    rosters = open_files(inbox, [CSV]).filter(matches_source_schema(ROSTER))
    rows = records(rosters, ROSTER.cleaned_types, keep=["file_id"])
    return rows.withColumnRenamed(POSITION_COLUMN, "record_no")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the inbox's roster CSV files, numbered from 1 in each file."""
    return scan_roster_files(read_table(spark, data_dir, INBOX))


def scan_survey_workbooks(inbox: DataFrame) -> DataFrame:
    """Read the responses on the first sheet of every survey workbook, skipping any merged title."""
    surveys = open_files(inbox, [XLSX]).filter(matches_source_schema(SURVEY))
    return source_records(surveys, SURVEY, keep=["file_id"]).select(
        "file_id",
        F.col(POSITION_COLUMN).cast("int").alias("sheet_row"),
        *SURVEY.data_columns
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses in the inbox's survey workbooks, with their sheet row numbers."""
    return scan_survey_workbooks(read_table(spark, data_dir, INBOX))
