"""Merge late-arriving response files into the stored survey table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.dedup import first_per_key
from rollbook.operators.records import (
    RESPONSE_KEY,
    RESPONSE_ORDER,
    filter_programme_responses,
)
from rollbook.schemas import INBOX, POSITION_COLUMN, SURVEY
from rollbook.sources.batches import KeyedTable
from rollbook.sources.inbox import matches_source_schema, open_files, source_records
from rollbook.sources.tables import read_tables
from rollbook.workspace import new_staging_path, staged

# Keep the earliest response. Ties go to survey table rows, whose null file_id sorts first.
_PRECEDENCE_COLUMNS = ("response_timestamp", "file_id", POSITION_COLUMN)


class StoredSurvey:
    """A table of each fellow's earliest response per programme week.

    ``outcome`` is ``kept`` for a row from the survey table, ``replaced`` for a file row that
    superseded one, or ``inserted`` for a file row whose key was not in the survey table.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{SURVEY.schema}, file_id bigint, outcome string"
        self.responses = KeyedTable(
            spark, f"{output_dir}/responses", schema, RESPONSE_KEY
        )

    def start_from(self, survey: DataFrame) -> None:
        """Initialise the table with the first survey response per key, unless it already exists."""
        if not self.responses.exists():
            initial_responses = first_per_key(
                filter_programme_responses(survey), RESPONSE_KEY, RESPONSE_ORDER
            )
            self.responses.upsert(
                initial_responses.withColumn("outcome", F.lit("kept"))
            )

    def merge(self, inbox: DataFrame) -> None:
        """Upsert responses from the inbox's survey files that are new or precede the stored row."""
        files = open_files(inbox).filter(matches_source_schema(SURVEY))
        incoming = filter_programme_responses(
            source_records(files, SURVEY, keep=["file_id"])
        )
        with staged(
            first_per_key(incoming, RESPONSE_KEY, _PRECEDENCE_COLUMNS), "delivered"
        ) as candidates:
            self._keep_earlier(candidates)

    def _keep_earlier(self, candidates: DataFrame) -> None:
        precedence = F.struct(*_PRECEDENCE_COLUMNS)
        stored = self.responses.look_up(
            candidates.select(*RESPONSE_KEY), ["outcome", *_PRECEDENCE_COLUMNS]
        )
        stored_versions = stored.select(
            *RESPONSE_KEY, "outcome", precedence.alias("held")
        )
        outcome = F.when(F.col("outcome") != "inserted", "replaced").otherwise(
            "inserted"
        )
        self.responses.upsert(
            candidates.join(stored_versions, list(RESPONSE_KEY), "left")
            .filter(F.isnull("held") | (precedence < F.col("held")))
            .withColumn("outcome", outcome)
        )


def survey_file_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the survey, merge in the inbox's CSV and workbook responses, and return the result."""
    survey, inbox = read_tables(spark, data_dir, SURVEY, INBOX)
    stored = StoredSurvey(spark, output_dir or new_staging_path(spark, "survey"))
    stored.start_from(survey)
    stored.merge(inbox)
    return stored.responses.rows().select(
        *RESPONSE_KEY, "response_timestamp", "survey_score", "file_id", "outcome"
    )
