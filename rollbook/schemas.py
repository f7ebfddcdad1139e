"""Table schemas and required-column validation for each source."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Ingestion sequence number, unique within a source. Rows with lower values arrived earlier.
POSITION_COLUMN = "ingest_seq"

# Map of input fields that are not in the source schema, keyed by header. They are passed through
# with the record and never affect whether it is kept.
EXTRAS_COLUMN = "_extras"


class InputError(ValueError):
    """Raised when an input cannot be processed. The message is intended for the data provider."""


@dataclass(frozen=True, eq=False)
class Table:
    """A raw table definition: its name and its ordered columns with their Spark types.

    ``date_column`` is ingested as a string and parsed to a date during cleaning.
    """

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    date_column: str | None = None

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        return self.schema_of(*self.types)

    def schema_of(self, *names: str) -> str:
        """Return the schema of the given raw columns as a DDL string."""
        return ", ".join(f"{name} {self.types[name]}" for name in names)

    @property
    def cleaned_types(self) -> dict[str, str]:
        """The types of the data columns after cleaning."""
        return {
            name: "date" if name == self.date_column else self.types[name]
            for name in self.data_columns
        }

    @property
    def cleaned_schema(self) -> str:
        """The cleaned schema, including the ingestion sequence column, as a DDL string."""
        columns = {POSITION_COLUMN: self.types[POSITION_COLUMN], **self.cleaned_types}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    @property
    def data_columns(self) -> list[str]:
        """The columns supplied by data providers: all except the ingestion sequence."""
        return [name for name in self.types if name != POSITION_COLUMN]

    @property
    def required(self) -> list[str]:
        """The required columns. An input missing any of them is rejected."""
        return [name for name in self.data_columns if name not in self.optional]


_ROSTER_FIELDS = {
    "fellow_id": "string",
    "first_name": "string",
    "last_name": "string",
    "state": "string",
    "alc_code": "string",
    "cohort_number": "int",
    "track": "string",
    "enrollment_date": "string",
    "completion_status": "string",
    "certification_status": "string",
    "phone_number": "string",
}

ROSTER = Table(
    "fellows_cohort",
    {POSITION_COLUMN: "bigint", **_ROSTER_FIELDS},
    optional=("first_name", "last_name", "phone_number"),
    date_column="enrollment_date",
)

ROSTER_UPDATES = Table(
    "roster_updates",
    {POSITION_COLUMN: "bigint", "export_date": "date", **_ROSTER_FIELDS},
    optional=ROSTER.optional,
    date_column=ROSTER.date_column,
)

WEEKLY_LOG = Table(
    "alc_weekly_log",
    {
        POSITION_COLUMN: "bigint",
        "alc_code": "string",
        "week_number": "int",
        "state": "string",
        "geopolitical_zone": "string",
        "fellows_present": "int",
        "sessions_held": "int",
        "facilitator_name": "string",
        "data_quality_flag": "string",
    },
)

SURVEY = Table(
    "reflection_survey",
    {
        POSITION_COLUMN: "bigint",
        "fellow_id": "string",
        "week": "int",
        "response_timestamp": "timestamp_ntz",
        "survey_score": "double",
        "phone_number": "string",
        "email": "string",
    },
)

ENGAGEMENTS = Table(
    "employer_engagement",
    {
        POSITION_COLUMN: "bigint",
        "employer_name": "string",
        "sector": "string",
        "state": "string",
        "geopolitical_zone": "string",
        "engagement_type": "string",
        "engagement_date": "string",
        "alc_code": "string",
        "fellows_referred": "int",
    },
    date_column="engagement_date",
)

INBOX = Table(
    "inbox_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "listed_at": "timestamp_ntz",
        "declared_type": "string",
        "force_rerun": "boolean",
        "content": "binary",
    },
)

PROCESSED_FILES = Table(
    "processed_files",
    {"input_md5": "string", "input_file": "string", "processed_at": "timestamp_ntz"},
)

RUN_LOGS = Table("run_logs", {"log_id": "bigint", "log_json": "string"})

# The four source tables that centres submit. If a header matches several, the first is used.
SOURCES = {source.name: source for source in (ROSTER, WEEKLY_LOG, SURVEY, ENGAGEMENTS)}


def check_column_names(columns: Collection[str], required: Iterable[str]) -> None:
    """Raise :class:`InputError` listing any required columns missing from ``columns``."""
    if missing := [name for name in required if name not in columns]:
        raise InputError(f"The input lacks required columns: {', '.join(missing)}.")


def check_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Validate the columns of ``df`` with :func:`check_column_names` and return it unchanged."""
    check_column_names(df.columns, required)
    return df
