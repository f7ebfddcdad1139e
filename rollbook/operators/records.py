"""Filtering and deduplication rules for fellows, survey responses and attendance submissions.

Raw tables contain duplicate and conflicting rows. Reports share these rules to stay consistent.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, IdFormat, is_known_centre
from rollbook.functions.columns import ColumnOrName
from rollbook.functions.dates import iso_date
from rollbook.functions.numbers import non_negative_or_null
from rollbook.functions.weeks import is_programme_week, collect_week_mask
from rollbook.operators.dedup import first_per_key, last_per_key
from rollbook.operators.filters import exclude_out_of_range
from rollbook.operators.joins import with_activity_summary
from rollbook.programme import PLACEHOLDER_WEEK
from rollbook.schemas import POSITION_COLUMN

KeepStrategy = Literal["first", "earliest"]

RESPONSE_KEY = ("fellow_id", "week")
RESPONSE_ORDER = ("response_timestamp", POSITION_COLUMN)
SUBMISSION_KEY = ("alc_code", "week_number", "facilitator_name")


def roster_dedup_order(
    keep: KeepStrategy, enrollment_date: Column | None = None
) -> list[ColumnOrName]:
    """Return the sort columns for roster deduplication: arrival order or enrolment date.

    When ordering by date, missing or invalid dates sort first. Pass ``enrollment_date`` to override
    the default ``yyyy-MM-dd`` parsing.
    """
    if keep not in ("first", "earliest"):
        raise ValueError(f"keep must be 'first' or 'earliest', not {keep!r}")
    enrollment_date = (
        iso_date("enrollment_date") if enrollment_date is None else enrollment_date
    )
    return [POSITION_COLUMN] if keep == "first" else [enrollment_date, POSITION_COLUMN]


def deduplicate_roster(
    roster: DataFrame,
    columns: Sequence[str] = (),
    keep: KeepStrategy = "first",
    id_format: IdFormat = FELLOW_ID,
) -> DataFrame:
    """Return each valid ``fellow_id`` once, with ``columns`` from the row selected by ``keep``."""
    valid_rows = roster.filter(id_format.is_valid())
    if not columns:
        return valid_rows.select("fellow_id").distinct()
    sort_cols = {
        f"_order{i}": column for i, column in enumerate(roster_dedup_order(keep))
    }
    projected = valid_rows.select("fellow_id", *columns, *sort_cols.values())
    renamed = projected.toDF("fellow_id", *columns, *sort_cols)
    return first_per_key(renamed, ["fellow_id"], list(sort_cols)).drop(*sort_cols)


def get_first_responses(
    survey: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the earliest response per fellow and week, including ``columns``.

    Null timestamps sort first.
    """
    projected = survey.select(*RESPONSE_KEY, *RESPONSE_ORDER, *columns)
    return first_per_key(projected, RESPONSE_KEY, RESPONSE_ORDER, count_as)


def filter_programme_responses(survey: DataFrame) -> DataFrame:
    """Keep responses with a valid fellow id and a week within the programme."""
    return survey.filter(is_programme_week("week") & FELLOW_ID.is_valid())


def with_answered_weeks(fellows: DataFrame, survey: DataFrame) -> DataFrame:
    """Add ``weeks``, a bitmask of the programme weeks in which the fellow responded (0 if none)."""
    responses = survey.filter(is_programme_week("week"))
    joined = with_activity_summary(
        fellows, responses, "fellow_id", collect_week_mask("week").alias("weeks")
    )
    return joined.fillna({"weeks": 0})


def filter_dated_submissions(weekly_log: DataFrame) -> DataFrame:
    """Keep rows with a known centre and a non-null, non-placeholder week, including duplicates."""
    return exclude_out_of_range(
        weekly_log.filter(is_known_centre()), "week_number", [PLACEHOLDER_WEEK]
    )


def get_latest_submissions(weekly_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest submission per centre, programme week and facilitator.

    A resubmission supersedes the earlier count.
    """
    submissions = weekly_log.filter(
        is_known_centre() & is_programme_week("week_number")
    )
    return last_per_key(
        submissions.select(*SUBMISSION_KEY, POSITION_COLUMN, *columns), SUBMISSION_KEY
    ).drop(POSITION_COLUMN)


def compute_weekly_attendance(weekly_log: DataFrame) -> DataFrame:
    """Sum attendance per centre and logged week as ``present``, or null if no count is valid."""
    return (
        get_latest_submissions(weekly_log, ["fellows_present"])
        .groupBy("alc_code", "week_number")
        .agg(F.sum(non_negative_or_null("fellows_present")).alias("present"))
    )
