"""Cleaning rules for each source.

Every cleaner applies the same three steps: quarantine invalid rows, deduplicate, and standardise
the remaining values. Extra columns pass through unchanged.

``scope`` lists the grouping columns within which rows are cleaned independently. With
``["file_id"]``, one job cleans any number of files without deduplicating across them.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID, IdFormat, fill_missing_code
from rollbook.functions.contacts import legacy_phone, phone_rule, standard_phone
from rollbook.functions.dates import parse_date_any_format, iso_date
from rollbook.functions.text import normalise_label
from rollbook.functions.weeks import is_programme_week
from rollbook.operators.dedup import drop_exact_duplicates, first_per_key
from rollbook.operators.records import (
    RESPONSE_KEY,
    RESPONSE_ORDER,
    KeepStrategy,
    roster_dedup_order,
)
from rollbook.programme import UNKNOWN_CENTRE
from rollbook.schemas import (
    ENGAGEMENTS,
    EXTRAS_COLUMN,
    POSITION_COLUMN,
    ROSTER,
    SURVEY,
    WEEKLY_LOG,
    Table,
    check_columns,
)

# Maps each source column to the trace column that preserves its raw value for the run audit.
TRACE_COLUMNS = {"state": "_raw_state", "alc_code": "_raw_alc_code"}


def drop_trace_columns(df: DataFrame) -> DataFrame:
    """Drop the internal trace columns from the cleaned rows."""
    return df.drop(*TRACE_COLUMNS.values())


@dataclass(frozen=True)
class Cleaner(ABC):
    """Base class for the cleaning steps shared by all sources.

    ``tag_centres`` fills in missing centre codes. ``any_date_layout`` parses dates in all known
    upstream formats instead of only ``yyyy-MM-dd``.
    """

    source: ClassVar[Table]
    # Run log issue names for quarantined rows and for duplicates that are not exact copies.
    quarantine_issue: ClassVar[str | None] = None
    duplicate_issue: ClassVar[str | None] = None

    tag_centres: bool = True
    any_date_layout: bool = field(default=False, kw_only=True)

    def clean(self, raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Validate the required columns and return the cleaned rows."""
        return drop_trace_columns(self.traced(self.checked(raw), scope))

    def checked(self, raw: DataFrame) -> DataFrame:
        """Return ``raw``, or raise ``InputError`` if a required column is missing."""
        return check_columns(raw, [*self.source.required, POSITION_COLUMN])

    def traced(self, raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned rows with raw values preserved in the :attr:`traces` columns."""
        deduplicated = self.deduplicate(raw.filter(self.accepts()), scope)
        trace_columns = {trace: F.col(name) for name, trace in self.traces.items()}
        return self.standardise(deduplicated.withColumns(trace_columns))

    @property
    def traces(self) -> dict[str, str]:
        """The :data:`TRACE_COLUMNS` entries whose column exists in the source schema."""
        return {
            name: trace
            for name, trace in TRACE_COLUMNS.items()
            if name in self.source.types
        }

    def quarantine(self, raw: DataFrame) -> DataFrame:
        """Return the rejected rows with all their columns plus ``quarantine_reason``."""
        return raw.filter(self.rejects()).withColumn("quarantine_reason", self.reason())

    def standardise(self, df: DataFrame) -> DataFrame:
        """Standardise the state, date, phone number and centre code columns, where present."""
        return df.withColumns(self.rewrites(df.columns))

    def rewrites(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the standardisation expression for each of ``columns`` that has one."""
        exprs = {"state": normalise_label("state"), "phone_number": standard_phone()}
        if date_column := self.source.date_column:
            exprs[date_column] = self.date()
        if self.tag_centres:
            exprs["alc_code"] = fill_missing_code()
        return {
            name: exprs[name]
            for name in self.source.types
            if name in exprs.keys() & columns
        }

    def date(self) -> Column:
        """Parse the source's date column, returning null for unparseable values."""
        date_str = F.col(self.source.date_column).cast("string")
        return (
            parse_date_any_format(date_str)["date"]
            if self.any_date_layout
            else iso_date(date_str)
        )

    def accepts(self) -> Column:
        """Return a predicate that matches valid rows."""
        return F.lit(True)

    def rejects(self) -> Column:
        """Return a predicate that matches rows to quarantine and never evaluates to null."""
        return ~self.accepts().eqNullSafe(True)

    def reason(self) -> Column:
        """Return the quarantine reason for a rejected row."""
        return F.lit(self.quarantine_issue).cast("string")

    @abstractmethod
    def deduplicate(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Deduplicate the valid rows, keeping one per key."""

    @abstractmethod
    def record(self) -> Column:
        """Return the deduplication key."""

    def stands_for(self) -> list[Column]:
        """Return the deduplication keys of the rows that a retained row may supersede."""
        return [self.record()]


@dataclass(frozen=True)
class RosterCleaner(Cleaner):
    """Keep one row per valid fellow ID: first ingested or earliest enrolled, as set by ``keep``.

    ``legacy_double_zero`` reproduces the shortened phone numbers of legacy exports.
    """

    source = ROSTER
    quarantine_issue = "malformed_fellow_id"
    duplicate_issue = "duplicate_fellow_id"

    tag_centres: bool = False
    keep: KeepStrategy = "first"
    id_format: IdFormat = FELLOW_ID
    legacy_double_zero: bool = False
    count_as: str | None = None

    def accepts(self) -> Column:
        return self.id_format.is_valid()

    def reason(self) -> Column:
        return self.id_format.fault()

    def deduplicate(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        order = roster_dedup_order(self.keep, self.date())
        return first_per_key(df, [*scope, "fellow_id"], order, self.count_as)

    def record(self) -> Column:
        return F.col("fellow_id")

    def rewrites(self, columns: Sequence[str]) -> dict[str, Column]:
        exprs = super().rewrites(columns)
        if self.legacy_double_zero and "phone_number" in exprs:
            exprs["phone_number"] = legacy_phone(exprs["phone_number"], phone_rule())
        return exprs


@dataclass(frozen=True)
class WeeklyLogCleaner(Cleaner):
    """Keep distinct rows for programme weeks, including conflicting rows for a centre and week."""

    source = WEEKLY_LOG
    quarantine_issue = "week_out_of_range"

    def accepts(self) -> Column:
        return is_programme_week("week_number")

    def deduplicate(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        if EXTRAS_COLUMN in df.columns:
            return first_per_key(df, df.drop(POSITION_COLUMN, EXTRAS_COLUMN).columns)
        return drop_exact_duplicates(df)

    def record(self) -> Column:
        return F.struct(*self.source.data_columns)


@dataclass(frozen=True)
class SurveyCleaner(Cleaner):
    """Keep the earliest response per ID and week. IDs aren't validated, as many are recoverable."""

    source = SURVEY
    duplicate_issue = "later_responses"

    def deduplicate(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        return first_per_key(df, [*scope, *RESPONSE_KEY], RESPONSE_ORDER)

    def record(self) -> Column:
        return F.struct(*RESPONSE_KEY)


@dataclass(frozen=True)
class EngagementCleaner(Cleaner):
    """Keep one row per event and centre. A row with a known centre supersedes one without.

    An event is identified by employer, engagement type, state and date.
    """

    source = ENGAGEMENTS
    duplicate_issue = "double_entries"

    def deduplicate(self, df: DataFrame, scope: Sequence[str]) -> DataFrame:
        keys = {"_occasion": self._occasion(scope), "_centre": self._centre()}
        deduplicated = first_per_key(df.withColumns(keys), list(keys))
        with_centre = deduplicated.filter("_centre IS NOT NULL")
        without_centre = deduplicated.filter("_centre IS NULL").join(
            with_centre.select("_occasion").distinct(), "_occasion", "left_anti"
        )
        return with_centre.unionByName(without_centre).drop(*keys)

    def record(self) -> Column:
        return F.struct(self._occasion(), self._centre())

    def stands_for(self) -> list[Column]:
        return [self.record(), F.struct(self._occasion(), F.lit(None))]

    def _occasion(self, scope: Sequence[str] = ()) -> Column:
        state = normalise_label("state")
        return F.struct(*scope, "employer_name", "engagement_type", state, self.date())

    def _centre(self) -> Column:
        return F.nullif("alc_code", F.lit(UNKNOWN_CENTRE))


# Default cleaners, keyed by source name.
CLEANERS = {
    cleaner.source.name: cleaner
    for cleaner in (
        RosterCleaner(),
        WeeklyLogCleaner(),
        SurveyCleaner(),
        EngagementCleaner(),
    )
}

# Roster cleaner for inbox loads: keeps the earliest enrolment and fills missing centre codes.
EARLIEST_ENROLMENT_CLEANER = RosterCleaner(keep="earliest", tag_centres=True)
