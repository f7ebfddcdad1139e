"""Ad hoc queries for the lists and totals that staff request between reports."""

from rollbook.plans.lookups.centres import (
    centre_sizes,
    centres_ranked_by_certification,
    centres_ranked_within_track,
    class_sizes,
    cohort_outcomes,
    lowest_certification_centres,
    recent_returns,
    reportable_classes,
    returns_newest_first,
    returns_with_stated_week,
    state_sizes,
    tagged_returns,
    track_completion_rates,
    weekly_zone_totals,
    zone_completion,
    zones_of_centres,
)
from rollbook.plans.lookups.checks import (
    cleaning_dry_run,
    first_bad_roster_rows,
    log_quality_counts,
    missing_centre_counts,
    source_sizes,
    state_variant_counts,
    weekly_id_counts,
)
from rollbook.plans.lookups.fellows import (
    awaiting_certificates,
    centre_registers,
    contact_cards,
    earliest_enrolments,
    enrolment_calendar,
    fellow_zones,
    first_roster_rows,
    long_enrolled_fellows,
    outcome_sheet,
)
from rollbook.plans.lookups.responses import (
    distinct_responses,
    fellows_by_score,
    last_answered_weeks,
    mean_scores,
    never_responders,
    recent_responders,
    reminder_list,
    response_flags,
    responses_of_long_enrolled,
    responses_with_placement,
    survey_horizon,
    survey_standings,
    weekly_scores,
    weeks_since_last_answer,
)

__all__ = [
    "awaiting_certificates",
    "centre_registers",
    "centre_sizes",
    "centres_ranked_by_certification",
    "centres_ranked_within_track",
    "class_sizes",
    "cleaning_dry_run",
    "cohort_outcomes",
    "contact_cards",
    "distinct_responses",
    "earliest_enrolments",
    "enrolment_calendar",
    "fellow_zones",
    "fellows_by_score",
    "first_bad_roster_rows",
    "first_roster_rows",
    "last_answered_weeks",
    "log_quality_counts",
    "long_enrolled_fellows",
    "lowest_certification_centres",
    "mean_scores",
    "missing_centre_counts",
    "never_responders",
    "outcome_sheet",
    "recent_responders",
    "recent_returns",
    "reminder_list",
    "reportable_classes",
    "response_flags",
    "responses_of_long_enrolled",
    "responses_with_placement",
    "returns_newest_first",
    "returns_with_stated_week",
    "source_sizes",
    "state_sizes",
    "state_variant_counts",
    "survey_horizon",
    "survey_standings",
    "tagged_returns",
    "track_completion_rates",
    "weekly_id_counts",
    "weekly_scores",
    "weekly_zone_totals",
    "weeks_since_last_answer",
    "zone_completion",
    "zones_of_centres",
]
