"""Reports on outcomes, absence, attendance, participation and employers.

Functions that take ``fellows`` expect one row per fellow: either a cleaned roster, or the result
of :func:`rollbook.operators.records.deduplicate_roster`.
"""

from rollbook.plans.reports.absence import absence_streaks, absent_fellows
from rollbook.plans.reports.attendance import (
    attendance_drop_alerts,
    attendance_reconciliation,
    attendance_trend,
    missing_log_weeks,
)
from rollbook.plans.reports.employers import (
    employer_referral_trend,
    top_employers_by_zone,
)
from rollbook.plans.reports.movements import weekly_report_changes
from rollbook.plans.reports.outcomes import (
    certification_ranking,
    completion_league,
    lowest_completion_centres,
)
from rollbook.plans.reports.participation import (
    cohort_funnel,
    fellow_activity_summary,
    weekly_retention,
)
from rollbook.plans.reports.risk import (
    at_risk_backtest,
    at_risk_call_list,
    at_risk_fellows,
)
from rollbook.plans.reports.scorecard import centre_scorecard
from rollbook.plans.reports.weekly import weekly_report_run

__all__ = [
    "absence_streaks",
    "absent_fellows",
    "at_risk_backtest",
    "at_risk_call_list",
    "at_risk_fellows",
    "attendance_drop_alerts",
    "attendance_reconciliation",
    "attendance_trend",
    "centre_scorecard",
    "certification_ranking",
    "cohort_funnel",
    "completion_league",
    "employer_referral_trend",
    "fellow_activity_summary",
    "lowest_completion_centres",
    "missing_log_weeks",
    "top_employers_by_zone",
    "weekly_report_changes",
    "weekly_report_run",
    "weekly_retention",
]
