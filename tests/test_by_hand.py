"""Check job output against hand-calculated results for a synthetic programme of five fellows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from rollbook.cli import JOBS
from tests.builders import fid, write_tables
from tests.compare import assert_rows, collect_rows
from tests.test_against_sql import ORDERED_JOBS

ANA, BEN, CHI, DAN, EVE, NEW = map(fid, [11, 12, 13, 14, 15, 19])
CERTIFIED_FIELDS = {
    "completion_status": "complete",
    "certification_status": "certified",
}
JANUARY = date(2024, 1, 5)
CUT_OFF = date(2024, 2, 18)
NAN = float("nan")


def at(month: int, day: int, *minutes_and_seconds: int) -> datetime:
    return datetime(2024, month, day, 9, *minutes_and_seconds)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "fellows_cohort": [
        {
            "fellow_id": ANA,
            "first_name": "ana",
            "last_name": " oke ",
            **CERTIFIED_FIELDS,
        },
        {"fellow_id": BEN, "phone_number": "+234 803 000 0002"},
        {
            "fellow_id": CHI,
            "state": " velmora",
            "enrollment_date": "2024-02-18",
            "certification_status": "certified",
        },
        {
            "fellow_id": DAN,
            "alc_code": "B",
            "cohort_number": 3,
            "completion_status": "complete",
        },
        {"fellow_id": EVE, "alc_code": None},
        {"fellow_id": "oops"},
        {"fellow_id": BEN, "alc_code": "B", "enrollment_date": "2024-03-01"},
    ],
    "roster_updates": [
        *(
            {
                "fellow_id": ANA,
                "export_date": date(2024, 5, day),
                "alc_code": code,
                **CERTIFIED_FIELDS,
            }
            for day, code in [(3, "C"), (3, "A"), (1, "A"), (2, "B")]
        ),
        {"fellow_id": NEW, "export_date": date(2024, 5, 1)},
        {"fellow_id": BEN, "alc_code": "C"},
    ],
    "reflection_survey": table(
        "fellow_id week response_timestamp survey_score phone_number",
        (ANA, 1, at(2, 5), 6.0),
        (ANA, 1, at(2, 5, 10), 9.0),
        (ANA, 3, at(2, 19), 7.01),
        (ANA, 12, at(4, 28), NAN),
        (BEN, 9, at(4, 1), 4.0, "09030000002"),
        (BEN, 9, at(4, 1), 4.0, "09030000002"),
        (CHI, 10, at(4, 8), None),
        (None, 11, at(4, 20), 5.0),
        (ANA, 1, at(2, 5, 20, 1), 1.0),
    ),
    "alc_weekly_log": table(
        "alc_code week_number fellows_present sessions_held facilitator_name geopolitical_zone",
        ("A", 1, 10, 2, "Bo"),
        ("A", 1, 8, 3, "Bo"),
        ("A", 2, 4, 0, "Cy", "South"),
        ("A", 4, 2, 1, "Cy"),
        ("A", 99),
        (None, 3, 1, 1),
        ("C", 3, -1, None, "Di"),
    ),
    "employer_engagement": table("fellows_referred", (3,), (3,), (-1,)),
}

# Maps each job name to (columns to compare, expected rows).
EXPECTED = {
    "cohort_funnel": (
        "*",
        [
            ("cohort_track", 4, "Data", 4, 3, 1, 1, 1),
            ("cohort_track", 3, "Data", 1, 0, 0, 0, 0),
            ("cohort", 4, None, 4, 3, 1, 1, 1),
            ("cohort", 3, None, 1, 0, 0, 0, 0),
            ("track", None, "Data", 5, 3, 1, 1, 1),
            ("all", None, None, 5, 3, 1, 1, 1),
        ],
    ),
    "weekly_retention": (
        "enrolled week answered retained came_back",
        [
            *zip(
                [4] * 12,
                range(1, 13),
                [1, 0, 1, 0, 0, 0, 0, 0, 1, 1, 0, 1],
                [3, 3, 3, 3, 3, 3, 3, 3, 3, 2, 1, 1],
                [0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1],
            ),
            *((1, week, 0, 0, 0) for week in range(1, 13)),
        ],
    ),
    "attendance_reconciliation": (
        "*",
        [
            ("A", 1, 3, 1, 8, "above_enrolment"),
            ("A", 2, 3, 0, 4, "above_enrolment"),
            ("A", 4, 3, 0, 2, "ok"),
            *(("A", week, 3, 1, None, "not_logged") for week in (3, 9, 10, 12)),
            ("C", 3, 0, 0, None, "no_count"),
        ],
    ),
    "missing_log_weeks": (
        "*",
        [
            ("A", 3, "skipped", 2, "Cy"),
            *(("B", week, "never_reported", None, None) for week in (1, 2, 3, 4)),
            *(("C", week, "not_started", None, None) for week in (1, 2)),
            ("C", 4, "stopped", 3, "Di"),
        ],
    ),
    "attendance_drop_alerts": ("*", [("A", 4, 2, 6.0, 2, 2 / 3)]),
    "centre_scorecard": (
        "*",
        [
            ("A", 3, 1, 2, 5 / 36, 3, 4, 2, 3, 1.5),
            ("B", 1, 1, 0, 0.0, 0, 0, 0, 0, None),
        ],
    ),
    "completion_league": ("*", [(4, "A", 3, 1, 33.33, 1, 1, None)]),
    "at_risk_call_list": (
        "*",
        [(BEN, "A", 9, "2349030000002", 1), (EVE, None, None, None, 1)],
    ),
    "at_risk_backtest": (
        "*",
        [
            (week, date(2024, 2, 4) + timedelta(weeks=week), *metrics)
            for weeks, metrics in {
                (2, 3, 4, 5): (0, 0, 3, None, 0.0),
                (6, 7, 8, 11): (4, 2, 1, 1 / 2, 2 / 3),
                (9, 10): (3, 1, 2, 1 / 3, 1 / 3),
                (12,): (3, 2, 1, 2 / 3, 2 / 3),
            }.items()
            for week in weeks
        ],
    ),
    "roster_status_history": (
        "fellow_id version_no alc_code valid_from valid_to is_current",
        [
            (ANA, 1, "A", None, date(2024, 5, 2), False),
            (ANA, 2, "B", date(2024, 5, 2), date(2024, 5, 3), False),
            (ANA, 3, "A", date(2024, 5, 3), None, True),
            (BEN, 1, "A", None, None, True),
            (CHI, 1, "A", None, None, True),
            (DAN, 1, "B", None, None, True),
            (EVE, 1, None, None, None, True),
            (NEW, 1, "A", date(2024, 5, 1), None, True),
        ],
    ),
    "stream_submission_bursts": (
        "*",
        [(ANA, at(2, 5), at(2, 5, 10), 2), (BEN, at(4, 1), at(4, 1), 2)],
    ),
    "centre_sizes": ("*", [("A", 3), ("B", 1), (None, 1)]),
    "reportable_classes": ("*", [("A", 4, 3)]),
    "state_sizes": ("*", [("VELMORA", 5)]),
    "cohort_outcomes": ("*", [(4, 1, 3, 2), (3, 1, 0, 0)]),
    "track_completion_rates": ("*", [("Data", 4, 2, 50.0)]),
    "centres_ranked_within_track": ("*", [("Data", "A", 3, 1, 33.33, 1)]),
    "centres_ranked_by_certification": ("*", [("A", 3, 2, 66.67, 1)]),
    "lowest_certification_centres": ("*", [("A", 3, 2, 66.67)]),
    "zones_of_centres": ("*", [("A", "North"), ("C", "North")]),
    "zone_completion": ("*", [("North", 1, 3, 1), (None, 1, 1, 1)]),
    "returns_with_stated_week": ("ingest_seq", [(1,), (2,), (3,), (4,), (6,), (7,)]),
    "tagged_returns": (
        "alc_code was_tagged",
        [*[("A", False)] * 5, ("ALC-UNKNOWN", True), ("C", False)],
    ),
    "recent_returns": ("ingest_seq", [(1,), (2,), (3,), (4,), (7,)]),
    "class_sizes": (
        "ingest_seq fellows_per_session",
        [(1, 5.0), (2, 2.67), (3, None), (4, 2.0), (7, None)],
    ),
    "weekly_zone_totals": (
        "*",
        [
            ("North", 1, 5, 18, 2),
            ("South", 2, 0, 4, 1),
            ("North", 3, None, -1, 1),
            ("North", 4, 1, 2, 1),
        ],
    ),
    "returns_newest_first": ("ingest_seq", [(4,), (7,), (3,), (1,), (2,)]),
    "first_roster_rows": (
        "ingest_seq surplus_rows",
        [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0)],
    ),
    "earliest_enrolments": (
        "ingest_seq enrollment_date",
        [(1, JANUARY), (2, JANUARY), (3, CUT_OFF), (4, JANUARY), (5, JANUARY)],
    ),
    "outcome_sheet": (
        "completed certified",
        [(True, True), (False, False), (False, True), (True, False), (False, False)],
    ),
    "awaiting_certificates": ("fellow_id", [(DAN,)]),
    "centre_registers": (
        "fellow_id alc_code",
        [(ANA, "A"), (BEN, "A"), (CHI, "A"), (DAN, "B")],
    ),
    "long_enrolled_fellows": ("fellow_id", [(ANA,), (BEN,), (DAN,), (EVE,)]),
    "fellow_zones": (
        "alc_code geopolitical_zone",
        [*[("A", "North")] * 3, ("B", None), (None, None)],
    ),
    "contact_cards": (
        "name local_phone",
        [("OKE, Ana", None), ("", "08030000002"), *[("", None)] * 3],
    ),
    "enrolment_calendar": (
        "enrolment_month days_before_start can_be_at_risk",
        [*[("2024-01", 31, True)] * 4, ("2024-02", -13, False)],
    ),
    "distinct_responses": (
        "ingest_seq copies",
        [(5, 2), *((ingest_seq, 1) for ingest_seq in (1, 2, 3, 4, 7, 8, 9))],
    ),
    "weekly_scores": (
        "week survey_score",
        [(1, 6.0), (3, 7.01), (9, 4.0), (10, None), (11, 5.0), (12, NAN)],
    ),
    "mean_scores": ("*", [(ANA, 6.51), (BEN, 4.0), (CHI, None), (None, 5.0)]),
    "survey_horizon": ("*", [(12, at(4, 28))]),
    "last_answered_weeks": ("*", [(ANA, 12), (BEN, 9), (CHI, 10), (None, 11)]),
    "weeks_since_last_answer": (
        "fellow_id weeks_silent",
        [(ANA, 0), (BEN, 3), (CHI, 2), (None, 1)],
    ),
    "recent_responders": ("*", [(ANA,)]),
    "never_responders": ("*", [(DAN, "B"), (EVE, None)]),
    "response_flags": (
        "*",
        [(ANA, True), (BEN, True), (CHI, True), (DAN, False), (EVE, False)],
    ),
    "reminder_list": (
        "*",
        [
            (BEN, 9, "lapsed"),
            (DAN, None, "never_answered"),
            (EVE, None, "never_answered"),
        ],
    ),
    "survey_standings": (
        "*",
        [
            (ANA, 12, 6.51),
            (BEN, 9, 4.0),
            (CHI, 10, None),
            (DAN, None, None),
            (EVE, None, None),
        ],
    ),
    "fellows_by_score": ("fellow_id", [(CHI,), (DAN,), (EVE,), (BEN,), (ANA,)]),
    "responses_with_placement": (
        "ingest_seq alc_code",
        [(ingest_seq, "A") for ingest_seq in (1, 2, 3, 4, 5, 6, 7, 9)],
    ),
    "responses_of_long_enrolled": (
        "ingest_seq",
        [(1,), (2,), (3,), (4,), (5,), (6,), (9,)],
    ),
    "source_sizes": ("row_count last_seq", [(7, 7), (7, 7), (9, 9), (3, 3)]),
    "missing_centre_counts": (
        "row_count missing tagged",
        [(7, 1, 0), (7, 1, 0), (3, 0, 0)],
    ),
    "state_variant_counts": ("states_before states_after", [(2, 1), (1, 1), (1, 1)]),
    "weekly_id_counts": (
        "*",
        [(1, 3, 1), (3, 1, 1), (9, 2, 1), (10, 1, 1), (11, 1, 0), (12, 1, 1)],
    ),
    "first_bad_roster_rows": ("*", [(6, "oops", "malformed")]),
    "log_quality_counts": ("*", [(7, 1, 0, 6, 1)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since small jobs spend most of their time waiting for Spark."""
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)

    def run_job(name: str) -> list[tuple]:
        return collect_rows(
            JOBS[name](spark, data_dir).select(EXPECTED[name][0].split())
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name][1], ordered=name in ORDERED_JOBS)
