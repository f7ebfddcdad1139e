"""Test the recurring reports against hand-computed results, and the weekly job that writes them."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.plans import reports
from rollbook.plans.reports import sql
from rollbook.plans.reports.outcomes import find_lowest_completion
from rollbook.plans.reports.risk import find_at_risk
from rollbook.schemas import ROSTER, SURVEY, WEEKLY_LOG
from tests.builders import fid, build_dataframe, read_logs, write_tables
from tests.compare import assert_rows, run_sql


def fellows(*rows: dict) -> list[dict]:
    """Build roster rows with sequential fellow IDs starting at 1."""
    return [{"fellow_id": fid(number), **row} for number, row in enumerate(rows, 1)]


def answers(weeks_by_fellow: dict[int | None, list[int | None]]) -> list[dict]:
    """Build one survey row per fellow and week, each with a score of 5."""
    return [
        {"fellow_id": number and fid(number), "week": week, "survey_score": 5.0}
        for number, weeks in weeks_by_fellow.items()
        for week in weeks
    ]


def test_lowest_completion_counts_fellow_in_earliest_cohort(spark, tmp_path):
    completed = {"alc_code": "B", "completion_status": "complete"}
    roster = fellows(
        {}, {}, {}, completed, completed, {**completed, "completion_status": "Complete"}
    )
    roster.append(
        {"fellow_id": fid(1), "cohort_number": 3, "enrollment_date": "2023-01-01"}
    )
    weekly_log = [{"alc_code": "B", "week_number": 99}]
    data_dir = write_tables(tmp_path, fellows_cohort=roster, alc_weekly_log=weekly_log)
    assert_rows(
        reports.lowest_completion_centres(spark, data_dir), [("B", None, 3, 2, 66.67)]
    )


def test_absence_is_relative_to_latest_survey_week(spark, tmp_path):
    survey = answers({1: [9], 2: [10], 4: [1, 12], 5: [None], None: [12]})
    data_dir = write_tables(
        tmp_path, fellows_cohort=fellows(*[{}] * 5), reflection_survey=survey
    )
    absent_df = reports.absent_fellows(spark, data_dir).drop("alc_code", "track")
    assert_rows(absent_df, [(fid(3), None, 12), (fid(1), 9, 3)], ordered=True)
    streaks = [(1, 1, 8), (1, 10, 12), (2, 1, 9), (3, 1, 12), (4, 2, 11), (5, 1, 12)]
    assert_rows(
        reports.absence_streaks(spark, data_dir),
        [
            (fid(number), first, last, last - first + 1)
            for number, first, last in streaks
        ],
    )


def test_empty_survey_marks_all_fellows_absent_with_null_duration(spark, tmp_path):
    data_dir = write_tables(tmp_path, fellows_cohort=fellows({}))
    assert_rows(
        reports.absent_fellows(spark, data_dir), [(fid(1), "A", "Data", None, None)]
    )
    assert_rows(reports.absence_streaks(spark, data_dir), [])
    assert_rows(reports.at_risk_call_list(spark, data_dir), [])


def test_attendance_trend_covers_eight_weeks_and_rounds_half_up(spark, tmp_path):
    attendance = [(4, 1, 1), (5, 23, 40), (12, 5, 0), (99, 1, 1), (None, 1, 1)]
    weekly_log = [
        dict(zip(("week_number", "fellows_present", "sessions_held"), row))
        for row in attendance
    ]
    trend_df = reports.attendance_trend(
        spark, write_tables(tmp_path, alc_weekly_log=weekly_log)
    )
    assert_rows(
        trend_df,
        [("North", 5, 40, 23, 1, 0.58), ("North", 12, 0, 5, 1, None)],
        ordered=True,
    )


def test_certification_ranking_ties_equal_rates_and_excludes_single_fellow_groups(
    spark, tmp_path
):
    certified = {"certification_status": "certified"}
    roster = fellows(
        *(
            {"track": "A", "state": state, **certified}
            for state in (" velmora", "VELMORA")
        ),
        *[{"track": "B", "state": "Ébrani", **certified}] * 2,
        *({"track": "C", **status} for status in (certified, {})),
        {"track": "D", **certified},
    )
    ranking_df = reports.certification_ranking(
        spark, write_tables(tmp_path, fellows_cohort=roster)
    )
    expected = [
        ("VELMORA", "A", 2, 2, 100.0, 1, 1),
        ("ÉBRANI", "B", 2, 2, 100.0, 1, 1),
        ("VELMORA", "C", 2, 1, 50.0, 2, 3),
    ]
    assert_rows(ranking_df, expected, ordered=True)


def test_at_risk_cutoffs_are_exclusive(spark, tmp_path):
    enrollments = [{"enrollment_date": f"2024-02-{day}"} for day in (17, 17, 17, 18)]
    survey = answers({1: [10], 2: [11], None: [12]})
    data_dir = write_tables(
        tmp_path, fellows_cohort=fellows(*enrollments), reflection_survey=survey
    )
    at_risk_df = reports.at_risk_fellows(spark, data_dir)
    result_df = at_risk_df.select("fellow_id", "last_survey_week", "avg_survey_score")
    assert_rows(result_df, [(fid(3), None, None), (fid(1), 10, 5.0)], ordered=True)


def test_cutoffs_can_be_inferred_from_data(spark):
    enrollments = [
        {"enrollment_date": f"2024-01-0{day}", "cohort_number": day}
        for day in (4, 4, 5)
    ]
    roster_df = build_dataframe(spark, ROSTER, fellows(*enrollments))
    latest_response = {"week": 6, "response_timestamp": datetime(2024, 3, 15, 23)}
    survey_df = build_dataframe(
        spark, SURVEY, [*answers({1: [4], 2: [5]}), latest_response]
    )
    at_risk_df = find_at_risk(roster_df, survey_df, recent_from=None, as_of=None)
    assert_rows(
        at_risk_df.select("fellow_id", "enrollment_date"), [(fid(1), date(2024, 1, 4))]
    )
    weekly_log_df = build_dataframe(spark, WEEKLY_LOG, [{"week_number": 1}])
    lowest_df = find_lowest_completion(
        roster_df, weekly_log_df, cohort=None, min_size=1
    )
    assert_rows(lowest_df, [("A", "North", 1, 0, 0.0)])


def test_weekly_run_overwrites_reports_and_preserves_row_order(
    spark, awkward_dir, sample_dir, tmp_path
):
    for data_dir in (awkward_dir, sample_dir):
        row_counts = dict(
            reports.weekly_report_run(spark, data_dir, str(tmp_path)).collect()
        )
    assert [log["status"] for log in read_logs(tmp_path)] == ["SUCCESS"] * 2
    assert read_logs(tmp_path)[-1]["report_rows"] == row_counts

    # The SQL expects dates as strings, as they are in the raw input.
    roster_subquery = "(SELECT * REPLACE (enrollment_date::TEXT AS enrollment_date) FROM fellows_cohort)"
    for name in row_counts:
        query = getattr(sql, name.upper()).replace("fellows_cohort", roster_subquery)
        part_files = sorted(tmp_path.glob(f"reports/{name}.parquet/part-*"))
        actual = pa.concat_tables(map(pq.read_table, part_files))
        assert_rows(actual, run_sql(query, str(tmp_path / "cleaned")), ordered=True)
