"""Tests comparing approximations with exact results, and models with baselines on held-out data."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.functions.sql import (
    ANSWERED_WEEKS,
    LATEST_SUBMISSIONS,
    EARLIEST_ROSTER_ROWS,
    EMPLOYER,
    FIRST_ROWS,
    IS_KNOWN_CENTRE,
    VALID_ID,
    parse_iso_date,
)
from rollbook.operators.records import deduplicate_roster
from rollbook.plans import estimates
from rollbook.plans.estimates.forecast import forecast_attendance
from rollbook.plans.estimates.raking import rake_weights
from rollbook.plans.estimates.recommendations import recommend_employers
from rollbook.plans.estimates.risk_model import predict_non_completion
from rollbook.plans.estimates.segments import cluster_patterns
from rollbook.schemas import ENGAGEMENTS, ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.tables import read_table, read_tables
from tests.builders import fid, write_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql

RAKING_COLUMNS = ["cohort_number", "track", "completion_status"]


@pytest.fixture(params=["large", "awkward"])
def data_dir(request) -> str:
    """Provide a dataset large enough for sketches to be inexact, and the edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "large"])
def realistic_dir(request) -> str:
    """Provide the datasets with enough signal to train a model."""
    return request.getfixturevalue(f"{request.param}_dir")


def exact(sql: str, data_dir: str | Path) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def test_approx_responder_counts_are_within_five_percent(spark, data_dir):
    rows = exact(
        f"FROM reflection_survey WHERE {VALID_ID} AND week BETWEEN 1 AND 12", data_dir
    )
    reach = collect_rows(estimates.approx_responder_reach(spark, data_dir))
    assert_rows([row[:2] for row in reach], list(Counter(rows.week).items()))
    for week, _, *approx_counts in reach:
        for start_week, approx_count in zip((week, week - 2, 1), approx_counts):
            exact_count = rows[rows.week.between(start_week, week)].fellow_id.nunique()
            assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = exact("FROM reflection_survey WHERE week BETWEEN 1 AND 12", data_dir)
    rows = rows.dropna(subset="response_timestamp")
    seconds = (rows.response_timestamp - datetime(2024, 2, 5)) // pd.Timedelta(
        seconds=1
    )
    weekly_stats = collect_rows(estimates.approx_response_delays(spark, data_dir))
    assert_rows([row[:2] for row in weekly_stats], list(Counter(rows.week).items()))
    for week, row_count, *quantiles, max_delay in weekly_stats:
        delays = np.sort(seconds[rows.week == week] - (week - 1) * 7 * 86_400)
        assert quantiles == sorted(quantiles) and max_delay == delays[-1]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(delays == quantile) + 1
            assert (
                np.abs(ranks - probability * row_count).min() <= 0.002 * row_count + 1
            )


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    rows = exact(
        "SELECT fellow_id, phone_number, email FROM reflection_survey", data_dir
    )
    counts = Counter(
        (column, value) for column in rows for value in rows[column].dropna()
    )
    actual = collect_rows(estimates.frequent_survey_values(spark, data_dir))
    heavy_hitters = {key for key, count in counts.items() if count >= 0.002 * len(rows)}
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for column, value, estimate, total in actual:
        assert total == len(rows) and counts[column, value] >= 0.001 * total
        assert abs(estimate - counts[column, value]) <= 0.001 * total


def compute_reference_raking_weights(data_dir: str, sweeps: int) -> list[tuple]:
    fellows = exact(f"FROM {FIRST_ROWS}", data_dir).set_index("fellow_id")
    fellows["completion_status"] = fellows.completion_status == "complete"
    margins = fellows[RAKING_COLUMNS].map(repr)
    weights = []
    for week, responses in exact(f"FROM {ANSWERED_WEEKS}", data_dir).groupby("week"):
        respondents = margins[margins.index.isin(responses.fellow_id)]
        weight = pd.Series(1.0, respondents.index)
        for margin in RAKING_COLUMNS * sweeps:
            target = respondents[margin].map(margins[margin].value_counts())
            weight *= target / weight.groupby(respondents[margin]).transform("sum")
        weights += [(week, *entry) for entry in weight.items()]
    return weights


def test_cell_level_raking_matches_respondent_level_raking(
    spark, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        weights = estimates.survey_raking_weights(spark, data_dir)
        assert_rows(weights, compute_reference_raking_weights(data_dir, sweeps=20))


def test_raking_above_in_memory_cell_limit_matches_reference(spark, awkward_dir):
    roster, survey = read_tables(spark, awkward_dir, ROSTER, SURVEY)
    fellows = deduplicate_roster(roster, RAKING_COLUMNS)
    weights = rake_weights(fellows, survey, sweeps=2, max_cells_in_memory=0)
    assert_rows(weights, compute_reference_raking_weights(awkward_dir, sweeps=2))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_risk_model_outperforms_missed_weeks_baseline(spark, realistic_dir):
    risks = estimates.non_completion_model(spark, realistic_dir).toArrow().to_pandas()
    assert risks.risk.between(0, 1).all()
    assert (risks.held_out == risks.fellow_id.str.endswith(("8", "9"))).all()
    labelled = risks.dropna()
    held_out = labelled[labelled.held_out]
    base_rate = labelled[~labelled.held_out].label.mean()
    respondent_ids = exact(
        f"FROM {ANSWERED_WEEKS} WHERE week <= 6", realistic_dir
    ).fellow_id
    missed_weeks = 6 - held_out.fellow_id.map(respondent_ids.value_counts()).fillna(0)
    label, risk = held_out.label, held_out.risk
    assert compute_roc_auc(risk, label) > compute_roc_auc(missed_weeks, label)
    assert ((risk - label) ** 2).mean() <= 0.9 * ((base_rate - label) ** 2).mean()


def test_risk_model_has_no_leakage_from_later_weeks_or_held_out_labels(
    spark, awkward_dir
):
    roster, survey = read_tables(spark, awkward_dir, ROSTER, SURVEY)
    train_status = F.when(
        ~F.col("fellow_id").rlike("[89]$"), F.col("completion_status")
    )
    masked_df = deduplicate_roster(roster, RAKING_COLUMNS).withColumn(
        "completion_status", train_status
    )
    risks = predict_non_completion(
        masked_df, survey.where("week BETWEEN 1 AND 6")
    ).drop("label")
    assert_rows(estimates.non_completion_model(spark, awkward_dir).drop("label"), risks)


def test_segment_inertia_does_not_exceed_response_count_baseline(spark, data_dir):
    result_df = estimates.engagement_segments(spark, data_dir)
    pattern_sql = " || ".join(
        f"count(*) FILTER (week = {week})::TEXT" for week in range(1, 13)
    )
    assert_matches_sql(
        result_df.select("fellow_id", "pattern"),
        f"""SELECT fellow_id, {pattern_sql} AS pattern
        FROM {FIRST_ROWS} LEFT JOIN {ANSWERED_WEEKS} USING (fellow_id) GROUP BY 1""",
        data_dir,
    )
    fellows = result_df.toArrow().to_pandas()
    points = pd.DataFrame(map(list, fellows.pattern)).astype(float)

    def compute_squared_distances(groups: pd.Series) -> pd.Series:
        return ((points - points.groupby(groups).transform("mean")) ** 2).sum(axis=1)

    centroids = points.groupby(fellows.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.sum(axis=1).is_monotonic_decreasing
    )
    min_distances = np.min(
        [((points - c) ** 2).sum(axis=1) for c in centroids.to_numpy()], axis=0
    )
    assert np.allclose(fellows.distance, compute_squared_distances(fellows.segment))
    assert np.allclose(fellows.distance, min_distances)
    assert (
        fellows.distance.sum()
        <= compute_squared_distances(points.sum(axis=1) // 3).sum()
    )


@pytest.mark.parametrize("patterns", [1, 3, 5])
def test_assigns_one_segment_per_pattern_for_up_to_five_patterns(patterns):
    week_bitmasks = np.array([0b1111, 0b111, 0b11, 0b1, 0])[:patterns]
    segments, distances = cluster_patterns(
        week_bitmasks, np.arange(patterns) * 1000 + 1
    )
    assert list(segments) == list(range(1, patterns + 1)) and not distances.any()


def test_forecast_outperforms_last_value_baseline(spark, realistic_dir):
    centres = (
        estimates.attendance_forecast(spark, realistic_dir)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    errors = np.log1p(centres[["forecast", "last_present"]]).sub(
        np.log1p(centres.actual), axis=0
    )
    assert errors.forecast.abs().mean() < errors.last_present.abs().mean()


def test_forecast_has_no_leakage_from_final_week(spark, data_dir):
    result_df = estimates.attendance_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"),
        f"""
        SELECT alc_code, (count(*) FILTER (week < 12))::INT AS history_weeks,
               arg_max(present, week) FILTER (week < 12) AS last_present,
               max(present) FILTER (week = 12) AS actual
        FROM (SELECT alc_code, week_number AS week, sum(fellows_present)::BIGINT AS present
              FROM {LATEST_SUBMISSIONS} WHERE fellows_present >= 0 GROUP BY ALL)
        GROUP BY alc_code HAVING history_weeks > 0""",
        data_dir,
    )
    forecasts = collect_rows(result_df.select("alc_code", "forecast"))
    assert all(0 <= forecast < float("inf") for _, forecast in forecasts)
    history_df = read_table(spark, data_dir, WEEKLY_LOG).where("week_number < 12")
    assert_rows(
        forecast_attendance(history_df).select("alc_code", "forecast"), forecasts
    )


def meetings(data_dir: str) -> tuple[set, set]:
    """Return train (before 2024-11-01) and test (on or after) sets of (centre, employer) pairs."""
    pairs_sql = f"""
        SELECT alc_code, {EMPLOYER} AS employer FROM employer_engagement
        WHERE {IS_KNOWN_CENTRE} AND employer IS NOT NULL AND {parse_iso_date("engagement_date")}"""
    splits = (
        run_sql(f"{pairs_sql} {operator} '2024-11-01'", data_dir)
        for operator in ("<", ">=")
    )
    return tuple(set(collect_rows(split)) for split in splits)


def test_recommendations_outperform_popularity_baseline(spark, realistic_dir):
    train_pairs, test_pairs = meetings(realistic_dir)
    popularity = Counter(employer for _, employer in train_pairs)
    ranked_employers = sorted(
        popularity, key=lambda employer: (-popularity[employer], employer)
    )
    baseline_hits = sum(
        (centre, employer) in test_pairs
        for centre in {centre for centre, _ in train_pairs}
        for employer in [
            name for name in ranked_employers if (centre, name) not in train_pairs
        ][:10]
    )
    recommendations = estimates.employer_recommendations(spark, realistic_dir)
    assert recommendations.where("met_later").count() >= 1.2 * baseline_hits


def test_recommends_up_to_ten_new_employers_per_centre_without_leakage(
    spark, awkward_dir
):
    train_pairs, test_pairs = meetings(awkward_dir)
    recommendations = sorted(
        collect_rows(estimates.employer_recommendations(spark, awkward_dir))
    )
    for centre in {centre for centre, _ in train_pairs}:
        candidates = {
            employer
            for _, employer in train_pairs
            if (centre, employer) not in train_pairs
        }
        centre_rows = [row for row in recommendations if row[0] == centre]
        assert [rank for _, rank, _, _ in centre_rows] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({employer for _, _, employer, _ in centre_rows} & candidates) == len(
            centre_rows
        )
        assert all(
            met == ((centre, employer) in test_pairs)
            for _, _, employer, met in centre_rows
        )
    train_df = read_table(spark, awkward_dir, ENGAGEMENTS).where(
        "engagement_date < '2024-11'"
    )
    assert recommendations
    assert_rows(
        recommend_employers(train_df).drop("met_later"),
        [row[:3] for row in recommendations],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "many_tracks"])
def test_centre_effects_match_full_logistic_regression(
    spark, request, tmp_path, tables
):
    if tables == "many_tracks":
        outcomes = ["complete", None, "complete"]
        roster = [
            {
                "fellow_id": fid(n),
                "alc_code": f"C{n % 31}",
                "track": f"T{n % 90}",
                "completion_status": outcomes[n % 31 % 3],
            }
            for n in range(2000)
        ]
        data_dir = write_tables(tmp_path, fellows_cohort=roster)
    else:
        data_dir = request.getfixturevalue(f"{tables}_dir")
    columns = "alc_code, cohort_number, track, completion_status IS NOT DISTINCT FROM 'complete'"
    fellows = collect_rows(
        run_sql(
            f"SELECT {columns} FROM {EARLIEST_ROSTER_ROWS} WHERE {IS_KNOWN_CENTRE}",
            data_dir,
        )
    )
    levels = list({level for row in fellows for level in enumerate(row[:3])})
    design = np.array(
        [[row[factor] == value for factor, value in levels] for row in fellows], float
    )
    labels = np.array([row[3] for row in fellows])
    effects = np.zeros(len(levels))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ effects))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(
            len(levels)
        )
        effects -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + effects
        )

    actual = estimates.adjusted_centre_effects(spark, data_dir).collect()
    assert sorted(row.alc_code for row in actual) == sorted({row[0] for row in fellows})
    for alc_code, *metrics in actual:
        level_index = levels.index((0, alc_code))
        in_centre = design[:, level_index] == 1
        expected = np.sum(
            1 / (1 + np.exp(effects[level_index] - design[in_centre] @ effects))
        )
        assert metrics == pytest.approx(
            [
                in_centre.sum(),
                labels[in_centre].sum(),
                expected,
                np.exp(effects[level_index]),
            ],
            rel=1e-4,
        )
