"""Test the physical plan properties that determine how the jobs perform at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from rollbook import streaming
from rollbook.plans import ingest, lookups, quality, reports
from rollbook.session import fallback_settings

READ_ONLY_JOBS = [
    job
    for package in (reports, quality, lookups)
    for job in (getattr(package, name) for name in package.__all__)
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job) -> str:
        job(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cartesian_joins_or_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan_of(job)
    )


def test_lowest_completion_centres_uses_top_k_over_pruned_scans(plan_of):
    plan = plan_of(reports.lowest_completion_centres)
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_min_by" in plan
        and "Window" not in plan
    )
    assert "Not(EqualTo(week_number,99))" in plan
    assert "first_name" not in plan and "facilitator_name" not in plan


def test_roster_survey_join_shuffles_each_side_once(plan_of):
    assert plan_of(reports.absent_fellows).count("hashpartitioning(fellow_id") == 2


def test_csv_files_are_decoded_without_python_udfs(plan_of):
    assert "Python" not in plan_of(ingest.csv_scan) + plan_of(ingest.csv_record_errors)


def test_workbook_is_decoded_only_once(plan_of):
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan_of(ingest.workbook_scan))) == 1
    )


def test_at_risk_fellows_applies_semi_join_before_sort_aggregate(plan_of):
    plan_tree = plan_of(reports.at_risk_fellows).partition("\n\n")[0]
    assert plan_tree.rindex("SortAggregate") < plan_tree.index("LeftSemi")


@pytest.mark.parametrize(
    "job", [ingest.ingest_inbox, ingest.ingest_resume, streaming.stream_inbox_dedup]
)
def test_file_content_is_never_shuffled(spark, awkward_dir, tmp_path, monkeypatch, job):
    def get_shuffled_columns(plan) -> set[str]:
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        exchange_columns = (
            plan.schema().fieldNames() if plan.nodeName() == "Exchange" else ()
        )
        return set(exchange_columns).union(*map(get_shuffled_columns, children))

    def spy_parquet(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        shuffled_columns.update(
            get_shuffled_columns(
                plan.initialPlan() if "Adaptive" in plan.nodeName() else plan
            )
        )
        original_parquet(writer, *args, **kwargs)

    for name in ("inbox_files.parquet", "processed_files.parquet"):
        spark.read.parquet(f"{awkward_dir}/{name}").repartition(64).write.parquet(
            f"{tmp_path}/{name}"
        )
    shuffled_columns = set()
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(spark, str(tmp_path))
    assert "input_md5" in shuffled_columns and "content" not in shuffled_columns
