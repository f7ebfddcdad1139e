"""Weekly batch job: clean the raw tables once, then write the five recurring reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.cleaning.rules import CLEANERS
from rollbook.plans.reports.absence import find_absent
from rollbook.plans.reports.attendance import summarise_trend
from rollbook.plans.reports.outcomes import find_lowest_completion, rank_certification
from rollbook.plans.reports.risk import find_at_risk
from rollbook.schemas import ROSTER, SURVEY, WEEKLY_LOG
from rollbook.sources.run_log import logged_run
from rollbook.sources.tables import read_sources, union_all, write_table
from rollbook.workspace import new_staging_path, run_concurrently


def weekly_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned tables to ``cleaned`` and reports to ``reports``, and return report row counts.

    All reports read the same materialised tables, and each preserves its sort order across output
    files. A rerun overwrites the tables and reports, and appends a record to ``run_logs``.
    """
    output_dir = output_dir or new_staging_path(spark, "weekly")
    with logged_run(spark, "weekly_reports", data_dir, output_dir) as run_log:
        raw = read_sources(spark, data_dir, [ROSTER, WEEKLY_LOG, SURVEY])

        def write_cleaned(name: str) -> DataFrame:
            return write_table(
                CLEANERS[name].clean(raw[name]), f"{output_dir}/cleaned", name
            )

        fellows, log, survey = run_concurrently(
            spark, [partial(write_cleaned, name) for name in raw]
        )
        reports = {
            "lowest_completion_centres": partial(find_lowest_completion, fellows, log),
            "absent_fellows": partial(find_absent, fellows, survey),
            "attendance_trend": partial(summarise_trend, log),
            "certification_ranking": partial(rank_certification, fellows),
            "at_risk_fellows": partial(find_at_risk, fellows, survey),
        }

        def write_report(name: str) -> DataFrame:
            report = write_table(reports[name](), f"{output_dir}/reports", name)
            return report.select(
                F.lit(name).alias("report"), F.count("*").alias("report_rows")
            )

        row_counts = union_all(
            run_concurrently(spark, [partial(write_report, name) for name in reports])
        )
        run_log["report_rows"] = dict(row_counts.collect())
    return row_counts
