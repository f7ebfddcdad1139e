"""From a week's deliveries to the report lines that entered, left or changed since the last run."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.ingest.load import InboxLoader
from rollbook.plans.reports.absence import absent_fellows
from rollbook.plans.reports.attendance import attendance_trend
from rollbook.plans.reports.outcomes import (
    certification_ranking,
    lowest_completion_centres,
)
from rollbook.plans.reports.risk import at_risk_fellows
from rollbook.schemas import INBOX, PROCESSED_FILES, SOURCES, Table
from rollbook.sources.tables import (
    read_tables,
    table_path,
    union_all,
    write_source,
    write_table,
)
from rollbook.workspace import new_staging_path, run_concurrently

SECOND_RUN_FROM = datetime(2024, 5, 20, 6)

# For each standing report, the SQL of a line's subject, its detail and its figure.
_REPORT_COLUMNS = {
    lowest_completion_centres: ("alc_code", "NULL", "completion_rate_pct"),
    absent_fellows: ("fellow_id", "NULL", "weeks_absent"),
    attendance_trend: ("geopolitical_zone", "week_number", "total_fellows_present"),
    certification_ranking: ("state", "track", "certification_rate_pct"),
    at_risk_fellows: ("fellow_id", "NULL", "avg_survey_score"),
}


class ReportStore:
    """A loaded inbox, its four cleaned ``tables``, and the standing ``reports`` of every run."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.tables = f"{output_dir}/tables"
        self.loader = InboxLoader(spark, output_dir, any_date_layout=True)

    def run(self, name: str, deliveries: DataFrame) -> None:
        """Add the deliveries to the tables, and write the reports under that name.

        File ids must go on from those of earlier runs. Repeating the latest run changes nothing.
        """
        self.loader.load(deliveries)
        run_concurrently(
            self.spark,
            [partial(self._write_table, source) for source in SOURCES.values()],
        )

        def store(report) -> None:
            write_table(
                report(self.spark, self.tables), self._reports(name), report.__name__
            )

        run_concurrently(
            self.spark, [partial(store, report) for report in _REPORT_COLUMNS]
        )

    def compare(self, previous: str, current: str) -> DataFrame:
        """Write and return each line of either run, with both figures and its ``movement``."""
        is_current = F.col("is_current")
        figure = F.col("figure")
        movement = (
            F.when(F.col("only_current"), "entered")
            .when(F.col("only_previous"), "left")
            .when(figure.eqNullSafe(F.col("previous_figure")), "same")
            .otherwise("changed")
        )
        movements = (
            union_all([self._lines(previous, False), self._lines(current, True)])
            .groupBy("report", "subject", "detail")
            .agg(
                F.max(F.when(~is_current, figure)).alias("previous_figure"),
                F.max(F.when(is_current, figure)).alias("figure"),
                F.bool_and(is_current).alias("only_current"),
                F.bool_and(~is_current).alias("only_previous"),
            )
            .withColumn("movement", movement)
            .drop("only_current", "only_previous")
        )
        return write_table(movements, self._reports(current), "movements")

    def _write_table(self, source: Table) -> None:
        rows = self.loader.table(source.name, by_load=False)
        # The tables agree with the CSV files that are handed on, in which a blank text is null.
        texts = [name for name, kind in rows.dtypes if kind == "string"]
        plain = rows.withColumns({name: F.nullif(name, F.lit("")) for name in texts})
        write_source(plain, self.tables, source)

    def _reports(self, name: str) -> str:
        return f"{self.output_dir}/reports/{name}"

    def _lines(self, name: str, is_current: bool) -> DataFrame:
        return union_all(
            self.spark.read.parquet(
                table_path(self._reports(name), report.__name__)
            ).select(
                F.lit(report.__name__).alias("report"),
                F.expr(subject).alias("subject"),
                F.expr(detail).cast("string").alias("detail"),
                F.expr(figure).cast("double").alias("figure"),
                F.lit(is_current).alias("is_current"),
            )
            for report, (subject, detail, figure) in _REPORT_COLUMNS.items()
        )


def weekly_report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Load the inbox in two runs, and return how the lines of the five reports moved between them.

    The second run begins with the first file that was listed at ``second_run_from`` or later.
    """
    inbox, processed = read_tables(spark, data_dir, INBOX, PROCESSED_FILES)
    is_late = F.col("listed_at") >= F.lit(second_run_from.isoformat()).cast(
        "timestamp_ntz"
    )
    (first_late,) = inbox.filter(is_late).agg(F.min("file_id")).first()
    in_second = F.lit(False) if first_late is None else F.col("file_id") >= first_late
    store = ReportStore(spark, output_dir or new_staging_path(spark, "report-store"))
    store.loader.index.start_from(processed)
    store.run("first", inbox.filter(~in_second))
    store.run("second", inbox.filter(in_second))
    return store.compare("first", "second")
