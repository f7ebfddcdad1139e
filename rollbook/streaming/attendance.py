"""Streaming attendance totals per zone, updated from centre submissions and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_known_centre
from rollbook.functions.numbers import non_negative_or_null, sum_or_zero
from rollbook.functions.weeks import is_programme_week
from rollbook.operators.dedup import last_per_key
from rollbook.operators.joins import salted_join
from rollbook.operators.records import SUBMISSION_KEY
from rollbook.schemas import POSITION_COLUMN, WEEKLY_LOG
from rollbook.sources.batches import BATCH_COLUMN
from rollbook.sources.tables import union_all
from rollbook.streaming.job import StreamJob

_VALUE_COLUMNS = ("geopolitical_zone", "sessions_held", "fellows_present")
_CENTRE_WEEK_KEYS = ("alc_code", "week_number")
_ZONE_WEEK_KEYS = ("geopolitical_zone", "week_number")
_TOTAL_COLUMNS = ("centres", "total_sessions", "total_fellows_present")


class ZoneAttendance(StreamJob):
    """Maintains the latest submissions (``returns``) and the ``totals`` per zone and week.

    Totals are updated incrementally. For each affected centre and week, a batch retracts the
    contribution of the previous submissions and adds that of the current ones.
    """

    table = WEEKLY_LOG

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.returns = self.keyed_table(
            "returns",
            self.table.schema_of(*SUBMISSION_KEY, *_VALUE_COLUMNS),
            SUBMISSION_KEY,
        )
        metrics_schema = ", ".join(f"{name} bigint" for name in _TOTAL_COLUMNS)
        self.totals = self.folder(
            "totals", f"{self.table.schema_of(*_ZONE_WEEK_KEYS)}, {metrics_schema}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            is_known_centre() & is_programme_week("week_number")
        )
        return last_per_key(
            valid_df.select(*SUBMISSION_KEY, POSITION_COLUMN, *_VALUE_COLUMNS),
            SUBMISSION_KEY,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.returns.upsert(batch_df, batch_id)
        previous_df = salted_join(
            self.returns.versions(before=batch_id),
            changed_df.select(*_CENTRE_WEEK_KEYS).distinct(),
            _CENTRE_WEEK_KEYS,
            "left_semi",
            spread_by=["facilitator_name"],
        )
        # Sign -1 retracts the state before this batch; sign 1 adds the state after it.
        versions_df = previous_df.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(
            changed_df.withColumns({BATCH_COLUMN: F.lit(batch_id), "sign": F.lit(1)})
        )
        latest_df = last_per_key(versions_df, ["sign", *SUBMISSION_KEY], [BATCH_COLUMN])
        totals_and_deltas = [
            self.totals.latest(before=batch_id),
            _compute_signed_totals(latest_df),
        ]
        sum_exprs = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        totals_df = (
            union_all(totals_and_deltas).groupBy(*_ZONE_WEEK_KEYS).agg(*sum_exprs)
        )
        self.totals.write(totals_df.filter("centres > 0"), batch_id)

    def result(self) -> DataFrame:
        avg_per_session = F.try_divide("total_fellows_present", "total_sessions")
        return self.totals.latest().withColumn(
            "avg_fellows_per_session", avg_per_session
        )


def _compute_signed_totals(submissions_df: DataFrame) -> DataFrame:
    """Compute each centre's contribution to its zone's weekly totals, multiplied by ``sign``."""
    sign = F.col("sign")
    return submissions_df.groupBy(*_ZONE_WEEK_KEYS, "alc_code", sign).agg(
        sign.alias("centres"),
        (sign * sum_or_zero(non_negative_or_null("sessions_held"))).alias(
            "total_sessions"
        ),
        (sign * sum_or_zero(non_negative_or_null("fellows_present"))).alias(
            "total_fellows_present"
        ),
    )


def stream_zone_attendance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the attendance log and return the final totals per zone and week."""
    return ZoneAttendance(spark, output_dir).backfill(data_dir)
