"""Streaming jobs for the weekly survey: first responses, daily counts, absences and bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import FELLOW_ID
from rollbook.functions.dates import to_whole_seconds
from rollbook.functions.numbers import finite_or_null
from rollbook.functions.weeks import (
    is_programme_week,
    get_last_week,
    longest_gap,
    collect_week_mask,
)
from rollbook.operators.filters import global_max
from rollbook.operators.fingerprints import row_hash
from rollbook.operators.records import (
    RESPONSE_KEY,
    get_first_responses,
    deduplicate_roster,
    filter_programme_responses,
)
from rollbook.plans.reports.absence import ABSENT_AFTER_WEEKS
from rollbook.schemas import POSITION_COLUMN, ROSTER, SURVEY
from rollbook.sources.batches import BatchFolder
from rollbook.sources.tables import read_table
from rollbook.streaming.job import StreamJob
from rollbook.workspace import staged

BURST_GAP_SECONDS = 600


class FirstResponses(StreamJob):
    """Maintains each fellow's earliest response per week, which late data may still replace."""

    table = SURVEY

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        response_schema = self.table.schema_of(
            *RESPONSE_KEY, POSITION_COLUMN, "response_timestamp", "survey_score"
        )
        self.responses = self.keyed_table(
            "responses", f"{response_schema}, submissions bigint", RESPONSE_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_first_responses(
            filter_programme_responses(stream_df), ["survey_score"], "submissions"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.responses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.responses.rows()


def stream_first_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the survey and return the first response and submission count per fellow and week."""
    return FirstResponses(spark, output_dir).backfill(data_dir)


class DailyTrackResponses(StreamJob):
    """Maintains response counts and mean scores per day and track, dropping exact duplicates.

    The streaming query is stateless. Counted rows are stored in ``seen``, partitioned by day, and
    each batch is deduplicated against only the days it contains, so rows can be arbitrarily late.
    """

    table = SURVEY

    def __init__(
        self, spark: SparkSession, fellows: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.tracks = fellows.select("fellow_id", "track")
        self.seen = BatchFolder(
            spark,
            f"{self.output_dir}/seen",
            "fellow_id string, hash0 bigint, hash1 bigint, survey_score double, response_day date",
            partition_by="response_day",
        )
        self.totals = self.folder(
            "totals",
            "response_day date, track string, responses bigint, scored bigint, points double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = FELLOW_ID.is_valid() & F.col("response_timestamp").isNotNull()
        return stream_df.filter(is_valid).select(
            "fellow_id",
            *(
                row_hash(self.table.data_columns, seed).alias(f"hash{seed}")
                for seed in (0, 1)
            ),
            "survey_score",
            F.col("response_timestamp").cast("date").alias("response_day"),
        )

    def _store_unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # The distinct days are few enough to broadcast, which enables dynamic partition pruning.
        days_df = F.broadcast(batch_df.select("response_day").distinct())
        seen_df = self.seen.read(self.seen.numbers(before=batch_id)).join(
            days_df, "response_day"
        )
        dedup_keys = ["response_day", "fellow_id", "hash0", "hash1"]
        deduped_df = batch_df.groupBy(dedup_keys).agg(
            F.first("survey_score").alias("survey_score")
        )
        unseen_df = deduped_df.join(seen_df, dedup_keys, "left_anti")
        return self.seen.write(unseen_df.hint("rebalance", "response_day"), batch_id)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        score = finite_or_null("survey_score")
        metric_columns = ("responses", "scored", "points")
        deltas_df = (
            self._store_unseen(batch_df, batch_id)
            .groupBy("fellow_id", "response_day")
            .agg(
                F.count("*").alias("responses"),
                F.count(score).alias("scored"),
                F.sum(score).alias("points"),
            )
            .join(self.tracks, "fellow_id")
        )
        totals_df = (
            deltas_df.drop("fellow_id")
            .unionByName(self.totals.latest(before=batch_id))
            .groupBy("response_day", "track")
            .agg(*(F.sum(name).alias(name) for name in metric_columns))
        )
        self.totals.write(totals_df, batch_id)

    def result(self) -> DataFrame:
        avg_score = F.try_divide("points", "scored")
        return self.totals.latest().withColumn("avg_score", avg_score).drop("points")


def stream_daily_track_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the survey, join it to the roster and return response metrics per day and track."""
    fellows = deduplicate_roster(read_table(spark, data_dir, ROSTER), ["track"])
    with staged(fellows, "tracks") as tracks_df:
        return DailyTrackResponses(spark, tracks_df, output_dir).backfill(data_dir)


class AbsenceMonitor(StreamJob):
    """Maintains a bitmask of answered weeks for each fellow ID.

    Statuses are computed at read time, so when a new week starts, fellows who have not responded
    can become absent without their rows being rewritten.
    """

    table = SURVEY

    def __init__(
        self, spark: SparkSession, fellows: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.fellows = fellows.select("fellow_id")
        self.answers = self.keyed_table(
            "answers", "fellow_id string, weeks int", ["fellow_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        responses_df = stream_df.filter(is_programme_week("week"))
        return responses_df.groupBy("fellow_id").agg(
            collect_week_mask("week").alias("weeks")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        answers_df = self.answers.rows()
        current_week = F.coalesce(
            global_max(answers_df, get_last_week("weeks")), F.lit(0)
        )
        last_week = get_last_week("weeks")
        weeks_absent = F.col("current_week") - F.coalesce(last_week, F.lit(0))
        status = (
            F.when(last_week.isNull(), "never")
            .when(weeks_absent >= ABSENT_AFTER_WEEKS, "absent")
            .otherwise("active")
        )
        return (
            self.fellows.join(answers_df, "fellow_id", "left")
            .fillna({"weeks": 0})
            .withColumn("current_week", current_week)
            .select(
                "fellow_id",
                F.bit_count("weeks").alias("weeks_answered"),
                last_week.alias("last_week"),
                weeks_absent.alias("weeks_absent"),
                longest_gap("weeks", F.col("current_week")).alias("longest_gap"),
                status.alias("status"),
            )
        )


def stream_absence_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the survey and return every fellow's final absence status."""
    fellows = deduplicate_roster(read_table(spark, data_dir, ROSTER))
    return AbsenceMonitor(spark, fellows, output_dir).backfill(data_dir)


class SubmissionBursts(StreamJob):
    """Sessionises each fellow ID's submissions into bursts with gaps of at most ten minutes.

    Rows are bucketed into tumbling windows (slots) as long as the gap, so all rows in a slot belong
    to one burst and its state is just the first timestamp, last timestamp and count. A late row
    updates only its own slot. Merging slots into bursts processes at most 144 slots per ID and day,
    regardless of the ID's row count.
    """

    table = SURVEY

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.slots = self.keyed_table(
            "slots",
            "fellow_id string, slot bigint, first timestamp_ntz, last timestamp_ntz, rows bigint",
            ["fellow_id", "slot"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("response_timestamp")
        return (
            stream_df.dropna(subset=["fellow_id", "response_timestamp"])
            .groupBy(
                "fellow_id",
                F.floor(to_whole_seconds(event_time) / BURST_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min(event_time).alias("first"),
                F.max(event_time).alias("last"),
                F.count("*").alias("rows"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        fellow_window = Window.partitionBy("id_hash", "fellow_id").orderBy("slot")
        gap = F.col("first") - F.lag("last").over(fellow_window)
        max_gap = F.make_dt_interval(secs=F.lit(BURST_GAP_SECONDS))
        return (
            self.slots.rows()
            .withColumn("id_hash", F.xxhash64("fellow_id"))
            .withColumn("burst", F.count_if(gap > max_gap).over(fellow_window))
            .groupBy("id_hash", "fellow_id", "burst")
            .agg(
                F.min("first").alias("burst_start"),
                F.max("last").alias("burst_end"),
                F.sum("rows").alias("submissions"),
            )
            .filter("submissions > 1")
            .drop("id_hash", "burst")
        )


def stream_submission_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the survey and return bursts that suggest duplicate submissions or a shared ID."""
    return SubmissionBursts(spark, output_dir).backfill(data_dir)
