"""Tests for streaming jobs: out-of-order input, failure recovery and intermediate results."""

import os
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollbook.operators.records import deduplicate_roster
from rollbook.schemas import PROCESSED_FILES, ROSTER, ROSTER_UPDATES
from rollbook.sources.tables import read_tables
from rollbook.streaming import sql
from rollbook.streaming.attendance import ZoneAttendance
from rollbook.streaming.intake import InboxWatch, RosterValidation
from rollbook.streaming.job import StreamJob
from rollbook.streaming.survey import (
    AbsenceMonitor,
    DailyTrackResponses,
    FirstResponses,
    SubmissionBursts,
)
from tests.builders import build_arrow_table, fid, build_dataframe, read_rows
from tests.compare import assert_matches_sql, assert_rows

EXPECTED_SQL_BY_JOB = {
    InboxWatch: sql.STREAM_INBOX_DEDUP,
    RosterValidation: sql.STREAM_ROSTER_VALIDATION,
    FirstResponses: sql.STREAM_FIRST_RESPONSES,
    ZoneAttendance: sql.STREAM_ZONE_ATTENDANCE,
    DailyTrackResponses: sql.STREAM_DAILY_TRACK_RESPONSES,
    AbsenceMonitor: sql.STREAM_ABSENCE_MONITOR,
    SubmissionBursts: sql.STREAM_SUBMISSION_BURSTS,
}


def create(
    job_class: type[StreamJob], spark, data_dir: str, output_dir: Path
) -> StreamJob:
    roster_df, processed_files_df = read_tables(
        spark, data_dir, ROSTER, PROCESSED_FILES
    )
    fellows_df = deduplicate_roster(roster_df, ["track"])
    static_inputs = {
        InboxWatch: [processed_files_df],
        DailyTrackResponses: [fellows_df],
        AbsenceMonitor: [fellows_df],
    }
    return job_class(spark, *static_inputs.get(job_class, []), str(output_dir))


def write_and_process_batch(
    job: StreamJob, rows: list[dict], days_old: int = 0
) -> None:
    """Write the rows to a new landing file and run the stream until all input is processed."""
    landing_dir = Path(job.output_dir, "arrivals")
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(job.table, rows), path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)
    job.start(str(landing_dir)).awaitTermination()


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_result_is_unaffected_by_row_order_and_batch_replay(
    spark, awkward_dir, tmp_path, kind
):
    rows = read_rows(awkward_dir, kind.table)
    Random(4).shuffle(rows)
    job = create(kind, spark, awkward_dir, tmp_path)
    write_and_process_batch(job, rows[0::3])

    def fail_after_writing(batch_df, batch_id):
        kind.write_batch(job, batch_df, batch_id)
        raise InterruptedError

    job.write_batch = fail_after_writing
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        write_and_process_batch(job, rows[1::3])

    restarted_job = create(kind, spark, awkward_dir, tmp_path)
    write_and_process_batch(restarted_job, rows[2::3])
    assert_matches_sql(restarted_job.result(), EXPECTED_SQL_BY_JOB[kind], awkward_dir)


def test_absence_monitor_flags_inactive_fellows_and_applies_late_responses(
    spark, tmp_path
):
    fellows_df = build_dataframe(
        spark, ROSTER, [{"fellow_id": fid(1)}, {"fellow_id": fid(2)}]
    )
    monitor = AbsenceMonitor(spark, fellows_df, str(tmp_path))
    assert_rows(monitor.result(), [(fid(n), 0, None, 0, 0, "never") for n in (1, 2)])
    for fellow_id, week, expected_state, latest_week in [
        (fid(1), 1, (1, 1, 0, 0, "active"), 1),
        (None, 5, (1, 1, 4, 4, "absent"), 5),
        (fid(1), 3, (2, 3, 2, 2, "active"), 5),
    ]:
        write_and_process_batch(monitor, [{"fellow_id": fellow_id, "week": week}])
        non_respondent_row = (fid(2), 0, None, latest_week, latest_week, "never")
        assert_rows(monitor.result(), [(fid(1), *expected_state), non_respondent_row])


def test_correction_reassigns_attendance_to_another_zone(spark, tmp_path):
    job = ZoneAttendance(spark, str(tmp_path))
    base_row = {"week_number": 1, "sessions_held": 2, "fellows_present": 10}
    write_and_process_batch(job, [{**base_row, "ingest_seq": 5}])
    assert_rows(job.result(), [("North", 1, 1, 2, 10, 5.0)])
    write_and_process_batch(
        job,
        [
            {
                **base_row,
                "ingest_seq": 9,
                "geopolitical_zone": "South",
                "fellows_present": 7,
            }
        ],
    )
    assert_rows(job.result(), [("South", 1, 1, 2, 7, 3.5)])


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = RosterValidation(spark, str(tmp_path))
    write_and_process_batch(job, [{"ingest_seq": 2}])
    write_and_process_batch(job, [{"ingest_seq": 1}], days_old=60)
    assert_rows(job.result().select("ingest_seq"), [(1,), (2,)])


def test_inbox_deduplicates_content_and_logs_every_delivery(spark, tmp_path):
    job = InboxWatch(
        spark,
        build_dataframe(spark, PROCESSED_FILES, [{"input_md5": "gone"}]),
        str(tmp_path),
    )
    write_and_process_batch(
        job, [{"content": b"a"}, {"content": b"a"}, {"content": None}]
    )
    write_and_process_batch(
        job, [{"file_id": 4, "content": b"a"}, {"file_id": 5, "content": b""}]
    )
    assert_rows(job.accepted.read().select("file_id", "content"), [(1, b"a"), (5, b"")])
    expected_statuses = [
        "accepted",
        "skipped_duplicate",
        "not_found",
        "skipped_duplicate",
        "accepted",
    ]
    assert_rows(
        job.deliveries.read().select("file_id", "status"),
        list(enumerate(expected_statuses, 1)),
    )


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path, files
):
    (updates_df,) = read_tables(spark, awkward_dir, ROSTER_UPDATES)
    updates_df.repartition(files).write.parquet(
        str(tmp_path / "tables" / "roster_updates.parquet")
    )
    job = RosterValidation(spark, str(tmp_path))
    for _ in range(2):
        result_df = job.backfill(str(tmp_path / "tables"))
    assert_matches_sql(result_df, sql.STREAM_ROSTER_VALIDATION, awkward_dir)
    assert job.batch_log.numbers() == [0, 1, 2]
    assert (tmp_path / "landing").exists() == (files == 1)
    logged_totals_df = job.batch_log.read().agg(
        *map(F.sum, ("rows_in", "clean", "quarantined"))
    )
    dfs_to_count = (updates_df, job.clean.read(), job.quarantine.read())
    assert_rows(logged_totals_df, [tuple(df.count() for df in dfs_to_count)])
