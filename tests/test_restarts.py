"""Tests for stored tables after interrupted loads, replays and out-of-order deliveries."""

import hashlib
from pathlib import Path

import pytest

from rollbook.plans.ingest.archive import Archive
from rollbook.plans.ingest.load import InboxLoader
from rollbook.plans.merges.roster import PLACEMENT_COLUMNS, StoredRoster
from rollbook.plans.merges.sql import ROSTER_UPSERT
from rollbook.plans.merges.survey import StoredSurvey
from rollbook.schemas import INBOX, ROSTER, ROSTER_UPDATES, SURVEY
from rollbook.sources.batches import BatchFolder, KeyedTable
from rollbook.sources.content_index import ContentIndex
from rollbook.sources.tables import read_tables, split_by_arrival
from tests.builders import build_csv_bytes, fid, build_dataframe, read_logs, read_rows
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.plain_files import is_valid_id

CONTENTS = [
    build_csv_bytes([SURVEY.required, [fid(number), 1], [fid(number), 2]])
    for number in (1, 2)
]
DIGESTS = [hashlib.md5(content).hexdigest() for content in CONTENTS]


@pytest.fixture
def inbox(spark):
    """Return an inbox with two survey files and a renamed duplicate of the first."""
    files = [{"content": content} for content in CONTENTS]
    return build_dataframe(
        spark, INBOX, [*files, {**files[0], "file_path": "inbox/renamed.csv"}]
    )


def read_latest_statuses(output_dir: Path) -> list[str]:
    logs = sorted(read_logs(output_dir)[-3:], key=lambda log: log["file_id"])
    return [log["status"] for log in logs]


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1):
        folder.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows(folder.read(), [(0, 0)])
    folder.write(spark.range(7, 8), folder.next_number())
    assert_rows(folder.read(), [(0, 0), (7, 1)])


def test_keyed_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    expected = {}
    for value, keys in enumerate([(1, 2, None), (2, None), (2, 3), (4,), (1,)]):
        keys_sql = ", ".join("NULL" if key is None else str(key) for key in keys)
        table.upsert(
            spark.sql(
                f"SELECT explode(array({keys_sql})) AS key, {value} AS value, 0 AS x"
            )
        )
        expected |= dict.fromkeys(keys, value)
        assert_rows(table.rows(), list(expected.items()))
    assert_rows(table.versions().select("batch").distinct(), [(3,), (4,)])
    assert_rows(table.look_up(spark.sql("SELECT 1 AS key"), ["value"]), [(1, 4)])


def test_load_interrupted_before_indexing_is_reprocessed(
    spark, inbox, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    loader = InboxLoader(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ContentIndex, "record", raise_interrupted)
        loader.load(inbox)
    loader.index.forget(["any other digest"])
    assert_rows(loader.cleaned(SURVEY.name), [])

    for expected_statuses in (
        ["success", "success", "skipped_duplicate"],
        ["skipped_duplicate"] * 3,
    ):
        loader.load(inbox)
        assert read_latest_statuses(tmp_path) == expected_statuses
        stored_df = loader.cleaned(SURVEY.name).select("file_id", "week")
        assert_rows(stored_df, [(1, 1), (1, 2), (2, 1), (2, 2)])


def test_reload_replaces_rows_from_same_content(spark, inbox, tmp_path):
    loader = InboxLoader(spark, str(tmp_path), hand_on=True)

    def assert_each_content_stored_once(*ordered_fellow_numbers: int) -> None:
        stored_df = (
            loader.table(SURVEY.name).orderBy("ingest_seq").select("fellow_id", "week")
        )
        assert_rows(
            stored_df,
            [(fid(n), week) for n in ordered_fellow_numbers for week in (1, 2)],
            ordered=True,
        )
        assert len(list(tmp_path.glob("csv/*/*.csv"))) == 2

    loader.load(inbox)
    initial_paths = {
        path for path in tmp_path.rglob("*") if "run_logs" not in path.parts
    }
    loader.load(inbox)
    assert {
        path for path in tmp_path.rglob("*") if "run_logs" not in path.parts
    } == initial_paths
    loader.load(inbox.fillna({"force_rerun": True}))
    assert_each_content_stored_once(2, 1)
    loader.index.forget(DIGESTS[1:])
    loader.load(inbox)
    assert_each_content_stored_once(1, 2)


def test_archive_skips_duplicates_until_removed_from_index(spark, inbox, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.load(inbox.filter("file_id > 1"), stop_halfway=True)
    archive.load(inbox)
    archive.load(inbox)
    assert read_latest_statuses(tmp_path) == ["skipped_duplicate"] * 3
    assert spark.read.parquet(str(tmp_path / "contents")).count() == 2
    assert [path.name for path in tmp_path.glob("*/batch=*")] == ["batch=0"] * 2

    archive.index.forget(DIGESTS[1:])
    archive.load(inbox)
    assert read_latest_statuses(tmp_path) == [
        "skipped_duplicate",
        "success",
        "skipped_duplicate",
    ]
    assert_rows(
        archive.inventory(), [(DIGESTS[0], "new", 1, 2), (DIGESTS[1], "new", 2, 2)]
    )
    assert_rows(archive.contents().select("file_id"), [(1,), (2,)])


def test_roster_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    roster_df, updates_df = read_tables(spark, awkward_dir, ROSTER, ROSTER_UPDATES)
    early_df, late_df = split_by_arrival(updates_df, 2)
    stored_roster = StoredRoster(spark, str(tmp_path))
    for batch_df in (late_df, early_df, late_df):
        stored_roster.start_from(roster_df)
        stored_roster.merge(batch_df)
    current_df = stored_roster.current().select(
        "fellow_id", *PLACEMENT_COLUMNS, "export_date", "outcome"
    )
    assert_matches_sql(current_df, ROSTER_UPSERT, awkward_dir)
    rows = read_rows(awkward_dir, ROSTER) + read_rows(awkward_dir, ROSTER_UPDATES)
    expected_quarantined = [
        (row["ingest_seq"],) for row in rows if not is_valid_id(row["fellow_id"])
    ]
    assert_rows(
        stored_roster.quarantine.rows().select("ingest_seq"), expected_quarantined
    )


def test_survey_merge_is_idempotent(spark, awkward_dir, tmp_path):
    survey_df, inbox_df = read_tables(spark, awkward_dir, SURVEY, INBOX)
    stored_survey = StoredSurvey(spark, str(tmp_path))
    stored_survey.start_from(survey_df)
    stored_survey.merge(inbox_df)
    rows_after_first_merge = collect_rows(stored_survey.responses.rows())
    stored_survey.merge(inbox_df)
    assert_rows(stored_survey.responses.rows(), rows_after_first_merge)
    assert_rows(stored_survey.responses.batches.latest(), [])
