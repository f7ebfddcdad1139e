"""Tests for the location and cleanup of staged tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rollbook.cli import JOBS
from rollbook.workspace import get_shared_dir, staged


def stub_session_without_shared_dir(master: str) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_staged_table_is_written_to_shared_dir_and_removed_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with staged(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3 and list(shared_dir.glob("rollbook/numbers-*"))
    assert not list(shared_dir.glob("rollbook/numbers-*"))


def test_shared_dir_is_required_unless_session_is_local():
    assert Path(get_shared_dir(stub_session_without_shared_dir("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session_without_shared_dir("yarn"))


@pytest.mark.parametrize(
    "name",
    [
        "clean_roster",
        "ingest_inbox",
        "ingest_resume",
        "survey_file_merge",
        "similar_fellow_pairs",
        "shared_contact_clusters",
        "employer_name_groups",
        "fellow_record_linkage",
        "employer_recommendations",
        "stream_daily_track_responses",
    ],
)
def test_job_keeps_only_staged_tables_read_by_its_result(spark, awkward_dir, name):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(shared_dir.glob("rollbook/*/_SUCCESS"))
    input_files = " ".join(JOBS[name](spark, awkward_dir).inputFiles())
    staged_tables = [
        marker.parent.name
        for marker in set(shared_dir.glob("rollbook/*/_SUCCESS")) - existing_markers
    ]
    assert [table for table in staged_tables if table not in input_files] == []
