"""Tests for partitioned CSV exports with one file per input file. All test data is synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.plans.ingest.cleaned_files import CleanedFiles
from rollbook.plans.ingest.roster_files import clean_each_roster
from rollbook.schemas import INBOX, ROSTER, SURVEY
from rollbook.sources import csv_files, filesystem
from tests.builders import build_csv_bytes, fid, build_dataframe
from tests.compare import assert_rows


def write(
    spark, output_dir: Path, files: dict[str, list[list]], keep_others: bool = False
) -> None:
    rows = [
        (key, *record)
        for key, records in files.items()
        for record in enumerate(records)
    ]
    records = spark.createDataFrame(
        rows[::-1], "key string, ingest_seq long, fields array<string>"
    )
    csv_files.write_csv_per_key(records, "key", str(output_dir), keep_others)


def contents(output_dir: Path) -> list[tuple[str, bytes]]:
    return sorted(
        (path.parent.name, path.read_bytes())
        for path in output_dir.glob("*/part-*.csv")
    )


def simulate_remote_storage(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)


def test_reads_cleaned_files_without_driver_side_listing(spark, tmp_path):
    for number in range(50):
        partition_dir = tmp_path / f"input_md5=d{number}"
        partition_dir.mkdir()
        (partition_dir / "part-1.csv").write_bytes(
            build_csv_bytes([list(SURVEY.types), [1, fid(number)]])
        )
    entries_df = spark.range(10, 60).selectExpr(
        "concat('d', id) AS input_md5", "id AS file_id"
    )
    records_df = CleanedFiles(spark, str(tmp_path)).records(entries_df)
    assert_rows(
        records_df.select("file_id", "fellow_id"), [(n, fid(n)) for n in range(10, 50)]
    )
    assert records_df.inputFiles() == []


def test_output_is_byte_identical_on_mounted_and_remote_storage(
    spark, tmp_path, monkeypatch
):
    texts = [None, *map("".join, product(["", *'aé,"\r\n #\\\0\t'], repeat=2))]
    files = {
        "a/b=c": [[text, "x", text] for text in texts],
        "header alone": [["one", "two"]],
    }
    write(spark, tmp_path / "mounted", files, keep_others=True)
    simulate_remote_storage(monkeypatch)
    write(spark, tmp_path / "remote", files, keep_others=True)
    assert len(contents(tmp_path / "mounted")) == 2
    assert contents(tmp_path / "mounted") == contents(tmp_path / "remote")


def test_overwrites_partitions_from_mounted_and_remote_writers(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        simulate_remote_storage(patch)
        write(spark, tmp_path, {"a": [["old"]], "b": [["old"]]}, keep_others=True)
    for text in ("newer", "newest"):
        write(spark, tmp_path, {"b": [[text]], "c": [[text]]}, keep_others=True)

    def read_partitions():
        keys = spark.sql("SELECT explode(array('a', 'b', 'c', 'd')) AS key")
        return csv_files.read_csv_per_key(keys, "key", str(tmp_path)).selectExpr(
            "key", "string(content)"
        )

    expected = [("a", "old\n"), ("b", "newest\n"), ("c", "newest\n")]
    assert_rows(read_partitions(), expected)
    simulate_remote_storage(monkeypatch)
    assert_rows(read_partitions(), expected)


def test_rosters_with_different_schemas_overwrite_export_in_one_write(
    spark, tmp_path, monkeypatch
):
    def csv_spy(writer, path):
        written_paths.append(path)
        original_csv(writer, path)

    export_dir = tmp_path / "rosters"
    write(spark, export_dir, {"earlier": [["gone"]]})
    headers = [[*ROSTER.required, *extra_columns] for extra_columns in ("", "a", "ab")]
    inbox = build_dataframe(
        spark,
        INBOX,
        [{"content": build_csv_bytes([header, [fid(2)]])} for header in headers],
    )
    written_paths = []
    original_csv = DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    clean_each_roster(inbox, str(tmp_path))
    line_counts = [
        (name, content.count(b"\n")) for name, content in contents(export_dir)
    ]
    assert line_counts == [(f"file_id={file_id}", 2) for file_id in (1, 2, 3)]
    assert len(written_paths) == 1 and (export_dir / "_SUCCESS").exists()
