"""Tests for CSV input handling in cleaning jobs. All test data is synthetic."""

import hashlib
from datetime import date
from random import Random

import pytest

from rollbook.plans.cleaning.jobs import run_cleaning
from rollbook.plans.ingest.load import InboxLoader
from rollbook.plans.ingest.roster_files import clean_each_roster
from rollbook.schemas import ROSTER, InputError
from rollbook.session import fallback_settings
from rollbook.sources.csv_records import read_records
from rollbook.sources.inbox import list_files
from tests.builders import build_csv_bytes, fid, read_logs
from tests.compare import assert_rows
from tests.plain_files import parse_csv
from tests.test_decoding import parse_csv_by_character

DEFAULT_FIELDS = ["velmora", "A", "4", "Data", "2024-01-05", "complete", "pending"]


@pytest.fixture
def small_splits(spark):
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        yield


def test_parses_records_across_split_boundaries(spark, scratch, small_splits, tmp_path):
    rng = Random(0)
    header = '"two\nlines"' + "," * 40
    expected = []
    for name, size in (("a", 6000), ("b", 0), ("c", 3000)):
        text = f"\n{header}\r\n" + "".join(rng.choices('aé,,""\r\n\n', k=size)) + "x"
        text += (
            '"' * (parse_csv_by_character(text) is None)
            + '\n"'
            + "long\n" * (size // 20)
            + '"'
        )
        (tmp_path / f"{name}.csv").write_bytes(text.encode("utf-8-sig"))
        expected += parse_csv_by_character(text)[1:]
    column_names, records_df = read_records(spark, f"{tmp_path}/*.csv", scratch)
    assert column_names == parse_csv_by_character(header)[0]
    assert_rows(records_df, list(enumerate(expected, 1)))


@pytest.mark.parametrize(
    ("damage", "complaint"), [(b'x,"open\n', "never closes"), (b"\xff\n", "not UTF-8")]
)
def test_detects_malformed_csv_in_any_split(
    spark, small_splits, tmp_path, damage, complaint
):
    rows = build_csv_bytes([[fid(number), *DEFAULT_FIELDS] for number in range(40)])
    (tmp_path / "roster.csv").write_bytes(
        build_csv_bytes([ROSTER.required]) + rows + damage + rows
    )
    with pytest.raises(InputError, match=complaint):
        run_cleaning(spark, str(tmp_path / "roster.csv"), str(tmp_path / "output"))
    assert [log["status"] for log in read_logs(tmp_path / "output")] == ["ERROR"]


def test_rejects_files_with_mismatched_headers(spark, scratch, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f"{name}\n1\n")
    with pytest.raises(InputError, match="different headers"):
        read_records(spark, str(tmp_path), scratch)


def test_single_file_output_matches_inbox_output_and_is_loadable(spark, tmp_path):
    header = [*ROSTER.required, "State", "state", "", "note", "note", "_row"]
    rows = [
        [fid(n % 3), *DEFAULT_FIELDS, "x", "y", "z", 'say "hi",\r\nthen', "NA", n]
        for n in range(5)
    ]
    path = tmp_path / "roster.csv"
    path.write_bytes(
        build_csv_bytes([header, *rows, ["oops"], [fid(7)]])
        + f'{fid(8)},5" disk'.encode()
    )
    run_cleaning(spark, str(path), str(tmp_path / "one"))
    clean_each_roster(list_files(spark, [str(path)]), str(tmp_path / "each"))

    (single_file_csv,), (inbox_csv,) = tmp_path.glob(
        "one/*_cleaned.csv/*.csv"
    ), tmp_path.glob("each/rosters/*/*.csv")
    records = parse_csv(single_file_csv.read_bytes())
    assert records == parse_csv(inbox_csv.read_bytes()) and (
        records[0],
        len(records),
    ) == (header, 6)
    loaded = InboxLoader(spark, str(tmp_path / "store")).load(
        list_files(spark, [str(inbox_csv)])
    )
    assert_rows(loaded.select("status", "rows_out"), [("success", 5)])


def test_rejects_blank_ingest_seq(spark, tmp_path):
    (tmp_path / "roster.csv").write_bytes(
        build_csv_bytes(
            [["ingest_seq", *ROSTER.required], ["", fid(1), *DEFAULT_FIELDS]]
        )
    )
    with pytest.raises(InputError, match="no whole number as ingest_seq"):
        run_cleaning(spark, str(tmp_path / "roster.csv"), str(tmp_path / "output"))


def test_counts_cast_failures_and_parses_alternative_date_formats(spark, tmp_path):
    rows = [
        [fid(1), "Velmora", "A", "4.0", "Data", "31/01/2024"],
        [fid(2), "Velmora", "A", "NA", "Data", "02-Feb-2024"],
    ]
    (tmp_path / "roster.csv").write_bytes(build_csv_bytes([ROSTER.required, *rows]))
    run = run_cleaning(
        spark,
        str(tmp_path / "roster.csv"),
        str(tmp_path / "output"),
        any_date_layout=True,
    )
    assert run.log["issues_found"] == [{"issue": "ill_typed_values", "count": 1}]
    assert_rows(
        run.rows.select("enrollment_date"), [(date(2024, 1, 31),), (date(2024, 2, 2),)]
    )


@pytest.mark.parametrize("fellows", [1, 20])
def test_skip_repeats_skips_files_with_duplicate_content(
    spark, small_splits, tmp_path, fellows
):
    content = build_csv_bytes(
        [
            ROSTER.required,
            *([fid(number), *DEFAULT_FIELDS] for number in range(fellows)),
        ]
    )
    for name, extra_bytes in (("a", b""), ("b", b""), ("c", b"oops")):
        (tmp_path / f"{name}.csv").write_bytes(content + extra_bytes)
        run_cleaning(
            spark,
            str(tmp_path / f"{name}.csv"),
            str(tmp_path / "output"),
            skip_repeats=True,
        )
    logs = read_logs(tmp_path / "output")
    assert [log["status"] for log in logs] == [
        "SUCCESS",
        "skipped_duplicate",
        "SUCCESS",
    ]
    assert logs[1].get("input_md5") == (
        hashlib.md5(content).hexdigest() if fellows == 1 else None
    )
