"""End-to-end tests for CLI commands, their output and exit codes."""

import hashlib
import json

import pytest

from rollbook import cli
from rollbook.plans.ingest.load import InboxLoader
from rollbook.schemas import ROSTER, SURVEY
from tests.builders import build_csv_bytes, fid, read_csv_folder, build_workbook_bytes


@pytest.fixture
def rollbook(spark, tmp_path, capsys):
    """Provide a CLI runner that writes to ``tmp_path/output`` and returns (exit code, output)."""

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(
            [*map(str, args), "--output-dir", str(tmp_path / "output")], spark
        )
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_clean_with_custom_id_format_and_keep_earliest(rollbook, tmp_path):
    rows = [
        ["X-001", "velmora", "", 4, "Data", day] for day in ("2024-01-05", "2023-01-05")
    ]
    (tmp_path / "roster.csv").write_bytes(build_csv_bytes([ROSTER.required, *rows]))
    options = [
        "--id-prefix",
        "X-",
        "--id-digits",
        3,
        "--keep",
        "earliest",
        "--tag-centres",
    ]
    exit_code, output = rollbook("clean", tmp_path / "roster.csv", *options)
    assert (exit_code, json.loads(output)["rows_out"]) == (cli.OK, 1)
    (row,) = read_csv_folder(tmp_path / "output" / "fellows_cohort_cleaned.csv")
    assert (row["alc_code"], row["enrollment_date"]) == ("ALC-UNKNOWN", "2023-01-05")


def test_failures_print_single_line_error(rollbook, tmp_path):
    path = tmp_path / "absent.csv"
    assert rollbook("clean", path) == (
        cli.BAD_INPUT,
        f"ERROR: There is no input at {path}.\n",
    )
    exit_code, output = rollbook("run", "attendance_trend", tmp_path)
    assert (
        exit_code == cli.FAILED
        and output.startswith("ERROR: ")
        and output.count("\n") == 1
    )


def test_load_directory_then_forget_and_reload_file(spark, rollbook, tmp_path):
    roster = build_csv_bytes([ROSTER.required, [fid(1), "velmora"]])
    survey = build_workbook_bytes([SURVEY.required, [fid(1), 3]], title="Survey")
    inbox = tmp_path / "inbox"
    (inbox / "late").mkdir(parents=True)
    files = {
        "a.csv": roster,
        "late/a [2]+%.csv": roster,
        "b.xlsx": survey,
        "c.json": b"{}",
    }
    for name, content in {**files, "empty.csv": b""}.items():
        (inbox / name).write_bytes(content)

    exit_code, output = rollbook(
        "load", inbox, inbox / "a.csv", tmp_path / "absent.csv"
    )
    not_loaded = dict.fromkeys(
        ["bad_extension", "not_found", "skipped_duplicate", "unreadable"], 1
    )
    assert (exit_code, json.loads(output)) == (
        cli.BAD_INPUT,
        {"success": 2, **not_loaded},
    )
    loader = InboxLoader(spark, str(tmp_path / "output"))
    assert [row.state for row in loader.cleaned(ROSTER.name).collect()] == ["Velmora"]

    assert rollbook("forget", hashlib.md5(survey).hexdigest()) == (cli.OK, "")
    exit_code, output = rollbook("load", inbox / "b.*", inbox / "late" / "*")
    assert (exit_code, json.loads(output)) == (
        cli.OK,
        {"success": 1, "skipped_duplicate": 1},
    )


@pytest.mark.parametrize("command", ["clean", "load"])
def test_builds_report_from_input_files(rollbook, tmp_path, command):
    id_options = ["--id-prefix", "X-", "--id-digits", 1]
    tables_dir = tmp_path / "tables"
    roster_rows = [
        [fellow, "velmora", "A", 4, "Data", "2024-01-05"] for fellow in ("X-1", "X-2")
    ]
    files = {
        tmp_path / "roster.csv": build_csv_bytes([ROSTER.required, *roster_rows]),
        tmp_path
        / "survey.xlsx": build_workbook_bytes(
            [SURVEY.required, ["X-1", 3], ["X-2", 9]]
        ),
    }
    for path, content in files.items():
        path.write_bytes(content)
        assert rollbook(command, path, "--tables", tables_dir, *id_options)[0] == cli.OK
    assert rollbook("run", "absent_fellows", tables_dir, *id_options) == (cli.OK, "")
    (absent_fellow,) = read_csv_folder(
        tmp_path / "output" / "results" / "absent_fellows.csv"
    )
    assert list(absent_fellow.values()) == ["X-1", "A", "Data", "3", "6"]


def test_run_writes_report_to_csv(rollbook, sample_dir, tmp_path):
    assert rollbook("run", "lowest_completion_centres", sample_dir) == (cli.OK, "")
    rows = read_csv_folder(
        tmp_path / "output" / "results" / "lowest_completion_centres.csv"
    )
    rates = [float(row["completion_rate_pct"]) for row in rows]
    assert len(rates) == 10 and rates == sorted(rates)
