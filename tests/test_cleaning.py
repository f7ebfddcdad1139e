"""Tests for cleaning job inputs, outputs and run logs. All test data is synthetic."""

from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.plans import cleaning, lookups, quality
from rollbook.plans.cleaning.jobs import run_cleaning
from rollbook.plans.cleaning.rules import CLEANERS, RosterCleaner
from rollbook.plans.cleaning.sql import CLEANED_SOURCES
from rollbook.plans.quality.run_history import parse_logs
from rollbook.schemas import (
    ENGAGEMENTS,
    ROSTER,
    SOURCES,
    SURVEY,
    WEEKLY_LOG,
    InputError,
    Table,
)
from rollbook.session import fallback_settings
from rollbook.sources.inputs import read_input
from rollbook.sources.run_log import read_run_logs
from rollbook.sources.tables import table_path
from tests.builders import (
    build_csv_bytes,
    fid,
    build_dataframe,
    read_csv_folder,
    read_logs,
    read_rows,
    build_workbook_bytes,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql

NUMBERS = Table("numbers", {"week": "int"}, optional=("week",))

HEADER = [*ROSTER.required, "mentor.name"]
RAW_ROWS = [
    [
        fid(3),
        " kwel-ONDAR ",
        "A",
        "4",
        "Data",
        "2024-01-05",
        "complete",
        "pending",
        'Bo "B",\nJr',
    ],
    ["oops", "Velmora", "A", "4", "Data", "2024-01-05", "complete", "pending", "Ife"],
    [
        fid(2),
        "Kwel-Ondar",
        "NA",
        "4",
        "Data",
        "2024-02-30",
        "complete",
        "pending",
        "007",
    ],
    [fid(2), "Kwel-Ondar", "", "4", "Data", "2024-02-30", "complete", "pending", "007"],
    [fid(3), "Velmora", "B", "3", "Data", "2023-01-05", "complete", "pending", "Obi"],
]


@pytest.fixture
def roster_file(tmp_path) -> str:
    (tmp_path / "roster.csv").write_bytes(
        b"\xef\xbb\xbf" + build_csv_bytes([HEADER, *RAW_ROWS])
    )
    return str(tmp_path / "roster.csv")


def test_roster_is_cleaned_logged_and_overwritten_on_rerun(
    spark, roster_file, tmp_path
):
    output_dir = tmp_path / "new" / "folder"
    for _ in range(2):
        run_cleaning(spark, roster_file, str(output_dir))

    cleaned = read_csv_folder(output_dir / "fellows_cohort_cleaned.csv")
    assert cleaned == [
        dict(zip(HEADER, RAW_ROWS[0]), state="Kwel-Ondar"),
        dict(zip(HEADER, RAW_ROWS[3]), enrollment_date=""),
    ]
    (quarantined,) = read_csv_folder(output_dir / "fellows_cohort_quarantine.csv")
    assert quarantined.items() >= dict(zip(HEADER, RAW_ROWS[1])).items()
    assert (quarantined["ingest_seq"], quarantined["quarantine_reason"]) == (
        "2",
        "malformed",
    )

    first, second = read_logs(output_dir)
    assert (first["status"], first["rows_in"], first["rows_out"]) == ("SUCCESS", 5, 2)
    assert [
        (issue["issue"], issue.get("count")) for issue in first["issues_found"]
    ] == [
        ("malformed_fellow_id", 1),
        ("exact_duplicate_rows", 1),
        ("duplicate_fellow_id", 1),
        ("mixed_case_states", None),
        ("missing_alc_code", 1),
        ("unparseable_enrollment_date", 1),
    ]
    assert datetime.fromisoformat(first["run_timestamp_utc"]).utcoffset() == timedelta(
        0
    )
    assert (
        first["input_fingerprint"]
        != first["output_fingerprint"]
        == second["output_fingerprint"]
    )
    history = parse_logs(read_run_logs(spark, str(output_dir)))
    summary = history.select(
        "layout", "status", "input_file", "rows_dropped", "issue_count"
    )
    assert_rows(summary, [("script", "success", roster_file, 3, 6)] * 2)


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("absent.csv", None, "no input"),
        ("roster.json", b"{}", "must end in"),
        ("roster.csv", b"", "lacks required columns"),
        (
            "roster.csv",
            build_csv_bytes([HEADER[2:]]),
            "lacks required columns: fellow_id, state",
        ),
        (
            "roster.csv",
            build_csv_bytes([HEADER]) + b'x,"cut off\ny,z\n',
            "never closes",
        ),
        (
            "roster.csv",
            build_csv_bytes([HEADER]) + "x,Ébrani".encode("latin-1"),
            "not UTF-8",
        ),
        ("roster.xlsx", b"not a workbook", "damaged"),
    ],
)
def test_invalid_input_logs_error_and_writes_no_data(
    spark, tmp_path, name, content, complaint
):
    if content is not None:
        (tmp_path / name).write_bytes(content)
    output_dir = tmp_path / "output"
    with pytest.raises(InputError, match=complaint):
        run_cleaning(spark, str(tmp_path / name), str(output_dir), RosterCleaner())
    (log,) = read_logs(output_dir)
    assert log["status"] == "ERROR" and complaint in log["error"]
    assert [path.name for path in output_dir.iterdir()] == ["run_logs"]


def test_survey_workbook_with_title_row_is_detected_and_cleaned(spark, tmp_path):
    rows = [
        [fid(1), 2, day, 7.5, 8031234567, "ana@example.test"]
        for day in (45336.75, 45335.5)
    ]
    (tmp_path / "any.xlsx").write_bytes(
        build_workbook_bytes([SURVEY.required, *rows], title="Survey")
    )
    run = run_cleaning(spark, str(tmp_path / "any.xlsx"), str(tmp_path / "output"))
    earliest_timestamp = datetime(2024, 2, 13, 12)
    expected = (fid(1), 2, earliest_timestamp, 7.5, "2348031234567", "ana@example.test")
    assert_rows(run.rows, [(4, *expected)])
    exported = read_csv_folder(tmp_path / "output" / "reflection_survey_cleaned.csv")
    assert exported == [dict(zip(SURVEY.required, map(str, expected)))]
    assert run.log["issues_found"] == [{"issue": "later_responses", "count": 1}]


@pytest.mark.parametrize("ending", ["csv", "parquet"])
def test_ingest_seq_preserves_row_order_across_partitions(
    spark, scratch, tmp_path, ending
):
    for name, weeks in (("a", range(1, 100)), ("b", range(100, 2000))):
        (tmp_path / f"{name}.csv").write_bytes(build_csv_bytes([["week"], *zip(weeks)]))
        pq.write_table(
            pa.table({"week": weeks}), tmp_path / f"{name}.parquet", row_group_size=200
        )
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        input_data = read_input(spark, f"{tmp_path}/*.{ending}", scratch, NUMBERS)
        assert_rows(input_data.rows, [(number, number) for number in range(1, 2000)])


def test_missing_fields_are_padded_and_extra_fields_rejected(spark, scratch, tmp_path):
    (tmp_path / "short.csv").write_text('a,b (c)\n"1,\n,"\n2,3\n')
    (tmp_path / "long.csv").write_text(f"a,b\n1\n1,{'2' * 5000},3\n")
    padded_df = read_input(spark, str(tmp_path / "short.csv"), scratch, NUMBERS).rows
    assert_rows(padded_df, [(1, "1,\n,", None), (2, "2", "3")])
    with pytest.raises(InputError, match="Record 2 has more fields than the header"):
        read_input(spark, str(tmp_path / "long.csv"), scratch, NUMBERS)


@pytest.mark.parametrize(
    "source", [ROSTER, SURVEY, ENGAGEMENTS], ids=lambda source: source.name
)
def test_cleaning_is_idempotent(spark, awkward_dir, source):
    cleaner = CLEANERS[source.name]
    cleaned_df = cleaner.clean(spark.read.parquet(table_path(awkward_dir, source.name)))
    assert_rows(cleaner.clean(cleaned_df.repartition(5)), cleaned_df)


def test_export_can_be_cleaned_again_but_not_in_place(spark, roster_file, tmp_path):
    first_run = run_cleaning(spark, roster_file, str(tmp_path / "first"))
    with pytest.raises(InputError, match="replace its input"):
        run_cleaning(spark, first_run.log["output_path"], str(tmp_path / "first"))
    second_run = run_cleaning(
        spark, first_run.log["output_path"], str(tmp_path / "second")
    )
    assert second_run.log["output_fingerprint"] == first_run.log["output_fingerprint"]


def test_legacy_double_zero_reproduces_old_phone_normalisation(spark):
    roster = build_dataframe(
        spark, ROSTER, [{"fellow_id": fid(1), "phone_number": "008031234567"}]
    )
    cleaned_df = RosterCleaner(legacy_double_zero=True).clean(roster)
    assert_rows(cleaned_df.select("phone_number"), [("234031234567",)])


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (cleaning.clean_weekly_log, WEEKLY_LOG),
        (cleaning.clean_engagements, ENGAGEMENTS),
    ],
)
def test_export_and_log_match_cleaned_rows(spark, awkward_dir, tmp_path, job, source):
    cleaned = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    exported = read_csv_folder(tmp_path / f"{source.name}_cleaned.csv")
    assert list(exported[0]) == list(source.types)
    expected = [
        tuple("" if value is None else str(value) for value in row) for row in cleaned
    ]
    assert_rows([tuple(record.values()) for record in exported], expected)
    (log,) = read_logs(tmp_path)
    issue_counts = {issue["issue"]: issue.get("count") for issue in log["issues_found"]}
    rows_dropped = sum(
        issue_counts.get(name, 0)
        for name in ("week_out_of_range", "exact_duplicate_rows", "double_entries")
    )
    assert (log["rows_in"] - rows_dropped, log["rows_out"]) == (
        len(cleaned),
        len(cleaned),
    )
    assert (
        0
        < issue_counts["missing_alc_code"]
        <= sum("ALC-UNKNOWN" in row for row in cleaned)
    )


def test_replaying_audit_trail_reproduces_cleaned_tables(spark, data_dir):
    audit_trail = cleaning.cleaning_change_trail(spark, data_dir).collect()
    assert len({row[:3] for row in audit_trail}) == len(audit_trail)
    for name, source in SOURCES.items():
        rows_by_seq = {row["ingest_seq"]: row for row in read_rows(data_dir, source)}
        changes = [change for change in audit_trail if change.source_table == name]
        for change in changes:
            if change.action == "changed":
                row = rows_by_seq[change.ingest_seq]
                assert row[change.column_name] == change.old_value != change.new_value
                row[change.column_name] = change.new_value
            else:
                del rows_by_seq[change.ingest_seq]
        assert all(
            (change.kept_seq in rows_by_seq) == (change.action == "duplicate")
            for change in changes
        )
        date_cast = (
            f"REPLACE ({source.date_column}::TEXT AS {source.date_column})"
            * bool(source.date_column)
        )
        cleaned = run_sql(
            f"SELECT * {date_cast} FROM ({CLEANED_SOURCES[name]})", data_dir
        )
        assert_rows([tuple(row.values()) for row in rows_by_seq.values()], cleaned)


def test_engagement_without_centre_is_duplicate_of_first_with_centre(spark, tmp_path):
    engagements = [{"alc_code": code} for code in (None, "B", "A", "A", "ALC-UNKNOWN")]
    engagements += [
        {"alc_code": None, "state": state} for state in ("elsewhere", "Elsewhere")
    ]
    data_dir = write_tables(
        tmp_path, employer_engagement=engagements, alc_weekly_log=[{}] * 2
    )
    expected = [
        (n, "", "duplicate", None, None, kept_seq)
        for n, kept_seq in ((1, 2), (4, 3), (5, 2), (7, 6))
    ]
    expected += [(n, "", "out_of_range", None, None, None) for n in (1, 2)]
    expected.append((6, "alc_code", "changed", None, "ALC-UNKNOWN", None))
    expected.append((6, "state", "changed", "elsewhere", "Elsewhere", None))
    assert_rows(
        cleaning.cleaning_change_trail(spark, data_dir).drop("source_table"), expected
    )


def test_issue_counts_reconcile_with_rows_dropped(spark, data_dir):
    issues = lookups.cleaning_dry_run(spark, data_dir).toArrow().to_pylist()
    for name, cleaner in CLEANERS.items():
        table_issues = [issue for issue in issues if issue["source_table"] == name]
        drop_reasons = (
            cleaner.quarantine_issue,
            "exact_duplicate_rows",
            cleaner.duplicate_issue,
        )
        rows_dropped = sum(
            row["count"] for row in table_issues if row["issue"] in drop_reasons
        )
        rows_in = run_sql(f"FROM {name}", data_dir).num_rows
        rows_out = run_sql(CLEANED_SOURCES[name], data_dir).num_rows
        assert (table_issues[0]["rows_in"], table_issues[0]["rows_out"]) == (
            rows_in,
            rows_out,
        )
        assert rows_dropped == table_issues[0]["rows_dropped"] == rows_in - rows_out


def test_republishing_overwrites_tables(spark, sample_dir, awkward_dir, tmp_path):
    for data_dir in (sample_dir, awkward_dir):
        cleaning.publish_clean_tables(
            spark, data_dir, str(tmp_path), database="published"
        )
    for name, sql in CLEANED_SOURCES.items():
        assert_matches_sql(
            spark.sql(f"SELECT * FROM published.{name}"), sql, awkward_dir
        )


def test_csv_export_round_trips_with_spark_and_other_readers(
    spark, awkward_dir, tmp_path
):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "#",
        "é",
        "NA",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    names = sorted({"".join(parts) for parts in product(tokens, repeat=3)}) + [
        "long" * 100_000
    ]
    rows = [{"first_name": name, "phone_number": name} for name in names]
    cleaning.csv_sink(spark, awkward_dir, str(tmp_path))
    data_dir = write_tables(tmp_path / "tables", fellows_cohort=rows)
    exported_df = cleaning.csv_sink(spark, data_dir, str(tmp_path))

    assert_rows(exported_df.select(*rows[0]), [(name or None,) * 2 for name in names])
    records = read_csv_folder(tmp_path / "fellows_cohort.csv")
    assert list(records[0]) == list(ROSTER.types)
    assert sorted(record["phone_number"] for record in records) == sorted(names)


def test_union_of_accepted_and_quarantined_rows_equals_source(
    spark, awkward_dir, tmp_path
):
    quality.quarantine_ids(spark, awkward_dir, str(tmp_path))
    for source in (ROSTER, SURVEY):
        paths = (
            table_path(tmp_path / name, source.name)
            for name in ("accepted", "quarantine")
        )
        combined_df = spark.read.schema(source.schema).parquet(*paths)
        assert_matches_sql(combined_df, f"FROM {source.name}", awkward_dir)


def test_unreadable_logs_are_saved_with_raw_text(spark, awkward_dir, tmp_path):
    audit_df = quality.run_log_audit(spark, awkward_dir, str(tmp_path))
    text_by_id = dict(collect_rows(run_sql("FROM run_logs", awkward_dir)))
    unreadable_ids = [
        row.log_id for row in audit_df.filter("layout = 'unreadable'").collect()
    ]
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable_logs.parquet"))
    assert_rows(
        unreadable_df, [(log_id, text_by_id[log_id]) for log_id in unreadable_ids]
    )


def test_fingerprints_match_across_reruns(spark, data_dir):
    checks = {
        row.table_name: row
        for row in quality.table_fingerprints(spark, data_dir).collect()
    }
    assert checks.keys() == SOURCES.keys()
    for name, row in checks.items():
        distinct = run_sql(
            f"SELECT DISTINCT * EXCLUDE (ingest_seq) FROM {name}", data_dir
        )
        assert row.rows_in == run_sql(f"FROM {name}", data_dir).num_rows
        assert row.rows_out == distinct.num_rows
        assert row.rerun_matches and row.output_fingerprint == row.rerun_fingerprint
        assert row.changed == (row.rows_out < row.rows_in)


def test_fingerprint_is_unchanged_for_table_without_duplicates(spark, tmp_path):
    scores = [{"survey_score": score} for score in (None, -0.0, float("nan"), 7.5)]
    checks = quality.table_fingerprints(
        spark, write_tables(tmp_path, reflection_survey=scores)
    )
    assert_rows(
        checks.select("rerun_matches", "changed"), [(True, False)] * len(SOURCES)
    )
