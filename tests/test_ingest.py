"""Test the inbox ingestion jobs against a file-by-file reference implementation in Python."""

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from itertools import takewhile

from rollbook.plans import ingest, merges, reports
from rollbook.plans.reports import sql
from rollbook.schemas import (
    ENGAGEMENTS,
    PROCESSED_FILES,
    ROSTER,
    SOURCES,
    SURVEY,
    WEEKLY_LOG,
)
from tests.builders import read_logs, read_rows, write_tables
from tests.compare import assert_rows, collect_rows, run_sql
from tests.plain_files import InboxFile, is_valid_id, parse_csv, read_inbox, parse_cell

VALIDATED_COLUMN_TYPES = {
    **dict.fromkeys(["cohort_number", "week", "week_number"], "int"),
    **dict.fromkeys(["fellows_present", "sessions_held", "fellows_referred"], "int"),
    **dict.fromkeys(["enrollment_date", "engagement_date"], "date"),
    "survey_score": "double",
    "response_timestamp": "timestamp_ntz",
}


def read_processed_digests(data_dir: str) -> set[str]:
    return {row["input_md5"] for row in read_rows(data_dir, PROCESSED_FILES)}


def scan_inbox_records(data_dir: str, extension: str, source) -> list[tuple]:
    return [
        (file.file_id, position, *record.values())
        for file in read_inbox(data_dir)
        if file.ending == extension and file.holds(source)
        for position, record in file.values(source.cleaned_types).items()
    ]


def test_csv_scan(spark, data_dir):
    assert_rows(
        ingest.csv_scan(spark, data_dir), scan_inbox_records(data_dir, "csv", ROSTER)
    )


def test_workbook_scan(spark, data_dir):
    assert_rows(
        ingest.workbook_scan(spark, data_dir),
        scan_inbox_records(data_dir, "xlsx", SURVEY),
    )


def test_type_detection(spark, data_dir):
    expected, files_by_missing_column = [], {}
    for file in read_inbox(data_dir):
        if not file.fault:
            header = set(file.header)
            source = min(
                file.candidates,
                key=lambda candidate: len(set(candidate.required) - header),
            )
            missing, extra = set(source.required) - header, header - set(
                source.required
            )
            file_type = "unknown" if missing else source.name
            detection = (file_type, source.name, file.declared_type in SOURCES)
            column_lists = (",".join(sorted(columns)) for columns in (missing, extra))
            expected.append((file.file_id, *detection, *column_lists))
            for name in missing:
                files_by_missing_column.setdefault((source.name, name), []).append(
                    file.file_id
                )
    assert_rows(ingest.detect_table_type(spark, data_dir), expected)
    counts = [
        (*key, len(file_ids), min(file_ids))
        for key, file_ids in files_by_missing_column.items()
    ]
    assert_rows(ingest.missing_column_counts(spark, data_dir), counts)


def test_rejected_files(spark, data_dir, tmp_path):
    expected = [
        (
            file.file_id,
            file.file_path,
            file.fault
            or (
                "missing_columns"
                if file.declared_type in SOURCES
                else "unknown_columns"
            ),
        )
        for file in read_inbox(data_dir)
        if not any(map(file.holds, file.candidates))
    ]
    assert_rows(ingest.rejected_files(spark, data_dir, str(tmp_path)), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_files.parquet"))
    assert rejected_df.dropna(subset="message").count() == len(expected)


def test_csv_record_errors(spark, data_dir):
    expected = []
    for file in read_inbox(data_dir):
        for record_no, fields in file.records.items() if file.ending == "csv" else ():
            if len(fields) != len(file.header):
                error = (
                    "short_record" if len(fields) < len(file.header) else "long_record"
                )
                expected.append((file.file_id, record_no, "", error, None))
                continue
            for name in VALIDATED_COLUMN_TYPES.keys() & file.header:
                text = parse_cell(fields[file.header.index(name)], "string")
                if text and parse_cell(text, VALIDATED_COLUMN_TYPES[name]) is None:
                    expected.append((file.file_id, record_no, name, "bad_value", text))
    assert_rows(ingest.csv_record_errors(spark, data_dir), expected)


def standardise_record(header: list[str], record: tuple) -> list[str]:
    def standardise_phone(text):
        digits = re.sub(r"[\s-]", "", text)
        match = re.fullmatch(r"(\+|00)?234[0-9]{10}|0{0,2}[789][0-9]{9}", digits)
        return "234" + digits[-10:] if match else ""

    rules = {
        "state": lambda text: text.strip().title(),
        "enrollment_date": lambda text: text if parse_cell(text, "date") else "",
        "phone_number": standardise_phone,
    }
    fields = [value or "" for value in record]
    for name in rules.keys() & header:
        fields[header.index(name)] = rules[name](fields[header.index(name)])
    return fields


def test_roster_files_are_cleaned_independently(spark, data_dir, tmp_path):
    expected = []
    expected_files = {}
    expected_quarantine = []
    for file in (file for file in read_inbox(data_dir) if file.ending == "csv"):
        if not file.holds(ROSTER):
            error_codes = {"not_found": "not_found", None: "missing_columns"}
            error = error_codes.get(file.fault, "unreadable")
            rows_in = None if file.fault else len(file.records)
            expected.append(
                (file.file_id, "ERROR", error, file.md5, rows_in, *[None] * 5)
            )
            continue
        valid, deduplicated = [], {}
        for position, fields in file.records.items():
            padded = fields + [""] * (len(file.header) - len(fields))
            record = tuple(parse_cell(text, "string") for text in padded)
            if is_valid_id(fellow_id := record[file.header.index("fellow_id")]):
                valid.append(record)
                deduplicated.setdefault(fellow_id, record)
            else:
                expected_quarantine.append((file.file_id, position))
        stage_counts = [
            len(file.records),
            len(valid),
            len(set(valid)),
            len(deduplicated),
        ]
        removed_counts = [
            before - after for before, after in zip(stage_counts, stage_counts[1:])
        ]
        null_centre_count = sum(
            record[file.header.index("alc_code")] is None
            for record in deduplicated.values()
        )
        counts = (
            stage_counts[0],
            *removed_counts,
            len(deduplicated),
            null_centre_count,
        )
        expected.append((file.file_id, "SUCCESS", None, file.md5, *counts))
        cleaned = [
            standardise_record(file.header, record) for record in deduplicated.values()
        ]
        expected_files[f"file_id={file.file_id}"] = [file.header, *cleaned]

    assert_rows(ingest.clean_roster_files(spark, data_dir, str(tmp_path)), expected)
    output_paths = list(tmp_path.glob("rosters/*/part-*.csv"))
    assert len(output_paths) == len(expected_files)
    assert {
        path.parent.name: parse_csv(path.read_bytes()) for path in output_paths
    } == expected_files
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_rows(quarantine_df.select("file_id", "ingest_seq"), expected_quarantine)
    assert sorted(log["file_id"] for log in read_logs(tmp_path)) == [
        row[0] for row in expected
    ]


def get_cleaned_records(records: list[dict], source) -> dict[int, dict]:
    """Filter and deduplicate typed records, returning them keyed by 1-based record number."""

    def get_engagement_key(row: dict) -> tuple:
        state = row["state"] and row["state"].strip().title()
        return (
            row["employer_name"],
            state,
            row["engagement_type"],
            row["engagement_date"],
        )

    candidates_by_key = {}
    for record_no, row in enumerate(records, 1):
        if source is ROSTER:
            key = is_valid_id(row["fellow_id"]) and row["fellow_id"]
            sort_value = row["enrollment_date"]
        elif source is WEEKLY_LOG:
            key = row["week_number"] in range(1, 13) and tuple(row.values())
            sort_value = None
        elif source is SURVEY:
            key = (row["fellow_id"], row["week"])
            sort_value = row["response_timestamp"]
        else:
            key = (get_engagement_key(row), row["alc_code"] or "ALC-UNKNOWN")
            sort_value = None
        if key:
            candidates_by_key.setdefault(key, []).append(
                (sort_value is not None, sort_value, record_no)
            )
    if source is ENGAGEMENTS:
        for engagement_key in [
            engagement
            for engagement, code in candidates_by_key
            if code != "ALC-UNKNOWN"
        ]:
            candidates_by_key.pop((engagement_key, "ALC-UNKNOWN"), None)
    return {
        record_no: records[record_no - 1]
        for *_, record_no in map(min, candidates_by_key.values())
    }


def count_cleaned_rows(file: InboxFile, source) -> int:
    return len(
        get_cleaned_records(list(file.values(source.cleaned_types).values()), source)
    )


def test_inbox_load(spark, data_dir, tmp_path):
    processed_digests = read_processed_digests(data_dir)
    expected = []
    loads_by_digest = {}
    for file in read_inbox(data_dir):
        source = next(filter(file.holds, file.candidates), None)
        if file.fault in ("not_found", "bad_extension"):
            outcome = (file.fault, None, None, None)
        elif file.md5 in processed_digests and not file.force_rerun:
            outcome = ("skipped_duplicate", None, None, None)
        elif not source:
            outcome = ("unreadable" if file.fault else "unknown_type", None, None, None)
        else:
            processed_digests.add(file.md5)
            loads_by_digest[file.md5] = (source.name, file.file_id), count_cleaned_rows(
                file, source
            )
            outcome = (
                "success",
                source.name,
                len(file.records),
                count_cleaned_rows(file, source),
            )
        expected.append((file.file_id, file.md5, *outcome))

    assert_rows(ingest.ingest_inbox(spark, data_dir, str(tmp_path)), expected)
    loader = ingest.load.InboxLoader(spark, str(tmp_path))
    stored = [
        (name, row.file_id)
        for name in SOURCES
        for row in loader.cleaned(name).select("file_id").collect()
    ]
    assert Counter(stored) == Counter(dict(loads_by_digest.values()))
    assert {
        row.input_md5 for row in loader.index.entries().collect()
    } == processed_digests
    logs = read_logs(tmp_path)
    logged_statuses = sorted((log["file_id"], log["status"]) for log in logs)
    assert logged_statuses == [(file_id, status) for file_id, _, status, *_ in expected]
    for log in logs:
        assert ("error" in log) == (
            log["status"] not in ("success", "skipped_duplicate")
        )


def try_parse_date(text: str | None):
    date_formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d{4}/\d\d/\d\d": "%Y/%m/%d",
        r"\d\d/\d\d/\d{4}": "%d/%m/%Y",
        r"\d\d-[A-Za-z]{3}-\d{4}": "%d-%b-%Y",
    }
    for pattern, date_format in date_formats.items():
        if re.fullmatch(pattern, (text or "").strip(), re.ASCII):
            with suppress(ValueError):
                return datetime.strptime(text.strip(), date_format).date()
    return None


def get_expected_output_records(data_dir: str, files: list[InboxFile]) -> list[dict]:
    """Return cleaned records from the last file loaded per MD5, omitting null and blank values."""
    processed_digests = read_processed_digests(data_dir)
    latest_by_digest = {}
    output_records = []
    for file in files:
        source = next(filter(file.holds, file.candidates), None)
        if source and (file.force_rerun or file.md5 not in processed_digests):
            processed_digests.add(file.md5)
            latest_by_digest[file.md5] = file, source
    for file, source in sorted(
        latest_by_digest.values(), key=lambda entry: entry[0].file_id
    ):
        records = list(
            file.values(
                {name: source.types[name] for name in source.data_columns}
            ).values()
        )
        for record in records if source.date_column else ():
            record[source.date_column] = try_parse_date(record[source.date_column])
        extra_columns = [
            name for name in file.header if name and name not in source.data_columns
        ]
        extras = list(file.values(dict.fromkeys(extra_columns, "string")).values())
        for record_no, row in sorted(get_cleaned_records(records, source).items()):
            columns = [name for name in ("state", "phone_number") if name in row]
            row |= zip(
                columns, standardise_record(columns, [row[name] for name in columns])
            )
            if "alc_code" in row:
                row["alc_code"] = row["alc_code"] or "ALC-UNKNOWN"
            row["extras"] = ";".join(
                f"{name}={value or ''}" for name, value in extras[record_no - 1].items()
            )
            row.update(
                file_id=file.file_id,
                record_no=record_no,
                file_type=source.name,
                input_md5=file.md5,
            )
            output_records.append(
                {name: value for name, value in row.items() if value not in (None, "")}
            )
    return output_records


def test_csv_handoff_keeps_extra_columns_and_parses_all_date_formats(
    spark, data_dir, tmp_path
):
    result_df = ingest.cleaned_csv_handoff(spark, data_dir, str(tmp_path))
    expected = get_expected_output_records(data_dir, read_inbox(data_dir))
    assert_rows(result_df, [tuple(map(row.get, result_df.columns)) for row in expected])
    output_files = [
        parse_csv(path.read_bytes()) for path in tmp_path.glob("csv/*/*.csv")
    ]
    assert sum(len(file) - 1 for file in output_files) == len(expected)


def test_report_changes_between_two_loads(spark, sample_dir, tmp_path):
    report_projections = {
        "lowest_completion_centres": "alc_code, NULL, completion_rate_pct",
        "absent_fellows": "fellow_id, NULL, weeks_absent",
        "attendance_trend": "geopolitical_zone, week_number::TEXT, total_fellows_present",
        "certification_ranking": "state, track, certification_rate_pct",
        "at_risk_fellows": "fellow_id, NULL, avg_survey_score",
    }

    def compute_metrics(files: list[InboxFile]) -> dict:
        tables = {name: [] for name in SOURCES}
        for row in get_expected_output_records(sample_dir, files):
            source = SOURCES[row["file_type"]]
            dates = {name: str(row[name]) for name in row.keys() & {source.date_column}}
            tables[source.name].append(dict.fromkeys(source.data_columns) | row | dates)
        tables_dir = write_tables(tmp_path / str(len(files)), **tables)
        return {
            (name, subject, detail): metric
            for name, projection in report_projections.items()
            for query in [
                f"SELECT {projection}::DOUBLE FROM ({getattr(sql, name.upper())})"
            ]
            for subject, detail, metric in collect_rows(run_sql(query, tables_dir))
        }

    files = read_inbox(sample_dir)
    first_batch = list(
        takewhile(lambda file: file.listed_at < datetime(2024, 5, 20, 6), files)
    )
    before = compute_metrics(first_batch)
    after = compute_metrics(files)
    expected = [(*key, None, after[key], "entered") for key in after.keys() - before]
    expected += [(*key, before[key], None, "left") for key in before.keys() - after]
    for key in before.keys() & after:
        change_type = "same" if before[key] == after[key] else "changed"
        expected.append((*key, before[key], after[key], change_type))
    assert_rows(
        reports.weekly_report_changes(spark, sample_dir, str(tmp_path / "store")),
        expected,
    )

    store = reports.movements.ReportStore(spark, str(tmp_path / "store"))
    tables = [run_sql(f"FROM {name}", store.tables) for name in SOURCES]
    inbox_df = spark.read.parquet(f"{sample_dir}/inbox_files.parquet")
    store.run("second", inbox_df.filter(inbox_df.file_id > first_batch[-1].file_id))
    assert_rows(store.compare("first", "second"), expected)
    for name, table in zip(SOURCES, tables):
        assert_rows(run_sql(f"FROM {name}", store.tables), table)


def test_resumed_ingest_matches_uninterrupted_run(spark, data_dir):
    index = {
        digest: ("earlier", None, None) for digest in read_processed_digests(data_dir)
    }
    for file in read_inbox(data_dir):
        if any(map(file.holds, SOURCES.values())):
            index.setdefault(file.md5, ("new", file.file_id, len(file.records)))
    expected = [(digest, *entry) for digest, entry in index.items()]
    assert_rows(ingest.ingest_resume(spark, data_dir), expected)


def test_survey_file_merge(spark, data_dir):
    responses = [(None, row) for row in read_rows(data_dir, SURVEY)]
    for file in read_inbox(data_dir):
        if file.holds(SURVEY):
            responses += [
                (file.file_id, row)
                for row in file.values(SURVEY.cleaned_types).values()
            ]
    candidates_by_key = {}
    for file_id, row in responses:
        if is_valid_id(row["fellow_id"]) and row["week"] in range(1, 13):
            entry = (row["response_timestamp"], row["survey_score"], file_id)
            candidates_by_key.setdefault((row["fellow_id"], row["week"]), []).append(
                entry
            )
    expected = []
    for key, entries in candidates_by_key.items():
        earliest = min(entries, key=lambda entry: entry[0] or datetime.min)
        upsert_action = "replaced" if entries[0][2] is None else "inserted"
        expected.append(
            (*key, *earliest, "kept" if earliest[2] is None else upsert_action)
        )
    assert_rows(merges.survey_file_merge(spark, data_dir), expected)
