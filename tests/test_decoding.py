"""Tests for parsing edge-case and malformed CSV, workbooks and JSON logs, using synthetic data."""

import io
import json
import tracemalloc
import zipfile
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from rollbook.plans.quality.run_history import parse_logs
from rollbook.schemas import RUN_LOGS
from rollbook.sources import csv_text, workbook
from rollbook.sources.workbook import read_sheet
from tests.builders import build_dataframe
from tests.compare import assert_rows, collect_rows


def parse_csv_by_character(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = [""]
    state = "record"
    remaining = text + "\r\n"
    while remaining:
        char, remaining = remaining[0], remaining[1:]
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "field"
        elif char == "\n":
            records += [] if state == "record" else [fields]
            fields, state = [""], "record"
        elif char != "\r" or remaining[0] != "\n":
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else records


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars) for size in range(8) for chars in product('a,"\r\n', repeat=size)
    ]
    lines = csv_text.split_records(F.col("text"))
    is_truncated = csv_text.has_open_quote(F.try_element_at(lines, F.lit(-1)))
    records = F.when(is_truncated, None).otherwise(
        F.transform(lines, csv_text.split_fields)
    )
    parsed = collect_rows(
        spark.createDataFrame(pa.table({"text": texts})).select("text", records)
    )
    assert dict(parsed) == {text: parse_csv_by_character(text) for text in texts}


def test_mutated_log_is_parsed_only_if_valid_json(spark):
    valid_json = json.dumps(
        {
            "run_timestamp_utc": "2024-02-05T06:00:00+00:00",
            "rows_in": 30,
            "unknown": [1.5, {"a": None}, "é"],
            "issues_found": [{"issue": "a", "count": 2}, "text"],
        }
    )
    texts = [valid_json[:pos] for pos in range(len(valid_json))] + [
        valid_json[:pos] + replacement + valid_json[pos + num_deleted :]
        for pos in range(len(valid_json) + 1)
        for replacement in ["", *"\"'\\,:{}[]0-+.e/# \n\0"]
        for num_deleted in (0, 1)
    ]
    texts += [
        valid_json.replace("unknown", "rows_in"),
        valid_json.replace('{"a"', '{"a": 1, "a"'),
    ]

    def get_expected_summary(text: str) -> tuple:
        try:
            log = json.loads(text)
        except ValueError:
            log = {}
        if log.get("run_timestamp_utc") is None:
            return "unreadable", None, None
        rows_in = log.get("rows_in")
        issues = log.get("issues_found")
        issue_count = len(issues) if isinstance(issues, list) else None
        return "script", rows_in if isinstance(rows_in, int) else None, issue_count

    logs_df = parse_logs(
        build_dataframe(spark, RUN_LOGS, [{"log_json": text} for text in texts])
    )
    assert_rows(
        logs_df.select("log_id", "layout", "rows_in", "issue_count"),
        [(log_id, *get_expected_summary(text)) for log_id, text in enumerate(texts, 1)],
    )


def build_workbook_from_xml(sheet_xml: str) -> bytes:
    """Build a single-sheet workbook from XML, with an absolute sheet path and no shared strings."""
    parts = {
        "workbook.xml": '<workbook xmlns="m" xmlns:r="r"><sheets><sheet r:id="x"/></sheets>'
        "</workbook>",
        "_rels/workbook.xml.rels": '<all><one Id="x" Type="/worksheet" Target="/xl/s.xml"/></all>',
        "s.xml": f'<worksheet xmlns="m">{sheet_xml}</worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def test_read_sheet_handles_missing_cell_references_rich_text_and_formulas():
    sheet_xml = """
    <sheetData>
      <row>
        <c t="inlineStr"><is><r><rPr/><t>na</t></r><r><t>me</t></r><rPh><t>hint</t></rPh></is></c>
        <c t="str"><f>LOWER("AT")</f><v>at</v></c>
      </row>
      <row><c><v>8.031234567E9</v></c><c><v>45335.999999</v></c></row>
      <row r="4"><c r="A4" s="1"/></row>
      <row r="7"><c r="B7"><v>1E+30</v></c><c r="AA7"><v>1</v></c></row>
    </sheetData>
    <mergeCells><mergeCell ref="A11:B11"/></mergeCells>"""
    assert read_sheet(build_workbook_from_xml(sheet_xml), time_columns={"at"}) == {
        "header": ["name", "at"],
        "records": [(2, ["8031234567", "2024-02-14 00:00:00"]), (7, [None, None])],
    }


def build_numbered_workbook(num_rows: int) -> bytes:
    """Build a workbook with a header and ``num_rows`` rows of ten cells holding the row number."""
    cells = (f"<c><v>{number}</v></c>" * 10 for number in range(1, num_rows + 2))
    return build_workbook_from_xml(
        f"<sheetData><row>{'</row><row>'.join(cells)}</row></sheetData>"
    )


def test_read_sheet_peak_memory_is_close_to_result_size():
    content = build_numbered_workbook(10_000)
    tracemalloc.start()
    try:
        sheet = read_sheet(content, time_columns=())
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sheet["records"] == [
        (number, [str(number)] * 10) for number in range(2, 10_002)
    ]
    assert peak_bytes < 1.5 * retained_bytes


def test_read_sheets_yields_bounded_batches_in_input_order():
    contents = [
        build_numbered_workbook(2_000),
        None,
        b"not a workbook",
        build_numbered_workbook(0),
    ] * 20
    batches = list(workbook.read_sheets(pa.array(contents), time_columns=()))
    sizes = [batch.nbytes for batch in batches]
    assert max(sizes) < 1.5e6 and sum(sizes) > 3e6
    sheets = pa.concat_arrays(batches).to_pylist()
    assert [sheet and len(sheet["records"]) for sheet in sheets] == [
        2_000,
        None,
        None,
        0,
    ] * 20
