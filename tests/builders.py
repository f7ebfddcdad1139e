"""Builders for small test tables and files. All names, numbers and addresses are synthetic."""

import csv
import io
import json
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook import schemas
from rollbook.schemas import Table

csv.field_size_limit(10_000_000)

TABLES = (
    *schemas.SOURCES.values(),
    schemas.ROSTER_UPDATES,
    schemas.INBOX,
    schemas.PROCESSED_FILES,
    schemas.RUN_LOGS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

# Column defaults that tests can override. Other columns default to null.
_DEFAULT_VALUES = {
    "state": "Velmora",
    "alc_code": "A",
    "cohort_number": 4,
    "track": "Data",
    "enrollment_date": "2024-01-05",
    "completion_status": "incomplete",
    "certification_status": "pending",
    "geopolitical_zone": "North",
    "file_path": "inbox/export.csv",
    "listed_at": datetime(2024, 5, 1),
}


def fid(number: int) -> str:
    """Format a number as a valid fellow ID."""
    return f"PRG-F{number:08d}"


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table in the table's schema. The first column defaults to 1, 2, 3, etc."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        {schema.names[0]: row_number, **_DEFAULT_VALUES, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def build_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows using the table's schema."""
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        rows = rows_by_table.get(table.name, [])
        pq.write_table(build_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read a table's rows as dictionaries, sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table.name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def read_csv_folder(folder: Path) -> list[dict]:
    """Read all CSV part files in ``folder`` with Python's standard CSV reader."""
    records = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_logs(output_dir: Path) -> list[dict]:
    """Read the run logs from an output directory, oldest run first."""
    lines = [
        line for path in output_dir.glob("run_logs/part-*") for line in path.open()
    ]
    return sorted(map(json.loads, lines), key=lambda log: log["run_timestamp_utc"])


def build_csv_bytes(rows: list[list], **dialect) -> bytes:
    """Serialize rows as UTF-8 CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def build_workbook_bytes(
    rows: list[list],
    title: str | None = None,
    use_shared_strings: bool = True,
    merge: str | None = None,
) -> bytes:
    """Build an XLSX workbook with the rows in its first tab, which is stored as ``sheet2.xml``."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_number, row in enumerate([[title], *rows] if title else rows, 1):
        cells = "".join(
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        rows_xml += f'<row r="{row_number}">{cells}</row>'
    merge = "A1:F1" if title else merge
    merge_xml = f'<mergeCells><mergeCell ref="{merge}"/></mergeCells>' if merge else ""
    targets = {
        "a": "worksheets/sheet2.xml",
        "b": "worksheets/sheet1.xml",
        "s": "sharedStrings.xml",
    }
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_ns}/{"sharedStrings" if rel_id == "s" else "worksheet"}" '
        f'Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="a"/><sheet name="Notes" sheetId="1" r:id="b"/>'
        "</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        targets["a"]: f'<worksheet xmlns="{main_ns}">'
        f"<sheetData>{rows_xml}</sheetData>{merge_xml}</worksheet>",
        targets["b"]: f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        targets["s"]: f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
