"""Pure-Python reference parser that reads delivered files one at a time to verify the inbox jobs."""

import csv
import hashlib
import html
import io
import lzma
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache

from rollbook.functions.fields import MISSING_TOKENS
from rollbook.schemas import INBOX, SOURCES, Table
from tests.builders import read_rows


def is_valid_id(value: str | None) -> bool:
    return bool(re.fullmatch("PRG-F[0-9]{8}", value or ""))


def parse_cell(cell: str | float | None, data_type: str):
    """Parse a cell as ``data_type``, or None if missing or invalid. Floats are numeric XLSX cells."""
    try:
        if isinstance(cell, float):
            if data_type == "timestamp_ntz":
                return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86400))
            cell = str(int(cell)) if cell.is_integer() else str(cell)
        if not cell or cell in MISSING_TOKENS:
            return None
        pattern, parse = {
            "string": ("(?s).*", str),
            "int": (r"-?\d{1,9}", int),
            "double": (r"-?\d{1,9}(\.\d+)?", float),
            "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
            "timestamp_ntz": (
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
                datetime.fromisoformat,
            ),
        }[data_type]
        return parse(cell) if re.fullmatch(pattern, cell, re.ASCII) else None
    except (ValueError, OverflowError):
        return None


@dataclass
class InboxFile:
    """An inbox row and the result of parsing its content."""

    file_id: int
    file_path: str
    listed_at: datetime
    declared_type: str | None
    force_rerun: bool | None
    content: bytes | None
    fault: str | None = None
    header: list = field(default_factory=list)
    records: dict[int, list] = field(default_factory=dict)

    @property
    def ending(self) -> str:
        return self.file_path.rpartition(".")[2].lower()

    @property
    def md5(self) -> str | None:
        return None if self.content is None else hashlib.md5(self.content).hexdigest()

    @property
    def candidates(self) -> list[Table]:
        declared_source = SOURCES.get(self.declared_type)
        return [declared_source] if declared_source else list(SOURCES.values())

    def holds(self, source: Table) -> bool:
        return not self.fault and set(source.required) <= set(self.header)

    def values(self, schema: dict[str, str]) -> dict[int, dict]:
        """Return the records cast to ``schema``, keyed by row number."""
        column_indices = {
            name: self.header.index(name) for name in schema if name in self.header
        }
        return {
            row_number: {
                name: parse_cell(
                    dict(enumerate(cells)).get(column_indices.get(name)), data_type
                )
                for name, data_type in schema.items()
            }
            for row_number, cells in self.records.items()
        }


def parse_csv(content: bytes) -> list[list[str]]:
    """Parse CSV bytes into rows, including the header."""
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [row for row in csv.reader(text, strict=True) if row]


def _read_csv(file: InboxFile) -> str | None:
    try:
        rows = parse_csv(file.content)
    except UnicodeDecodeError:
        return "not_utf8"
    except csv.Error:
        return "open_quote"
    if not rows:
        return "no_header"
    file.header, file.records = rows[0], dict(enumerate(rows[1:], 1))
    return "long_record" if max(map(len, rows)) > len(file.header) else None


def _read_workbook(file: InboxFile) -> str | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(file.content))
        parts = {
            name[len("xl/") :]: archive.read(name).decode()
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, lzma.LZMAError):
        return "bad_workbook"
    rel_id = re.search('r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet = parts[
        re.search(f'Id="{rel_id}".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])[
            1
        ]
    ]
    shared_strings = re.findall("(?s)<si><t.*?>(.*?)</t>", parts["sharedStrings.xml"])
    rows = {}
    for column, row, attrs, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', sheet
    ):
        text = re.sub("<.*?>", "", body)
        text = html.unescape(shared_strings[int(text)] if 't="s"' in attrs else text)
        cells = rows.setdefault(int(row), [])
        cells += [None] * (ord(column) - ord("A") - len(cells))
        cells.append(text if "t=" in attrs else float(text))
    header_row = 2 if '<mergeCell ref="A1:' in sheet else 1
    if header_row not in rows:
        return "bad_workbook"
    file.header = rows[header_row]
    file.records = {
        row_number: cells
        for row_number, cells in rows.items()
        if row_number > header_row
    }
    return None


@cache
def read_inbox(data_dir: str) -> list[InboxFile]:
    """Read and parse every file in the inbox table, in ascending file ID order."""
    files = [InboxFile(**row) for row in read_rows(data_dir, INBOX)]
    for file in files:
        reader = {"csv": _read_csv, "xlsx": _read_workbook}.get(file.ending)
        if file.content is None:
            file.fault = "not_found"
        else:
            file.fault = reader(file) if reader else "bad_extension"
    return files
