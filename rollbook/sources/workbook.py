"""Parse cell values from the first sheet of an Excel workbook.

Spark has no ``.xlsx`` reader, so this is the only place where file content is parsed in Python.
The module imports nothing from the package and is pickled by value, so executors do not need the
library installed.
"""

import io
import pickle
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Collection, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_TYPE = "struct<header:array<string>,records:array<struct<position:int,fields:array<string>>>>"

_RECORD_ARROW_TYPE = pa.struct(
    {"position": pa.int32(), "fields": pa.list_(pa.string())}
)
_SHEET_ARROW_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "records": pa.list_(_RECORD_ARROW_TYPE)}
)

_XML_CHUNK_BYTES = 1 << 16
_RECORDS_PER_CHUNK = 1_000
_BATCH_BYTES = 1 << 20
_BATCH_SHEETS = 500

_EXCEL_EPOCH = datetime(1899, 12, 30)
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})[0-9]+")
_FIRST_ROW_RANGE_PATTERN = re.compile(r"([A-Z]{1,3})1:([A-Z]{1,3})[0-9]+")

Cell = str | Decimal
Record = tuple[int, list[str | None]]


def parse_first_sheet(content: Column, time_columns: Collection[str]) -> Column:
    """Parse each workbook's ``header`` and ``records`` as strings, or return null if unreadable.

    Numeric cells are formatted as plain decimals, or as timestamps in ``time_columns``.
    """

    @F.arrow_udf(SHEET_TYPE)
    def read_workbooks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for workbooks in batches:
            yield from read_sheets(workbooks, time_columns)

    return read_workbooks(content)


def read_sheets(
    workbooks: pa.Array, time_columns: Collection[str]
) -> Iterator[pa.Array]:
    """Yield the first sheet of each workbook in small batches, preserving input order.

    Spark sizes input batches by compressed bytes, which is a poor estimate of the parsed size.
    """
    sheets, buffered_bytes = [], 0
    for workbook in workbooks:
        sheets.append(_read_sheet_or_null(workbook.as_py(), time_columns))
        buffered_bytes += sheets[-1].get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(sheets) >= _BATCH_SHEETS:
            yield pa.concat_arrays(sheets)
            sheets, buffered_bytes = [], 0
    if sheets:
        yield pa.concat_arrays(sheets)


def _read_sheet_or_null(
    content: bytes | None, time_columns: Collection[str]
) -> pa.Array:
    """Return a single-element array holding the parsed sheet, or a null if it is unreadable."""
    try:
        sheet = read_sheet(content, time_columns, _to_arrow_array) if content else None
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise different exceptions in each layer, from zip codecs to the XML parser.
        sheet = None
    if sheet is None:
        return pa.nulls(1, _SHEET_ARROW_TYPE)
    header = pa.array([sheet["header"]], pa.list_(pa.string()))
    records = pa.ListArray.from_arrays([0, len(sheet["records"])], sheet["records"])
    return pa.StructArray.from_arrays([header, records], fields=list(_SHEET_ARROW_TYPE))


def _to_arrow_array(records: Iterator[Record]) -> pa.Array:
    """Convert records to an Arrow array in chunks, to limit the Python objects held in memory."""
    chunks = iter(lambda: list(islice(records, _RECORDS_PER_CHUNK)), [])
    return pa.chunked_array(
        [pa.array(chunk, _RECORD_ARROW_TYPE) for chunk in chunks], _RECORD_ARROW_TYPE
    ).combine_chunks()


def read_sheet(
    content: bytes,
    time_columns: Collection[str],
    collect_records: Callable[[Iterator[Record]], Collection] = list,
) -> dict | None:
    """Parse a workbook's first sheet, materialising its records with ``collect_records``.

    The header is row 1, or row 2 if row 1 is a merged title.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows, has_title_row = _read_cells(archive)
    header_row = 2 if has_title_row else 1
    if header_row not in rows:
        return None
    header_cells = pickle.loads(rows[header_row])
    header = [
        _cell_to_text(header_cells.get(index), False)
        for index in range(max(header_cells) + 1)
    ]
    time_flags = list(enumerate(name in time_columns for name in header))

    def pop_record(row_number: int) -> Record:
        cells = pickle.loads(rows.pop(row_number))
        return row_number, [
            _cell_to_text(cells.get(index), is_time) for index, is_time in time_flags
        ]

    records = (
        pop_record(row_number) for row_number in sorted(rows) if row_number > header_row
    )
    return {"header": header, "records": collect_records(records)}


def _read_cells(archive: zipfile.ZipFile) -> tuple[dict[int, bytes], bool]:
    """Return the first sheet's values by row and column, and whether row 1 is a merged title.

    Merged ranges are listed after the last row, so all rows must be buffered. Each row is pickled
    to reduce memory use.
    """
    relations = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    part_paths = {}
    for relation in relations:
        path = posixpath.normpath(
            posixpath.join("/xl", relation.attrib["Target"])
        ).lstrip("/")
        part_paths[relation.attrib["Id"]] = part_paths[
            posixpath.basename(relation.attrib["Type"])
        ] = path
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/*"
    )[0]
    (sheet_rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
    shared_strings = []
    if "sharedStrings" in part_paths:
        shared_strings = list(
            map(
                _parse_string_item,
                _iter_xml_elements(archive, part_paths["sharedStrings"], "*"),
            )
        )

    rows, merged_ranges, row_number = {}, [], 0
    for element in _iter_xml_elements(archive, part_paths[sheet_rel_id], "*/*"):
        if element.tag.endswith("}row"):
            row_number = int(element.get("r", row_number + 1))
            if cells := _parse_row_cells(element, shared_strings):
                rows[row_number] = pickle.dumps(cells)
        elif element.tag.endswith("}mergeCell"):
            if match := _FIRST_ROW_RANGE_PATTERN.fullmatch(element.attrib["ref"]):
                merged_ranges.append(
                    range(_column_number(match[1]), _column_number(match[2]) + 1)
                )
    first_row = pickle.loads(rows[1]) if 1 in rows else ()
    return rows, any(
        all(index in span for index in first_row) for span in merged_ranges
    )


def _iter_xml_elements(
    archive: zipfile.ZipFile, part_path: str, parent_xpath: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of ``parent_xpath`` from an XML part without retaining them."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_path) as part:
        while chunk := part.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_xpath):
                # The last child may be incomplete until the next chunk is parsed.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_xpath}/*")


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, Cell]:
    namespace = row.tag.removesuffix("row")
    cells, column_index = {}, -1
    for cell in row.findall(namespace + "c"):
        address = _CELL_ADDRESS_PATTERN.fullmatch(cell.get("r", ""))
        column_index = _column_number(address[1]) if address else column_index + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            cells[column_index] = "".join(
                map(_parse_string_item, cell.findall(namespace + "is"))
            )
        elif value and cell_type == "s":
            cells[column_index] = shared_strings[int(value)]
        elif value:
            cells[column_index] = Decimal(value) if cell_type == "n" else value
    return cells


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract the text of a string item, which is either plain text or rich text runs."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _parse_string_item(child) for child in item if child.tag.endswith(("}t", "}r"))
    )


def _cell_to_text(cell: Cell | None, is_time: bool) -> str | None:
    if not isinstance(cell, Decimal):
        return cell
    if not is_time:
        return format(cell.normalize(), "f")
    try:
        seconds = int((cell * 86400).to_integral_value(ROUND_HALF_UP))
        return (_EXCEL_EPOCH + timedelta(seconds=seconds)).isoformat(" ")
    except OverflowError:
        return None
