"""Parse .xlsx files into rows of cell strings. This is the only Python code that runs on the executors.

Header detection, type casting and cleaning are left to Spark (see ``sheets``). The module imports
nothing from this package, because it is pickled by value and shipped to the executors with the job.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

ROW_COLUMNS = (
    "ruta string, hoja string, fila bigint, celdas array<string>, error string"
)

_BATCH_ROWS = 8_192
# IDs of the built-in XLSX number formats that represent dates.
_BUILT_IN_DATE_FORMATS = {14, 15, 16, 17, 22}
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    TypeError,
    RuntimeError,
)


def _part(archive: zipfile.ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(name))


def _iter_elements(
    archive: zipfile.ZipFile, name: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of an XML part, so that a large sheet is never fully loaded into memory."""
    suffix = "}" + tag
    with archive.open(name) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _rich_text(element: ElementTree.Element) -> str:
    namespace = element.tag[: element.tag.index("}") + 1]
    runs = (element, *element.findall(namespace + "r"))
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    date_format_ids = set(_BUILT_IN_DATE_FORMATS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", placeholders, re.IGNORECASE):
            date_format_ids.add(int(custom_format.get("numFmtId")))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= 16_384:
        raise ValueError(f"no such column: {letters}")
    return index - 1


class _Workbook:
    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        relationships = _part(self.zip, "xl/_rels/workbook.xml.rels")
        targets_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in relationships
        }
        targets_by_type = {
            rel.get("Type", "").rpartition("/")[2]: targets_by_id[rel.get("Id")]
            for rel in relationships
        }
        existing_parts = {
            rel_type: name
            for rel_type, name in targets_by_type.items()
            if name in self.zip.NameToInfo
        }

        workbook_xml = _part(self.zip, "xl/workbook.xml")
        self.sheets = {
            sheet.get("name", ""): targets_by_id[rel_id]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true")
            for setting in workbook_xml.iterfind("{*}workbookPr")
        )
        self.day_zero = (
            dt.date(1904, 1, 1) if uses_1904_epoch else dt.date(1899, 12, 30)
        )
        self.date_styles = (
            _date_styles(_part(self.zip, existing_parts["styles"]))
            if "styles" in existing_parts
            else set()
        )
        shared_strings = (
            _iter_elements(self.zip, existing_parts["sharedStrings"], "si")
            if "sharedStrings" in existing_parts
            else ()
        )
        self.texts = [_rich_text(item) for item in shared_strings]

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values, starting at the first column, for each stored row of a sheet."""
        row_number = 0
        column_index = functools.cache(_column_index)
        for row in _iter_elements(self.zip, self.sheets[sheet], "row"):
            row_number = int(row.get("r", row_number + 1))
            namespace = row.tag.removesuffix("row")
            cells: list[str | None] = []
            for cell in row.findall(namespace + "c"):
                if address := cell.get("r"):
                    cells += [None] * (
                        column_index(address.rstrip("0123456789")) - len(cells)
                    )
                cells.append(self._text(cell, namespace) or None)
            yield row_number, cells

    def _text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        """Convert a cell to text: dates as ``yyyy-MM-dd``, integers as plain digits, formulas as their cached value."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_rich_text, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v")
        if not value or cell_type in ("str", "e"):
            return value
        if cell_type == "s":
            return self.texts[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return value[:10]
        try:
            number = float(value)
            if cell.get("s") in self.date_styles:
                return (self.day_zero + dt.timedelta(days=number // 1)).isoformat()
        except (ValueError, OverflowError):
            return value
        if value.isdigit():
            return value
        return str(int(number)) if number.is_integer() else repr(number)


def _iter_workbook_rows(
    path: str, content: bytes, sheet_prefix: str
) -> Iterator[tuple]:
    try:
        workbook = _Workbook(content)
        for sheet in workbook.sheets:
            if sheet.upper().startswith(sheet_prefix):
                for row_number, cells in workbook.rows(sheet):
                    yield path, sheet, row_number, cells, None
    except _DAMAGE as error:
        yield path, None, None, None, f"{type(error).__name__}: {error}"


def unzip_rows(
    batches: Iterable[pa.RecordBatch], sheet_prefix: str = ""
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (path, bytes) into batches of ``ROW_COLUMNS``. A corrupt file's output ends with an error row."""
    string_type = pa.string()
    schema = pa.schema(
        {
            "ruta": string_type,
            "hoja": string_type,
            "fila": pa.int64(),
            "celdas": pa.list_(string_type),
            "error": string_type,
        }
    )
    rows = (
        row
        for batch in batches
        for path, content in zip(*batch.columns)
        for row in _iter_workbook_rows(path.as_py(), content.as_py(), sheet_prefix)
    )
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
