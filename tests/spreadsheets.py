"""A minimal .xlsx writer, and a naive reference reader for validating the library's reader."""

import datetime as dt
import io
import re
import zipfile
from dataclasses import dataclass
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = dt.date(1899, 12, 30)


@dataclass(frozen=True)
class Formula:
    stored: float


@dataclass(frozen=True)
class RawCell:
    attributes: str
    content: str


def workbook_bytes(
    sheets: dict[str, list[list]], shared_text: bool = False, settings: str = ""
) -> bytes:
    """Serialize ``sheets`` to an .xlsx workbook.

    Style 1 is a built-in date format, style 2 is a custom date format and style 3 is a number format
    containing letters.
    """
    shared_strings: dict[str, int] = {}

    def to_raw_cell(value) -> RawCell:
        match value:
            case RawCell():
                return value
            case Formula(cached_value):
                return RawCell("", f"<f>1+1</f><v>{cached_value}</v>")
            case dt.date():
                return RawCell('s="1"', f"<v>{(value - EXCEL_EPOCH).days}</v>")
            case str() if shared_text:
                return RawCell(
                    't="s"',
                    f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
                )
            case str():
                return RawCell(
                    't="inlineStr"',
                    f'<is><t xml:space="preserve">{escape(value)}</t></is>',
                )
        return RawCell("", f"<v>{value}</v>")

    def render_row(row_number: int, values: list) -> str:
        cells = {
            chr(65 + column): to_raw_cell(value)
            for column, value in enumerate(values)
            if value is not None
        }
        content = "".join(
            f'<c r="{letter}{row_number}" {c.attributes}>{c.content}</c>'
            for letter, c in cells.items()
        )
        return f'<row r="{row_number}">{content}</row>'

    parts, relationships, sheet_entries = {}, [], []
    for position, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - position}.xml"
        body = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/{target}"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
        relationships.append((f"s{position}", "worksheet", target))
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="{position + 1}" r:id="s{position}"/>'
        )
    relationships += [
        ("styles", "styles", "styles.xml"),
        ("texts", "sharedStrings", "sharedStrings.xml"),
    ]
    parts |= {
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{DOCUMENT_RELS_NS}">{settings}'
        f'<sheets>{"".join(sheet_entries)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">'
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in relationships
        )
        + "</Relationships>",
        "xl/styles.xml": f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;USD&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{''.join(f'<si><t>{escape(text)}</t></si>' for text in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_workbook(content: bytes) -> dict[str, dict[int, dict[str, object]]]:
    """Parse a workbook into ``{sheet name: {row number: {column letter: value}}}``.

    Values are dates, Decimals or strings. Return an empty dict if ``content`` is not a workbook.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type or not raw_value:
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else raw_value or get_text(cell, "t")
            )
        return (
            EXCEL_EPOCH + dt.timedelta(int(raw_value))
            if cell.getAttribute("s") == "1"
            else Decimal(raw_value)
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            column, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if parse_cell(cell) != "":
                rows.setdefault(int(row_number), {})[column] = parse_cell(cell)
    return sheets
