"""XLSX builders covering the export format variants, and a reference reader to test against."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape

from dueboard.layout import EXPORT_COLUMNS, EXPORT_LAYOUT

Grid = Mapping[int, Sequence[object]]

HEADER = [header or name for name, header in EXPORT_LAYOUT]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]
_STYLES_XML = (
    f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>"
    '<numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="22"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
_NULL_VALUE_PATTERN = re.compile(
    r"|#?N/?A|#N/A N/A|-?1\.#(IND|QNAN)|-?(NaN|nan)|<NA>|NULL|None|n/a|null"
)


class RawCellXml(str):
    """Raw XML that follows a cell's reference attribute, such as ``t="e"><v>#REF!</v>``."""


def build_workbook(
    sheets: Mapping[str, Grid], shared: bool = False, from_1904: bool = False
) -> bytes:
    """Build a workbook from ``{sheet: {row number: cells}}``, numbering sheet parts in reverse."""
    shared_strings: dict[str, int] = {}

    def render_cell(value: object) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return (
                f's="{1 + value.day % 2}"><v>{(value - epoch) / timedelta(days=1)}</v>'
            )
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if shared:
            return (
                f't="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'
            )
        return f't="inlineStr"><is>{text}</is>'

    def render_row(row_no: int, values: Sequence[object]) -> str:
        non_null = (
            (letter, value)
            for letter, value in zip(_COLUMN_LETTERS, values)
            if value is not None
        )
        cells = "".join(
            f'<c r="{letter}{row_no}" {render_cell(value)}</c>'
            for letter, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>'

    members = {}
    sheets_xml = ""
    targets = {"styles": "styles.xml", "sharedStrings": "/xl/texts.xml"}
    relationships_xml = "".join(
        _build_relationship_xml(rel_type, rel_type, target)
        for rel_type, target in targets.items()
    )
    for index, (name, grid) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows = "".join(render_row(*numbered_row) for numbered_row in grid.items())
        members[f"xl/{part}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
        relationships_xml += _build_relationship_xml(f"r{index}", "worksheet", part)
    return build_zip(
        {
            "_rels/.rels": _build_relationships_xml(
                _build_relationship_xml("r", "officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": (
                f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
                f"<sheets>{sheets_xml}</sheets></workbook>"
            ),
            "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships_xml),
            "xl/styles.xml": _STYLES_XML,
            "xl/texts.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{text}</si>' for text in shared_strings)}</sst>",
            **members,
        }
    )


def build_export_grid(
    *tickets: dict, header: Sequence[str | None] = tuple(HEADER)
) -> Grid:
    """Build a grid with a title row, a header row and one row per ticket."""
    rows = ([ticket.get(name) for name in EXPORT_COLUMNS] for ticket in tickets)
    return {1: ["Open faults"], 2: header, **dict(enumerate(rows, start=3))}


def build_export_workbook(
    *tickets: dict, header: Sequence[str | None] = tuple(HEADER)
) -> bytes:
    return build_workbook({"Sheet1": build_export_grid(*tickets, header=header)})


def build_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def read_zip_members(content: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def read_grids(content: bytes | None) -> dict[str, dict[int, dict[int, str]]] | None:
    """Return ``{sheet: {row number: {column index: text}}}``, or None if not a workbook."""
    try:
        members = read_zip_members(content or b"")
        trees = {name: minidom.parseString(data) for name, data in members.items()}
        workbook = trees["xl/workbook.xml"]
    except (zipfile.BadZipFile, KeyError):
        return None
    parts = {}
    for rel in trees["xl/_rels/workbook.xml.rels"].getElementsByTagName("Relationship"):
        tree = trees["xl/" + rel.getAttribute("Target").removeprefix("/xl/")]
        parts[rel.getAttribute("Id")] = parts[
            rel.getAttribute("Type").split("/")[-1]
        ] = tree
    shared_strings = (
        parts["sharedStrings"].getElementsByTagName("si")
        if "sharedStrings" in parts
        else []
    )
    (styles,) = parts["styles"].getElementsByTagName("cellXfs")
    format_ids = [style.getAttribute("numFmtId") for style in styles.childNodes]
    from_1904 = b'date1904="1"' in members["xl/workbook.xml"]

    def get_text(node: minidom.Element, tag: str) -> str:
        elements = node.getElementsByTagName(tag)
        return "".join(text.data for element in elements for text in element.childNodes)

    def read_cell(cell: minidom.Element) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type:
            return get_text(
                shared_strings[int(raw_value)] if cell_type == "s" else cell, "t"
            )
        if format_ids[int(cell.getAttribute("s") or 0)] not in ("22", "164"):
            return raw_value
        timestamp = datetime(1899, 12, 30) + timedelta(
            float(raw_value) + 1462 * from_1904, 0.5
        )
        return f"{timestamp:%Y-%m-%d %H:%M:%S}"

    def read_row(row: minidom.Element) -> dict[int, str]:
        cells = {}
        for index, cell in enumerate(row.childNodes):
            letters = re.sub(r"\d", "", cell.getAttribute("r"))
            cells[_COLUMN_LETTERS.index(letters) if letters else index] = read_cell(
                cell
            )
        return {
            index: text
            for index, text in cells.items()
            if not _NULL_VALUE_PATTERN.fullmatch(text)
        }

    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): cells
            for row in parts[sheet.getAttribute("r:id")].getElementsByTagName("row")
            if (cells := read_row(row))
        }
        for sheet in workbook.getElementsByTagName("sheet")
    }


@dataclass
class ReferenceExport:
    """The header and data rows of an export's first sheet, with cells keyed by column index."""

    header: dict[int, str]
    rows: dict[int, dict[int, str]]

    @property
    def is_usable(self) -> bool:
        return max(self.header, default=0) >= _COLUMN_LETTERS.index("V")

    @property
    def tickets(self) -> list[dict]:
        """The data rows mapped to the archive's column names."""
        column_indexes = {name: index for index, name in enumerate(EXPORT_COLUMNS)}
        column_indexes["classification"] = self.place_of("Класификација")
        return [
            {
                "row_no": row_no,
                **{name: cells.get(index) for name, index in column_indexes.items()},
            }
            for row_no, cells in self.rows.items()
        ]

    def place_of(self, header: str) -> int | None:
        return min(
            (index for index, text in self.header.items() if text == header),
            default=None,
        )


def parse_export_reference(content: bytes | None) -> ReferenceExport | None:
    if not (grids := read_grids(content)):
        return None
    grid = next(iter(grids.values()))
    return ReferenceExport(
        grid.get(2, {}), {row_no: cells for row_no, cells in grid.items() if row_no > 2}
    )


def _build_relationship_xml(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'


def _build_relationships_xml(relationships_xml: str) -> str:
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'
