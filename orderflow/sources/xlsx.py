"""Parse cell values from the bytes of an XLSX file (ECMA-376). Spark has no built-in reader for this format."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from orderflow.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    OSError,
    EOFError,
    RuntimeError,
)
_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_XML_CHUNK_BYTES = 16 << 10


class SheetRow(NamedTuple):
    """A sheet row with its non-empty values keyed by column index. Sheet, row and column indexes are zero-based."""

    sheet_pos: int
    sheet: str
    row_no: int
    values: dict[int, str]


class UnreadableWorkbook(Exception):
    """Raised when the content is not a complete, valid XLSX file."""


def read_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield each sheet's header row (row 0), even if blank, followed by its non-empty rows. Sheets are in tab order.

    A corrupt file may raise ``UnreadableWorkbook`` after some rows have already been yielded.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            yield from _Workbook(package).rows()
    except _CORRUPT_FILE_ERRORS as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc


class _Workbook:
    """An open XLSX package, with the shared strings and styles that its cells reference."""

    def __init__(self, package: zipfile.ZipFile) -> None:
        self._package = package
        workbook_part = dict(self._links("").values())["officeDocument"]
        self._root = ElementTree.fromstring(package.read(workbook_part))
        self._parts = self._links(workbook_part)
        parts_by_type = dict(self._parts.values())
        shared_strings = (
            self._children(parts_by_type["sharedStrings"], "{*}sst")
            if "sharedStrings" in parts_by_type
            else ()
        )
        self._strings = [_extract_text(entry) for entry in shared_strings]
        self._date_styles = (
            _date_styles(package.read(parts_by_type["styles"]))
            if "styles" in parts_by_type
            else set()
        )
        uses_1904_epoch = any(
            node.get("date1904") in ("1", "true")
            for node in self._root.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self) -> Iterator[SheetRow]:
        sheet_elements = self._root.findall("{*}sheets/{*}sheet")
        if not sheet_elements:
            raise ValueError("The workbook has no sheets")
        for sheet_pos, sheet_element in enumerate(sheet_elements):
            attributes = {
                name.rpartition("}")[2]: value
                for name, value in sheet_element.attrib.items()
            }
            sheet, (_, part) = (
                _unescape(attributes["name"]),
                self._parts[attributes["id"]],
            )
            for row_no, values in self._header_first(part):
                yield SheetRow(sheet_pos, sheet, row_no, values)

    def _header_first(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield the header row (row 0), then the rest. The sheet is rescanned only if the header is not first."""
        rows = self._filled_rows(part)
        first_row = next(rows, (0, {}))
        yield (
            first_row
            if first_row[0] == 0
            else next((row for row in self._filled_rows(part) if row[0] == 0), (0, {}))
        )
        yield from (row for row in chain([first_row], rows) if row[0] > 0)

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
        directory, name = posixpath.split(part)
        relationships = ElementTree.fromstring(
            self._package.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in relationships
        }

    def _children(self, part: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path`` without loading the part's entire XML into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._package.open(part) as stream:
            while chunk := stream.read(_XML_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    # The last child may continue in the next chunk.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")

    def _filled_rows(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        row_no = -1
        for row in self._children(part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 2)) - 1
            col_no = -1
            values = {}
            for cell in row:
                address = cell.get("r")
                col_no = _column_number(address) if address else col_no + 1
                if not (0 <= row_no < _MAX_ROWS and 0 <= col_no < _MAX_COLUMNS):
                    raise ValueError(f"Cell {address} lies outside the sheet")
                if value := self._value(cell):
                    values[col_no] = value
            if values:
                yield row_no, values

    def _value(self, cell: Element) -> str | None:
        namespace = cell.tag[:-1]
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._moment(raw_value)
        return _unescape(raw_value) if cell_type == "str" else raw_value

    def _moment(self, serial: str) -> str:
        try:
            timestamp = self._day_zero + timedelta(
                seconds=(float(serial) * 86400 + 0.5) // 1
            )
        except (ValueError, OverflowError):
            return serial
        return timestamp.isoformat(" ", "seconds")


def _date_styles(styles_xml: bytes) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    styles = ElementTree.fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _extract_text(entry: Element) -> str:
    """Concatenate a string entry's plain text and rich text runs, excluding phonetic guides."""
    text = ""
    for child in entry:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
