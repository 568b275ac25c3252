"""Stream Arrow batches to a single-sheet XLSX file (ECMA-376). Spark has no built-in writer for this format."""

import re
import zipfile
from collections.abc import Iterable, Sequence
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc

from orderflow.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT = "text"
NUMBER = "number"
DATE = "date"
_HEADER = "header"


class SheetColumn(NamedTuple):
    """A column's header, cell type and width in characters. Date values must be Excel serial numbers."""

    name: str
    kind: str
    width: int


_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_RELATIONSHIPS_OPEN_TAG = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""{_RELATIONSHIPS_OPEN_TAG}
<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""{_RELATIONSHIPS_OPEN_TAG}
<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIP_NAMESPACE}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NAMESPACE}">
<fonts count="2"><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>
<fills count="3"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFCCCCCC"/></patternFill></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
<xf numFmtId="0" fontId="1" fillId="2" applyFont="1" applyFill="1"/></cellXfs></styleSheet>""",
}

# The (prefix, suffix) around a cell's value, following its cell reference. Style indexes refer to styles.xml above.
_CELL_MARKUP = {
    TEXT: (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
    NUMBER: ("><v>", "</v></c>"),
    DATE: (' s="1"><v>', "</v></c>"),
    _HEADER: (' s="2" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
}

# Characters that are invalid in XML, and underscores that would be parsed as the start of an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)

# The above plus XML special characters, in Arrow's regex syntax, for a vectorized check of a whole column.
_MAY_NEED_ESCAPE = r"[\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}&<>]|_x"


def write_sheet(
    stream: BinaryIO,
    sheet_name: str,
    columns: Sequence[SheetColumn],
    batches: Iterable[pa.RecordBatch],
    use_zip64: bool,
) -> int:
    """Write a header row and ``batches`` of strings to ``stream``, one batch at a time, and return the data row count.

    Set ``use_zip64`` if the sheet may exceed 2 GB. Older spreadsheet applications can't open ZIP64 files.
    """
    cell_types = [column.kind for column in columns]
    cols_xml = "".join(
        f'<col min="{column_number}" max="{column_number}" width="{column.width}" customWidth="1"/>'
        for column_number, column in enumerate(columns, 1)
    )
    sheet_xml = f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/>'
    workbook_xml = f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}"><sheets>{sheet_xml}</sheets></workbook>'
    row_count = 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, xml in {**_FIXED_PARTS, "xl/workbook.xml": workbook_xml}.items():
            package.writestr(name, _XML_DECLARATION + xml)
        with package.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=use_zip64
        ) as sheet_file:
            sheet_file.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><cols>{cols_xml}</cols><sheetData>'.encode()
            )
            sheet_file.write(_build_header_xml(columns))
            for batch in batches:
                sheet_file.write(
                    _build_rows_xml(batch, cell_types, first_number=row_count + 2)
                )
                row_count += batch.num_rows
            sheet_file.write(b"</sheetData></worksheet>")
    return row_count


def _build_header_xml(columns: Sequence[SheetColumn]) -> bytes:
    prefix, suffix = _CELL_MARKUP[_HEADER]
    cells = (
        f'<c r="{_column_letters(index)}1"{prefix}{_escape(column.name)}{suffix}'
        for index, column in enumerate(columns)
    )
    return f'<row r="1">{"".join(cells)}</row>'.encode()


def _build_rows_xml(
    batch: pa.RecordBatch, cell_types: Sequence[str], first_number: int
) -> bytes:
    """Build the XML for a batch of rows, one column at a time. Cells with null values are omitted."""
    row_numbers = pa.array(
        range(first_number, first_number + batch.num_rows), pa.int64()
    ).cast(pa.string())
    cells = []
    for index, (column, cell_type) in enumerate(
        zip(batch.columns, cell_types, strict=True)
    ):
        values = column.cast(pa.string())
        if (
            cell_type == TEXT
            and pc.any(pc.match_substring_regex(values, _MAY_NEED_ESCAPE)).as_py()
        ):
            values = pa.array(
                [text and _escape(text) for text in values.to_pylist()], pa.string()
            )
        prefix, suffix = _CELL_MARKUP[cell_type]
        tag_start = f'<c r="{_column_letters(index)}'
        cells.append(
            pc.binary_join_element_wise(
                tag_start, row_numbers, f'"{prefix}', values, suffix, ""
            )
        )
    rows = pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', *cells, "</row>", "", null_handling="replace"
    )
    return b"".join(rows.cast(pa.binary()).to_pylist())


def _escape(text: str) -> str:
    return escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    ).replace("\r", "&#13;")


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
