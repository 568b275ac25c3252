"""Builders for small input rows and files. All names, orders and log lines are synthetic."""

import io
import itertools
import os
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.sources.tables import SCHEMAS

LIST_HEADERS = ["Submission ID", "Outlet 地址", "My Products: Products"]
CORN_LOOSE_HEADER = "Cold >> ($3.50/$40.00/PKT) FR 010 - Corn >> EA"

_ids = itertools.count(1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def item(code="DR002", quantity="1", price="2.00", name="Flour", uom="CT") -> str:
    return f"{name} - {code} (Amount: {price} SGD, Quantity: {quantity}, : {uom})\n"


def make_form(submission_id="1001", products=item(), **overrides) -> dict:
    return {
        "row_id": next(_ids),
        "workbook": "forms.xlsx",
        "profile": "standard",
        "sheet": "Cafe",
        "sheet_pos": 0,
        "fetched_at": at("2025-03-09 09:00"),
        "submission_id": submission_id,
        "submitted_at": at("2025-03-09 08:30"),
        "delivery_date": "12-03-2025",
        "outlet": "501-9001-Sample Cafe #01-02",
        "products": products,
        "remark": "Back door",
        **overrides,
    }


def make_matrix_form(
    submission_id="2001",
    cells=((CORN_LOOSE_HEADER, "4"),),
    outlet="502-9002-Sample Deli",
    **overrides,
) -> dict:
    return {
        "submission_id": submission_id,
        "workbook": "matrix.xlsx",
        "sheet": "Deli",
        "fetched_at": at("2025-03-09 09:00"),
        "submission_date": "2025-03-09 08:30:00",
        "access_code": "T1",
        "delivery_date": "12-03-2025",
        "remark": "Ring twice",
        "cells": [("Outlet A", None), ("Outlet B", outlet), *cells],
        **overrides,
    }


def make_landed_file(
    folder: str,
    name: str,
    content: str | bytes,
    when="2025-03-09 10:00",
    station="north",
) -> dict:
    return {
        "file_path": f"{station}/{folder}/{name}",
        "station": station,
        "folder": folder,
        "file_name": name.rpartition("/")[2],
        "modified_at": at(when),
        "content": content.encode() if isinstance(content, str) else content,
    }


def log(*orders: str, when="2025-03-09 10:00", station="north") -> dict:
    text = "".join(f"Imported OrderNo : {order}\n" for order in orders)
    return make_landed_file("done", f"import{next(_ids)}.txt", text, when, station)


def make_download(name: str, when: str, sheets: dict[str, list[list]] | bytes) -> dict:
    return make_landed_file(
        "forms",
        f"{next(_ids):06d}/{name}",
        sheets if isinstance(sheets, bytes) else workbook(sheets),
        when,
    )


def batch(
    batch_id: int, when: str, *po_nos, station="north", file_present=False
) -> dict:
    return {
        "batch_id": batch_id,
        "station": station,
        "run_at": at(when),
        "file_present": file_present,
        "row_count": len(po_nos),
        "po_nos": list(po_nos),
    }


def staged(
    doc_ref: str,
    customer_po: str | None,
    *lines: tuple | None,
    when="2025-03-09 11:00",
    ship_to=9001,
) -> dict:
    entries = [line and (*line[:3], *map(number, line[3:])) for line in lines]
    return {
        "doc_ref": doc_ref,
        "customer_po": customer_po,
        "ship_to_org_id": ship_to,
        "created_at": at(when),
        "staged_lines": entries,
    }


def make_message(doc_ref: str | None, when: str, *texts: str | tuple | None) -> dict:
    entries = [("en", text) if isinstance(text, str) else text for text in texts]
    return {
        "transaction_id": next(_ids),
        "doc_ref": doc_ref,
        "created_at": at(when),
        "texts": entries,
    }


def number(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_customer(
    site_use_id: int, name: str | None = "Sample Cafe", address: str | None = None
) -> list[dict]:
    """Build the six master records for one ship-to site, with consecutive IDs starting at ``site_use_id``."""
    account_site_id, account_id, party_site_id, party_id, location_id = range(
        site_use_id + 1, site_use_id + 6
    )
    return [
        {
            "record_id": site_use_id,
            "kind": "site_use",
            "account_site_id": account_site_id,
        },
        {
            "record_id": account_site_id,
            "kind": "account_site",
            "account_id": account_id,
            "party_site_id": party_site_id,
        },
        {
            "record_id": account_id,
            "kind": "account",
            "party_id": party_id,
            "customer_class": "CAFE",
        },
        {
            "record_id": party_site_id,
            "kind": "party_site",
            "party_id": party_id,
            "location_id": location_id,
        },
        {"record_id": party_id, "kind": "party", "name": name},
        {
            "record_id": location_id,
            "kind": "location",
            "postal_code": "100",
            "address1": address,
        },
    ]


def make_stock_item(
    item_id: int, code: str, *rates, brand: str | None = "Acme", organization_id=82
) -> dict:
    return {
        "item_id": item_id,
        "organization_id": organization_id,
        "item_code": code,
        "description": " Bean Paste ",
        "brand": brand,
        "primary_uom": "EA",
        "conversion_rates": [number(rate) for rate in rates],
    }


class ErpBuilder:
    """Builder for ERP tables, seeded with one customer, one sales rep and item 1. Tests add the invoices."""

    def __init__(self) -> None:
        self.tables = {
            "order_headers": [],
            "order_lines": [],
            "invoices": [],
            "invoice_lines": [],
            "master_records": [
                *make_customer(9001),
                {"record_id": 7, "kind": "sales_rep", "name": " Sam "},
            ],
            "item_master": [make_stock_item(1, "XL001", 12)],
        }

    def invoice(
        self,
        invoice_number: str,
        *lines: tuple,
        when="2025-03-10",
        posted=None,
        **overrides,
    ) -> None:
        """Add an order and its invoice from (quantity, unit, price) lines.

        ``overrides`` apply to every table with that column.
        """
        header_id, invoice_id = next(_ids), next(_ids)

        def add_row(table: str, **row) -> None:
            self.tables[table].append(
                {name: overrides.get(name, value) for name, value in row.items()}
            )

        add_row(
            "order_headers",
            header_id=header_id,
            order_number=77,
            salesrep_id=7,
            doc_ref=None,
            ordered_at=at(when),
        )
        add_row(
            "invoices",
            invoice_id=invoice_id,
            invoice_number=invoice_number,
            invoice_date=at(when),
            order_number_ref="77",
            ship_to_site_use_id=9001,
        )
        for quantity, uom, price in lines:
            line_id = next(_ids)
            add_row(
                "order_lines",
                line_id=line_id,
                header_id=header_id,
                ship_to_org_id=9001,
                ordered_item=" XL001",
                order_uom=uom,
                ordered_quantity=number(quantity),
                invoiced_quantity=number(quantity),
                unit_selling_price=number(price),
            )
            add_row(
                "invoice_lines",
                invoice_line_id=next(_ids),
                invoice_id=invoice_id,
                order_line_ref=line_id,
                item_id=1,
                description="Bean Paste",
                creation_date=at(posted or when),
            )


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build an XLSX file whose sheets contain the given rows as inline strings."""

    def render_cell(value: str | None) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return make_xlsx_package(
        {
            name: "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in rows
            )
            for name, rows in sheets.items()
        }
    )


def make_xlsx_package(
    sheets: dict[str, str | None], strings="", styles="", settings=""
) -> bytes:
    """Build an XLSX file from raw XML. A sheet given as None is listed in the workbook but missing from the archive."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'

    sheet_paths = [
        f"xl/worksheets/tab{len(sheets) - n}.xml" for n in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", f"/{path}") for path in sheet_paths),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    }
    for path, rows in zip(sheet_paths, sheets.values()):
        if rows is not None:
            parts[path] = (
                f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
            )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, ())),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_landing_file(folder: Path, table: str, *rows: dict) -> str:
    """Write the rows to a new Parquet file in a landing folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / f"{next(_ids)}.parquet")
    return str(folder)


def write_files(folder: Path, *files: dict) -> None:
    """Write ``landed_files`` rows to disk as files, using their paths and modification times."""
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
