"""Small tables of edge cases. All data, including the malformed text and corrupt files, is synthetic."""

import itertools
import random

from tests.builders import (
    CORN_LOOSE_HEADER,
    LIST_HEADERS,
    ErpBuilder,
    at,
    batch,
    make_customer,
    make_download,
    make_form,
    item,
    make_landed_file,
    log,
    make_matrix_form,
    make_message,
    number,
    staged,
    make_stock_item,
)

WIDE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# 02:30 on this day doesn't exist in the test session's time zone because of daylight saving time.
DST_GAP_TIMESTAMP = "2025-03-09 02:30:00"

NUMBERS = [
    "1",
    "0",
    "-2.5",
    "+3",
    ".5",
    "7.",
    " 4 ",
    f"{WIDE}2{NO_BREAK}",
    "1.00005",
    "-1.00005",
    "0.00004",
    "3\n",
    "1e3",
    "1,250.00",
    "two",
    "",
    " ",
    ".",
    "１２",
    "NaN",
    "99999999999999.99995",
    "123456789012345",
    "1234567.8912",
]
DAYS = [
    "12-03-2025",
    "5-3-2025",
    "31-02-2025",
    "2025-03-12",
    "12/03/2025",
    " 1-1-2025",
    "1-1-25",
    "1-1-2025\n",
    "",
    None,
]
OUTLETS = [
    "9003-9001-Cafe",
    "9003-9001",
    f" 9003{NO_BREAK}- 9001 -x",
    "007-9011-Zeros",
    "9001-9003-Swapped",
    "1-9031-",
    "501",
    "abc-9001-X",
    "+5-6-X",
    "5-9223372036854775808-X",
    "5-9223372036854775807",
    "",
    None,
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "list_submissions": _make_list_forms(),
        "matrix_submissions": _make_matrix_forms(),
        "landed_files": _make_landed_files(),
        "import_batches": _make_batches(),
        "staged_orders": _make_staged_orders(),
        "staging_messages": _make_messages(),
        **_make_erp().tables,
    }


def _make_random_strings(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(count)]


def _make_list_forms() -> list[dict]:
    codes = [
        "FR 001",
        "fr006",
        "RMV01",
        "RMVE1",
        "UN01",
        f"{NO_BREAK}CH 1",
        "ZF" + "9 " * 12,
        "XL001",
        "",
    ]
    products = "".join(
        item(code, name=name) for code in codes for name in ("FRIES", "CHIPS", "Peas")
    )
    profiles = [
        "standard",
        "narrow",
        "fixed_price",
        "by_name",
        "legacy",
        "prototype",
        "unheard_of",
    ]
    labels = ["Amount: ", " SGD", "Quantity:", ": "]
    fragments = [
        "-",
        "(",
        ")",
        ", ",
        ",",
        " ",
        WIDE,
        "\n",
        "FR",
        *labels,
        "2",
        "0.5",
        "Total:",
        " - A (3, 4",
    ]
    cells = [
        None,
        "",
        "Total: 1,000.00 SGD",
        item() + "Total: 2.01 SGD",
        item() + "Total: 2.0101",
        *_make_random_strings(fragments, 300),
    ]
    profile_cycle = itertools.cycle(profiles)
    duplicate_times = ["10:00:00", "10:00:00", "10:10:00", "10:20:00.5", "10:29:59.9"]
    return [
        *(
            make_form(f"10{n}", products, profile=profile, sheet_pos=n % 3)
            for n, profile in enumerate(profiles)
        ),
        *(
            make_form(
                f"20{n}", item(quantity=text) + item(price=text) + f"Total: {text}"
            )
            for n, text in enumerate(NUMBERS)
        ),
        *(
            make_form(f"30{n}", delivery_date=day, profile=p)
            for n, day in enumerate(DAYS)
            for p in ("legacy", "prototype")
        ),
        *(
            make_form(f"40{n}", outlet=text, profile=p)
            for n, text in enumerate(OUTLETS)
            for p in ("narrow", "prototype")
        ),
        *(
            make_form(
                f"50{n}",
                text,
                profile=next(profile_cycle),
                workbook="订单 a/b.xlsx",
                sheet="Odd ",
            )
            for n, text in enumerate(cells)
        ),
        *(
            make_form(
                f"60{n}",
                item("FR9"),
                submitted_at=at(f"2025-01-31 {t}"),
                delivery_date=None,
            )
            for n, t in enumerate(duplicate_times)
        ),
        make_form(
            "1001",
            item("FR001", "2") + item("XL001", "3") + item("XL001", "4", uom="EA"),
            fetched_at=at("2025-01-31 23:59:59"),
        ),
        make_form(
            "1001",
            item("FR001", "2", "9.99"),
            fetched_at=at("2025-03-10 00:00"),
            remark=None,
        ),
        make_form(
            "1001",
            item("FR001", "2") + item("FR003") + item("XL001"),
            fetched_at=at("2025-03-10 00:00"),
            remark="",
        ),
        make_form(
            "9",
            item(quantity="1234567.8912", price="7654321.1234") + "Total: 1",
            submitted_at=at(DST_GAP_TIMESTAMP),
        ),
        make_form(
            "10", submitted_at=None, workbook="", fetched_at=at("2024-11-03 01:30")
        ),
    ]


def _make_matrix_forms() -> list[dict]:
    fragments = [
        ">>",
        ">> (",
        "-",
        "/",
        "(",
        ")",
        "$",
        " ",
        WIDE,
        "3.5",
        "EA",
        "CT",
        "FR 1",
        "RMVES",
        "/$9/PKT) ",
    ]
    headers = [
        "Cold >> ($1.00/PKT $9.00/CTN) ZF013 - Bun >> EA",
        "Cold >> (ask/KG) CH012 - Cheese",
        *_make_random_strings(fragments, 300),
    ]
    timestamps = [
        DST_GAP_TIMESTAMP,
        "2025-03-09",
        "2025-3-9",
        "2025-02-30",
        "2025-03-09 24:00:00",
        "2025-03-09T08:30:00",
        None,
    ]
    refetched_at = at("2025-03-20 09:00")
    return [
        *(
            make_matrix_form(f"70{n}", [(header, "2.5")], sheet="Odd")
            for n, header in enumerate(headers)
        ),
        *(
            make_matrix_form(f"71{n}x", [(CORN_LOOSE_HEADER, text)])
            for n, text in enumerate(NUMBERS)
        ),
        *(
            make_matrix_form(f"72{n}x", outlet=outlet)
            for n, outlet in enumerate(OUTLETS)
        ),
        *(
            make_matrix_form(f"73{n}x", submission_date=ts, delivery_date=DAYS[n])
            for n, ts in enumerate(timestamps)
        ),
        make_matrix_form(
            "2001",
            [
                None,
                (None, "3"),
                ("Outlet C", ""),
                ("Outlet Mall Buns", "2"),
                (CORN_LOOSE_HEADER, "1"),
            ],
        ),
        *(make_matrix_form("2002", remark=remark) for remark in (None, None, "")),
        make_matrix_form("2003"),
        make_matrix_form("2003", [(CORN_LOOSE_HEADER, "4.0")], fetched_at=refetched_at),
        make_matrix_form("2004"),
        make_matrix_form("2004", [(CORN_LOOSE_HEADER, "5")], fetched_at=refetched_at),
        make_matrix_form(
            "2005", [(CORN_LOOSE_HEADER, "1"), (CORN_LOOSE_HEADER, "many")]
        ),
        {**make_matrix_form("2006", sheet="Blank"), "cells": []},
    ]


def _make_landed_files() -> list[dict]:
    malformed_lines = f"{MARK}OrderNo :91001-D\r\rOrderNo :\r\nOrderNo: 7-D\n\nOrderNo :{NO_BREAK}8-F\x85x\n"
    repeated_marker_lines = "OrderNo :OrderNo : 5-D\nOrderNo : 3003-D, OrderNo : 3004-D\nOrderNo : 6-DOrderNo : 4-D"
    return [
        log("1001-F", "1001-F", "2005-F", when="2025-02-28 23:59:59"),
        log("100-F", "103-D", "104-F", "104-D", "-F", "A", when="2025-03-01 00:00"),
        log("B", when="2025-03-09 10:00", station="south"),
        log("B", "C", when="2025-03-09 10:00"),
        make_landed_file(
            "done", "garbled.txt", malformed_lines + repeated_marker_lines
        ),
        make_landed_file(
            "done", "latin.txt", b"caf\xe9 OrderNo :\xa0101-F\x85ok\r\n\r\n"
        ),
        make_landed_file("done", "surrogate.txt", b"\xed\xa0\x80 OrderNo : 102-D"),
        make_landed_file("done", "empty.txt", b""),
        make_landed_file("done", "blank.txt", "\n"),
        make_landed_file("done", "shouted.TXT", "OrderNo : 1001-D"),
        make_landed_file("done/old", "moved.txt", "OrderNo : 50%_x 订单"),
        make_landed_file("done2", "elsewhere.txt", "OrderNo : E"),
        make_landed_file(
            "errors",
            "ErrorLogCS09032025.txt",
            f"row 8{WIDE} of T3x failed\r\n \nrow 9 of 5 failed\nROW ９",
        ),
        make_landed_file("errors", "later/ErrorLogCS09032025.txt", b"d\xe9p\xf4t 1"),
        make_landed_file("errors", "ErrorLogCS10032025.txt", b"", station="south"),
        make_landed_file(
            "lookups",
            "a.txt",
            f"\n 1001-F\r\n\r\n1001-D\r1001-f\n{WIDE}3004-D\t\ncafé\né\n1\n1001-F\n.*\nNo : 1\n\n",
        ),
        make_landed_file("lookups", "b.csv", f"{MARK}OrderNo\n{'9' * 300}"),
        make_landed_file("lookups", "c.txt", " \r\n"),
        make_download(
            "a.xlsx",
            "2025-03-01",
            {
                "Cafe": [LIST_HEADERS, ["1", "1-2", item()], ["2", None, item()]],
                "Blank": [],
            },
        ),
        make_download("a.xlsx", "2025-03-02", b"<html>Try again later</html>"),
        make_download("~$a.xlsx", "2025-03-03", b""),
    ]


def _make_batches() -> list[dict]:
    return [
        batch(9, "2025-02-28 23:59:59", "1001-F", "1001-F", "1001-D", None, ""),
        batch(8, DST_GAP_TIMESTAMP, "A", "1001-D"),
        batch(7, "2025-03-09 01:00:00.75", "A", "B", file_present=True),
        batch(6, "2025-03-09 09:00", file_present=True),
        batch(4, "2025-03-09 10:00", "B", "C", file_present=True),
        batch(5, "2025-03-09 10:00", "C", "50%_x", "订单", file_present=True),
        batch(3, "2025-03-10 10:00", "3004-D", "7-D", "E", "1001-f", file_present=True),
        batch(2, "2025-03-10 10:00", "Z", "Z", station="south", file_present=True),
        batch(1, "2025-03-31 23:59:59", "Y", "Y", "y", None, "", station="south"),
    ]


def _make_staged_orders() -> list[dict]:
    duplicate_order = staged(
        "SO1",
        "WEB/1001-F",
        (2, "FR001", "CT", 1, 5),
        (None, "AA", "CT", 1, None),
        (2, None, "CT", 1, 1),
    )
    return [
        duplicate_order,
        duplicate_order,
        staged("SO1", "1001-F", when="2025-02-01 08:00"),
        staged(
            "SO2",
            "91001-F+1001-D+1001-D",
            (1, "XL001", "EA", None, 2),
            (2, "XL001", "EA", 1, 3),
            (3, "xl001", None, 0, 1),
        ),
        staged("SO3", "1001-F/2"),
        staged(
            "SO4",
            "50ab_x 新订单",
            None,
            (1, "XL00é", "CT", "0.3333", "0.3333"),
            ship_to=None,
        ),
        staged("SO5", None, (1, "XL001", "EA", 1, 9)),
        staged("SO6", "", when="2025-02-02 08:00"),
    ]


def _make_messages() -> list[dict]:
    return [
        make_message("SO3", "2025-03-09 01:55"),
        make_message("SO3", "2025-03-09 01:56", ("zh", "未知货品"), "Unknown item"),
        *(
            make_message("SO3", f"2025-03-09 {time}", "Locked")
            for time in ("01:59", "02:08:59.9", "02:18:59.9", "02:18:59.9")
        ),
        make_message(None, "2025-03-09 02:20", "Locked"),
        make_message("SO4", "2025-02-28 23:58", "Locked", "Again"),
        make_message("SO6", "2025-03-01 00:02", "Locked"),
        make_message("SO2", "2025-03-09 03:00", None, "Second"),
        make_message("SO1", "2025-03-09 03:00", ("en", None)),
        make_message("SO1", "2025-03-09 03:01", ""),
    ]


def _make_erp() -> ErpBuilder:
    erp, line = ErpBuilder(), (6, "EA", 2)
    mismatched_customer = make_customer(9031, "  sample" + WIDE + "CAFE ")
    mismatched_customer[3]["party_id"] = 9005
    erp.tables["master_records"] += [
        *make_customer(9011, " ", "1 Quay Road"),
        *make_customer(9021, "ÉCLAIR", " 1  QUAY road"),
        *mismatched_customer,
        *make_customer(9041, "éclair", "")[:5],
        *make_customer(9051, None, ""),
        {"record_id": 8, "kind": "sales_rep", "name": "  "},
    ]
    erp.tables["item_master"] += [
        make_stock_item(2, "XL002", 0, None, 7, brand=" "),
        make_stock_item(3, "XL003"),
        make_stock_item(4, "XL004", 6, organization_id=83),
        make_stock_item(5, "XL001", 32, brand="ACME"),
        make_stock_item(6, "FR001", 10, brand="冷冻 " * 30),
    ]
    erp.invoice(
        "1",
        line,
        line,
        (12, "EA", 2),
        (3, "CT", 20),
        (1, None, None),
        (0, "EA", 2),
        (None, "EA", 2),
        doc_ref="SO2",
    )
    erp.invoice(
        "2",
        ("1234567.8912", "CT", "7654321.1233"),
        ("-0.0001", "EA", "0.0001"),
        item_id=2,
        doc_ref="SO2",
    )
    erp.invoice(
        "3",
        line,
        (-6, "EA", 2),
        when="2025-01-31 23:59:59",
        posted="2025-03-02",
        salesrep_id=8,
    )
    erp.invoice(
        "4",
        line,
        when="2025-02-01",
        ship_to_site_use_id=9011,
        invoiced_quantity=number(4),
    )
    erp.invoice(
        "4",
        line,
        when="2025-03-31 23:59:59",
        posted="2025-04-02",
        ship_to_site_use_id=9011,
    )
    erp.invoice(
        "5",
        *[(1, "KG", 1)] * 10,
        *[(2, "KG", 1)] * 8,
        (9, "KG", 1),
        (10, "KG", 1),
        when="2025-04-01",
    )
    edge_cases = {
        "item_id": [3, 4, 5, 6, None],
        "order_number_ref": [" 0077 ", "77.0", "+77", "\t77", "78", "9" * 20, None],
        "ship_to_site_use_id": [9021, 9031, 9041, None],
        "salesrep_id": [9001, None],
        "description": ["100% free", "", None],
        "order_line_ref": [-1, None],
        "ordered_item": [" ", None],
        "ship_to_org_id": [None],
    }
    for column, values in edge_cases.items():
        for value in values:
            erp.invoice("6", (1, "EA", 2), **{column: value})
    erp.invoice("7", line)
    erp.tables["invoices"].pop()
    erp.invoice("8", line)
    erp.tables["order_headers"].pop()
    return erp
