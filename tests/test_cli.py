"""Tests for the command-line interface."""

import os
import subprocess
import sys
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

import orderflow
from orderflow.catalog import jobs
from orderflow.cli import build_parser
from tests.builders import LIST_HEADERS, make_download, item, log, write_files
from tests.results import read_parquet_column


def test_parses_option_types_and_defaults_run_date_to_today():
    argv = [
        "fixed_price_orders",
        "tables",
        "--sheets",
        "A",
        "B ",
        "--agreed-price",
        "1.10",
    ]

    options = build_parser().parse_args(argv)

    assert (options.sheets, options.agreed_price, options.output_dir) == (
        ["A", "B "],
        Decimal("1.10"),
        None,
    )
    assert options.run_date == date.today()
    assert build_parser().parse_args(
        ["learn_item_class", "tables"]
    ).learn_before == date.today().replace(day=1)


def test_lists_all_jobs_and_enforces_required_options():
    parser = build_parser()

    assert all(name in parser.format_help() for name in jobs())
    with pytest.raises(SystemExit):
        parser.parse_args(["item_reach_between", "summaries"])


def test_job_runs_when_executors_cannot_import_package(tmp_path):
    sheets = {"Cafe": [LIST_HEADERS, ["1", "1-2", item("FR1") + item("DR1")]]}
    write_files(tmp_path, make_download("a.xlsx", "2025-03-01", sheets), log("1-F"))
    import_root = str(Path(orderflow.__file__).parents[1])
    driver_script = f"import sys; sys.path.insert(0, {import_root!r}); from orderflow.cli import main; main()"
    cli_args = """
        workbook_order_intake . --workbook-dirs north/forms --log-dirs north/done --output-dir out
        --run-date 2025-03-10 --save-to result --conf spark.master=local[2] --conf spark.sql.shuffle.partitions=2"""

    subprocess.run(
        [sys.executable, "-c", driver_script, *cli_args.split()],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
        timeout=300,
    )

    assert read_parquet_column(tmp_path / "result", "po_no") == ["1-D"]
    assert (
        len(list(tmp_path.glob("out/handoff_workbooks/run_date=2025-03-10/*/*.xlsx")))
        == 1
    )
