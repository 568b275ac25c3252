"""Data quality checks that detect missing, misparsed or misrouted order lines."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.defaults import RUN_DATE
from orderflow.functions.dates import parse_day_first_date
from orderflow.functions.numbers import difference, multiply_exact, safe_divide, total
from orderflow.functions.text import starts_with_any
from orderflow.operators import matrix, product_lines
from orderflow.operators.master_data import select_master_records, get_ship_to_sites
from orderflow.operators.orders import build_po_number
from orderflow.operators.rows import evaluate_once, select_with_computed, union_all
from orderflow.operators.screening import (
    flag_imported,
    get_outstanding_matrix_lines,
    waiting_list_lines,
)
from orderflow.profiles import MATRIX_PROFILE, PROFILES, STANDARD_PREFIXES
from orderflow.sources.ledger import read_imported_orders
from orderflow.sources.tables import read_spread, read_table
from orderflow.storage import materialize


def form_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject counts and rates for each customer form, to help prioritize fixes.

    Returns one row per workbook and sheet, with the number of form rows, rows without items, lines and rejects by
    reason, and the fraction of lines rejected.
    """
    forms = read_spread(spark, data_dir, "list_submissions")
    rows = select_with_computed(
        forms, "workbook", "sheet", has_items=product_lines.has_items()
    )
    lines = select_with_computed(
        product_lines.validate_lines(forms),
        "workbook",
        "sheet",
        "reject_reason",
        is_line=F.lit(True),
    )
    return (
        union_all([rows, lines])
        .groupBy("workbook", "sheet")
        .agg(
            F.count("has_items").alias("form_rows"),
            F.count_if(~F.col("has_items")).alias("rows_without_items"),
            F.count("is_line").alias("line_count"),
            *(
                F.count_if(F.col("reject_reason") == reason).alias(reason)
                for reason in product_lines.REJECT_REASONS
            ),
            safe_divide(F.count("reject_reason"), F.count("is_line")).alias(
                "reject_rate"
            ),
        )
    )


def stated_total_mismatches(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find form rows whose line amounts, at the form's own prices, don't sum to the stated total.

    A ``difference`` above ``tolerance`` indicates a missing or misparsed item. ``unread_lines`` counts the likely
    causes: lines with an unparseable price or quantity. Rows without a stated total are skipped.
    """
    forms = evaluate_once(
        read_spread(spark, data_dir, "list_submissions"),
        stated_total=product_lines.stated_total(),
    )
    amount = multiply_exact("unit_price", "quantity")
    return (
        product_lines.parse_product_fragments(forms.dropna(subset="stated_total"))
        .groupBy("row_id", "submission_id", "stated_total")
        .agg(
            total(amount).alias("parsed_total"),
            difference(F.col("stated_total"), total(amount)).alias("difference"),
            F.count_if(F.col("is_item") & amount.isNull()).alias("unread_lines"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def outlet_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bill-to and ship-to pair on the forms against the customer master before import.

    Returns one row per pair, with its order count. ``status`` is ``unknown_ship_to``, ``broken_site`` if the ship-to
    doesn't resolve to a customer and an address, ``wrong_bill_to`` if it belongs to another account, or ``ok``.
    """
    master = read_table(spark, data_dir, "master_records")
    accounts = get_ship_to_sites(master).selectExpr(
        "site_use_id", "account_id AS master_account_id"
    )
    sites = select_master_records(master, "site_use").join(
        accounts, "site_use_id", "left"
    )
    outlets = (
        product_lines.get_valid_lines(read_spread(spark, data_dir, "list_submissions"))
        .groupBy("bill_to", "ship_to")
        .agg(F.count_distinct("po_no").alias("order_count"))
    )
    status = (
        F.when(F.isnull("site_use_id"), "unknown_ship_to")
        .when(F.isnull("master_account_id"), "broken_site")
        .when(F.col("master_account_id") != F.col("bill_to"), "wrong_bill_to")
        .otherwise("ok")
    )
    return outlets.join(sites, F.col("ship_to") == F.col("site_use_id"), "left").select(
        "bill_to", "ship_to", status.alias("status"), "master_account_id", "order_count"
    )


def prefix_change_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    frozen_prefixes: Sequence[str] = STANDARD_PREFIXES
) -> DataFrame:
    """Report the impact of classifying item codes by ``frozen_prefixes`` on all forms.

    The class is part of the PO number, which is the ledger's only key. Returns one row per reclassified line. Its
    ``effect`` is ``sent_again`` if only the old PO number was imported, ``hidden`` if only the new one was, ``none``
    if both were, or ``moved`` if neither was.
    """
    unaffected_profiles = [
        name
        for name, profile in PROFILES.items()
        if name != MATRIX_PROFILE
        if profile.classify_on == "item_code"
        and set(profile.frozen_prefixes) == set(frozen_prefixes)
    ]
    forms = read_spread(spark, data_dir, "list_submissions").filter(
        ~F.col("profile").isin(unaffected_profiles)
    )
    lines = product_lines.get_valid_lines(forms)
    new_po_no = build_po_number(starts_with_any("item_code", frozen_prefixes))
    reclassified = select_with_computed(
        lines, "row_id", "pos", "profile", "item_code", "po_no", new_po_no=new_po_no
    )
    ledger = read_imported_orders(spark, data_dir)
    flagged = flag_imported(
        reclassified.filter("po_no <> new_po_no"), ledger, "po_no", "old_imported"
    )
    old_imported = F.col("old_imported")
    new_imported = F.col("new_imported")
    effect = (
        F.when(old_imported & new_imported, "none")
        .when(old_imported, "sent_again")
        .when(new_imported, "hidden")
        .otherwise("moved")
    )
    return select_with_computed(
        flag_imported(flagged, ledger, "new_po_no", "new_imported"),
        *reclassified.columns,
        effect=effect,
    )


def overdue_waiting_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    run_date: date = RUN_DATE
) -> DataFrame:
    """Find pending orders past their delivery date. The intake retries them indefinitely, so staff must close them.

    Returns one row per unacknowledged order of either layout with a delivery date before ``run_date``, with the line
    count and amount that the next run would hand off. The date comes from the latest version of the submission that
    has a parseable one.
    """
    ledger = materialize(read_imported_orders(spark, data_dir, log_dirs))
    list_forms, matrix_forms = (
        read_table(spark, data_dir, table)
        for table in ("list_submissions", "matrix_submissions")
    )
    pending_lines = [
        waiting_list_lines(read_spread(spark, data_dir, "list_submissions"), ledger),
        get_outstanding_matrix_lines(
            matrix.get_distinct_cells(matrix_forms), ledger
        ).filter(F.isnull("reject_reason")),
    ]
    order_aggs = F.count("*").alias("line_count"), F.sum("amount").alias("amount")
    orders = union_all(pending_lines).groupBy("submission_id", "po_no").agg(*order_aggs)

    versions = union_all([list_forms, matrix_forms]).withColumn(
        "day", parse_day_first_date(F.col("delivery_date"))
    )
    latest_delivery_day = F.max(F.struct(*product_lines.INGESTION_ORDER, "day"))[
        "day"
    ].alias("delivery_day")
    delivery_days = (
        versions.dropna(subset="day").groupBy("submission_id").agg(latest_delivery_day)
    )
    return select_with_computed(
        orders.join(
            delivery_days.filter(F.col("delivery_day") < run_date), "submission_id"
        ),
        "po_no",
        "delivery_day",
        "line_count",
        "amount",
        days_overdue=F.datediff(F.lit(run_date), "delivery_day"),
    )


def silent_forms(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, min_days: int = 3
) -> DataFrame:
    """Find forms that have been inactive for longer than ever before, which may indicate a broken link or download.

    Returns one row per sheet of either layout that had rows ingested on at least ``min_days`` days up to ``run_date``,
    and whose time since the last active day exceeds every gap between active days.
    """
    forms = union_all(
        read_table(spark, data_dir, table).select(
            "workbook", "sheet", F.to_date("fetched_at").alias("day")
        )
        for table in ("list_submissions", "matrix_submissions")
    )
    # Deduplicate to one row per sheet and day, so window partitions stay small even for the busiest sheet.
    active_days = forms.filter(F.col("day") <= run_date).distinct()
    previous_day = F.lag("day").over(
        Window.partitionBy("workbook", "sheet").orderBy("day")
    )
    return (
        active_days.withColumn("gap_days", F.datediff("day", previous_day))
        .groupBy("workbook", "sheet")
        .agg(
            F.count("*").alias("active_days"),
            F.max("day").alias("last_active_day"),
            F.max("gap_days").alias("longest_gap_days"),
            F.datediff(F.lit(run_date), F.max("day")).alias("silent_days"),
        )
        .filter(
            (F.col("active_days") >= min_days)
            & (F.col("silent_days") > F.col("longest_gap_days"))
        )
    )
