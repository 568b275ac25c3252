"""Reconcile handed-off orders with the ERP's staged and booked records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.functions.dates import is_on_day
from orderflow.functions.numbers import QUANTITY_SUM_TYPE, multiply_exact, total
from orderflow.operators.handoffs import sent_orders
from orderflow.operators.master_data import get_organization_items
from orderflow.operators.product_lines import get_latest_valid_lines
from orderflow.operators.rows import select_with_computed, union_all
from orderflow.operators.skew import (
    repartition_for_reuse,
    compute_hot_key_splits,
    prefilter_by_keys,
    salted_join,
    skew_join,
)
from orderflow.operators.spelling import find_closest_codes
from orderflow.operators.staging import (
    get_distinct_document_lines,
    match_staged_documents,
    first_message_text,
    explode_line_entries,
)
from orderflow.sinks.tables import replace_table
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize


def reconcile_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dirs: Sequence[str] = (),
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Match handed-off orders to their staged documents, with each document's first line and first message.

    Orders are read from ``import_batches``, or from the intake batches in ``archive_dirs`` (such as
    ``<output_dir>/list_orders``), and filtered by ``run_date`` if given. Returns one row per order and document whose
    customer PO text contains the order number. An order that never reached staging has one row with null document
    columns. Writes ``reconciliation/<run date or all>``.
    """
    if archive_dirs:
        sent = union_all(
            spark.read.parquet(path).select("po_no", "run_date")
            for path in archive_dirs
        )
        sent = sent.withColumn("run_at", F.col("run_date").cast("timestamp_ntz"))
    else:
        sent = sent_orders(read_table(spark, data_dir, "import_batches"))
    orders = materialize(
        (sent.filter(is_on_day("run_at", run_date)) if run_date else sent)
        .select("po_no")
        .distinct()
    )
    staged = read_table(spark, data_dir, "staged_orders")
    documents = materialize(match_staged_documents(orders, staged))
    messages = read_table(spark, data_dir, "staging_messages")
    if run_date:
        staged = prefilter_by_keys(staged, documents, "doc_ref")
        messages = prefilter_by_keys(messages, documents, "doc_ref")

    nulls_last_key = F.struct(
        F.isnull("line_no"), "line_no", F.isnull("item_code"), "item_code"
    )
    first_lines = (
        explode_line_entries(staged)
        .groupBy("doc_ref")
        .agg(F.min(nulls_last_key).alias("line"))
    )
    first_messages = (
        messages.filter("size(texts) > 0")
        .groupBy("doc_ref")
        .agg(F.min_by(first_message_text(), "transaction_id").alias("message_text"))
    )
    # Find unmatched orders separately: a left join from orders couldn't split a skewed order with many documents.
    unmatched = orders.join(documents.select("po_no").distinct(), "po_no", "left_anti")
    for first_records in (first_lines, first_messages):
        documents = skew_join(documents, first_records, "doc_ref", "left")
    matched = documents.select(
        "po_no", "doc_ref", "line.line_no", "line.item_code", "message_text"
    )
    reconciled = union_all([matched, unmatched])
    return replace_table(
        reconciled,
        f"{resolve_job_dir(spark, output_dir)}/reconciliation/{run_date or 'all'}",
    )


def duplicate_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that reached the ERP as more than one document, with their total booked amount.

    One row per handed-off order, with the sorted ``doc_refs`` that reference it and the number of orders booked from them.
    """
    orders = sent_orders(read_table(spark, data_dir, "import_batches"))
    documents = match_staged_documents(
        orders, read_table(spark, data_dir, "staged_orders")
    )
    order_amounts = (
        read_table(spark, data_dir, "order_lines")
        .groupBy("header_id")
        .agg(
            F.sum(multiply_exact("ordered_quantity", "unit_selling_price")).alias(
                "amount"
            )
        )
    )
    booked = (
        read_table(spark, data_dir, "order_headers")
        .join(order_amounts, "header_id", "left")
        .groupBy("doc_ref")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
    return (
        skew_join(documents, booked, "doc_ref", "left")
        .groupBy("po_no")
        .agg(
            F.sort_array(F.collect_list("doc_ref")).alias("doc_refs"),
            total("orders", "bigint").alias("booked_orders"),
            total("amount").alias("booked_amount"),
        )
        .filter("size(doc_refs) > 1")
    )


def staging_worklist(
    spark: SparkSession, data_dir: str, *, language: str = "en"
) -> DataFrame:
    """Return staged orders that were never booked, with their amount and ERP error messages, for customer service.

    One row per document. Lines staged more than once are deduplicated. ``messages`` lists the distinct messages in
    ``language``, and ``message_count`` counts all messages.
    """
    booked = read_table(spark, data_dir, "order_headers").select("doc_ref").distinct()
    unbooked = materialize(
        skew_join(
            read_table(spark, data_dir, "staged_orders"), booked, "doc_ref", "left_anti"
        )
    )
    documents = unbooked.select("doc_ref").distinct()
    messages = skew_join(
        read_table(spark, data_dir, "staging_messages"),
        documents,
        "doc_ref",
        "left_semi",
    )
    texts = messages.select("doc_ref", F.inline("texts")).filter(
        F.col("lang") == language
    )
    facts = [
        unbooked.select("doc_ref", "created_at"),
        select_with_computed(
            get_distinct_document_lines(unbooked),
            "doc_ref",
            is_line=F.lit(True),
            amount=multiply_exact("quantity", "unit_price"),
        ),
        messages.select("doc_ref", "transaction_id"),
        texts.select("doc_ref", "message_text").distinct(),
    ]
    return (
        union_all(facts)
        .groupBy("doc_ref")
        .agg(
            F.min("created_at").alias("staged_at"),
            F.count("is_line").alias("line_count"),
            total("amount").alias("amount"),
            F.count("transaction_id").alias("message_count"),
            F.sort_array(F.collect_list("message_text")).alias("messages"),
        )
        .dropna(subset="staged_at")
    )


def staged_line_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-level differences between staged documents and the latest version of the customer's form.

    One row per order, document and item. ``difference`` is ``not_staged``, ``not_ordered``, or ``quantity`` for a
    quantity mismatch. Orders that never reached staging are excluded; ``reconcile_orders`` reports those.
    """
    lines = get_latest_valid_lines(
        read_table(spark, data_dir, "list_submissions"), by_submission=False
    )
    form_lines = materialize(
        select_with_computed(
            lines, "po_no", "item_code", form_quantity=F.col("quantity")
        )
    )
    staged = read_table(spark, data_dir, "staged_orders")
    staged_quantities = (
        get_distinct_document_lines(staged, by_document=True)
        .dropna(subset="item_code")
        .groupBy("doc_ref", "item_code")
        .agg(total("quantity", QUANTITY_SUM_TYPE).alias("staged_quantity"))
    )
    order_documents = materialize(match_staged_documents(form_lines, staged))
    difference = (
        F.when(F.isnull("staged_quantity"), "not_staged")
        .when(F.isnull("form_quantity"), "not_ordered")
        .when(F.col("form_quantity") != F.col("staged_quantity"), "quantity")
    )
    # Co-partition both sides by order so that their union can be aggregated without another shuffle.
    hot_key_splits = compute_hot_key_splits(order_documents, ["po_no"])
    sides = [
        salted_join(
            order_documents,
            repartition_for_reuse(form_lines, "po_no", hot_key_splits),
            "po_no",
            spread_by=["doc_ref"],
            how="inner",
        ),
        repartition_for_reuse(
            salted_join(
                order_documents,
                staged_quantities,
                "doc_ref",
                spread_by=["po_no"],
                how="inner",
            ),
            "po_no",
            hot_key_splits,
        ),
    ]
    return (
        union_all(sides)
        .groupBy("po_no", "doc_ref", "item_code")
        .agg(
            F.sum("form_quantity").cast(QUANTITY_SUM_TYPE).alias("form_quantity"),
            F.max("staged_quantity").alias("staged_quantity"),
        )
        .withColumn("difference", difference)
        .dropna(subset="difference")
    )


def booked_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose booked price matches none of the staged prices for their document, item and unit.

    One row per line, with the lowest staged price as ``quoted_price``. ``amount_difference`` is the amount charged
    above that price, and is negative if the booked price is lower.
    """
    item_keys = ["doc_ref", "item_code", "uom"]
    staged = read_table(spark, data_dir, "staged_orders")
    price_ranges = (
        explode_line_entries(staged)
        .groupBy(*item_keys)
        .agg(
            F.min("unit_price").alias("quoted_price"),
            F.max("unit_price").alias("highest_price"),
        )
    )
    lines = read_table(spark, data_dir, "order_lines")
    headers = read_table(spark, data_dir, "order_headers").dropna(subset="doc_ref")
    booked = salted_join(
        lines, headers, "header_id", spread_by=["line_id"], how="inner"
    ).selectExpr(
        "line_id",
        "doc_ref",
        "ordered_quantity",
        "trim(ordered_item) AS item_code",
        "order_uom AS uom",
        "unit_selling_price AS unit_price",
    )
    quoted_lines = skew_join(booked, price_ranges, item_keys)
    mismatch_candidates = materialize(
        quoted_lines.filter("unit_price NOT IN (quoted_price, highest_price)")
    )
    # Only a price between the minimum and maximum can still match a quote, so re-read only those documents.
    within_range = mismatch_candidates.filter(
        "unit_price BETWEEN quoted_price AND highest_price"
    )
    quotes = (
        explode_line_entries(prefilter_by_keys(staged, within_range, "doc_ref"))
        .select(*item_keys, "unit_price")
        .distinct()
    )
    return select_with_computed(
        skew_join(mismatch_candidates, quotes, [*item_keys, "unit_price"], "left_anti"),
        "line_id",
        "doc_ref",
        "item_code",
        "quoted_price",
        booked_price=F.col("unit_price"),
        amount_difference=multiply_exact(
            F.col("unit_price") - F.col("quoted_price"), "ordered_quantity"
        ),
    )


def suggest_item_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    organization_id: int = ORGANIZATION_ID,
    max_distance: int = 2,
) -> DataFrame:
    """Return staged item codes missing from the item master, each with the closest known code, if any.

    One row per unknown code, with the number of documents that contain it. A known code is suggested only if its
    case-insensitive Levenshtein distance is at most ``max_distance``.
    """
    known_codes = get_organization_items(
        read_table(spark, data_dir, "item_master"), organization_id
    ).select("item_code")
    entries = explode_line_entries(read_table(spark, data_dir, "staged_orders")).dropna(
        subset="item_code"
    )
    unknown_codes = materialize(
        entries.join(known_codes, "item_code", "left_anti")
        .groupBy("item_code")
        .agg(F.count_distinct("doc_ref").alias("document_count"))
    )
    return unknown_codes.join(
        find_closest_codes(unknown_codes, known_codes, "item_code", max_distance),
        "item_code",
        "left",
    )
