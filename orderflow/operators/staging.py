"""Operators for the ERP staging area, which holds imported orders until they are booked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.containment import join_on_substring
from orderflow.operators.skew import repartition_for_reuse, compute_hot_key_splits


def match_staged_documents(
    orders: DataFrame, staged: DataFrame, *columns: str
) -> DataFrame:
    """Match orders to staged documents, returning distinct ``po_no``, ``doc_ref`` and any extra staged ``columns``.

    The ERP embeds the order number in free text, so this is a substring join rather than an equi-join.
    """
    return join_on_substring(
        orders,
        "po_no",
        staged.select("doc_ref", "customer_po", *columns),
        "customer_po",
    )


def explode_line_entries(staged: DataFrame) -> DataFrame:
    """Explode staged rows into one row per line entry, keeping ``doc_ref``."""
    return staged.select("doc_ref", F.inline("staged_lines"))


def get_distinct_document_lines(
    staged: DataFrame, *, by_document: bool = False
) -> DataFrame:
    """Return each document's lines, deduplicated across repeatedly staged rows.

    With ``by_document``, downstream operations on ``doc_ref`` reuse this shuffle, unless ``doc_ref`` has a hot key.
    """
    entries = explode_line_entries(staged)
    if by_document:
        entries = repartition_for_reuse(
            entries, "doc_ref", compute_hot_key_splits(entries, ["doc_ref"])
        )
    return entries.distinct()


def first_message_text() -> Column:
    """Return a staging message's text in its first listed language."""
    return F.get("texts", 0)["message_text"]
