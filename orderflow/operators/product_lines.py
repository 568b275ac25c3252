"""Transformations for product-list forms, which store all items of an order in one text cell.

A cell contains lines such as ``Green Peas - FR 001 (Amount: 12.50 SGD, Quantity: 2, : CT)`` and usually a total.
Parsing uses only projections and explodes, so it runs in the scan stage without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import parse_day_first_date
from orderflow.functions.numbers import QUANTITY_TYPE, parse_decimal, multiply_exact
from orderflow.functions.text import remove_substrings, split_literal, strip
from orderflow.operators.orders import (
    FROZEN_PREFIXES_COLUMN,
    is_frozen_item,
    order_type,
    parse_outlet_id,
    build_po_number,
)
from orderflow.operators.rows import evaluate_once, first_per_key, last_per_key
from orderflow.operators.skew import KeySieve
from orderflow.profiles import (
    CURRENCY,
    DEFAULT_PROFILE,
    MATRIX_PROFILE,
    PROFILES,
    Profile,
)

# Labels that precede each value in the form's text.
PRICE_LABEL = "Amount: "
QUANTITY_LABEL = "Quantity:"
UNIT_LABEL = ": "
TOTAL_LABEL = "Total:"

REJECT_REASONS = ("bad_outlet", "bad_attributes", "bad_price", "bad_quantity")
INGESTION_ORDER = ("fetched_at", "row_id")


def get_earliest_versions(forms: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each submission."""
    return first_per_key(forms, ["submission_id"], INGESTION_ORDER)


def is_item(piece: Column) -> Column:
    """Return whether a fragment looks like an item: it has a ``(`` after a hyphen, or contains the quantity label."""
    paren_pos = F.position(F.lit("("), piece, F.instr(piece, "-"))
    return (paren_pos > 0) | piece.contains(QUANTITY_LABEL)


def has_items() -> Column:
    """Return whether a form row contains at least one product line."""
    return F.coalesce(F.exists(split_literal("products", ")"), is_item), F.lit(False))


def stated_total() -> Column:
    """Parse the total stated in a form row, returning null if it is missing or unparseable."""
    total_text = remove_substrings(
        F.substring_index("products", TOTAL_LABEL, -1), ",", f" {CURRENCY}"
    )
    return F.when(F.col("products").contains(TOTAL_LABEL), parse_decimal(total_text))


def parse_product_fragments(
    forms: DataFrame, currency: Column | str = CURRENCY
) -> DataFrame:
    """Split ``products`` on ``)`` and parse each fragment into a row, including totals and empty fragments.

    Price, quantity and unit are extracted by position, not by label. The name ends at the first hyphen, so the
    remainder of a hyphenated name ends up in the item code.
    """
    # Splitting on one character is several times faster than on two, and ")" is a safe delimiter: no fragment contains it.
    attributes = F.col("_attributes")
    fragments = (
        forms.select(
            "*", F.posexplode(split_literal("products", ")")).alias("pos", "_piece")
        )
        .withColumns({"is_item": is_item(F.col("_piece")), "piece": strip("_piece")})
        .withColumn("_name_rest", split_literal("piece", "-", 2))
        .withColumn("_code_rest", split_literal(F.get("_name_rest", 1), "(", 2))
        .withColumn(
            "_attributes",
            split_literal(
                F.replace(F.get("_code_rest", 1), F.lit(", "), F.lit(")")), ")"
            ),
        )
        .withColumns(
            {
                "item_name": F.get("_name_rest", 0),
                "raw_code": F.get("_code_rest", 0),
                "attribute_count": F.coalesce(F.array_size(attributes), F.lit(0)),
                "price_text": remove_substrings(
                    F.get(attributes, 0),
                    PRICE_LABEL,
                    F.concat(F.lit(" "), F.lit(currency)),
                ),
                "quantity_text": remove_substrings(
                    F.get(attributes, 1), QUANTITY_LABEL
                ),
                "uom": remove_substrings(F.get(attributes, 2), UNIT_LABEL),
            }
        )
        .drop("products", "_piece", "_name_rest", "_code_rest", "_attributes")
    )
    return fragments.withColumns(
        {
            "unit_price": parse_decimal(F.col("price_text")),
            "quantity": parse_decimal(F.col("quantity_text")),
        }
    )


def parse_lines(forms: DataFrame, currency: Column | str = CURRENCY) -> DataFrame:
    """Parse form rows into one row per item, with its name, code, price, quantity and unit."""
    return parse_product_fragments(forms, currency).filter("is_item").drop("is_item")


def get_item_reject_reason() -> Column:
    """Return the reject reason for a parsed item, or null if it is valid."""
    return (
        F.when(F.col("attribute_count") > 3, "bad_attributes")
        .when(F.isnotnull("price_text") & F.isnull("unit_price"), "bad_price")
        .when(F.isnull("quantity"), "bad_quantity")
    )


def validate_lines(forms: DataFrame, currency: Column | str = CURRENCY) -> DataFrame:
    """Return the parsed lines with both outlet IDs and a ``reject_reason``, which is null for valid lines."""
    forms_with_ids = forms.withColumns(
        {"first_id": parse_outlet_id(0), "second_id": parse_outlet_id(1)}
    )
    is_invalid_outlet = F.isnull("first_id") | F.isnull("second_id")
    reason = F.when(is_invalid_outlet, "bad_outlet").otherwise(get_item_reject_reason())
    return evaluate_once(parse_lines(forms_with_ids, currency), reject_reason=reason)


def order_lines(
    forms: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Validate, price and assign each line to an order using its ``profile``. Rejected lines are included."""

    def per_profile(
        get_setting: Callable[[Profile], Hashable], build_expr: Callable[..., Column]
    ) -> Column:
        return _build_profile_case(profiles, get_setting, build_expr)

    def normalize_code(length: int | None) -> Column:
        return (
            remove_substrings("raw_code", " ")
            if length is None
            else F.substring(strip("raw_code"), 1, length)
        )

    ship_to_first = per_profile(lambda profile: profile.ship_to_first, F.lit)
    agreed_price = per_profile(lambda profile: profile.agreed_price, F.lit).cast(
        QUANTITY_TYPE
    )
    is_frozen = per_profile(
        lambda profile: (profile.classify_on, profile.frozen_prefixes),
        lambda args: is_frozen_item(forms, *args),
    )
    currency = per_profile(lambda profile: profile.currency, F.lit)
    first_id = F.col("first_id")
    second_id = F.col("second_id")
    return (
        validate_lines(
            forms.withColumn(
                "delivery_day", parse_day_first_date(F.col("delivery_date"))
            ),
            currency,
        )
        .withColumns(
            {
                "bill_to": F.when(ship_to_first, second_id).otherwise(first_id),
                "ship_to": F.when(ship_to_first, first_id).otherwise(second_id),
                "item_code": per_profile(
                    lambda profile: profile.code_length, normalize_code
                ),
                "unit_price": F.coalesce(agreed_price, "unit_price"),
            }
        )
        .withColumns(
            {
                "po_no": build_po_number(is_frozen),
                "amount": multiply_exact("unit_price", "quantity"),
            }
        )
        .withColumn(
            "order_type", per_profile(lambda profile: profile.order_types, order_type)
        )
        .drop(
            "first_id",
            "second_id",
            "raw_code",
            "attribute_count",
            "price_text",
            "quantity_text",
            FROZEN_PREFIXES_COLUMN,
        )
    )


def get_valid_lines(
    forms: DataFrame, profiles: Mapping[str, Profile] = PROFILES
) -> DataFrame:
    """Return the order lines that pass validation."""
    return (
        order_lines(forms, profiles)
        .filter(F.isnull("reject_reason"))
        .drop("reject_reason", "piece")
    )


def get_latest_valid_lines(
    forms: DataFrame, *extra_columns: str, by_submission: bool = True
) -> DataFrame:
    """Return the valid lines of each submission's latest row, shuffling only required columns and ``extra_columns``.

    Set ``by_submission`` to False if the output need not be partitioned by submission. Submissions with a single
    row are then parsed without a shuffle.
    """
    pruned_forms = forms.select(
        "submission_id",
        *INGESTION_ORDER,
        "profile",
        "delivery_date",
        "outlet",
        "products",
        *extra_columns,
    )
    if by_submission:
        return get_valid_lines(
            last_per_key(pruned_forms, ["submission_id"], INGESTION_ORDER)
        )
    duplicate_filter = KeySieve.of(
        forms.groupBy("submission_id").count().filter("count > 1"), "submission_id"
    )
    duplicate_forms, unique_forms = duplicate_filter.split(
        pruned_forms, "submission_id"
    )
    return get_valid_lines(
        last_per_key(duplicate_forms, ["submission_id"], INGESTION_ORDER).unionByName(
            unique_forms
        )
    )


def _build_profile_case(
    profiles: Mapping[str, Profile],
    get_setting: Callable[[Profile], Hashable],
    build_expr: Callable[..., Column],
) -> Column:
    """Build a CASE expression on the ``profile`` column, with one branch per distinct setting value.

    Rows with an unknown profile fall back to the default profile.
    """
    default_value = get_setting(profiles[DEFAULT_PROFILE])
    names_by_override = defaultdict(list)
    for name, profile in profiles.items():
        if get_setting(profile) != default_value and name != MATRIX_PROFILE:
            names_by_override[get_setting(profile)].append(name)
    case_expr = build_expr(default_value)
    for value, names in names_by_override.items():
        case_expr = F.when(F.col("profile").isin(names), build_expr(value)).otherwise(
            case_expr
        )
    return case_expr
