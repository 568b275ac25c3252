"""Parsing and classification rules for each family of order forms."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import SparkSession

from orderflow.storage import Location

# Prefixes that identify frozen and chilled goods for each form family. All other goods are dry.
CORE_PREFIXES = ("FR", "ZF", "FSI")
NARROW_PREFIXES = ("FR", "ZF", "FSI", "ZKF", "CH", "RMFR", "FF", "RMVE")
STANDARD_PREFIXES = ("FR", "ZF", "FSI", "ZKF", "CH", "RMFR", "FF", "RMVE", "RMV")
FIXED_PRICE_PREFIXES = (
    "FR",
    "ZF",
    "FSI",
    "ZKF",
    "CH",
    "RMFR",
    "FF",
    "RMVE",
    "RMV",
    "UN",
    "JOFRBT",
)
MATRIX_PREFIXES = ("FR", "FSI", "ZF", "RMFR", "RMVES")

# Unit price for fixed-price customers, regardless of item or unit of measure.
AGREED_PRICE = Decimal("154.80")

# The currency label that follows prices on product lists, and the ERP order types for frozen and dry orders.
CURRENCY = "SGD"
ORDER_TYPES = (1019, 1016)

DEFAULT_PROFILE = "standard"

# Profile for all matrix forms, which use only its prefixes and order types. It never applies to product lists.
MATRIX_PROFILE = "matrix"


@dataclass(frozen=True)
class Profile:
    """Rules for converting the lines of one family of product-list forms into order lines.

    Attributes:
        frozen_prefixes: A line is frozen if its ``classify_on`` column starts with one of these (case-sensitive).
        classify_on: The column to classify on, either ``item_code`` or ``item_name``.
        code_length: If set, codes are trimmed and truncated to this length instead of having their spaces removed.
        agreed_price: If set, overrides every price on the form.
        ship_to_first: Whether the outlet field lists the ship-to before the bill-to.
        currency: The currency label that follows a price.
        order_types: The ERP order types for frozen and dry orders, respectively.
    """

    frozen_prefixes: tuple[str, ...]
    classify_on: str = "item_code"
    code_length: int | None = None
    agreed_price: Decimal | None = None
    ship_to_first: bool = False
    currency: str = CURRENCY
    order_types: tuple[int, int] = ORDER_TYPES

    def __post_init__(self) -> None:
        if self.classify_on not in ("item_code", "item_name"):
            raise ValueError(
                f"classify_on must be item_code or item_name, not {self.classify_on!r}"
            )
        if len(self.order_types) != 2:
            raise ValueError(
                f"order_types must be the frozen type and the dry type, not {self.order_types!r}"
            )


PROFILES: Mapping[str, Profile] = {
    "standard": Profile(STANDARD_PREFIXES),
    "narrow": Profile(NARROW_PREFIXES),
    "fixed_price": Profile(FIXED_PRICE_PREFIXES, agreed_price=AGREED_PRICE),
    "by_name": Profile(STANDARD_PREFIXES, classify_on="item_name"),
    "legacy": Profile(CORE_PREFIXES, classify_on="item_name", code_length=20),
    "prototype": Profile(CORE_PREFIXES, classify_on="item_name", ship_to_first=True),
    MATRIX_PROFILE: Profile(MATRIX_PREFIXES),
}


def load_profiles(
    spark: SparkSession, path: str | None, required: Iterable[str] = ()
) -> Mapping[str, Profile]:
    """Return the built-in profiles, extended or overridden by a JSON file of ``name: {attribute: value}``.

    Raises ``ValueError`` for an unknown ``required`` name, since a typo would otherwise silently use the default rules.
    """
    profiles = dict(PROFILES)
    profile_configs = (
        json.loads(Location(spark, path).read_text(), parse_float=Decimal)
        if path
        else {}
    )
    for name, config in profile_configs.items():
        tuple_fields = {
            attribute: tuple(value)
            for attribute, value in config.items()
            if isinstance(value, list)
        }
        profiles[name] = Profile(**{**config, **tuple_fields})
    known = profiles.keys() - {MATRIX_PROFILE}
    if unknown := sorted(set(required) - known):
        raise ValueError(
            f"Unknown profiles {unknown}. The known ones are {sorted(known)}."
        )
    return profiles


def override_profiles(
    profiles: Mapping[str, Profile],
    list_prefixes: Sequence[str] = (),
    matrix_prefixes: Sequence[str] = (),
    currency: str | None = None,
    order_types: Sequence[int] = (),
) -> Mapping[str, Profile]:
    """Return a copy of the profiles with any non-empty overrides applied."""

    def apply_overrides(profile: Profile, prefixes: Sequence[str]) -> Profile:
        overrides = {
            "frozen_prefixes": tuple(prefixes),
            "currency": currency,
            "order_types": tuple(order_types),
        }
        return replace(
            profile,
            **{attribute: value for attribute, value in overrides.items() if value},
        )

    return {
        name: apply_overrides(
            profile, matrix_prefixes if name == MATRIX_PROFILE else list_prefixes
        )
        for name, profile in profiles.items()
    }
