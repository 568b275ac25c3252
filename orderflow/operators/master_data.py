"""Master data lookups for customers, sales reps and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import first_per_key
from orderflow.operators.skew import is_broadcast


def select_master_records(master: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Filter master records by ``kind`` and select ``record_id`` as ``<kind>_id`` plus the given SQL expressions."""
    return master.filter(F.col("kind") == kind).selectExpr(
        f"record_id AS {kind}_id", *columns
    )


def get_ship_to_sites(master: DataFrame, *, may_broadcast: bool = True) -> DataFrame:
    """Return one row per ship-to site that resolves to an account, a party and a location.

    The account and the site must belong to the same party. Sort-merge joins are forced unless ``may_broadcast`` is set
    and the whole table is small. Otherwise Spark would estimate each record kind's size from a few compressed columns
    and collect them all on the driver for broadcast.
    """
    use_broadcast = may_broadcast and is_broadcast(master)

    def select_for_join(kind: str, *columns: str) -> DataFrame:
        records = select_master_records(master, kind, *columns)
        return records if use_broadcast else records.hint("merge")

    return (
        select_master_records(master, "site_use", "account_site_id")
        .join(
            select_for_join("account_site", "account_id", "party_site_id"),
            "account_site_id",
        )
        .join(select_for_join("party_site", "party_id", "location_id"), "party_site_id")
        .join(select_for_join("location", "postal_code", "address1"), "location_id")
        .join(
            select_for_join(
                "account", "party_id", "customer_class", "attribute1", "attribute2"
            ),
            ["account_id", "party_id"],
        )
        .join(select_for_join("party", "name AS party_name", "category"), "party_id")
        .select(
            "site_use_id",
            "account_id",
            "party_id",
            "party_name",
            "category",
            "customer_class",
            "attribute1",
            "attribute2",
            "postal_code",
            "address1",
        )
    )


def get_sales_reps(master: DataFrame) -> DataFrame:
    """Return each ``salesrep_id`` with its untrimmed name as ``sales_rep``."""
    return select_master_records(master, "sales_rep", "name").toDF(
        "salesrep_id", "sales_rep"
    )


def get_organization_items(item_master: DataFrame, organization_id: int) -> DataFrame:
    """Return the items of one inventory organization, one row per ``item_id``."""
    return item_master.filter(F.col("organization_id") == organization_id).drop(
        "organization_id"
    )


def get_items_by_code(item_master: DataFrame, organization_id: int) -> DataFrame:
    """Deduplicate the organization's items by ``item_code``, keeping the lowest ``item_id``."""
    return first_per_key(
        get_organization_items(item_master, organization_id), ["item_code"], ["item_id"]
    )


def get_carton_sizes(item_master: DataFrame, organization_id: int) -> DataFrame:
    """Return each ``item_code`` with its ``primary_uom`` and the number of units ``per_carton`` (null if unknown)."""
    first_rate = F.get("conversion_rates", 0)
    per_carton = F.when(first_rate > 0, first_rate).alias("per_carton")
    return get_items_by_code(item_master, organization_id).select(
        "item_code", "primary_uom", per_carton
    )
