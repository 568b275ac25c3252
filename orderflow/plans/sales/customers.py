"""Customer master data for the sales reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import normalize_whitespace
from orderflow.operators.components import find_connected_components
from orderflow.operators.master_data import select_master_records, get_ship_to_sites
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.sources.tables import read_table


def customer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the six customer tables into one row per ship-to, with its account, customer and address.

    A ship-to is dropped if any join has no match, or if its account and site reference different parties.
    """
    return get_ship_to_sites(read_table(spark, data_dir, "master_records"))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records so that their sales can be reported together.

    Customers match if they share a name or an address, ignoring case and whitespace differences. Matching is
    transitive. Returns one row per party, with its group's minimum party ID and size.
    """
    master = read_table(spark, data_dir, "master_records")
    parties = select_master_records(master, "party", "name")
    addresses = (
        select_master_records(master, "party_site", "party_id", "location_id")
        .join(
            select_master_records(master, "location", "postal_code", "address1"),
            "location_id",
        )
        .join(parties, "party_id", "left_semi")
    )
    match_keys = _build_match_keys(parties, "name").unionByName(
        _build_match_keys(addresses, "postal_code", "address1")
    )
    components = find_connected_components(
        match_keys, member="party_id", key="trait", group="group_id"
    )
    components_with_size = skew_join(
        components, components.groupBy("group_id").count(), "group_id"
    )
    return select_with_computed(
        parties.join(components_with_size, "party_id", "left"),
        "party_id",
        group_id=F.coalesce("group_id", "party_id"),
        group_size=F.coalesce("count", F.lit(1)),
    )


def _build_match_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Concatenate the normalised ``columns`` into a ``trait`` match key, dropping rows where any is blank."""
    normalised = select_with_computed(
        df, "party_id", **{name: _normalise(name) for name in columns}
    )
    return select_with_computed(
        normalised.dropna(), "party_id", trait=F.concat_ws("\n", *columns)
    )


def _normalise(column: str) -> Column:
    return F.nullif(normalize_whitespace(F.lower(column)), F.lit(""))
