"""Configuration for customer workbooks with a custom layout.

Feeds are configured in the ``feed_descriptions`` table, or in a JSON file keyed by workbook file name.
Every setting is optional::

    {"chain.xlsx": {"profile": "narrow", "sheets": ["Orders"], "headers": {"Order Ref": "Submission ID"}}}

``headers`` maps the customer's headers to the standard ones, and ``frozen_prefixes`` overrides the prefixes of both
layouts. An empty list is treated as unset. A workbook with no config is read as is.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.rows import last_per_key, select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.profiles import DEFAULT_PROFILE
from orderflow.sources.workbooks import SETTING_COLUMN_TYPES
from orderflow.storage import Location


@dataclass(frozen=True)
class FeedConfig:
    """Overrides for a customer workbook that differs from the standard form download."""

    profile: str = DEFAULT_PROFILE
    frozen_prefixes: Sequence[str] = ()
    sheets: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)


def load_feed_configs(
    spark: SparkSession, path: str | None
) -> Mapping[str, FeedConfig]:
    """Load feed configs from a JSON file, keyed by workbook file name. The result is empty if no path is given."""
    raw_configs = json.loads(Location(spark, path).read_text()) if path else {}
    return {name: FeedConfig(**settings) for name, settings in raw_configs.items()}


def with_feed_configs(
    downloads_df: DataFrame, feed_configs: Mapping[str, FeedConfig]
) -> DataFrame:
    """Add the feed settings to each download. The configs are embedded in the query plan as a literal."""
    configs_json = json.dumps(
        {name: asdict(config) for name, config in feed_configs.items()}
    )
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in SETTING_COLUMN_TYPES.items()
    )
    config = F.try_element_at(
        F.from_json(F.lit(configs_json), f"map<string, struct<{fields_ddl}>>"),
        "file_name",
    )
    return downloads_df.withColumns(
        {name: config[name] for name in SETTING_COLUMN_TYPES}
    )


def with_latest_feed_configs(
    downloads_df: DataFrame, configs_df: DataFrame
) -> DataFrame:
    """Join each download to the settings in the latest ``feed_descriptions`` record for its workbook.

    Null and empty entries are ignored. If a header is listed more than once, its first mapping is used.
    """

    def drop_empty_entries(column: str) -> Column:
        return F.filter(column, lambda entry: entry != "")

    pairs = F.filter(
        "headers", lambda pair: (pair["own"] != "") & (pair["standard"] != "")
    )
    deduped_pairs = F.filter(
        pairs,
        lambda pair, index: F.array_position(pairs["own"], pair["own"]) == index + 1,
    )
    settings_df = select_with_computed(
        last_per_key(configs_df, ["file_name"], ["feed_id"]),
        "file_name",
        "profile",
        frozen_prefixes=drop_empty_entries("frozen_prefixes"),
        sheets=drop_empty_entries("sheets"),
        headers=F.map_from_entries(deduped_pairs),
    )
    return skew_join(downloads_df, settings_df, "file_name", "left")
