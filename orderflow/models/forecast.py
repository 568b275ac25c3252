"""Weekly demand forecasts for purchasing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import FIRST_FORECAST_WEEK
from orderflow.functions.dates import start_of_day_literal
from orderflow.models.scores import report_scores
from orderflow.operators.demand import get_dated_purchases
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize

_ITEM_KEYS = ("item_code", "order_uom")

# A new item's history is padded to this many weeks so that a single order isn't mistaken for recurring demand.
_MIN_HISTORY_WEEKS = 3


def forecast_item_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each item's ordered quantity for ``weeks`` weeks from Monday ``first_week``, using only earlier orders.

    The forecast is the median weekly demand since the item's first order, counting weeks without orders as 0. The
    median minimises absolute error and is robust to data entry errors and holiday peaks. The ``forecast_scores``
    table compares its error over the forecast horizon with a naive baseline that repeats the last week.
    """
    if first_week.weekday():
        raise ValueError(
            f"Weeks start on Monday, but {first_week} is a {first_week:%A}"
        )
    horizon = [first_week + timedelta(weeks=offset) for offset in range(weeks)]
    lines = get_dated_purchases(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "order_headers"),
    )
    weekly_demand = (
        lines.filter(
            F.isnotnull("order_uom")
            & (
                F.col("ordered_at")
                < start_of_day_literal(first_week + timedelta(weeks=weeks))
            )
        )
        .groupBy(*_ITEM_KEYS, F.trunc(F.to_date("ordered_at"), "week").alias("week"))
        .agg(F.sum("ordered_quantity").cast("double").alias("demand"))
    )
    series = weekly_demand.groupBy(*_ITEM_KEYS).agg(
        F.min("week").alias("since"),
        F.map_from_entries(F.collect_list(F.struct("week", "demand"))).alias("demand"),
    )
    forecast = materialize(
        series.filter(F.col("since") < first_week)
        .withColumn("forecast_qty", _median_weekly_demand(first_week))
        .withColumn("week_start", F.explode(F.lit(horizon)))
        .withColumn("actual_qty", _get_week_demand(F.col("week_start")))
        .withColumn(
            "baseline_qty", _get_week_demand(F.lit(first_week - timedelta(weeks=1)))
        )
        .drop("since", "demand")
    )
    errors = forecast.selectExpr(
        "sum(abs(forecast_qty - actual_qty)) AS forecast_error",
        "sum(abs(baseline_qty - actual_qty)) AS baseline_error",
    )
    report_scores(errors, f"{resolve_job_dir(spark, output_dir)}/forecast_scores")
    return forecast.select(*_ITEM_KEYS, "week_start", "forecast_qty")


def _get_week_demand(week: Column) -> Column:
    return F.coalesce(F.try_element_at("demand", week), F.lit(0.0))


def _median_weekly_demand(first_week: date) -> Column:
    """Return the lower median of past weekly demand. Weeks without orders are implicit zeros past the array's end."""
    history_weeks = (F.datediff(F.lit(first_week), "since") / 7).cast("int")
    week_count = F.greatest(history_weeks, F.lit(_MIN_HISTORY_WEEKS))
    past_demand = F.map_values(
        F.map_filter("demand", lambda week, _: week < first_week)
    )
    return F.coalesce(
        F.get(F.sort_array(past_demand, asc=False), (week_count / 2).cast("int")),
        F.lit(0.0),
    )
