"""Compute and report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.numbers import safe_divide
from orderflow.operators.ordered import OrderedGroups
from orderflow.sinks.tables import replace_table

logger = logging.getLogger(__name__)


def report_scores(scores: DataFrame, path: str) -> None:
    """Write a single row of metrics to a table and log it."""
    logger.info("%s: %s", path, replace_table(scores, path).first().asDict())


def area_under_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC: the probability that a positive example scores above a negative one.

    Ties count as half. The result is null unless both classes are present.
    """
    counts_by_score = df.groupBy(F.lit(0).alias("curve"), score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    cumulative_counts = (
        OrderedGroups.of(counts_by_score, ["curve"], [score_col])
        .with_running("negatives_so_far", F.sum, negatives)
        .rows
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return cumulative_counts.agg(
        safe_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_curve"
        )
    )
