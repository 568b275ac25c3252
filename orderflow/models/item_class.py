"""Classify items as frozen or dry goods by name."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import TRAINING_CUTOFF_DATE
from orderflow.functions.dates import start_of_day_literal
from orderflow.functions.text import starts_with_any
from orderflow.models.scores import report_scores
from orderflow.operators.product_lines import get_valid_lines
from orderflow.operators.rows import select_with_computed
from orderflow.profiles import STANDARD_PREFIXES
from orderflow.sources.tables import read_spread
from orderflow.storage import resolve_job_dir, materialize

_NUM_HASH_FEATURES = 1 << 15


def learn_item_class(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train a classifier that labels item names frozen (F) or dry (D), for forms that can't rely on code prefixes.

    A logistic regression is trained on the words of item names from lines fetched before ``training_cutoff``, with
    labels derived from the item code. It is saved as ``item_class_model``, then reloaded to classify all later
    lines. Per-class recall is written to the ``item_class_scores`` table.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    code_class = F.when(starts_with_any("item_code", STANDARD_PREFIXES), "F").otherwise(
        "D"
    )
    lines = get_valid_lines(
        read_spread(spark, data_dir, "list_submissions")
    ).withColumn("code_class", code_class)
    is_training = F.col("fetched_at") < start_of_day_literal(training_cutoff)

    _train(lines.filter(is_training)).write().overwrite().save(
        f"{output_dir}/item_class_model"
    )
    holdout = lines.filter(~is_training).select(
        "row_id", "pos", "item_name", "code_class"
    )
    predictions = materialize(
        classify_item_names(holdout, f"{output_dir}/item_class_model")
    )

    is_correct = (F.col("predicted_class") == F.col("code_class")).cast("int")
    recalls = predictions.agg(
        F.avg(F.when(F.col("code_class") == "F", is_correct)).alias("frozen_recall"),
        F.avg(F.when(F.col("code_class") == "D", is_correct)).alias("dry_recall"),
    )
    report_scores(recalls, f"{output_dir}/item_class_scores")
    return predictions


def classify_item_names(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_class`` column by applying a saved model to ``item_name``."""
    predictions = LogisticRegressionModel.load(model_path).transform(_with_features(df))
    return select_with_computed(
        predictions,
        *df.columns,
        predicted_class=F.when(F.col("prediction") == 1, "F").otherwise("D"),
    )


def _train(lines: DataFrame) -> LogisticRegressionModel:
    """Fit on one row per name and class, weighted so that the classes are balanced.

    One empty-name row per class acts as a prior, so the model can be fitted even without training data.
    """
    prior = lines.sparkSession.sql("VALUES ('', 'F'), ('', 'D')")
    name_counts = materialize(
        lines.select("item_name", "code_class")
        .union(prior)
        .groupBy("item_name", "code_class")
        .count()
    )
    class_sizes = dict(name_counts.groupBy("code_class").sum("count").collect())
    is_frozen = F.col("code_class") == "F"
    class_size = F.when(is_frozen, class_sizes["F"]).otherwise(class_sizes["D"])
    examples = name_counts.withColumns(
        {"label": is_frozen.cast("double"), "weight": F.col("count") / class_size}
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, maxIter=15).fit(
        _with_features(examples)
    )


def _with_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.upper(F.lower("item_name")), F.lit(r"(?U)\w+"), 0)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("words", words))
