"""Predict which staged orders are likely to raise an ERP error."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import TRAINING_CUTOFF_DATE, ORGANIZATION_ID
from orderflow.functions.dates import start_of_day_literal
from orderflow.models.scores import area_under_curve, report_scores
from orderflow.operators.master_data import get_items_by_code, select_master_records
from orderflow.operators.matrix import CARTON
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import salted_join, skew_join
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize

# Line-level data quality checks. An indicator is set for a document if any of its lines matches the condition.
_RISK_INDICATORS = {
    "unknown_item": "has_lines AND item_id IS NULL",
    "missing_unit": "has_lines AND uom IS NULL",
    "foreign_unit": f"uom NOT IN (primary_uom, '{CARTON}')",
    "no_quantity": "has_lines AND coalesce(quantity, 0) <= 0",
    "no_price": "has_lines AND coalesce(unit_price, 0) <= 0",
    "unknown_ship_to": "site_use_id IS NULL",
    "no_order_number": "customer_po IS NULL",
    "no_lines": "NOT has_lines",
}

# Smoothing pseudo-count of error-free documents, so that a single error doesn't dominate a new account's error rate.
_ERROR_RATE_PRIOR_WEIGHT = 8


def predict_staging_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_cutoff: date = TRAINING_CUTOFF_DATE,
    organization_id: int = ORGANIZATION_ID,
) -> DataFrame:
    """Score the error risk of documents staged on or after ``training_cutoff``, to prioritize them for review.

    Trains a logistic regression on each document's risk indicators and its account's error rate, using only documents
    and errors from before the cutoff. The model is saved as ``staging_risk_model`` and reloaded for scoring. The ROC
    AUC against the observed errors is written to the ``staging_risk_scores`` table.
    """
    output_dir = resolve_job_dir(spark, output_dir)
    cutoff = start_of_day_literal(training_cutoff)
    messages = read_table(spark, data_dir, "staging_messages")
    first_errors = messages.groupBy("doc_ref").agg(
        F.min("created_at").alias("complained_at")
    )
    label = F.coalesce(F.col("complained_at") < cutoff, F.lit(False)).cast("double")
    labeled = (
        _load_staged_documents(spark, data_dir, organization_id)
        .join(first_errors, "doc_ref", "left")
        .withColumns({"is_past": F.col("staged_at") < cutoff, "label": label})
    )
    documents = materialize(_with_features(materialize(labeled)))

    model_path = f"{output_dir}/staging_risk_model"
    _train(
        documents.filter("is_past").select("evidence", "label")
    ).write().overwrite().save(model_path)
    holdout_df = documents.filter("NOT is_past").withColumn(
        "features", array_to_vector("evidence")
    )
    scored = select_with_computed(
        LogisticRegressionModel.load(model_path).transform(holdout_df),
        "doc_ref",
        complained=F.isnotnull("complained_at"),
        risk=vector_to_array("probability")[1],
    )
    report_scores(
        area_under_curve(scored, "risk", "complained"),
        f"{output_dir}/staging_risk_scores",
    )
    return scored


def _load_staged_documents(
    spark: SparkSession, data_dir: str, organization_id: int
) -> DataFrame:
    """Return one row per document with its account, first staging time and binary risk indicators (``symptoms``)."""
    master = read_table(spark, data_dir, "master_records")
    accounts = select_master_records(master, "account_site", "account_id")
    sites = select_master_records(master, "site_use", "account_site_id").join(
        accounts, "account_site_id", "left"
    )
    items = get_items_by_code(
        read_table(spark, data_dir, "item_master"), organization_id
    )
    staged = read_table(spark, data_dir, "staged_orders")
    outlets = sites.withColumn("ship_to_org_id", sites.site_use_id)
    lines = (
        salted_join(
            staged,
            outlets,
            "ship_to_org_id",
            spread_by=["doc_ref", "created_at"],
            how="left",
        )
        .withColumn("has_lines", F.size("staged_lines") > 0)
        .select("*", F.inline_outer("staged_lines"))
    )
    indicators = F.array(
        *(
            F.expr(f"max(if({condition}, 1D, 0D))")
            for condition in _RISK_INDICATORS.values()
        )
    )
    return (
        skew_join(lines, items, "item_code", "left")
        .groupBy("doc_ref")
        .agg(
            F.min("account_id").alias("account_id"),
            F.min("created_at").alias("staged_at"),
            indicators.alias("symptoms"),
        )
    )


def _with_features(documents: DataFrame) -> DataFrame:
    """Add the feature array ``evidence``: the risk indicators followed by the account's smoothed error rate.

    The rate covers only past documents with no indicator set, so it captures account-level problems such as credit
    issues. It is computed leave-one-out to avoid label leakage, and rounded to limit the number of distinct feature
    combinations.
    """
    clean_flag = (F.col("is_past") & (F.array_max("symptoms") == 0)).cast("int")
    error_flag = clean_flag * F.col("label")
    accounts = documents.groupBy("account_id").agg(
        F.sum(clean_flag).alias("sound"), F.sum(error_flag).alias("refused")
    )
    error_rate = (F.col("refused") - error_flag) / (
        F.col("sound") - clean_flag + _ERROR_RATE_PRIOR_WEIGHT
    )
    features = F.array_append(
        "symptoms", F.round(F.coalesce(error_rate, F.lit(0.0)), 1)
    )
    return skew_join(documents, accounts, "account_id", "left").withColumn(
        "evidence", features
    )


def _train(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on one weighted row per combination of features and label.

    One all-zero example per class is added as a prior, so the model can be fitted even without training data.
    """
    prior = training_df.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(_RISK_INDICATORS) + 1), "id"
    )
    examples = training_df.union(prior).groupBy("evidence", "label").count()
    estimator = LogisticRegression(weightCol="count", regParam=0.001, maxIter=15)
    return estimator.fit(
        materialize(examples).withColumn("features", array_to_vector("evidence"))
    )
