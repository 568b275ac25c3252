"""Item recommendations for each outlet's order form.

Outlets are clustered by purchase history and recommended the most popular items in their cluster. This avoids a cross
join of outlets and items: if an outlet has bought n items, its top five new items are within a ranking's first n + 5.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.defaults import TRAINING_CUTOFF_DATE
from orderflow.functions.dates import start_of_day_literal
from orderflow.models.scores import report_scores
from orderflow.operators.demand import get_dated_purchases
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.rows import select_with_computed
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize

_OUTLET_KEY = "ship_to_org_id"
_NUM_HASH_FEATURES = 1 << 13
_MIN_WEIGHT = 0.01
_GLOBAL_GROUP_ID = -1


def recommend_form_items(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_cutoff: date = TRAINING_CUTOFF_DATE,
    top_n: int = 5,
    num_clusters: int = 16,
    seed: int = 1,
) -> DataFrame:
    """Recommend items that each outlet hasn't ordered yet, training only on orders before ``training_cutoff``.

    The ``suggestion_scores`` table records how many recommendations were later ordered, for both the model and a
    global popularity baseline.
    """
    lines = get_dated_purchases(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "order_headers"),
    )
    first_orders = materialize(
        lines.dropna(subset=_OUTLET_KEY)
        .groupBy(_OUTLET_KEY, "item_code")
        .agg(
            (F.min("ordered_at") < start_of_day_literal(training_cutoff)).alias(
                "is_known"
            )
        )
    )
    past_purchases = first_orders.filter("is_known").drop("is_known")
    outlets = materialize(_cluster_outlets(past_purchases, num_clusters, seed))
    candidates = (
        outlets.withColumn(
            "peers", F.explode(F.array("peers", F.lit(_GLOBAL_GROUP_ID)))
        )
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.col("item_count") + top_n))
        )
        .join(_rank_items_by_popularity(past_purchases, outlets), ["peers", "rank"])
        .join(first_orders, [_OUTLET_KEY, "item_code"], "left")
        .filter("is_known IS NOT TRUE")
    )
    # The global ranking is both the baseline and the fallback when a cluster has too few new items.
    top_candidates = materialize(
        _top_n_per_key(candidates, [_OUTLET_KEY, "peers"], F.col("rank"), top_n)
    )
    cluster_first_priority = F.min(
        F.struct(F.col("peers") == _GLOBAL_GROUP_ID, "rank")
    ).alias("merit")
    deduplicated = top_candidates.groupBy(_OUTLET_KEY, "item_code", "is_known").agg(
        cluster_first_priority
    )
    recommendations = _top_n_per_key(deduplicated, [_OUTLET_KEY], F.col("merit"), top_n)

    metric_inputs = {
        "model_hits": recommendations,
        "baseline_hits": top_candidates.filter(F.col("peers") == _GLOBAL_GROUP_ID),
    }
    hit_counts = {
        name: df.agg(F.count("is_known")).scalar() for name, df in metric_inputs.items()
    }
    report_scores(
        select_with_computed(spark.range(0, 1, 1, 1), **hit_counts),
        f"{resolve_job_dir(spark, output_dir)}/suggestion_scores",
    )
    return recommendations.select(_OUTLET_KEY, "place", "item_code")


def _cluster_outlets(
    past_purchases: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Return each outlet's ``item_count`` and cluster ID (``peers``). IDF weighting favors rare, distinctive items."""
    item_hashes = F.collect_set(
        F.pmod(F.xxhash64("item_code"), F.lit(_NUM_HASH_FEATURES))
    )
    outlets = materialize(
        past_purchases.groupBy(_OUTLET_KEY).agg(
            F.count("*").alias("item_count"), item_hashes.alias("items")
        )
    )
    if outlets.isEmpty():
        return select_with_computed(outlets, _OUTLET_KEY, "item_count", peers=F.lit(0))
    hashing_tf = HashingTF(
        inputCol="items",
        outputCol="present",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    hashed_df = hashing_tf.transform(outlets)
    # Keep a nonzero weight for items that every outlet buys, as cosine distance is undefined for a zero vector.
    idf_weights = IDF(inputCol="present").fit(hashed_df).idf + _MIN_WEIGHT
    features_df = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="present", outputCol="features"
    ).transform(hashed_df)
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        solver="row",
        initMode="random",
        maxIter=10,
        seed=seed,
    )
    return select_with_computed(
        kmeans.fit(features_df).transform(features_df),
        _OUTLET_KEY,
        "item_count",
        peers=F.col("prediction"),
    )


def _rank_items_by_popularity(
    past_purchases: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Rank items by descending buyer count, both within each cluster (``peers``) and globally."""
    buyer_counts = (
        past_purchases.join(outlets, _OUTLET_KEY)
        .select(
            "item_code",
            F.explode(F.array("peers", F.lit(_GLOBAL_GROUP_ID))).alias("peers"),
        )
        .groupBy("peers", "item_code")
        .agg((-F.count("*")).alias("fewer_buyers"))
    )
    return (
        OrderedGroups.of(buyer_counts, ["peers"], ["fewer_buyers", "item_code"])
        .with_row_number("rank")
        .rows
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], order_by: Column, top_n: int
) -> DataFrame:
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked.filter(F.col("place") <= top_n)
