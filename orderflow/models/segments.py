"""Outlet segmentation by brand mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import ORGANIZATION_ID
from orderflow.operators.demand import purchases
from orderflow.operators.master_data import get_items_by_code
from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.sinks.tables import write_table
from orderflow.sources.tables import read_table
from orderflow.storage import resolve_job_dir, materialize


def segment_outlets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    organization_id: int = ORGANIZATION_ID,
    num_segments: int = 8,
    min_lines: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Cluster outlets by each brand's share of their order lines, so that similar outlets can share an order form.

    Runs k-means on outlets with at least ``min_lines`` lines and writes each segment's size and mean brand mix to
    the ``outlet_segments`` table.
    """
    items = get_items_by_code(
        read_table(spark, data_dir, "item_master"), organization_id
    )
    item_brands = select_with_computed(
        items, "item_code", brand=F.upper(F.trim("brand"))
    ).filter("brand <> ''")
    # Each brand is one feature. Collecting them is safe because the item master doesn't grow with order volume.
    brands = F.lit(
        item_brands.agg(F.sort_array(F.collect_set("brand"))).first()[0]
    ).cast("array<string>")

    lines = purchases(read_table(spark, data_dir, "order_lines")).dropna(
        subset="ship_to_org_id"
    )
    lines_by_brand = F.map_from_entries(F.collect_list(F.struct("brand", "count")))
    line_counts = (
        skew_join(lines, item_brands, "item_code")
        .groupBy("ship_to_org_id", "brand")
        .count()
        .groupBy("ship_to_org_id")
        .agg(F.sum("count").alias("line_count"), lines_by_brand.alias("lines"))
        .filter(F.col("line_count") >= min_lines)
    )
    brand_mix = F.transform(
        brands,
        lambda brand: F.zeroifnull(F.try_element_at("lines", brand))
        / F.col("line_count"),
    )
    outlets = materialize(
        select_with_computed(line_counts, "ship_to_org_id", "line_count", mix=brand_mix)
    )

    if outlets.isEmpty():
        segmented = outlets.withColumn("segment", F.lit(0))
    else:
        features_df = outlets.withColumn("features", array_to_vector("mix"))
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        kmeans = KMeans(
            k=num_segments,
            solver="row",
            maxIter=50,
            tol=1e-3,
            seed=seed,
            predictionCol="segment",
        )
        segmented = kmeans.fit(features_df).transform(features_df)
    centroids = (
        segmented.select(
            "segment",
            F.explode(F.map_from_arrays(brands, "mix")).alias("brand", "share"),
        )
        .groupBy("segment", "brand")
        .agg(F.avg("share").alias("mean_share"), F.count("*").alias("outlet_count"))
    )
    write_table(centroids, f"{resolve_job_dir(spark, output_dir)}/outlet_segments")
    return segmented.select("ship_to_org_id", "line_count", "segment")
