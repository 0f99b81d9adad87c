"""Product recommendations for each customer.

The model clusters ALS item factors to group products that the same customers buy (the cluster ID
is the ``shelf`` column). It assumes that a customer buys from each cluster at their historical
rate, chooses within it by popularity, and occasionally buys a best seller from any cluster::

    score = product buyers * (customer's purchases in the cluster / total purchases in the cluster
                              + STRAY_PURCHASES / total purchases)

The ranking within a cluster is the same for every customer, so the exact top N can be found from
the top-ranked products of the customer's clusters and of the overall best sellers. The cost
therefore scales with the number of purchases, not with customers times products.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from millrace.operators.ordering import top_per_key, with_position
from millrace.session import partitions_for
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import save

NUM_RECOMMENDATIONS = 10
STRAY_PURCHASES = 20
PRODUCTS_PER_CLUSTER = 10
PURCHASES_PER_ID = 1_000_000

_FACTORS = 24
_ITERATIONS = 5


def get_distinct_purchases(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null (customer, product) pairs."""
    return lines.select("customer_id", "stock_code").dropna().distinct()


def recommend(
    lines: DataFrame, scratch_dir: str, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Train on invoice lines and recommend products that each customer has not yet purchased.

    The returned DataFrame is backed by files in ``scratch_dir``.
    """
    spark = lines.sparkSession
    purchases = save(get_distinct_purchases(lines), f"{scratch_dir}/purchases")
    blocks = partitions_for(spark, FileSystem(spark).size(f"{scratch_dir}/purchases"))
    return get_top_unpurchased_products(
        purchases, cluster_products(purchases, scratch_dir, blocks), scratch_dir, top_n
    )


def cluster_products(
    purchases: DataFrame,
    scratch_dir: str,
    blocks: int,
    seed: int = 0,
    purchases_per_id: int = PURCHASES_PER_ID,
) -> DataFrame:
    """Return each product's ``buyers`` count, popularity ``rank`` and cluster ID (``shelf``)."""
    products = purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
    ranked = with_position(
        products, [desc("buyers"), "stock_code"], "rank", f"{scratch_dir}/ranking"
    )
    products = save(ranked, f"{scratch_dir}/products")
    if not (catalog_size := products.count()):
        return products.withColumn("shelf", lit(0))
    num_clusters = max(
        2, min(catalog_size // PRODUCTS_PER_CLUSTER, 8 * math.isqrt(catalog_size))
    )

    ratings, items = _build_als_ratings(
        purchases.join(products, "stock_code"), purchases_per_id, scratch_dir
    )
    als = ALS(
        rank=_FACTORS, maxIter=_ITERATIONS, implicitPrefs=True, alpha=5.0, seed=seed
    )
    factors = als.setNumBlocks(blocks).fit(ratings).itemFactors.toDF("item", "factors")
    factor_means = (avg(col("factors")[i]) for i in range(_FACTORS))
    embedding = array_to_vector(array(*factor_means)).alias("taste")
    embeddings = (
        factors.join(items, "item").groupBy("rank").agg(embedding).orderBy("rank")
    )
    normalized = Normalizer(inputCol="taste", outputCol="features").transform(
        embeddings
    )
    normalized = save(normalized.drop("taste"), f"{scratch_dir}/directions")
    kmeans = KMeans(
        k=num_clusters, maxIter=_ITERATIONS, seed=seed, predictionCol="shelf"
    )
    assignments = kmeans.fit(normalized).transform(normalized).select("rank", "shelf")
    return products.join(assignments, "rank")


def get_top_unpurchased_products(
    purchases: DataFrame, products: DataFrame, scratch_dir: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-scoring products that each customer has not purchased."""
    products = save(
        _with_cluster_ranks(products, f"{scratch_dir}/in_order"),
        f"{scratch_dir}/shelved",
    )
    cluster_counts = (
        purchases.join(products, "stock_code").groupBy("customer_id", "shelf").count()
    )
    cluster_counts = save(
        cluster_counts.withColumnRenamed("count", "own"), f"{scratch_dir}/tastes"
    )
    customer_totals = cluster_counts.groupBy("customer_id").agg(
        F.sum("own").alias("own")
    )

    # The first (own + top_n) ranks leave enough candidates even if they include every purchase.
    candidate_ranks = explode(sequence(lit(1), col("own") + top_n))
    cluster_candidates = cluster_counts.withColumn("shelf_rank", candidate_ranks).join(
        products, ["shelf", "shelf_rank"]
    )
    best_sellers = customer_totals.select(
        "customer_id", candidate_ranks.alias("rank"), lit(0).alias("own")
    )
    candidates = cluster_candidates.unionByName(best_sellers.join(products, "rank"))

    popularity_weight = STRAY_PURCHASES / max(1, purchases.count())
    score = col("buyers") * (col("own") / col("shelf_purchases") + popularity_weight)
    scored = candidates.select("customer_id", "stock_code", score.alias("score"))
    purchased = purchases.withColumn("score", lit(math.inf))
    unpurchased = (
        scored.unionByName(purchased)
        .groupBy("customer_id", "stock_code")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < math.inf)
    )
    top_products = top_per_key(
        unpurchased, ["customer_id"], [desc("score"), "stock_code"], top_n
    )
    return top_products.select("customer_id", "place", "stock_code")


def _build_als_ratings(
    purchases: DataFrame, purchases_per_id: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return purchases as ALS ratings with integer IDs, and the ``item`` to ``rank`` mapping.

    ALS processes all ratings for an ID in one task. To limit skew, each product is salted evenly
    by customer into items whose factors are averaged afterwards, and each customer is split into
    one user per range of product ranks. Both IDs are assigned sequentially to avoid collisions.
    """
    item_salt = pmod(xxhash64("customer_id"), ceil(col("buyers") / purchases_per_id))
    rank_bucket = floor(col("rank") / purchases_per_id)
    salted = purchases.select(
        "customer_id", rank_bucket.alias("stretch"), "rank", item_salt.alias("share")
    )
    salted = save(salted, f"{scratch_dir}/dealt")

    def assign_ids(id_col: str, *keys: str) -> DataFrame:
        indexed = with_position(
            salted.select(*keys).distinct(),
            keys,
            id_col,
            f"{scratch_dir}/{id_col}_order",
        )
        return save(indexed, f"{scratch_dir}/{id_col}s")

    users = assign_ids("user", "customer_id", "stretch")
    items = assign_ids("item", "rank", "share")
    ratings = salted.join(users, ["customer_id", "stretch"]).join(
        items, ["rank", "share"]
    )
    return ratings.select("user", "item", lit(1).alias("rating")), items


def _with_cluster_ranks(products: DataFrame, scratch_dir: str) -> DataFrame:
    """Add ``shelf_rank`` and ``shelf_purchases`` without sorting a large cluster in one task."""
    ordered = with_position(products, ["shelf", "rank"], "position", scratch_dir)
    cluster_stats = ordered.groupBy("shelf").agg(
        F.min("position").alias("first"), F.sum("buyers").alias("shelf_purchases")
    )
    cluster_rank = (col("position") - col("first") + 1).alias("shelf_rank")
    return ordered.join(cluster_stats, "shelf").select(
        *products.columns, cluster_rank, "shelf_purchases"
    )
