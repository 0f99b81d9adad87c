"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from millrace.jobs.invoices.records import invoice_day, line_amount
from millrace.storage.folders import save

NUM_SEGMENTS = 4

_RFM_COLUMNS = ("recency_days", "invoice_count", "spend")


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute days since last purchase, invoice count and spend per customer from valid sales."""
    sales = lines.select(
        "customer_id",
        "invoice_no",
        invoice_day().alias("day"),
        line_amount(signed=False).alias("due"),
    ).dropna()
    customers = sales.groupBy("customer_id").agg(
        F.max("day").alias("last_day"),
        count_distinct("invoice_no").alias("invoice_count"),
        F.sum("due").alias("spend"),
    )
    as_of_date = sales.agg(F.max("day")).scalar()
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "invoice_count", "spend")


def segment_customers(
    lines: DataFrame, scratch_dir: str, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return RFM metrics with a ``segment`` assigned by k-means on their standardized logarithms.

    The log transform prevents an outlier, such as a wholesaler, from forming its own segment.
    The returned DataFrame is backed by files in ``scratch_dir``.
    """
    customers = save(compute_rfm_metrics(lines), f"{scratch_dir}/customers")
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    features = customers.withColumn("features", _standardize_features(customers))
    model = KMeans(
        k=num_segments, maxIter=50, tol=1e-3, seed=seed, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def _standardize_features(customers: DataFrame) -> Column:
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(*(struct(F.mean(x), stddev_pop(x)) for x in log_cols)).first()
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
