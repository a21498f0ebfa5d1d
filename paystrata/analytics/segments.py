"""Behavioural customer segmentation using k-means on the customer mart."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS, TRANSACTIONS, WALLETS
from paystrata.plans.marts import customer_summary_from_landing
from paystrata.session import run_in_parallel
from paystrata.sources.exports import read_landing
from paystrata.storage.scratch import materialize
from paystrata.storage.warehouse import Warehouse

FEATURE_COLUMNS = ("log_count", "log_spend", "success_share")
# K-means can converge to a poor local optimum, so fit with two seeds and keep the model with the lower cost.
_SEEDS = (1, 2)


def build_customer_features(summary: DataFrame) -> DataFrame:
    """Build frequency, spend and success-rate features per active customer. Log transforms compress the long tails."""
    return summary.filter("lifetime_transaction_count > 0").select(
        "customer_id",
        F.log1p("lifetime_transaction_count").alias("log_count"),
        F.log1p(F.greatest(F.col("lifetime_spend").cast("double"), F.lit(0.0))).alias(
            "log_spend"
        ),
        (
            F.col("successful_transaction_count") / F.col("lifetime_transaction_count")
        ).alias("success_share"),
    )


def assign_segments(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` to materialised features, standardising them first so all have equal weight."""
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).collect()[0]
    if not any(stddev for _, stddev in stats):
        return features.withColumn("segment", F.lit(0))
    scaled = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    )
    vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
    models = run_in_parallel(
        features.sparkSession,
        lambda seed: KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        ).fit(vectors),
        _SEEDS,
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each customer with payments to one of five segments, and write the segment centroids and sizes."""
    summary = customer_summary_from_landing(
        read_landing(spark, data_dir, (TRANSACTIONS, WALLETS, CUSTOMERS))
    )
    assignments = assign_segments(materialize(build_customer_features(summary)))
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(name).alias(name) for name in FEATURE_COLUMNS),
        F.count("*").alias("customer_count"),
    )
    (warehouse or Warehouse.fresh(spark)).table(
        "gold", "customer_segment_centres"
    ).overwrite(centroids)
    return assignments
