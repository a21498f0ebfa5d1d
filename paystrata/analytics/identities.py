"""Identity resolution for duplicate sign-ups: link customers that share an email or phone, directly or transitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS
from paystrata.operators.components import connected_components
from paystrata.operators.skew import salted_lookup_join
from paystrata.plans.staging import stage
from paystrata.sources.exports import read_landed
from paystrata.storage.scratch import materialize


def group_by_shared_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each record's ``group_id`` (the minimum key in its connected component) and ``group_size``.

    Null and empty values create no edges. Each record is linked only to the minimum key with the same value, so
    the edge count stays linear rather than quadratic when millions of records share a placeholder.
    """
    unpivoted = df.unpivot(key, list(columns), "kind", "value").filter("value <> ''")
    value_stats = unpivoted.groupBy("kind", "value").agg(
        F.min(key).alias("first_holder"), F.count("*").alias("holders")
    )
    edges = salted_lookup_join(
        unpivoted, value_stats.filter("holders > 1"), ["value", "kind"], key, "inner"
    ).select(key, "first_holder")
    non_roots = connected_components(edges).toDF(key, "group_id")
    sizes = non_roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = salted_lookup_join(non_roots, sizes, ["group_id"], key).unionByName(
        sizes.withColumn(key, F.col("group_id"))
    )
    return df.join(grouped, key, "left").select(
        key,
        F.coalesce("group_id", key).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by their latest normalised email and phone."""
    contact_cols = ["email", "phone"]
    customers = materialize(
        stage(
            read_landed(spark, data_dir, CUSTOMERS),
            CUSTOMERS,
            ["customer_id", *contact_cols],
        )
    )
    return group_by_shared_values(customers, "customer_id", contact_cols)
