"""Diagnostic reports that list the values failing the staging checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.operators.schema import union_all
from paystrata.operators.sieve import possibly_among
from paystrata.plans.staging import stage
from paystrata.quality.suites import CATEGORIES, PARENTS
from paystrata.sources.exports import read_landing
from paystrata.storage.scratch import materialize

_REFERENCE_COLUMNS = ["column_name", "missing_id"]


def _unpivot_foreign_keys(
    df: DataFrame, key: str, foreign_keys: list[str]
) -> DataFrame:
    return df.unpivot(key, foreign_keys, *_REFERENCE_COLUMNS).filter(
        "missing_id is not null"
    )


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged foreign key values that are missing from their parent table, with a row count for each.

    Only distinct landed foreign keys are joined to the parents. A staged row can be an orphan only if one of its
    landed records is, so only those keys are staged, each from all its records. This avoids sorting valid references.
    """
    landing = read_landing(spark, data_dir)
    orphan_dfs = []
    for child, parents in PARENTS.items():
        foreign_keys = [parent.key for parent in parents]
        landed_refs_df = _unpivot_foreign_keys(landing[child], child.key, foreign_keys)
        parent_keys_df = union_all(
            stage(landing[parent], parent, [parent.key])
            .toDF("missing_id")
            .withColumn("column_name", F.lit(parent.key))
            for parent in parents
        )
        unmatched_df = materialize(
            landed_refs_df.select(*_REFERENCE_COLUMNS)
            .distinct()
            .join(parent_keys_df, _REFERENCE_COLUMNS, "left_anti")
        )
        candidates_df = possibly_among(
            landing[child],
            possibly_among(landed_refs_df, unmatched_df, _REFERENCE_COLUMNS),
            [child.key],
        )
        staged_refs_df = _unpivot_foreign_keys(
            stage(candidates_df, child, [child.key, *foreign_keys]),
            child.key,
            foreign_keys,
        )
        counts_df = (
            possibly_among(staged_refs_df, unmatched_df, _REFERENCE_COLUMNS)
            .groupBy(*_REFERENCE_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                F.min(child.key).alias("first_child_id"),
            )
        )
        orphan_dfs.append(
            counts_df.join(unmatched_df, _REFERENCE_COLUMNS).select(
                F.lit(child.staging).alias("model"), "*"
            )
        )
    return union_all(orphan_dfs)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected categorical values and when each was last ingested, to help review the accepted lists."""
    violation_dfs = []
    for entity, landed_df in read_landing(
        spark, data_dir, [entity for entity, _, _ in CATEGORIES.values()]
    ).items():
        rules = {
            column: rule
            for column, (rule_entity, *rule) in CATEGORIES.items()
            if rule_entity is entity
        }
        violations = (
            F.when(
                ~F.col(column).isin(*accepted_values),
                F.struct(
                    F.lit(entity.staging).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("stray_value"),
                    F.lit(severity).alias("severity"),
                ),
            )
            for column, (accepted_values, severity) in rules.items()
        )
        violation_dfs.append(
            stage(landed_df, entity, [*rules, "ingested_at"]).select(
                F.inline(F.array(*violations)), "ingested_at"
            )
        )
    return (
        union_all(violation_dfs)
        .filter("stray_value is not null")
        .groupBy("model", "column_name", "stray_value", "severity")
        .agg(
            F.count("*").alias("row_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
