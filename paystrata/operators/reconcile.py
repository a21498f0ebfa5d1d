"""Row count reconciliation: every extracted row must be either written or quarantined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.schema import union_all


def count_rows_by_side(sides: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Count rows per ``by`` group, with one count column per side and 0 where a side has no rows in the group.

    A pre-aggregated side supplies its counts in a column named after that side. The sides are unioned and
    summed, which needs one small shuffle and no outer joins.
    """
    unioned_df = union_all(
        df.select(
            *by,
            (F.col(name) if name in df.columns else F.lit(1))
            .cast("bigint")
            .alias(name),
        )
        for name, df in sides.items()
    )
    return unioned_df.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sides)
    )


def add_unexplained_gap(counts_df: DataFrame) -> DataFrame:
    """Add ``unexplained_gap`` (positive for lost rows, negative for duplicated rows) and a ``matched`` flag."""
    gap = F.col("extracted_count") - F.col("written_count") - F.col("quarantined_count")
    return counts_df.withColumns({"unexplained_gap": gap, "matched": gap == 0})


def reconcile(
    extracted_df: DataFrame,
    written_df: DataFrame,
    quarantined_df: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    sides = {
        "extracted_count": extracted_df,
        "written_count": written_df,
        "quarantined_count": quarantined_df,
    }
    return add_unexplained_gap(count_rows_by_side(sides, by))
