"""Mix sources to target weights using the weighted sampling algorithm of Efraimidis and Spirakis (2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document is assigned
an exponential sampling key divided by its quality, and documents are selected in key order until their cumulative size
reaches the remaining budget. Only the cutoff key is stored per source, so applying the mix never sorts document text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.frames import (
    broadcast_if_small,
    join_lookup,
    read_table,
    unique_column_name,
    with_prefix_sum,
)
from paystrata.storage.scratch import Scratch, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame, Scratch], DataFrame]

SOURCE_SIZES_SQL = r"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)"""


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame, _: Scratch) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_lookup(sources, F.col("source"), weight_lookup, "weight").fillna(
            {"weight": 0.0}
        )

    return add_weights


def round_robin_weights(pattern: Sequence[float] = (1, 2, 3)) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame, scratch: Scratch) -> DataFrame:
        ranked = with_prefix_sum(
            sources, F.lit(1), [F.asc_nulls_last("source")], scratch
        )
        weight = F.lit([float(weight) for weight in pattern])[
            F.col("sum_before") % len(pattern)
        ]
        return ranked.withColumn("weight", weight).drop("sum_before")

    return add_weights


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def prose_quality() -> Column:
    """Return a quality score that starts at 1 and halves for every 10% of ``text`` that is ASCII digits or symbols."""
    n_symbols = F.regexp_count("text", F.lit(r"[!#$%&*+/0123456789<=>@\[\\\]^_`{|}~]"))
    return F.pow(
        0.5, F.coalesce(F.try_divide(n_symbols * 10.0, F.length("text")), F.lit(0.0))
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    quality = quality.cast("double")
    return F.when(
        (quality > 0) & ~F.isnan(quality), -F.log(uniform) / quality
    ).otherwise((1 + uniform) * 1e300)


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= capacity
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight, (total_size * share - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target``, full ``epochs`` and cutoff key (``last_key``).

    The budget is ``share`` times the corpus size. Documents are never split, and the boundary document is included only
    if it brings the total closer to the target, so each source is within half a document of its target.
    """
    with Scratch(docs.sparkSession) as scratch:
        keyed = docs.select(
            "source", _sampling_key(quality, seed), F.zeroifnull(size)
        ).toDF("source", "key", "size")
        key_sizes = scratch.store(
            keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        sources = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _with_targets(
            scratch.store(weighting(sources, scratch)), share, max_epochs
        )
        sources = sources.withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )

        remaining_budgets = sources.select(
            "source", F.col("target") - F.col("epochs") * F.col("source_size")
        )
        cumulative_sizes = with_prefix_sum(
            key_sizes, F.col("size"), ["key"], scratch, ["source"]
        )
        sampled = join_lookup(
            cumulative_sizes, F.col("source"), remaining_budgets, "rest"
        ).filter("sum_before + size / 2 < rest")
        cutoff_keys = sampled.groupBy("source").agg(F.max("key"))
        return materialize(
            join_lookup(sources, F.col("source"), cutoff_keys, "last_key")
        )


def _with_sampling_result(
    docs: DataFrame, plan: DataFrame, quality: Column, seed: int, result_col: str
) -> DataFrame:
    plan_lookup = plan.select(
        "source", F.struct("source_size", "target", "epochs", "last_key")
    )
    plan_lookup = broadcast_if_small(
        plan_lookup, 32 + F.coalesce(F.octet_length("source"), F.lit(0))
    )
    source_plan = F.col(result_col)
    copies = source_plan["epochs"] + F.when(
        _sampling_key(quality, seed) <= source_plan["last_key"], 1
    ).otherwise(0)
    return join_lookup(docs, F.col("source"), plan_lookup, result_col).withColumn(
        result_col, source_plan.withField("copies", copies)
    )


def count_copies(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column,
    seed: int = 0,
    **limits,
) -> DataFrame:
    """Add the number of ``copies`` of each row in the mix, along with its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. ``limits`` are forwarded to ``plan_mix``. Null is treated as a
    separate source, and a null size counts as 0. Rows with null, NaN or non-positive quality are sampled last. Rows with
    the same ``doc_id`` (including null), source and quality share a key and are sampled together. Sampling is deterministic.
    """
    result_col = unique_column_name(docs, "outcome")
    rows = _with_sampling_result(
        docs,
        plan_mix(docs, weighting, size, quality, seed=seed, **limits),
        quality,
        seed,
        result_col,
    )
    return rows.withColumns(
        {name: F.col(result_col)[name] for name in ("source_size", "target", "copies")}
    ).drop(result_col)


def mix_corpus(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column,
    seed: int = 0,
    **limits,
) -> DataFrame:
    """Return the mixed corpus, replicating each row according to ``count_copies``. Empty input gives empty output."""
    result_col = unique_column_name(docs, "outcome")
    rows = _with_sampling_result(
        docs,
        plan_mix(docs, weighting, size, quality, seed=seed, **limits),
        quality,
        seed,
        result_col,
    )
    repeats = F.array_repeat(F.lit(0), F.col(result_col)["copies"].cast("int"))
    return rows.withColumn(result_col, F.explode(repeats)).drop(result_col)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with weights 1, 2, 3 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_metrics = docs.select(
        "doc_id", "source", word_count().alias("size"), prose_quality().alias("quality")
    )
    mixed = count_copies(
        materialize(doc_metrics), round_robin_weights(), F.col("size"), F.col("quality")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )
