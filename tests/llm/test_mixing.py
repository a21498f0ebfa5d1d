from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from paystrata.llm import mixing
from tests.llm.corpus import EDGE_CASE_ROWS, documents, keeps_extra_columns
from tests.support import to_multiset, create_dataframe, get_sample_dir

FIELDS = {"doc_id": "bigint", "source": "string", "size": "bigint", "quality": "double"}


def collect_copy_counts(spark, rows, weighting, **kwargs):
    docs_df = create_dataframe(spark, rows, FIELDS)
    return mixing.count_copies(
        docs_df, weighting, F.col("size"), F.col("quality"), **kwargs
    ).collect()


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, large):
    doc_counts = {"B": 880, "a": 10, "é": 100, None: 10}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    mixed_rows = collect_copy_counts(
        spark,
        [(n, source, 10, 1.0) for n, source in enumerate(sources)],
        mixing.round_robin_weights(),
    )
    targets = {"B": 6400, "a": 300, "é": 3000, None: 300}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert {
        source: sum(row.size * row.copies for row in mixed_rows if row.source == source)
        for source in doc_counts
    } == targets


def test_allocates_full_epochs_then_samples_remainder_by_quality(spark):
    rows = [
        (n, "web", 1, (4.0, 1.0, None, float("nan"), 0.0)[n % 5]) for n in range(10_000)
    ] + [(0, "unnamed", 0, 1.0)]
    mixed_rows = collect_copy_counts(
        spark, rows, mixing.named_weights({"web": 1}), share=2.05
    )
    assert Counter(row.copies for row in mixed_rows) == {2: 9500, 3: 500, 0: 1}
    sample_counts = Counter(row.quality for row in mixed_rows if row.copies == 3)
    assert (
        set(sample_counts) == {4.0, 1.0}
        and 2.8 < sample_counts[4.0] / sample_counts[1.0] < 4.8
    )


def test_sample_mix_is_within_half_a_document_of_each_target(spark, settings):
    sample_dir = get_sample_dir("sf0.01")
    mixed_df = mixing.mix_sources(spark, sample_dir)
    expected_sizes = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", mixing.SOURCE_SIZES_SQL
    )
    assert to_multiset(mixed_df, "doc_id", "size", "source_size") == Counter(
        expected_sizes.fetchall()
    )
    for _, target_size, sampled_size, max_doc_size in (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    ):
        assert abs(sampled_size - target_size) <= max_doc_size / 2
    assert mixed_df.filter("taken > 3 * size").isEmpty()
    settings("spark.sql.shuffle.partitions", 3)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(mixing.mix_sources(spark, sample_dir)) == to_multiset(mixed_df)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "long " * 100_000)], []], ids=["odd", "none"]
)
def test_two_epochs_return_each_row_twice(spark, rows):
    docs_df = documents(spark, rows).withColumn("source", F.lit(None).cast("string"))
    mixed_df = mixing.mix_corpus(
        docs_df,
        mixing.round_robin_weights(),
        mixing.word_count(),
        mixing.prose_quality(),
        share=2,
    )
    assert to_multiset(mixed_df, "doc_id", "text") == Counter(rows * 2)
    assert mixed_df.columns == docs_df.columns and (
        not rows or keeps_extra_columns(mixed_df)
    )
