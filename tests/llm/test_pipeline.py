"""End-to-end tests for the corpus pipeline. The injected toxic text and duplicates are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from paystrata.llm.frames import read_table
from paystrata.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    random_text,
)
from tests.support import to_multiset, create_dataframe


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*", "elt(abs(doc_id) % 4 + 1, 'web', 'web', 'web', 'books') as source"
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    create_dataframe(spark, labels, {"doc_id": "bigint", "toxic": "int"}).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    create_dataframe(
        spark, benchmark_items, {"item_id": "bigint", "text": "string"}
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_stages_remove_toxic_duplicate_and_contaminated_documents(spark, rng, tmp_path):
    clean_rows = [(n, random_text(rng, 120)) for n in range(200)]
    benchmark_text = random_text(rng, 15)
    toxic_rows = [
        (n, f"{random_text(rng, 60)} idiot {random_text(rng, 60)}")
        for n in range(200, 230)
    ] + [(230, "what an 1d10t")]
    duplicate_rows = [
        (300, clean_rows[0][1]),
        (301, apply_random_edits(rng, clean_rows[1][1], 1)),
    ]
    contaminated_rows = [(400, f"{random_text(rng, 40)} {benchmark_text}")]
    labels = [(n, int(n >= 200)) for n in range(230)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + duplicate_rows + contaminated_rows + EDGE_CASE_ROWS,
        labels,
        [(1, benchmark_text)],
    )

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        to_multiset(df, "doc_id", "text") for df in stage_dfs
    )
    assert raw - non_toxic == Counter(toxic_rows)
    assert non_toxic - deduplicated == Counter(
        [*duplicate_rows, EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[8]]
    )
    assert deduplicated - decontaminated == Counter(contaminated_rows)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    n_words_before, n_words_after = (
        sum(len((text or "").split()) for _, text in rows.elements())
        for rows in (decontaminated, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, abs=180)
    assert sharded == mixed and keeps_extra_columns(stage_dfs[-1])


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert shards_df.isEmpty() and "shard_id" in shards_df.columns
