"""Five-stage pipeline from raw documents to training shards. Each stage consumes the previous stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm import decontamination, jaccard, mixing, sharding, toxicity
from paystrata.llm.frames import read_table
from paystrata.storage.scratch import Scratch, new_shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more after deobfuscation."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, toxicity.read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones (up to 3x) towards the target weights 1, 2, 3."""
    return mixing.mix_corpus(
        docs, mixing.round_robin_weights(), mixing.word_count(), mixing.prose_quality()
    )


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards of at most 64 MiB of text to shared storage and return their rows."""
    return sharding.write_shards(docs, new_shared_path(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
