from collections import Counter

from pyspark.sql import functions as F

from paystrata.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, keeps_extra_columns
from tests.support import to_multiset


def expected_buckets(items: list[tuple], max_bytes: int, bucket: int = 1) -> dict:
    """Assign each (id, hash, size) item a bucket by recursively splitting oversized buckets on the next hash bit."""
    if len(items) <= 1 or sum(size for *_, size in items) <= max_bytes:
        return {doc_id: bucket for doc_id, *_ in items}
    splits = (
        [item for item in items if item[1] >> 64 - bucket.bit_length() & 1 == bit]
        for bit in (0, 1)
    )
    left, right = (
        expected_buckets(split, max_bytes, 2 * bucket + bit)
        for bit, split in enumerate(splits)
    )
    return left | right


def test_only_oversized_buckets_are_split(spark, rng, large):
    docs = documents(
        spark, [(n, "é" * rng.choice([1, 5, 40, 300, 700])) for n in range(400)]
    )
    items = docs.select(
        "doc_id", F.xxhash64("doc_id"), F.octet_length("text")
    ).collect()
    shards = (
        assign_shards(docs, 1000).select("doc_id", "shard_id", "shard_depth").collect()
    )
    assert {doc_id: shard for doc_id, shard, _ in shards} == expected_buckets(
        items, 1000
    )
    assert all(depth == shard.bit_length() - 1 for _, shard, depth in shards)


def test_shards_respect_size_limit_with_edge_cases_and_hot_key(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(1, "again and again")] * 150 + [(2, "long " * 100_000)]
    written_df = write_shards(documents(spark, rows), str(tmp_path / "shards"), 400)
    assert to_multiset(written_df, "doc_id", "text") == Counter(rows)
    assert keeps_extra_columns(written_df)
    shards = (
        written_df.groupBy("shard_id", "shard_bytes")
        .agg(F.sum("n_bytes"), F.count("*"))
        .collect()
    )
    assert all(
        reported_size == size and (size <= 400 or count == 1)
        for _, reported_size, size, count in shards
    )
    assert len(list((tmp_path / "shards").glob("shard_id=*"))) == len(shards)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
