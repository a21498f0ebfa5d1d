"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hashes share a bit prefix. Only buckets over the byte limit are split on the next
bit, so all other shards stay stable as the corpus grows. A bucket's ID is its prefix with a leading 1 bit:
bucket 1 is the whole corpus, and bucket ``n`` splits into ``2n`` and ``2n + 1``.

The directory is a lookup table from prefix to bucket. When a few buckets are much deeper than the rest, it gains
another level for just those buckets instead of doubling in size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.frames import (
    broadcast_if_small,
    join_lookup,
    read_table,
    unique_column_name,
)
from paystrata.storage.scratch import Scratch, materialize, new_shared_path

SHARD_BYTES = 64 << 20
_HASH_BITS = 62
_LEVEL_BITS = 8


def _shard_hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _hash_prefix(hash_col: Column | str, depth: int) -> Column:
    return F.shiftright(hash_col, _HASH_BITS - depth)


def _build_directory_level(
    key_sizes: DataFrame, depth: int, new_bits: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``slot`` of ``depth`` bits to the shallowest enclosing ``bucket`` needing no split, or null."""
    totals = F.sum("bytes").alias("bytes"), F.sum("keys").alias("keys")
    slots = (
        key_sizes.withColumn("keys", F.lit(1))
        .groupBy(_hash_prefix("hash", depth).alias("slot"))
        .agg(*totals)
    )
    ancestors = slots.selectExpr(
        "*",
        f"explode(transform(sequence(0, {new_bits}), up -> shiftright(slot, up))) as id",
    )
    eligible = (
        ancestors.groupBy("id")
        .agg(*totals)
        .filter((F.col("bytes") <= max_bytes) | (F.col("keys") == 1))
    )
    buckets = eligible.select("id", F.struct("id", "bytes").alias("bucket"))
    candidates = ancestors.select("slot", "id").join(buckets, "id", "left")
    return candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _build_directory(
    key_sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (depth, level) for each directory level. The first level is deep enough for all but skewed buckets."""
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
    prev_depth = 0
    depth = min((total_bytes // max_bytes).bit_length() + 2, _HASH_BITS)
    while True:
        level = materialize(
            _build_directory_level(key_sizes, depth, depth - prev_depth, max_bytes)
        )
        yield depth, level
        oversized = level.filter(F.col("bucket").isNull())
        if oversized.isEmpty():
            return
        key_sizes = key_sizes.join(
            oversized, _hash_prefix("hash", depth) == F.col("slot"), "left_semi"
        )
        prev_depth = depth
        depth = min(depth + _LEVEL_BITS, _HASH_BITS)


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``n_bytes``, ``shard_id``, ``shard_depth`` and ``shard_bytes`` columns.

    All rows are preserved, including duplicates. A row's size is the UTF-8 byte length of its ``text``, or 0 if null.
    Rows with the same key (including null) share a shard unless their total size exceeds the limit, in which case the
    key is salted. A shard exceeds ``max_bytes`` only if it holds a single oversized text. Empty input gives no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_col, bucket_col, lookup_col = (
        unique_column_name(docs, name) for name in ("hash", "bucket", "found")
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    df = docs.withColumns({hash_col: _shard_hash(F.col(key)), "n_bytes": text_bytes})

    with Scratch(docs.sparkSession) as scratch:

        def compute_key_sizes(df: DataFrame) -> DataFrame:
            by_key = df.groupBy(F.col(hash_col).alias("hash"))
            return scratch.store(
                by_key.agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
            )

        key_sizes = compute_key_sizes(df)
        skewed_keys = key_sizes.filter(
            (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
        ).select(F.col("hash").alias(hash_col))
        if not skewed_keys.isEmpty():
            skewed_keys = broadcast_if_small(materialize(skewed_keys))
            salted_hash = _shard_hash(F.col(hash_col), F.monotonically_increasing_id())
            salted_df = materialize(
                df.join(skewed_keys, hash_col, "left_semi").withColumn(
                    hash_col, salted_hash
                )
            )
            df = df.join(skewed_keys, hash_col, "left_anti").unionByName(salted_df)
            key_sizes = compute_key_sizes(df)
        df = df.withColumn(bucket_col, F.lit(None))
        for depth, level in _build_directory(key_sizes, max_bytes):
            df = join_lookup(
                df,
                _hash_prefix(hash_col, depth),
                broadcast_if_small(level, 16),
                lookup_col,
            )
            df = df.withColumn(bucket_col, F.coalesce(bucket_col, lookup_col)).drop(
                lookup_col
            )

    shard = F.col(bucket_col)
    new_columns = {
        "shard_id": shard["id"],
        "shard_depth": F.length(F.bin(shard["id"])) - 1,
        "shard_bytes": shard["bytes"],
    }
    return df.withColumns(new_columns).drop(hash_col, bucket_col)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet partitioned by shard, and read it back."""
    sharded_docs = assign_shards(docs, max_bytes, key)
    sharded_docs.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def shard_documents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text and return their shard assignments."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), path or new_shared_path(spark)
    )
    return shards.select("doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes")
