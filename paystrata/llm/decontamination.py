"""Detect and remove benchmark contamination in a training corpus, using only DataFrame functions.

Each word n-gram in a document is hashed and looked up in the broadcast hashes of the benchmark's n-grams. Only the
resulting candidates are shuffled for an exact comparison with the benchmark n-grams.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A benchmark item's n-grams
are its runs of ``ngram_size`` words; a shorter item is a single n-gram, and an item without words has none.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.frames import (
    broadcast_if_small,
    is_broadcastable,
    join_lookup,
    read_table,
    unique_column_name,
)
from paystrata.operators.sieve import possibly_among
from paystrata.storage.scratch import Scratch, materialize

NGRAM_SIZE = 10
# Java matches these named character classes three times as fast as the equivalent ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_GAP = r"[^\p{Alnum}\P{ASCII}]*"


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    )


def _row_key() -> Column:
    """Return a join key that distinguishes rows even when their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _explode_ngrams(df: DataFrame, id_col: str) -> DataFrame:
    """Explode ``words`` into one row per ``ngram`` of ``length`` words, with its 1-based ``start`` position."""
    last_start = F.size("words") - F.col("length") + 1
    exploded = df.select(
        "*",
        F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start))).alias(
            "start"
        ),
    )
    return exploded.select(
        id_col,
        "start",
        F.slice("words", F.col("start"), F.col("length")).alias("ngram"),
    )


def _filter_candidate_ngrams(
    doc_ngrams: DataFrame, benchmark_ngrams: DataFrame
) -> DataFrame:
    """Prefilter ``doc_ngrams``, without shuffling them, to those that may match a benchmark n-gram.

    If there are too many hashes to broadcast, a size-bounded Bloom filter is used, which adds a few false positives.
    """
    hashes = benchmark_ngrams.select(F.xxhash64("ngram").alias("hash")).distinct()
    doc_ngrams = doc_ngrams.withColumn("hash", F.xxhash64("ngram"))
    if is_broadcastable(hashes, 8):
        return doc_ngrams.join(F.broadcast(hashes), "hash")
    return possibly_among(doc_ngrams, hashes, ["hash"])


def find_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return each contaminated ``row`` with a ``found`` struct of matched word ``positions`` (1-based) and ``items``."""
    if ngram_size < 1:
        raise ValueError("width must be positive")
    with Scratch(docs.sparkSession) as scratch:
        items = benchmark.select(
            F.col("item_id").cast("string"), _extract_words().alias("words")
        ).filter(F.size("words") > 0)
        items = items.withColumn("length", F.least(F.size("words"), F.lit(ngram_size)))
        benchmark_ngrams = scratch.store(
            _explode_ngrams(items, "item_id").drop("start").distinct()
        )
        lengths = benchmark_ngrams.agg(F.collect_set(F.size("ngram"))).first()[0]

        doc_words = docs.select(
            _row_key().alias("row"), _extract_words().alias("words")
        )
        doc_ngrams = _explode_ngrams(
            doc_words.withColumn(
                "length", F.explode(F.lit(lengths).cast("array<int>"))
            ),
            "row",
        )
        candidates = _filter_candidate_ngrams(doc_ngrams, benchmark_ngrams)
        candidates = scratch.store(
            candidates.groupBy("row", "ngram").agg(
                F.collect_set("start").alias("starts")
            )
        )

        # Aggregate positions and items separately to avoid join fan-out when many items share an n-gram.
        hits = candidates.join(benchmark_ngrams, "ngram", "left_semi").selectExpr(
            "row", "ngram", "explode(starts) as start"
        )
        covered_positions = F.flatten(
            F.collect_list(F.sequence("start", F.col("start") + F.size("ngram") - 1))
        )
        hit_positions = hits.groupBy("row").agg(
            F.sort_array(F.array_distinct(covered_positions)).alias("positions")
        )
        item_ids = F.sort_array(F.collect_set("item_id"))
        hit_items = (
            candidates.join(benchmark_ngrams, "ngram")
            .groupBy("row")
            .agg(item_ids.alias("items"))
        )
        return materialize(
            hit_positions.join(hit_items, "row").select(
                "row", F.struct("positions", "items").alias("found")
            )
        )


def _with_hits(
    docs: DataFrame, join_key: Column, hits: DataFrame, output_col: str
) -> DataFrame:
    item_bytes = 8 * F.size("found.items") + F.octet_length(
        F.concat_ws("", "found.items")
    )
    return join_lookup(
        docs,
        join_key,
        broadcast_if_small(hits, 16 + 4 * F.size("found.positions") + item_bytes),
        output_col,
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted ids of matched ``items`` per row, including duplicates.

    Null text has no words. A null ``doc_id`` is reported like any other. An item without an id matches words but is
    not listed, and duplicate item ids are listed once. An empty benchmark matches nothing. Other columns are ignored.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    word_counts = docs.select(
        "doc_id", _row_key().alias("row"), n_words.alias("n_words")
    )
    return _with_hits(
        word_counts, F.col("row"), find_hits(docs, benchmark, ngram_size), "found"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce(F.array_size("found.positions"), F.lit(0))
        .cast("long")
        .alias("n_hit"),
        F.coalesce("found.items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop rows with any benchmark match, preserving all columns. Rows with null or empty text are kept."""
    key_col = unique_column_name(docs, "row")
    contaminated = broadcast_if_small(
        find_hits(docs, benchmark, ngram_size).select(F.col("row").alias(key_col)), 16
    )
    return docs.join(contaminated, _row_key() == F.col(key_col), "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``.

    All rows and columns are preserved, and null text stays null.
    """
    hits_col = unique_column_name(docs, "found")
    segments_col = unique_column_name(docs, "pieces")
    df = _with_hits(docs, _row_key(), find_hits(docs, benchmark, ngram_size), hits_col)
    has_hits = F.col(hits_col).isNotNull()
    df = df.withColumn(
        segments_col,
        F.when(has_hits, F.regexp_extract_all("text", F.lit(_WORD + _GAP), 0)),
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(1), F.size(segments_col)), F.col(hits_col)["positions"]
    )
    clean_segments = F.transform(
        clean_positions, lambda position: F.element_at(segments_col, position)
    )
    clean_text = F.concat_ws(
        "", F.regexp_extract("text", f"^{_GAP}", 0), clean_segments
    )
    return df.withColumn(
        "text", F.when(has_hits, clean_text).otherwise(F.col("text"))
    ).drop(hits_col, segments_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, with a digest of the matched item ids."""
    report = contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
