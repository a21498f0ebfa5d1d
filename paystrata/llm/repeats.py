"""Exact substring deduplication across documents, using longest previous factor (LPF) arrays.

No corpus-wide suffix array is needed as long as suffixes with a common prefix are sorted together. Each window of
``min_bytes`` is therefore bucketed by its *minimizer*, the minimum hash of its fixed-length substrings. Adjacent windows
usually share a minimizer and are shuffled as a single segment. Each bucket sorts its suffixes, computes their LPFs and
emits the matches that cover a full window. Hashes are used only for partitioning; matching compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.frames import (
    broadcast_if_small,
    join_lookup,
    read_table,
    unique_column_name,
)
from paystrata.llm.suffix_array import (
    read_uint64_windows,
    longest_previous_factors,
    sort_suffixes,
)
from paystrata.llm.text import TextBatch, copy_byte_ranges, hash_strings
from paystrata.llm.varints import pack_tables, unpack_tables
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    to_numpy_columns,
    rebatch_by_size,
    make_text_udf,
    rebatch_by_key,
)
from paystrata.storage.scratch import materialize

MIN_BYTES = 50
_ANCHOR_BYTES = 16
_MAX_HOT_MINIMIZERS = 1 << 20
_SHUFFLE_BATCH_BYTES = 4 << 20
_BYTES_PER_CHUNK = 1 << 15
_SUFFIXES_PER_BATCH = 1 << 16
_DICTIONARY_BYTES = 1 << 14
_EXCERPTS = 1024
_EXCERPT_BYTES = 1024
# Above this bucket count, each task processes multiple buckets, since Spark cannot track tens of millions of partitions.
_LONE_BUCKETS, _BUCKETS_PER_TASK = 1024, 64

# Source location of a segment. ``variant`` distinguishes texts with a duplicate id, and is 0 for unique ids.
_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_SPAN_FIELDS = "doc_id long, variant long, start int, end int"


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum hash of the ``_ANCHOR_BYTES``-byte substrings in each sliding window."""
    n_anchors = window - _ANCHOR_BYTES + 1
    minimizers = np.empty(max(len(data) - window + 1, 0), np.uint32)
    for start in range(0, len(minimizers), _BYTES_PER_CHUNK):
        half_hashes = arrays.mix_hash64(
            read_uint64_windows(
                data[start : start + _BYTES_PER_CHUNK + window - 1], "<"
            )[:-7].copy()
        )
        hashes = ((half_hashes[:-8] * np.uint64(3) + half_hashes[8:]) >> 32).astype(
            np.uint32
        )
        width = 1
        while width < n_anchors:
            step = min(width, n_anchors - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _split_segments(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into maximal runs of windows sharing a minimizer. Return their origins, bytes and partition keys."""
    texts = TextBatch.of(batch["text"])
    minimizers = _compute_minimizers(texts.data, window)
    is_start = arrays.change_mask(minimizers)
    is_start[texts.offsets[texts.offsets < len(is_start)]] = True
    starts, counts = arrays.find_runs(is_start)
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    lengths = np.minimum(counts + window - 1, texts.offsets[row_indices + 1] - starts)
    starts, row_indices, lengths = (
        values[lengths >= window] for values in (starts, row_indices, lengths)
    )
    origins = np.empty(len(starts), _ORIGIN_DTYPE)
    origins["doc_id"], origins["variant"] = (
        values[row_indices] for values in to_numpy_columns(batch, "doc_id", "variant")
    )
    origins["start"], origins["length"] = starts - texts.offsets[row_indices], lengths
    return (
        origins,
        copy_byte_ranges(texts.data, starts, starts + lengths),
        arrays.mix_hash64(minimizers[starts].astype(np.uint64)),
    )


def _deduplicate_segments(
    origins: np.ndarray, segments: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, the minimum ``doc_id`` of each, and the dictionary code of each input segment."""
    encoded = pc.dictionary_encode(segments)
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, origins["doc_id"].copy())
    return encoded.dictionary, min_doc_ids, codes


def _merge_spans(
    doc_id: np.ndarray, variant: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple:
    """Merge overlapping or adjacent spans within each text and return the same four columns, sorted."""
    order = np.lexsort((start, variant, doc_id))
    doc_id = doc_id[order]
    variant = variant[order]
    start = start[order]
    end = end[order]
    text_offset = (
        np.cumsum(arrays.change_mask(doc_id) | arrays.change_mask(variant)) << 32
    )
    max_end = np.maximum.accumulate(text_offset + end)
    first, count = arrays.find_runs(
        text_offset + start > np.concatenate(([-1], max_end))[:-1]
    )
    return (
        doc_id[first],
        variant[first],
        start[first],
        (max_end - text_offset)[first + count - 1].astype(np.int32),
    )


def _origins_to_spans(origins: np.ndarray) -> tuple:
    return _merge_spans(
        origins["doc_id"],
        origins["variant"],
        origins["start"],
        origins["start"] + origins["length"],
    )


def _pack_origins(origins: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize each block of ``counts`` origins to one byte string, delta-encoding the ids within the block."""
    columns = np.stack([origins[name] for name in _ORIGIN_DTYPE.names], dtype=np.int64)
    columns[0] -= np.where(
        arrays.concat_ranges(0, counts) > 0, np.roll(columns[0], 1), 0
    )
    return pack_tables(columns, counts)


def _unpack_origins(blocks: pa.Array) -> np.ndarray:
    (id_deltas, *other_columns), counts = unpack_tables(blocks, len(_ORIGIN_DTYPE))
    prefix_sums = arrays.counts_to_offsets(id_deltas)
    doc_id = prefix_sums[1:] - np.repeat(
        prefix_sums[arrays.counts_to_offsets(counts)[:-1]], counts
    )
    return np.rec.fromarrays((doc_id, *other_columns), _ORIGIN_DTYPE).view(
        _ORIGIN_DTYPE, np.ndarray
    )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a Zstandard dictionary to compress the many small blocks of a large corpus. It does not affect results."""
    rows = texts.select(F.substring("text", 1, _EXCERPT_BYTES)).take(_EXCERPTS)
    samples = [bytes(text) for (text,) in rows if text]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough sample data to train a dictionary.
        return b""


def _count_minimizers(window: int, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, _SHUFFLE_BATCH_BYTES):
        minimizers = _compute_minimizers(TextBatch.of(batch["text"]).data, window)
        sorted_minimizers = np.sort(minimizers[arrays.change_mask(minimizers)])
        starts, counts = arrays.find_runs(arrays.change_mask(sorted_minimizers))
        yield arrays.mix_hash64(
            sorted_minimizers[starts[counts > 2]].astype(np.uint64)
        ).view(np.int64), counts[counts > 2]


def _partition_segments(
    window: int,
    n_buckets: int,
    hot_keys: Broadcast,
    dictionary: bytes,
    batches: Batches,
) -> Iterator[tuple]:
    """Partition segments into buckets. For duplicates of an earlier document in the batch, emit only the origins."""
    compressor = zstandard.ZstdCompressor(
        1, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )

    def pack_blocks(
        origins: np.ndarray, segments: pa.Array | None, partition_keys: np.ndarray
    ) -> tuple:
        buckets = (partition_keys % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        starts, counts = arrays.find_runs(arrays.change_mask(buckets[order]))
        content = [None] * len(starts)
        if segments is not None:
            data, offsets = TextBatch.of(segments.take(order))
            block_offsets = offsets[arrays.counts_to_offsets(counts)].tolist()
            content = [
                compressor.compress(data[start:end])
                for start, end in pairwise(block_offsets)
            ]
        return (
            buckets[order[starts]].astype(np.int64),
            _pack_origins(origins.take(order), counts),
            content,
        )

    def pack_duplicates(origins: np.ndarray) -> tuple:
        doc_id, variant, start, end = _origins_to_spans(origins)
        return pack_blocks(
            np.rec.fromarrays((doc_id, variant, start, end - start), _ORIGIN_DTYPE),
            None,
            doc_id.view(np.uint64),
        )

    def flag_duplicates(origins: np.ndarray, segments: pa.Array) -> np.ndarray:
        _, min_doc_ids, codes = _deduplicate_segments(origins, segments)
        return origins["doc_id"] > min_doc_ids[codes]

    for batch in rebatch_by_size(batches, _SHUFFLE_BATCH_BYTES):
        origins, segments, partition_keys = _split_segments(batch, window)
        is_duplicate = flag_duplicates(origins, segments)
        is_hot = hot_keys.value.get(partition_keys) != arrays.HashTable.ABSENT
        yield pack_duplicates(origins[is_duplicate])
        is_regular = ~is_duplicate & ~is_hot
        yield pack_blocks(
            origins[is_regular], segments.filter(is_regular), partition_keys[is_regular]
        )

        # To avoid skew, split segments with a hot minimizer into windows and partition each window by its own hash.
        origins, hot_segments = origins[~is_duplicate & is_hot], TextBatch.of(
            segments.filter(~is_duplicate & is_hot)
        )
        counts = origins["length"] - window + 1
        for chunk in arrays.slice_by_weight(counts, 4 * _SUFFIXES_PER_BATCH):
            starts, window_origins = arrays.concat_ranges(
                hot_segments.offsets[chunk], counts[chunk]
            ), np.repeat(origins[chunk], counts[chunk])
            window_origins["start"], window_origins["length"] = (
                arrays.concat_ranges(origins["start"][chunk], counts[chunk]),
                window,
            )
            windows = copy_byte_ranges(hot_segments.data, starts, starts + window)
            is_duplicate = flag_duplicates(window_origins, windows)
            yield pack_duplicates(window_origins[is_duplicate])
            yield pack_blocks(
                window_origins[~is_duplicate],
                windows.filter(~is_duplicate),
                hash_strings(windows.filter(~is_duplicate)),
            )


def _find_repeated_windows(
    origins: np.ndarray, segments: pa.Array, window: int
) -> np.ndarray:
    """Return the origins of the byte ranges whose windows also occur in an earlier document.

    Identical segments are sorted only once, under their minimum ``doc_id``; occurrences in later documents match in full.
    """
    distinct, min_doc_ids, codes = _deduplicate_segments(origins, segments)
    texts = TextBatch.of(distinct)
    counts = np.diff(texts.offsets) - window + 1
    suffixes = arrays.concat_ranges(texts.offsets[:-1], counts)
    order, lcp = sort_suffixes(texts.data, suffixes, window)
    lpf = longest_previous_factors(np.repeat(min_doc_ids, counts)[order], lcp, window)
    match_offsets = np.sort(suffixes[order[lpf > 0]])
    run_starts, run_lengths = arrays.find_runs(
        arrays.change_mask(match_offsets - np.arange(len(match_offsets)))
    )

    is_duplicate = origins["doc_id"] > min_doc_ids[codes]
    bounds = np.searchsorted(match_offsets[run_starts], texts.offsets)
    codes = codes[~is_duplicate]
    n_runs = np.diff(bounds)[codes]
    match_origins = np.repeat(origins[~is_duplicate], n_runs)
    run_indices = arrays.concat_ranges(bounds[codes], n_runs)
    match_origins["start"] += match_offsets[run_starts[run_indices]] - np.repeat(
        texts.offsets[codes], n_runs
    )
    match_origins["length"] = run_lengths[run_indices] + window - 1
    return np.concatenate((origins[is_duplicate], match_origins))


def _search_bucket(
    bucket: pa.RecordBatch, window: int, decompress: Callable[[bytes], bytes]
) -> Iterator[np.ndarray]:
    yield _unpack_origins(bucket["origins"].filter(bucket["content"].is_null()))
    if not (blocks := bucket.drop_null()).num_rows:
        return
    origins = _unpack_origins(blocks["origins"])
    data = np.frombuffer(
        b"".join(map(decompress, *to_numpy_columns(blocks, "content"))), np.uint8
    )
    offsets = arrays.counts_to_offsets(origins["length"])
    minimizers = _compute_minimizers(
        sliding_window_view(data, window)[offsets[:-1]].ravel(), window
    )[::window].copy()

    # A minimizer that occurs in only one document cannot produce a match, so skip sorting its suffixes.
    order = np.argsort(minimizers)
    starts, counts = arrays.find_runs(arrays.change_mask(minimizers[order]))
    doc_ids = origins["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    n_suffixes = np.add.reduceat(origins["length"][order] - window + 1, starts)[
        is_shared
    ]
    starts = starts[is_shared]
    counts = counts[is_shared]
    for chunk in arrays.slice_by_weight(n_suffixes, _SUFFIXES_PER_BATCH):
        indices = order[arrays.concat_ranges(starts[chunk], counts[chunk])]
        yield _find_repeated_windows(
            origins[indices],
            copy_byte_ranges(data, offsets[indices], offsets[indices + 1]),
            window,
        )


def _search_buckets(
    window: int, dictionary: bytes, batches: Batches
) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for batch in rebatch_by_key(batches, "bucket"):
        for start, count in zip(
            *arrays.find_runs(arrays.change_mask(batch["bucket"].to_numpy()))
        ):
            match_origins = _search_bucket(
                batch.slice(start, count), window, decompress
            )
            yield _origins_to_spans(np.concatenate(list(match_origins)))


def _aggregate_spans(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_id, variant, start, end = _merge_spans(
            *to_numpy_columns(batch, *batch.column_names)
        )
        first, counts = arrays.find_runs(
            arrays.change_mask(doc_id) | arrays.change_mask(variant)
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield doc_id[first], variant[first], pa.ListArray.from_arrays(
            arrays.counts_to_offsets(counts), spans
        )


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBatch.of(column)
    base_offsets = texts.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        bound.to_numpy() + base_offsets for bound in spans.flatten().flatten()
    )
    retained = TextBatch.of(
        copy_byte_ranges(
            texts.data, np.append(0, ends), np.append(starts, len(texts.data))
        )
    )
    offsets = (
        texts.offsets
        - arrays.counts_to_offsets(ends - starts)[
            np.searchsorted(starts, texts.offsets)
        ]
    )
    return copy_byte_ranges(retained.data, offsets[:-1], offsets[1:])


def _find_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the maximal duplicate ``spans`` of each (``doc_id``, ``variant``) that repeats text from an earlier document."""
    counts = map_arrow_partitions(
        texts.select("text"),
        partial(_count_minimizers, window),
        "route long, segments long",
    )
    totals = counts.groupBy("route").agg(F.sum("segments").alias("segments"))
    hot_key_counts = totals.filter(F.col("segments") * window > bucket_bytes // 4)
    hot_keys = (
        hot_key_counts.orderBy(F.desc("segments"), "route")
        .limit(_MAX_HOT_MINIMIZERS)
        .toArrow()["route"]
        .to_numpy()
    )
    hot_key_table = arrays.HashTable.of(
        hot_keys.view(np.uint64), np.zeros_like(hot_keys)
    )
    hot_key_broadcast = texts.sparkSession.sparkContext.broadcast(hot_key_table)

    n_buckets = ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bucket_bytes
    )
    dictionary = _build_compression_dictionary(texts)
    partition_fn = partial(
        _partition_segments, window, n_buckets, hot_key_broadcast, dictionary
    )
    blocks = map_arrow_partitions(
        texts, partition_fn, "bucket long, origins binary, content binary"
    )
    n_tasks = max(min(n_buckets, _LONE_BUCKETS), n_buckets // _BUCKETS_PER_TASK)
    buckets = blocks.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
    spans = map_arrow_partitions(
        buckets, partial(_search_buckets, window, dictionary), _SPAN_FIELDS
    )
    schema = "doc_id long, variant long, spans array<struct<start int, end int>>"
    return materialize(
        map_arrow_partitions(
            spans.repartition("doc_id").sortWithinPartitions("doc_id"),
            _aggregate_spans,
            schema,
        )
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Add ``removed_spans`` and the deduplicated ``text`` as ``kept``, overwriting any columns with those names.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller
    ``doc_id``. Matching uses the original text and ignores repeats within a document. Spans are maximal and end-exclusive.
    A span may split a multibyte character, so ``kept`` is binary. ``bucket_bytes`` is the target text size per sort bucket.

    All rows are preserved, and null text is treated as empty. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_ANCHOR_BYTES}")
    variant_col = unique_column_name(docs, "variant")
    spans_col = unique_column_name(docs, "found")
    doc_id = F.col("doc_id").cast("long")
    content = F.col("text").cast("binary")
    duplicate_ids = materialize(docs.groupBy("doc_id").count().filter("count > 1"))
    rows = join_lookup(
        docs, F.col("doc_id"), broadcast_if_small(duplicate_ids, 16), variant_col
    )
    rows = rows.withColumn(
        variant_col,
        F.when(F.col(variant_col).isNull(), 0).otherwise(F.xxhash64("text")),
    )

    texts = (
        rows.filter(doc_id.isNotNull())
        .select(doc_id, variant_col, content)
        .toDF("doc_id", "variant", "text")
    )
    spans = _find_spans(texts, min_bytes, bucket_bytes).select(
        F.struct("doc_id", "variant"), "spans"
    )
    join_key = F.struct(doc_id.alias("doc_id"), F.col(variant_col).alias("variant"))
    rows = join_lookup(
        rows, join_key, broadcast_if_small(spans, 16 + 8 * F.size("spans")), spans_col
    )
    removed_spans = F.coalesce(spans_col, F.array())
    deduplicated_text = make_text_udf(docs.sparkSession, _remove_spans, "binary")(
        content, removed_spans
    )
    return rows.withColumns(
        {"removed_spans": removed_spans, "kept": deduplicated_text}
    ).drop(variant_col, spans_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 50 bytes or more, and a hash of the deduplicated text."""
    rows = remove_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
