"""Exact Jaccard similarity self-join on word shingles, using prefix, length and bitmap filters.

Shingles are globally ordered by approximate frequency, rarest first. Similar sets have similar sizes and share a prefix
shingle, so candidates are blocked into *tiles*: the sets in one size band with a given shingle in their prefix. Each
set has a bitmap signature, built by toggling one hashed bit per shingle. The Hamming distance between two bitmaps is at
most the size of the sets' symmetric difference, which gives an upper bound on their overlap (Sandes et al., 2020). Only
pairs that pass this filter are verified by sorted-array intersection.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width produces one
shingle; a null or blank text produces none and never matches. Shingles are compared by their 64-bit hashes.
Rows with a null ``doc_id`` never match. Rows with a duplicate ``doc_id`` are compared individually, and the id gets the
union of their matches. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.components import find_connected_components
from paystrata.llm.frames import (
    broadcast_if_small,
    join_lookup,
    read_table,
    unique_column_name,
)
from paystrata.llm.text import TextBatch, hash_strings
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    to_numpy_columns,
    rebatch_by_size,
    rebatch_by_key,
)
from paystrata.operators.sieve import possibly_among
from paystrata.storage.scratch import Scratch, materialize

_BAND_RATIO = 1.5
_SMALL_TILE_SIZE = 3
_MAX_RANKED_SHINGLES = 1 << 18
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. ``bitmap_bits`` and ``tile_side`` affect performance only, not results."""

    width: int = 5
    threshold: float = 0.8
    bitmap_bits: int = 2048
    tile_side: int = 256

    def __post_init__(self):
        sizes = self.width, self.tile_side, self.bitmap_bits
        if not 0 < self.threshold <= 1 or min(sizes) < 1 or self.bitmap_bits % 64:
            raise ValueError(
                "need a threshold in (0, 1], positive sizes and a multiple of 64 bitmap bits"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def holds(self, overlap, left_size, right_size):
        """Check whether the overlap meets the Jaccard threshold, in integer arithmetic. Accepts arrays or columns."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (left_size + right_size - overlap) * numerator

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def margin(self, size: int) -> int:
        """Return the prefix extension for prefiltering. Any match shares at least this many extended prefix shingles."""
        return -(-self.least_overlap(size) // 20)


def _build_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = TextBatch.of(column).lower_ascii()
    words = texts.words(~texts.spaces())
    # Zero-pad between texts so that a text shorter than the shingle width still produces one shingle.
    padded = np.zeros(len(words.codes) + (len(column) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners() * width] = hash_strings(
        words.vocabulary
    )[words.codes]
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = arrays.mix_hash64(shingles) + padded[step : step - width]
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(column)) * width
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        arrays.sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _select_prefixes(
    sets: list[np.ndarray], lengths: list[int], frequencies: arrays.HashTable
) -> pa.Array:
    """Return the prefix of each set, with shingles ordered by ascending frequency and then by hash."""
    counts = np.split(
        frequencies.get(np.concatenate(sets)),
        np.cumsum([len(shingles) for shingles in sets[:-1]], dtype=int),
    )
    orders = (np.argsort(count, kind="stable") for count in counts)
    prefixes = [
        shingles[order[:length]]
        for shingles, order, length in zip(sets, orders, lengths)
    ]
    return pa.ListArray.from_arrays(
        arrays.counts_to_offsets(lengths), np.concatenate(prefixes).view(np.int64)
    )


def _count_repeated_shingles(
    config: SimilarityConfig, batches: Batches
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        shingles = np.sort(
            np.concatenate(_build_shingle_sets(batch["text"], config.width))
        )
        starts, counts = arrays.find_runs(arrays.change_mask(shingles))
        yield shingles[starts[counts > 2]].view(np.int64), counts[counts > 2]


def _summarise_shingle_sets(
    config: SimilarityConfig, frequencies: Broadcast, batches: Batches
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        sets = _build_shingle_sets(batch["text"], config.width)
        sizes = [len(shingles) for shingles in sets]
        lengths = [
            size - config.least_overlap(size) + config.margin(size) for size in sizes
        ]
        max_unshared = [
            length - config.margin(config.least_overlap(size))
            for size, length in zip(sizes, lengths)
        ]
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        yield batch["doc_id"], sizes, digests, max_unshared, _select_prefixes(
            sets, lengths, frequencies.value
        )


def _compute_signatures(
    config: SimilarityConfig, frequencies: Broadcast, batches: Batches
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        sets = _build_shingle_sets(batch["text"], config.width)
        sizes = [len(shingles) for shingles in sets]
        min_overlaps = [config.least_overlap(size) for size in sizes]
        prefixes = _select_prefixes(
            sets,
            [
                min(size, size - overlap + 1)
                for size, overlap in zip(sizes, min_overlaps)
            ],
            frequencies.value,
        )
        bit_indices = (
            shingles.view(np.int64) % config.bitmap_bits for shingles in sets
        )
        bitmaps = [
            np.packbits(np.bincount(bits, minlength=config.bitmap_bits) & 1).tobytes()
            for bits in bit_indices
        ]
        yield batch["doc_id"], sizes, min_overlaps, prefixes, bitmaps, [
            shingles.tobytes() for shingles in sets
        ]


def _filter_candidate_pairs(
    config: SimilarityConfig, batches: Batches
) -> Iterator[tuple]:
    """Pair each cell's probe rows (``asks``) with its build rows (``answers``) and filter by the overlap bounds."""
    for batch in rebatch_by_key(batches, "cell"):
        cell, set_id, label, size, position, previous = to_numpy_columns(
            batch, "cell", "set_id", "label", "size", "position", "previous"
        )
        in_band, is_probe_set, is_probe_row, is_build_row = to_numpy_columns(
            batch, "in_band", "asker", "asks", "answers"
        )
        bitmaps = (
            TextBatch.of(batch["bitmap"]).data.view(np.uint64).reshape(len(cell), -1)
        )
        probe_indices = np.flatnonzero(is_probe_row)
        cell_starts = np.searchsorted(cell, cell[probe_indices])
        cell_sizes = np.searchsorted(cell, cell[probe_indices], "right") - cell_starts
        for chunk in arrays.slice_by_weight(cell_sizes, _PAIRS_PER_BATCH):
            a = np.repeat(probe_indices[chunk], cell_sizes[chunk])
            b = arrays.concat_ranges(cell_starts[chunk], cell_sizes[chunk])
            mask = (
                is_build_row[b]
                & (label[a] != label[b])
                & (~is_probe_set[b] | (set_id[a] < set_id[b]))
            )
            # A pair only needs checking in the tile for its smaller set's band and its first shared shingle.
            mask &= (in_band[a] | in_band[b]) & (previous[a] != previous[b])
            mask &= config.holds(
                np.minimum(size[a] - position[a], size[b] - position[b]),
                size[a],
                size[b],
            )
            a, b = a[mask], b[mask]
            hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
                axis=1, dtype=np.int64
            )
            mask = config.holds(
                (size[a] + size[b] - hamming_distance) // 2, size[a], size[b]
            )
            yield set_id[a[mask]], set_id[b[mask]]


def _compute_intersections(
    config: SimilarityConfig, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        sizes = np.zeros((3, batch.num_rows), np.int64)
        for row, pair in enumerate(
            zip(batch["left_shingles"], batch["right_shingles"])
        ):
            left, right = (
                np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
            )
            overlap = np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
            sizes[:, row] = overlap, len(left), len(right)
        is_match = config.holds(*sizes)
        left_id, right_id = (
            ids[is_match] for ids in to_numpy_columns(batch, "left_id", "right_id")
        )
        overlap, left_size, right_size = sizes[:, is_match]
        yield np.minimum(left_id, right_id), np.maximum(left_id, right_id), overlap / (
            left_size + right_size - overlap
        )


class _TiledJoin:
    """Materialized stages of a join: per-row summaries (``outlines``), candidate ``sets`` and tile ``members``."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, scratch: Scratch):
        self.rule, self.scratch = config, scratch
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        frequencies = docs.sparkSession.sparkContext.broadcast(
            self._common_shingles(docs)
        )

        schema = "doc_id long, size long, digest binary, most_unshared long, prefix array<long>"
        summaries = map_arrow_partitions(
            docs, partial(_summarise_shingle_sets, config, frequencies), schema
        )
        self.outlines = scratch.store(
            summaries.withColumn("row", F.monotonically_increasing_id())
        )
        self.copies = scratch.store(self._copies())

        candidate_ids = broadcast_if_small(scratch.store(self._screen()))
        schema = "doc_id long, size long, least_size long, prefix array<long>, bitmap binary, shingles binary"
        sets = map_arrow_partitions(
            docs.join(candidate_ids, "doc_id", "left_semi"),
            partial(_compute_signatures, config, frequencies),
            schema,
        )
        self.sets = scratch.store(
            sets.filter("size > 0").withColumn(
                "set_id", F.monotonically_increasing_id()
            )
        )
        self.members = scratch.store(self._members())
        frequencies.unpersist()

    def _common_shingles(self, docs: DataFrame) -> arrays.HashTable:
        """Estimate log2 counts of the most frequent shingles. This ordering keeps tiles small without affecting results."""
        batch_counts = map_arrow_partitions(
            docs.select("text"),
            partial(_count_repeated_shingles, self.rule),
            "shingle long, docs long",
        )
        totals = batch_counts.groupBy("shingle").agg(F.sum("docs").alias("docs"))
        top = (
            totals.orderBy(F.desc("docs"), "shingle")
            .limit(_MAX_RANKED_SHINGLES)
            .toArrow()
        )
        shingles = top["shingle"].to_numpy()
        counts = top["docs"].to_numpy()
        return arrays.HashTable.of(
            shingles.view(np.uint64), np.log2(counts).astype(int)
        )

    def _copies(self) -> DataFrame:
        """Return the ``row`` and ``doc_id`` of each duplicate shingle set, with the canonical row's id as ``first_id``."""
        rows = self.outlines.filter("doc_id is not null and size > 0")
        digest_groups = rows.groupBy("digest").agg(
            F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("rows")
        )
        digest_groups = broadcast_if_small(
            self.scratch.store(digest_groups.filter("rows > 1")), 32
        )
        duplicates = rows.join(digest_groups, "digest").filter("row <> first.row")
        return duplicates.selectExpr("row", "doc_id", "first.doc_id as first_id")

    def _screen(self) -> DataFrame:
        """Return the ``doc_id`` of each distinct set that shares enough prefix shingles to be a match candidate."""
        rows = self.outlines.filter("doc_id is not null and size > 0")
        rows = rows.join(broadcast_if_small(self.copies), "row", "left_anti")
        by_shingle = rows.select("row", F.explode("prefix").alias("shingle")).groupBy(
            "shingle"
        )
        singletons = by_shingle.agg(
            F.min("row").alias("row"), F.count("*").alias("holders")
        ).filter("holders = 1")
        unshared_counts = singletons.groupBy("row").agg(F.count("*").alias("unshared"))
        return (
            rows.join(unshared_counts, "row", "left")
            .filter("coalesce(unshared, 0) <= most_unshared")
            .select("doc_id")
        )

    def _members(self) -> DataFrame:
        """Return one row per set and tile, pruning tiles that cannot produce a new candidate pair."""

        def size_band(size_col: str) -> Column:
            return F.floor(F.log(_BAND_RATIO, size_col))

        previous_shingles = F.slice(
            F.array_prepend("prefix", F.col("set_id")), 1, F.size("prefix")
        )
        prefix_entries = F.arrays_zip("prefix", previous_shingles.alias("before"))
        bands = self.sets.withColumn(
            "band", F.explode(F.sequence(size_band("least_size"), size_band("size")))
        )
        members = bands.select(
            "*", F.posexplode(prefix_entries).alias("position", "step")
        ).select(
            F.xxhash64("band", "step.prefix").alias("tile"),
            "set_id",
            F.col("doc_id").alias("label"),
            "size",
            "position",
            F.col("step.before").alias("previous"),
            (F.col("band") == size_band("size")).alias("in_band"),
        )
        size = F.col("size")
        tiles = members.groupBy("tile").agg(
            F.count("*").alias("members"),
            F.min_by("set_id", F.col("position") * 2.0**53 + F.col("label")).alias(
                "leader"
            ),
            (F.min("previous") < F.max("previous")).alias("is_new"),
            F.bool_or(
                F.col("in_band") & self.rule.holds(size - F.col("position"), size, size)
            ).alias("is_early"),
        )
        tiles = self.scratch.store(
            tiles.filter("is_new and is_early").drop("is_new", "is_early")
        )
        return members.join(broadcast_if_small(tiles, 24), "tile")

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Pair each probe set (``asker``) with the members of its tile and return the pairs that pass the filters.

        To limit skew, each tile is split into a grid of cells, with probe sets hashed to rows and all members to columns.
        """

        def partition_axis(count_col: str) -> tuple[Column, Column]:
            n_buckets = F.ceil(F.col(count_col) / self.rule.tile_side)
            return F.pmod(F.xxhash64("set_id"), n_buckets), F.sequence(
                F.lit(0), n_buckets - 1
            )

        def make_cell(grid_row: Column, grid_col: Column) -> Column:
            return F.struct(grid_row.alias("down"), grid_col.alias("across"))

        (grid_row, grid_rows), (grid_col, grid_cols) = partition_axis(
            "askers"
        ), partition_axis("members")
        build_cells = F.transform(grid_rows, lambda row: make_cell(row, grid_col))
        probe_cells = F.transform(
            F.array_remove(grid_cols, grid_col), lambda col: make_cell(grid_row, col)
        )
        cells = F.when(F.col("asker"), F.concat(build_cells, probe_cells)).otherwise(
            build_cells
        )
        cell_members = members.join(
            self.sets.select("set_id", "bitmap"), "set_id"
        ).select("*", F.inline(cells))
        cell_members = cell_members.select(
            F.xxhash64("tile", "down", "across").alias("cell"),
            (F.col("asker") & (F.col("down") == grid_row)).alias("asks"),
            (F.col("across") == grid_col).alias("answers"),
            *(
                "set_id",
                "label",
                "size",
                "position",
                "previous",
                "in_band",
                "asker",
                "bitmap",
            ),
        )
        cell_members = cell_members.repartition("cell").sortWithinPartitions("cell")
        return map_arrow_partitions(
            cell_members,
            partial(_filter_candidate_pairs, self.rule),
            "left long, right long",
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        pairs = candidates = self.scratch.store(pairs)
        for side in ("right", "left"):
            sets = self.sets.select("set_id", "doc_id", "shingles").toDF(
                side, f"{side}_id", f"{side}_shingles"
            )
            pairs = pairs.join(possibly_among(sets, candidates, [side]), side).drop(
                side
            )
        return map_arrow_partitions(
            pairs,
            partial(_compute_intersections, self.rule),
            "left_id long, right_id long, similarity double",
        )

    def links_to_leaders(self) -> DataFrame:
        """Match each set to at most one large tile's representative (``leader``) to seed connected components cheaply."""
        members = self.members.filter(F.col("members") > _SMALL_TILE_SIZE)
        members = members.withColumns(
            {"asker": F.col("set_id") == F.col("leader"), "askers": F.lit(1)}
        )
        return self._verify(
            self._candidates(members).groupBy("right").agg(F.min("left").alias("left"))
        )

    def links_across(self, members: DataFrame) -> DataFrame:
        """Return all matches between members with different labels. Those with a tile's most common label skip probing."""
        label_counts = members.groupBy("tile", "label").count()
        n_probes = F.sum("count") - F.max("count")
        tiles = label_counts.groupBy("tile").agg(
            F.max_by("label", "count").alias("commonest"), n_probes.alias("askers")
        )
        tiles = broadcast_if_small(self.scratch.store(tiles.filter("askers > 0")), 24)
        members = members.join(tiles, "tile").withColumn(
            "asker", F.col("label") != F.col("commonest")
        )
        return self._verify(self._candidates(members).distinct())


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping of documents with identical sets.

    The first DataFrame has ``left_id`` < ``right_id`` and their ``similarity``; each set is represented by its minimum
    id. The second maps the ``doc_id`` of each remaining duplicate to that ``first_id``.
    """
    with Scratch(docs.sparkSession) as scratch:
        tiled_join = _TiledJoin(docs, config, scratch)
        pairs = tiled_join.links_across(tiled_join.members).groupBy(
            "left_id", "right_id"
        )
        duplicates = (
            tiled_join.copies.drop("row").filter("doc_id <> first_id").distinct()
        )
        return materialize(
            pairs.agg(F.max("similarity").alias("similarity"))
        ), materialize(duplicates)


def group_by_jaccard_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Sets are first compared with their tiles' representatives, then only with candidates in other components. This
    preserves connectivity while making the cost of a large near-duplicate cluster roughly linear instead of quadratic.
    """
    with Scratch(docs.sparkSession) as scratch:
        tiled_join = _TiledJoin(docs, config, scratch)
        seed_components = find_connected_components(
            tiled_join.links_to_leaders().drop("similarity"), scratch
        )
        members = join_lookup(
            tiled_join.members,
            F.col("label"),
            broadcast_if_small(seed_components, 16),
            "known",
        )
        remaining_edges = tiled_join.links_across(
            members.withColumn("label", F.coalesce("known", "label"))
        ).drop("similarity")
        components = find_connected_components(
            remaining_edges.union(seed_components).union(tiled_join.copies.drop("row")),
            scratch,
        )
        rows = join_lookup(
            tiled_join.outlines,
            F.col("doc_id"),
            broadcast_if_small(components, 16),
            "least",
        )
        return materialize(
            rows.selectExpr(
                "doc_id",
                "size as n_shingles",
                "coalesce(least, doc_id) as component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the minimum id in each near-duplicate group, breaking ties by ascending text.

    Rows with a null id are always kept. Rows with no words belong to no group and are only deduplicated by id.
    """
    groups = (
        group_by_jaccard_similarity(docs, config)
        .filter("doc_id is not null")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = groups.filter("doc_id <> component_id or count > 1")
    keep_col = unique_column_name(docs, "fate")
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "doc_id = component_id as stays")
    )
    rows = join_lookup(
        docs, F.col("doc_id"), broadcast_if_small(duplicates, 9), keep_col
    )
    unique_rows = rows.filter(F.col(keep_col).isNull()).drop(keep_col)
    if duplicates.filter("stays").isEmpty():
        return unique_rows
    tied_rows = (
        rows.filter(F.col(keep_col))
        .drop(keep_col)
        .select("doc_id", "text", F.struct("*").alias("row"))
    )
    canonical_row = F.min_by(
        "row", F.struct(F.isnull("text"), "text", F.to_json("row"))
    )
    return unique_rows.union(
        tied_rows.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by a Jaccard similarity of 0.85 or more between their four-word shingles."""
    return group_by_jaccard_similarity(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=4, threshold=0.85),
    )
