"""Exact cosine similarity join of embeddings, using the pigeonhole principle over subspaces.

Unit vectors with a cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``. The vectors are
rotated to balance variance across axes, then split into low-dimensional blocks. A similar pair must be within the
proportional share of that distance bound in at least one block. Each block is therefore range-joined independently,
on a grid whose cell width is the block's radius, and all candidates are verified on full vectors in double precision.

Cells are split into chunks of bounded size, and each task returns link counts and a spanning forest instead of pairs.
The pruning rate depends on the threshold and the data: for vectors distributed uniformly over the sphere, the
candidates are a small but constant fraction of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.components import find_connected_components, union_edges
from paystrata.llm.frames import broadcast_if_small, join_lookup, read_table
from paystrata.llm.workers import Batches, map_arrow_partitions
from paystrata.storage.scratch import Scratch, materialize

Pairs = tuple[np.ndarray, np.ndarray]

_PROBES_PER_BATCH = 64
_VALUES_PER_BATCH = 1 << 17
_QUANTISATION_SCALE = 2.0**25


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTISATION_SCALE) / _QUANTISATION_SCALE


@lru_cache(maxsize=4)
def _build_rotation_matrix(dims: int) -> np.ndarray:
    return _quantise(
        np.linalg.qr(np.random.RandomState(dims).standard_normal((dims, dims)))[0]
    )


class _Vectors:
    """A batch of equal-dimension vectors: double-precision ``values``, their ``norms`` and ``rotated`` unit vectors."""

    def __init__(self, column: pa.Array):
        values = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))
        # Quantising both factors makes the product exact, so all tasks agree regardless of summation order.
        self.rotated = _quantise(
            self.values / self.norms[:, None]
        ) @ _build_rotation_matrix(values.shape[1])


@dataclass(frozen=True)
class _Subspaces:
    threshold: float
    block_dims: int

    def blocks(self, dims: int) -> list[tuple[slice, float]]:
        """Return each block's axes and its share of the squared distance bound, including a rounding tolerance."""
        max_sq_dist = (sqrt(2 - 2 * self.threshold) + 1e-4) ** 2
        n_blocks = ceil(dims / self.block_dims)
        offsets = [dims * block // n_blocks for block in range(n_blocks + 1)]
        return [
            (slice(start, stop), max_sq_dist * (stop - start) / dims)
            for start, stop in zip(offsets, offsets[1:])
        ]

    def cells(self, grid_axes: int, batches: Batches) -> Iterator[tuple]:
        """Assign each vector to one grid cell per block, using the block's first ``grid_axes`` axes."""
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = batch.filter(lengths == dims)
                rotated = _Vectors(rows["vector"]).rotated
                blocks = self.blocks(dims)
                cells = np.zeros((rows.num_rows, len(blocks), grid_axes), np.int32)
                for block, (axes, max_sq_dist) in enumerate(blocks):
                    coords = rotated[:, axes][:, :grid_axes]
                    cells[:, block, : coords.shape[1]] = np.floor(
                        coords / sqrt(max_sq_dist)
                    )
                yield *rows.columns, cells.tolist()

    def links(self, left: _Vectors, right: _Vectors, block: int) -> Iterator[Pairs]:
        """Yield similar pairs. To avoid duplicates, only the first block within its distance bound emits a pair."""
        blocks = self.blocks(left.values.shape[1])
        axes, max_sq_dist = blocks[block]
        batch_size = max(_VALUES_PER_BATCH // left.values.shape[1], 1)
        for probes, matches in _range_join(
            left.rotated[:, axes], right.rotated[:, axes], max_sq_dist, left is right
        ):
            for start in range(0, len(probes), batch_size):
                a = probes[start : start + batch_size]
                b = matches[start : start + batch_size]
                cosines = np.einsum("ij,ij->i", left.values[a], right.values[b]) / (
                    left.norms[a] * right.norms[b]
                )
                a = a[cosines >= self.threshold]
                b = b[cosines >= self.threshold]
                if len(a):
                    sq_diffs = np.square(left.rotated[a] - right.rotated[b])
                    within_bound = [
                        sq_diffs[:, block_axes].sum(axis=1) <= bound
                        for block_axes, bound in blocks
                    ]
                    is_first = np.argmax(within_bound, axis=0) == block
                    yield a[is_first], b[is_first]

    def join(self, batches: Batches) -> Iterator[tuple]:
        """Join each pair of chunks, yielding the linked vectors with their link counts and union-find root ids."""
        for batch in batches:
            for block, left_chunk, right_chunk in zip(
                batch["block"].to_pylist(), batch["left"], batch["right"]
            ):
                chunks = [
                    chunk.values
                    for chunk in (left_chunk, right_chunk)
                    if chunk.is_valid
                ]
                sides = [_Vectors(chunk.field("vector")) for chunk in chunks]
                node, vec_id, copies = (
                    np.concatenate([chunk.field(name) for chunk in chunks])
                    for name in ("node", "vec_id", "copies")
                )
                n_links = np.zeros(len(node), np.int64)
                roots = np.arange(len(node))
                for a, b in self.links(sides[0], sides[-1], block):
                    b = b + len(node) - len(chunks[-1])
                    np.add.at(n_links, a, copies[b])
                    np.add.at(n_links, b, copies[a])
                    roots = union_edges(roots, a, b)
                has_links = n_links > 0
                yield node[has_links], n_links[has_links], vec_id[has_links], vec_id[
                    roots[has_links]
                ]


def _range_join(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float, is_self_join: bool
) -> Iterator[Pairs]:
    """Yield a superset of the pairs within squared distance ``max_sq_dist``, sweeping along the last axis."""
    left_order, right_order = (
        np.argsort(points[:, -1], kind="stable") for points in (left, right)
    )
    left, right, radius = left[left_order], right[right_order], sqrt(max_sq_dist) + 1e-9
    # Two extra columns make the dot product (max_sq_dist - squared distance) / 2, with a tolerance for float32.
    probes = np.column_stack(
        (
            left,
            (max_sq_dist + 1e-5 - np.square(left).sum(axis=1)) / 2,
            np.ones(len(left)),
        )
    )
    targets = np.column_stack(
        (right, np.ones(len(right)), np.square(right).sum(axis=1) / -2)
    )
    probes = probes.astype(np.float32)
    targets = targets.astype(np.float32)
    sweep_keys = right[:, -1].copy()
    for start in range(0, len(left), _PROBES_PER_BATCH):
        rows = slice(start, start + _PROBES_PER_BATCH)
        low, high = np.searchsorted(
            sweep_keys, (left[start, -1] - radius, left[rows][-1, -1] + radius)
        )
        low = max(low, start) if is_self_join else low
        if low < high:
            a, b = np.divmod(
                np.flatnonzero(probes[rows] @ targets[low:high].T >= 0), high - low
            )
            a, b = a + start, b + low
            selection = a < b if is_self_join else slice(None)
            yield left_order[a[selection]], right_order[b[selection]]


def _valid_embedding_or_null(rows: DataFrame) -> Column:
    """Return ``embedding`` if it is a finite, non-zero vector with a non-null ``vec_id``, otherwise null."""
    vector = F.col("embedding")
    if rows.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0),
        vector,
    )


def _build_chunk_pairs(
    node_cells: DataFrame, grid_axes: int, piece_values: int, scratch: Scratch
) -> DataFrame:
    """Split cells into chunks, and pair each chunk with itself (``right`` is null) and once with each neighbour."""
    members = node_cells.select(
        "*", F.posexplode("cells").alias("block", "cell")
    ).withColumn("dims", F.size("vector"))
    cell_keys = ["dims", "block", "cell"]
    cells = members.groupBy(*cell_keys).agg(
        F.ceil(F.sum("dims") / piece_values).alias("parts")
    )
    cells = scratch.store(cells.withColumn("cell_id", F.monotonically_increasing_id()))
    members = members.join(broadcast_if_small(cells, 24 + 4 * grid_axes), cell_keys)
    chunks = members.groupBy(
        F.struct("cell_id", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    ).agg(F.collect_list(F.struct("node", "vec_id", "copies", "vector")))

    ids = cells.selectExpr(
        *cell_keys,
        "explode(transform(sequence(0, parts - 1), part -> struct(cell_id, part))) as id",
    )
    neighbour_expr = (
        "transform(cell, (at, axis) -> at + int(move / pow(3, axis)) % 3 - 1) as cell"
    )
    offsets = ids.withColumn(
        "move", F.explode(F.sequence(F.lit(0), F.lit(3**grid_axes - 1)))
    )
    pairs = (
        offsets.selectExpr("dims", "block", neighbour_expr, "id as left_id")
        .join(ids, cell_keys)
        .filter("left_id <= id")
    )
    pairs = pairs.join(chunks.toDF("left_id", "left"), "left_id").select(
        "block", "left_id", "left", "id"
    )
    pairs = pairs.join(chunks.toDF("id", "right"), "id")
    return pairs.select(
        "block",
        "left",
        F.when(F.col("id") != F.col("left_id"), F.col("right")).alias("right"),
    )


def group_by_cosine_similarity(
    rows: DataFrame,
    threshold: float = 0.9,
    block_dims: int = 8,
    piece_values: int = 1 << 19,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``. A row has no links if
    its id is null or its vector is null, empty, zero or contains a null or non-finite value. Vectors of different
    dimensions are never linked. Duplicate rows count as separate vectors, and rows with the same id belong to the same
    component. Other columns are ignored. Each task joins two chunks of about ``piece_values`` values at a time.
    """
    if not -1 <= threshold <= 1 or min(block_dims, piece_values) < 1:
        raise ValueError("need a threshold in [-1, 1] and positive sizes")
    subspaces = _Subspaces(threshold, block_dims)
    rows = rows.select(
        F.col("vec_id").cast("long"), _valid_embedding_or_null(rows).alias("vector")
    )
    with Scratch(rows.sparkSession) as scratch:
        by_vector = rows.filter("vector is not null").groupBy("vector")
        nodes = by_vector.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        nodes = scratch.store(nodes.withColumn("node", F.monotonically_increasing_id()))

        # Each extra grid axis triples a cell's neighbours, so it only pays off with four times as many chunks.
        n_chunks = max(
            (nodes.agg(F.sum(F.size("vector"))).first()[0] or 0) / piece_values, 4
        )
        grid_axes = min(int(log(n_chunks, 4)), block_dims)
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*nodes.dtypes, ("cells", "array<array<int>>")]
        )
        node_cells = scratch.store(
            map_arrow_partitions(nodes, partial(subspaces.cells, grid_axes), schema)
        )
        pairs = _build_chunk_pairs(node_cells, grid_axes, piece_values, scratch)
        matches = scratch.store(
            map_arrow_partitions(
                pairs, subspaces.join, "node long, n_links long, vec_id long, root long"
            )
        )

        totals = nodes.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        totals = totals.selectExpr(
            "vector",
            "vec_id as first_id",
            "copies - 1 + coalesce(n_links, 0) as n_links",
        )
        link_counts = scratch.store(rows.join(totals, "vector", "left").drop("vector"))
        components = find_connected_components(
            matches.select("vec_id", "root").union(
                link_counts.select("vec_id", "first_id")
            ),
            scratch,
        )
        result = join_lookup(
            link_counts, F.col("vec_id"), broadcast_if_small(components, 16), "least"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(least, vec_id) as component_id",
            "least is null as kept",
        )
        return materialize(result)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and flag the lowest id in each group as ``kept``."""
    return group_by_cosine_similarity(read_table(spark, data_dir, "embeddings"))
