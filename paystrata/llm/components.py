"""Connected components of a similarity graph, with edges contracted per partition before the distributed passes."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.workers import Batches, map_arrow_partitions, to_numpy_columns
from paystrata.operators.components import connected_components
from paystrata.storage.scratch import Scratch


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest and return the result. Each node points to its tree's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Batches) -> Iterator[tuple]:
    if buffered := list(batches):
        nodes, endpoints = np.unique(
            np.stack(to_numpy_columns(pa.concat_batches(buffered), "low", "high")),
            return_inverse=True,
        )
        roots = nodes[union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield nodes[roots != nodes], roots[roots != nodes]


def find_connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    That smallest node is itself omitted. Each task first contracts its bounded partition of edges into star graphs,
    so the distributed passes only have to merge components that span multiple partitions.
    """
    endpoint_cols = edges.columns
    edges = scratch.store(
        edges.select(F.least(*endpoint_cols), F.greatest(*endpoint_cols))
        .toDF("low", "high")
        .filter("low < high")
    )
    num_partitions = ceil(edges.count() / edges_per_task)
    partitioned = (
        edges.repartitionByRange(num_partitions, "low", "high")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    star_edges = map_arrow_partitions(
        partitioned, _contract_edges, "node long, component long"
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else scratch.store(star_edges)
    )
