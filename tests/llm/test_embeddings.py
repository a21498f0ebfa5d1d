from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystrata.llm.embeddings import group_by_cosine_similarity, embedding_duplicates
from tests.llm.corpus import connected_components
from tests.support import to_multiset, create_dataframe, get_sample_dir


def make_vectors_df(spark, rows, element_type="double"):
    df = create_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": f"array<{element_type}>"}
    )
    return df.withColumns(
        {column: F.lit("mine") for column in ("vector", "node", "n_links", "kept")}
    )


@pytest.mark.parametrize(("dims", "threshold"), [(64, 0.9), (11, 0.8)])
def test_neighbor_counts_and_groups_match_brute_force(spark, large, dims, threshold):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(40, dims))[np.minimum(rng.integers(0, 60, 400), 39)]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.35) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors = (
        np.concatenate((vectors, vectors[:20], vectors[:5]))
        .astype(np.float32)
        .astype(np.float64)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())), "float")
    groups_df = group_by_cosine_similarity(
        vectors_df, threshold, **({"piece_values": dims * 24} if large else {})
    )
    assert to_multiset(groups_df) == Counter(
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (30, [1.0, 1.0, 0.0])]
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    rows += [
        (40, [1.0, 0.0, 0.0, 0.0]),
        (41, [9.0, 3.0, 3.0, 1.0]),
        (42, [9.0, -3.0, -3.0, -1.001]),
    ]
    expected_singletons = [(n, 0, n, True) for n in (*range(12), None, 30, 42)]
    expected_grouped = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert to_multiset(
        group_by_cosine_similarity(make_vectors_df(spark, rows))
    ) == Counter(expected_singletons + expected_grouped)


def test_empty_input_returns_no_groups(spark):
    assert group_by_cosine_similarity(make_vectors_df(spark, [])).isEmpty()


def test_sample_output_has_one_row_per_vector(spark):
    groups_df = embedding_duplicates(spark, get_sample_dir("sf0.001"))
    assert to_multiset(groups_df, "vec_id") == to_multiset(
        spark.read.parquet(f"{get_sample_dir('sf0.001')}/embeddings.parquet"), "vec_id"
    )
