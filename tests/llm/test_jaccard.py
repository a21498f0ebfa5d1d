from collections import Counter
from itertools import combinations

import pytest

from paystrata.llm import jaccard
from paystrata.llm.frames import read_table
from paystrata.llm.jaccard import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    connected_components,
    assign_random_ids,
    random_text,
)
from tests.support import to_multiset, get_sample_dir


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(rows: list[tuple], width: int, threshold_percent: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if doc_id is not None and (doc_shingles := shingles(text, width))
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def expected_groups(rows: list[tuple], width: int, threshold_percent: int) -> Counter:
    component_ids = connected_components(
        [doc_id for doc_id, _ in rows], all_links(rows, width, threshold_percent)
    )
    return Counter(
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    )


@pytest.fixture
def rows(rng):
    """Generate a corpus of near-duplicate documents.

    Includes clusters above and below the similarity threshold, a transitive chain with dissimilar endpoints,
    duplicates, and documents that share a boilerplate footer.
    """
    texts = []
    for n_words, n_variants in (
        (3, 4),
        (12, 6),
        (40, 12),
        (90, 40),
        (130, 8),
        (600, 5),
    ):
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 40))
            for _ in range(n_variants)
        ] + [original.upper()]
    texts.append(random_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1) + " " + random_text(rng, 3))
    footer = random_text(rng, 50)
    return assign_random_ids(
        rng,
        texts
        + [f"{random_text(rng, rng.randint(1, 30))}\n{footer}" for _ in range(40)],
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_groups_match_brute_force(spark, rows, large, width, percent):
    config = SimilarityConfig(width, percent / 100, *((64, 5) if large else ()))
    groups_df = jaccard.group_by_jaccard_similarity(
        documents(spark, rows + EDGE_CASE_ROWS), config
    )
    assert to_multiset(groups_df) == expected_groups(
        rows + EDGE_CASE_ROWS, width, percent
    )


def test_similar_pairs_and_duplicates_cover_all_matches(spark, rows, nothing_is_small):
    pairs_df, duplicates_df = jaccard.find_similar_pairs(
        documents(spark, rows), SimilarityConfig(tile_side=7)
    )
    canonical_ids = dict(map(tuple, duplicates_df.collect()))
    expected = {
        frozenset((canonical_ids.get(a, a), canonical_ids.get(b, b)))
        for a, b in all_links(rows, 5, 80)
    }
    assert to_multiset(pairs_df, "left_id", "right_id") == Counter(
        tuple(sorted(pair)) for pair in expected if len(pair) == 2
    )
    assert all(
        shingles(dict(rows)[duplicate_id], 5) == shingles(dict(rows)[canonical_id], 5)
        for duplicate_id, canonical_id in canonical_ids.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    groups_df = jaccard.group_by_jaccard_similarity(
        documents(spark, rows), SimilarityConfig(4, 0.85)
    )
    assert set(to_multiset(groups_df)) == {(1, 20, 1), (2, 17, 1), (3, 16, 3)}


def test_sample_groups_match_brute_force(spark):
    rows = (
        read_table(spark, get_sample_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        jaccard.near_duplicate_groups(spark, get_sample_dir("sf0.001"))
    ) == expected_groups(rows, 4, 85)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rng):
    long_text = random_text(rng, 100_000)
    duplicate_rows = [
        (2, apply_random_edits(rng, long_text, 50)),
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[8],
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text), duplicate_rows[0]])
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (1, long_text)]
    ) - Counter(duplicate_rows)
    assert keeps_extra_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()
