from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from paystrata.llm.frames import read_table
from paystrata.llm.repeats import remove_repeats, repeated_passages
from paystrata.llm.suffix_array import longest_previous_factors, sort_suffixes
from paystrata.llm.varints import pack_tables, unpack_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    assign_random_ids,
    random_text,
)
from tests.support import to_multiset, get_sample_dir


def expected_rows(rows: list[tuple], width: int) -> Counter:
    """Compute the expected (doc_id, text, span count, kept bytes) rows by indexing every byte window."""

    def sliding_windows(data: bytes):
        return enumerate(
            data[start : start + width] for start in range(len(data) - width + 1)
        )

    min_doc_ids, expected = {}, Counter()
    for doc_id, text in rows:
        for _, window in sliding_windows(
            (text or "").encode() if doc_id is not None else b""
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start, window in sliding_windows(data if doc_id is not None else b""):
            if min_doc_ids[window] < doc_id:
                removed[start : start + width] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        expected[
            doc_id, text, n_spans, np.frombuffer(data, np.uint8)[~removed].tobytes()
        ] += 1
    return expected


@pytest.mark.parametrize("depth", [1, 9, 30])
def test_longest_previous_factors_match_brute_force(rng, depth):
    data = bytes(rng.choices(b"\x00\x00\x00\x00\x00\xff", k=300))
    starts = np.arange(len(data) - depth + 1)
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    suffixes = [data[start : start + depth] for start in starts]
    assert [suffixes[start] for start in order] == sorted(suffixes)
    matches = (
        [
            len(commonprefix([suffixes[pos], other]))
            for other in suffixes[: pos // 7 * 7]
        ]
        for pos in order
    )
    expected = [max(lengths, default=0) for lengths in matches]
    assert longest_previous_factors(order // 7, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(50, 1 << 20), (50, 2000), (16, 20_000)]
)
def test_remove_repeats_matches_brute_force(
    spark, rng, nothing_is_small, width, bucket_bytes
):
    original = random_text(rng, 150)
    footer = random_text(rng, 14)
    texts = [apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(15)]
    texts += [
        f"{random_text(rng, 20)} {footer} {random_text(rng, rng.randint(0, 9))}"
        for _ in range(60)
    ]
    texts += [
        original[start : start + size] for start in (0, 99) for size in range(42, 53)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 400,
        "ab" * 30 + "c",
        random_text(rng, 30) * 3,
        random_text(rng, 20_000),
    ]
    rows = assign_random_ids(rng, texts) + EDGE_CASE_ROWS
    result = remove_repeats(documents(spark, rows), width, bucket_bytes)
    assert to_multiset(
        result.selectExpr("doc_id", "text", "size(removed_spans)", "kept")
    ) == expected_rows(rows, width)
    assert keeps_extra_columns(result)


@pytest.mark.parametrize("counts", [[], [1], [3, 0, 1, 200]])
def test_packed_tables_round_trip_when_reordered(rng, counts):
    boundary_values = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(2**bits - delta for bits in range(7, 63, 7) for delta in (0, 1)),
    ]
    columns = np.array(
        [rng.choices(boundary_values, k=sum(counts)) for _ in range(3)], np.int64
    )
    tables = np.split(columns, np.cumsum(counts, dtype=int), axis=1)
    unpacked, sizes = unpack_tables(
        pack_tables(columns, np.array(counts, int))[::-1], 3
    )
    assert sizes.tolist() == counts[::-1]
    assert np.array_equal(unpacked, np.hstack(tables[::-1]))


def test_supports_full_int64_doc_id_range(spark, rng):
    shared_text = random_text(rng, 30)
    rows = [
        (doc_id, f"{random_text(rng, 20)} {shared_text}")
        for doc_id in (2**63 - 1, -(2**63), 0, 2**62, -1)
    ]
    result = remove_repeats(documents(spark, rows))
    assert to_multiset(
        result.selectExpr("doc_id", "text", "size(removed_spans)", "kept")
    ) == expected_rows(rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "a" * 30), (2, "a" * 30), (3, "a" * 60)]
    assert to_multiset(
        remove_repeats(documents(spark, rows).coalesce(1)).selectExpr(
            "size(removed_spans)"
        )
    ) == {(0,): 3}


def test_sample_report_matches_brute_force(spark):
    rows = (
        read_table(spark, get_sample_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, n_spans, kept_bytes in expected_rows(rows, 50)
    )
    assert to_multiset(repeated_passages(spark, get_sample_dir("sf0.001"))) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["none", "blank"])
def test_empty_or_blank_corpus_preserves_rows(spark, rows):
    assert to_multiset(
        remove_repeats(documents(spark, rows)), "doc_id", "kept"
    ) == Counter((doc_id, b"") for doc_id, _ in rows)
