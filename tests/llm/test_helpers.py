import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystrata.llm.arrays import HashTable
from paystrata.llm.components import find_connected_components
from paystrata.llm.frames import with_prefix_sum
from paystrata.llm.text import TextBatch
from paystrata.llm.workers import rebatch_by_key
from paystrata.storage.scratch import Scratch
from tests.llm.corpus import connected_components
from tests.support import to_multiset, create_dataframe

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aZ9 .-é漢́—😀\x00", max_size=12), min_size=1))
def test_tokenizes_each_text_into_alphanumeric_terms(texts):
    terms = TextBatch.of(pa.array(["skipped", *texts])[1:]).terms()
    actual = list(
        zip(terms.owners().tolist(), terms.vocabulary.take(terms.codes).to_pylist())
    )
    pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+")
    assert actual == [
        (row_index, term.lower())
        for row_index, text in enumerate(texts)
        for term in pattern.findall(text or "")
    ]


def test_hash_table_resolves_collisions():
    keys = np.arange(600, dtype=np.uint64) << 40 | np.uint64(1020)
    table = HashTable(500)
    table.add(keys[:200], np.arange(200))
    table.add(keys[200:500], np.arange(200, 500))
    assert table.get(keys).tolist() == [*range(500), *[HashTable.ABSENT] * 100]
    with pytest.raises(ValueError):
        table.add(keys[500:], np.arange(100))


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1], [1, 2, 3], [3], [4], [4, 5])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert rebatched_keys == [[1, 1, 1, 1], [2], [3, 3], [4, 4], [5]]


def test_prefix_sum_accumulates_across_range_partitions(spark, nothing_is_small):
    rows = [(None if n % 5 == 0 else "hot", n) for n in range(200)]
    prefix_sums_df = with_prefix_sum(
        create_dataframe(spark, rows, {"g": "string", "n": "int"}),
        F.col("n"),
        ["n"],
        Scratch(spark),
        ["g"],
    )
    assert set(to_multiset(prefix_sums_df)) == {
        (g, n, sum(m for h, m in rows if h == g and m < n)) for g, n in rows
    }


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, rng, links_per_task
):
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(70)]
    components_df = find_connected_components(
        create_dataframe(spark, edges, {"a": "bigint", "b": "bigint"}),
        Scratch(spark),
        links_per_task,
    )
    expected = connected_components(range(100), edges)
    assert sorted(to_multiset(components_df).elements()) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]
