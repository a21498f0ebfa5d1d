"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "hash bucket found row pieces result outcome variant fate score size key count range start".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "one"),
    (9005, "Ünï ÇÖDE İstanbul ΟΔΟΣ 漢字かな é 😀  \nx\x00y"),
    (
        9006,
        "the very same row comes twice, and it is long enough to be a passage of its own",
    ),
    (
        9006,
        "the very same row comes twice, and it is long enough to be a passage of its own",
    ),
    (9007, "one id with a first text"),
    (
        9007,
        "one id with a second text: the very same row comes twice, and it is long enough to be a passage",
    ),
    (
        None,
        "the very same row comes twice, and it is long enough to be a passage of its own",
    ),
    (None, None),
    (-5, "a negative id"),
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba ke lo mi nu pra sé tor ul wen".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list[str]) -> list[tuple]:
    return list(
        zip(rng.sample(range(len(texts)), len(texts)), rng.sample(texts, len(texts)))
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition (doc_id, text) DataFrame with extra columns that operators must ignore and preserve."""
    docs_df = create_dataframe(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)
    return docs_df.withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )


def keeps_extra_columns(df: DataFrame, *excluded_columns: str) -> bool:
    columns = [
        column for column in CONFLICTING_COLUMNS if column not in excluded_columns
    ]
    return {
        value for row in df.select(*columns).distinct().collect() for value in row
    } == {"mine"}


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
