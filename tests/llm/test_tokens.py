import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paystrata.llm import token_files, tokenization
from paystrata.llm.arrays import HashTable, counts_to_offsets
from paystrata.llm.block_codec import BLOCK_SIZE, decode_blocks, encode_blocks
from paystrata.llm.frames import read_table
from paystrata.llm.text import hash_strings
from paystrata.llm.tokenization import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extra_columns,
    assign_random_ids,
    random_text,
)
from tests.support import to_multiset, get_sample_dir

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85  ᠎.,!?;:'<|>aBΣİé7½漢😀̸́\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name: str):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name))


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(name, texts):
    ids, counts = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == list(
        map(library(name), texts)
    )


def test_piece_cache_resets_when_full(rng, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_PIECES", 60)
    small_cache_encoder = Encoder(tokenizer_path(BYTES))
    pieces = small_cache_encoder.split(pa.array(["Hello, big  world."]))
    assert pieces.vocabulary.to_pylist() == ["Hello", ",", " big", "  world", "."]
    for text in (random_text(rng, size) for size in (20, 20, 20, 20, 200, 5)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == library(
            BYTES
        )(text)


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_token_counts_match_reference_tokenizer(spark, rng, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(rng, 30_000)),
        (2, "a <|endoftext|> b <s>"),
        (3, "x" * 20_000),
    ]
    counts_df = tokenization.with_token_counts(
        documents(spark, rows), tokenizer_path(name)
    )
    expected = Counter(
        (doc_id, len(library(name)(text or ""))) for doc_id, text in rows
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens") == expected
    assert keeps_extra_columns(counts_df)


def test_broadcast_table_contains_most_frequent_pieces(spark):
    docs = documents(
        spark,
        [(n, f"only{n}" + " unbelievablish" * 3 + " rarer" * 2) for n in range(40)],
    ).repartition(10)
    table = tokenization.compute_frequent_piece_lengths(
        docs, tokenizer_path(WORDS), size=1
    )
    piece_lengths = table.get(hash_strings(pa.array([" unbelievablish", " rarer"])))
    assert piece_lengths.tolist() == [
        len(library(WORDS)("unbelievablish")),
        HashTable.ABSENT,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 3 * BLOCK_SIZE),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 1 << np.where(rng.random(count) < 0.05, outlier_bits, typical_bits)
    ).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, counts_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_does_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[17] += 60_000
    header_size = 7
    bit_planes_size = 3 * BLOCK_SIZE // 8
    position_size = 1
    high_bits_size = 2
    assert encode_blocks(values)[1].tolist() == [
        header_size + bit_planes_size + position_size + high_bits_size
    ]


def test_token_files_store_all_rows_in_id_order_and_are_seekable(
    spark, rng, tmp_path, nothing_is_small
):
    rows = (
        assign_random_ids(
            rng,
            [random_text(rng, rng.randint(0, 200)) for _ in range(150)]
            + [random_text(rng, 250_000)],
        )
        + EDGE_CASE_ROWS
    )
    docs = documents(spark, rows)
    path = tmp_path / "token files"
    token_files.write_token_files(
        docs, str(path), tokenizer_path(BYTES), end_id=50256, file_tokens=3000
    )
    # Simulate a truncated file left by a failed task attempt.
    (path / "tokens-000000-0000-lost.pfor").write_bytes(b"cut off")

    stored = token_files.read_token_files(spark, str(path)).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*library(BYTES)(text or ""), 50256)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored) == expected
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored] == counts_to_offsets(
        [row.n_tokens for row in stored]
    )[:-1].tolist()

    files = spark.read.parquet(str(path / "manifest")).orderBy("start").collect()
    assert len(files) > 4
    with token_files.TokenFile((path / files[0].file).as_uri()) as file:
        assert (
            file.read(700, 1100).tolist()
            == [token for row in stored for token in row.ids][700:1100]
        )
    with pytest.raises(ValueError):
        token_files.TokenFile((path / "tokens-000000-0000-lost.pfor").as_uri())
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, rows), str(path), tokenizer_path(BYTES)
        )


def test_sample_reports_match_reference_tokenizer(spark):
    sample_dir = get_sample_dir("sf0.001")
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    counts = [
        (doc_id, len(text.encode()), n := len(library(WORDS)(text)), n > 2048)
        for doc_id, text in rows
    ]
    assert to_multiset(tokenization.token_counts(spark, sample_dir)) == Counter(counts)
    ids = [np.array([*library(BYTES)(text), 0], "<u4") for _, text in rows]
    starts = counts_to_offsets(list(map(len, ids)))
    packed = [
        (row.doc_id, start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert to_multiset(token_files.packed_token_ids(spark, sample_dir)) == Counter(
        packed
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        tokenization.with_token_counts(
            documents(spark, []), tokenizer_path(WORDS)
        ).collect()
        == []
    )
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "none"), tokenizer_path(BYTES)
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
