"""Token counting without shuffling text, using a two-tier pre-token lookup.

A tokenizer splits text into pre-tokens and encodes each independently, and a small set of pre-tokens makes up most of
any corpus. Tasks therefore split texts into pieces at guaranteed pre-token boundaries, look up the token counts of
frequent pieces in a broadcast hash table, and encode the rest through a cache that persists for the worker's lifetime.

Pieces are keyed by 64-bit hashes. If the tokenizer's splitting rule is unknown, as with a SentencePiece model, each
text is treated as a single piece: counts remain exact, but only duplicate texts benefit from the cache.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paystrata.llm.arrays import (
    HashTable,
    slice_by_weight,
    counts_to_offsets,
    concat_ranges,
)
from paystrata.llm.frames import read_table, valid_utf8_text
from paystrata.llm.text import TextBatch, WordBatch, hash_strings
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    rebatch_by_size,
    make_text_udf,
)

CONTEXT_TOKENS = 2048
_CACHED_PIECES = 1 << 21
_MAX_CACHED_TOKENS = 1 << 24
_ENCODE_BATCH_BYTES = 1 << 14
_SUMMARIES_PER_MERGE = 8

# Pre-tokenizer regex used by tokenizers that add end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers that give the same result whether applied per piece or to the whole text.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PUNCTUATION = b".,;:!?"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _splits_after_words(config: dict) -> bool:
    """Return whether the tokenizer always splits between a word and the following whitespace or punctuation."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers
            if step != word_splitter
        )
        and any(
            step == word_splitter or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["content"].isprintable()
            or set(token["content"].encode()) & {*_PUNCTUATION, ord(" ")}
            for token in config.get("added_tokens", ())
        )
    )


class Encoder:
    """Wraps a ``tokenizers`` file (.json) or SentencePiece model (.model) with a bounded cache of encoded pieces.

    The file is read on the driver. Broadcast the encoder so that each worker reuses one cache across its tasks.
    No special tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        self._cuts_words = self._is_json and _splits_after_words(
            json.loads(self._content)
        )
        self._entries: HashTable | None = None

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._content, num_threads=1)
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, column: pa.Array) -> WordBatch:
        """Split texts into pieces at pre-token boundaries. A piece is usually a single pre-token."""
        texts = TextBatch.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._cuts_words:
            is_alnum = texts.alphanumerics()
            is_visible_ascii = texts.between("!", "~")
            is_punctuation = np.logical_or.reduce(
                [texts.data == mark for mark in _PUNCTUATION]
            )
            is_boundary[1:-1] = texts.spaces()[1:] & (is_alnum | is_visible_ascii)[:-1]
            is_boundary[1:-1] |= is_punctuation[1:] & (is_alnum & is_visible_ascii)[:-1]
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return texts.pieces(offsets[:-1], offsets[1:])

    def encode_afresh(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces without the cache. Return the concatenated token IDs and each piece's token count."""
        encoded = [pa.array([], pa.list_(pa.uint32()))]
        for chunk in slice_by_weight(
            pc.binary_length(pieces).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            strings = pieces[chunk].to_numpy(zero_copy_only=False).tolist()
            if self._is_json:
                ids = [
                    encoding.ids
                    for encoding in self._library.encode_batch_fast(
                        strings, add_special_tokens=False
                    )
                ]
            else:
                ids = self._library.encode(strings)
            encoded.append(pa.array(ids, pa.list_(pa.uint32())))
        id_lists = pa.concat_arrays(encoded)
        return id_lists.values.to_numpy(), np.diff(id_lists.offsets.to_numpy())

    def _cached(
        self, pieces: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct piece's cache offset and token count, encoding any misses. Reset the cache when full."""
        if (
            self._entries is None
            or self._entries.room < len(pieces)
            or self._ends[self._count] > _MAX_CACHED_TOKENS
        ):
            capacity = max(_CACHED_PIECES, len(pieces))
            self._entries, self._count = HashTable(capacity), 0
            self._ends, self._ids = np.zeros(capacity + 1, np.int64), np.zeros(
                0, np.uint32
            )
        entries = self._entries.get(hashes)
        missing = np.flatnonzero(entries == HashTable.ABSENT)
        ids, lengths = self.encode_afresh(pieces.take(missing))
        write_offset = self._ends[self._count]
        if write_offset + len(ids) > len(self._ids):
            self._ids = np.concatenate(
                (
                    self._ids[:write_offset],
                    np.empty(write_offset // 2 + len(ids), np.uint32),
                )
            )
        self._ids[write_offset : write_offset + len(ids)] = ids
        entries[missing] = self._count + np.arange(len(missing))
        self._ends[entries[missing] + 1] = write_offset + np.cumsum(lengths)
        self._entries.add(hashes[missing], entries[missing])
        self._count += len(missing)
        starts = self._ends[entries]
        return starts, self._ends[entries + 1] - starts

    def count(self, column: pa.Array, frequent_piece_lengths: HashTable) -> np.ndarray:
        """Return the token count of each text."""
        pieces = self.split(column)
        hashes = hash_strings(pieces.vocabulary)
        lengths = frequent_piece_lengths.get(hashes)
        missing = np.flatnonzero(lengths == HashTable.ABSENT)
        _, lengths[missing] = self._cached(
            pieces.vocabulary.take(missing), hashes[missing]
        )
        return np.diff(counts_to_offsets(lengths[pieces.codes])[pieces.bounds])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's token count."""
        pieces = self.split(column)
        entries = self._cached(pieces.vocabulary, hash_strings(pieces.vocabulary))
        starts, lengths = (values[pieces.codes] for values in entries)
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            counts_to_offsets(lengths)[pieces.bounds]
        )


def _merge_top_counts(
    counts: Iterable[tuple[pa.Array, object]], size: int
) -> Iterator[tuple]:
    """Sum (pieces, counts) pairs into one row of two lists, keeping the ``size`` most frequent pieces at each step."""
    pieces, totals = pa.array([], pa.large_string()), np.zeros(0, np.int64)
    for new_pieces, new_counts in counts:
        merged = pc.dictionary_encode(
            pa.concat_arrays([pieces, new_pieces.cast(pa.large_string())])
        )
        totals = np.bincount(
            merged.indices.to_numpy(), np.concatenate((totals, new_counts))
        ).astype(np.int64)
        top_indices = np.argsort(-totals, kind="stable")[:size]
        pieces, totals = merged.dictionary.take(top_indices), totals[top_indices]
    yield tuple(
        pa.ListArray.from_arrays([0, len(pieces)], values)
        for values in (pieces.cast(pa.string()), totals)
    )


def _summarise_texts(
    encoder_bc: Broadcast, size: int, batches: Batches
) -> Iterator[tuple]:
    def count_repeated_pieces(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        pieces = encoder_bc.value.split(batch["text"])
        counts = np.bincount(pieces.codes)
        keep_mask = (counts > 1) & (
            pc.binary_length(pieces.vocabulary).to_numpy() <= 32
        )
        return pieces.vocabulary.filter(keep_mask), counts[keep_mask]

    return _merge_top_counts(map(count_repeated_pieces, rebatch_by_size(batches)), size)


def _merge_summaries(size: int, batches: Batches) -> Iterator[tuple]:
    return _merge_top_counts(
        ((batch["pieces"].flatten(), batch["counts"].flatten()) for batch in batches),
        size,
    )


def compute_frequent_piece_lengths(
    docs: DataFrame, tokenizer: str, size: int = 1 << 17
) -> HashTable:
    """Return a lookup table of token counts for approximately the ``size`` most frequent short pieces in a corpus.

    Each task reduces its partition to one bounded summary, and the summaries are merged by tree aggregation.
    """
    encoder = Encoder(tokenizer)
    schema = "pieces array<string>, counts array<long>"
    texts = docs.select(valid_utf8_text())
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    summaries = map_arrow_partitions(
        texts, partial(_summarise_texts, encoder_bc, size), schema
    )
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = ceil(n_partitions / _SUMMARIES_PER_MERGE)
        summaries = map_arrow_partitions(
            summaries.repartition(n_partitions), partial(_merge_summaries, size), schema
        )
    pieces = pc.unique(summaries.toArrow()["pieces"].combine_chunks().flatten())
    return HashTable.of(hash_strings(pieces), encoder.encode_afresh(pieces)[1])


def with_token_counts(
    docs: DataFrame, tokenizer: str, frequent_piece_lengths: HashTable | None = None
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each row's ``text``, preserving all rows and other columns.

    Null or empty text has zero tokens. ``frequent_piece_lengths`` only affects performance. To scan ``docs`` just
    once, pass the result of ``compute_frequent_piece_lengths`` for an earlier corpus with the same tokenizer.
    """
    sc = docs.sparkSession.sparkContext
    lengths_bc, encoder_bc = map(
        sc.broadcast,
        (
            frequent_piece_lengths or compute_frequent_piece_lengths(docs, tokenizer),
            Encoder(tokenizer),
        ),
    )
    count_tokens_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: encoder_bc.value.count(texts, lengths_bc.value),
        "long",
    )
    return docs.withColumn("n_tokens", count_tokens_udf(valid_utf8_text()))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
