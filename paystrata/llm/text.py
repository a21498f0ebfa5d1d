"""Vectorised word splitting for batches of text, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.arrays import distinct_pairs, sorted_distinct
from paystrata.llm.frames import valid_utf8_text
from paystrata.llm.workers import Batches, map_arrow_partitions, rebatch_by_size


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into an Arrow binary array."""
    offsets = np.zeros(2 * len(starts) + 2, np.int64)
    offsets[1:-1:2], offsets[2:-1:2], offsets[-1] = starts, ends, len(data)
    # Odd-indexed entries are the requested ranges. Even-indexed entries are never read.
    entries = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return entries.take(np.arange(1, len(offsets) - 1, 2))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def lower(self) -> WordBatch:
        lowercased = pc.dictionary_encode(pc.utf8_lower(self.vocabulary))
        return self._replace(
            codes=lowercased.indices.to_numpy()[self.codes],
            vocabulary=lowercased.dictionary,
        )


class TextBatch(NamedTuple):
    """Texts concatenated into one UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive ASCII character range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lower_ascii(self) -> TextBatch:
        return self._replace(data=self.data + self.between("A", "Z") * np.uint8(32))

    def spaces(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def alphanumerics(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a Unicode letter, mark or number."""
        mask = self.between("a", "z") | self.between("A", "Z") | self.between("0", "9")
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alnum_code_points = [
            cp
            for cp in sorted_distinct(code_points).tolist()
            if unicodedata.category(chr(cp))[0] in "LMN"
        ]
        mask[non_ascii] = np.isin(code_points, alnum_code_points)[
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        return mask

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> WordBatch:
        """Build a ``WordBatch`` from byte ranges, which must be non-empty and in ascending order."""
        encoded = pc.dictionary_encode(
            copy_byte_ranges(self.data, starts, ends).view(pa.large_string())
        )
        bounds = np.searchsorted(starts, self.offsets)
        return WordBatch(
            starts, ends, bounds, encoded.indices.to_numpy(), encoded.dictionary
        )

    def words(self, mask: np.ndarray) -> WordBatch:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        return self.pieces(
            np.flatnonzero(mask & ~is_continuation[:-1]),
            np.flatnonzero(mask & ~is_continuation[1:]) + 1,
        )

    def terms(self) -> WordBatch:
        """Return the lowercased alphanumeric words."""
        return self.words(self.alphanumerics()).lower()


def _count_terms(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        terms = TextBatch.of(batch["text"]).terms()
        _, codes = distinct_pairs(terms.owners(), terms.codes)
        yield terms.vocabulary, np.bincount(codes, minlength=len(terms.vocabulary))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``term`` in the corpus with ``term_docs``, the number of rows that contain it."""
    counts = map_arrow_partitions(
        docs.select(valid_utf8_text()), _count_terms, "term string, docs long"
    )
    return counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))
