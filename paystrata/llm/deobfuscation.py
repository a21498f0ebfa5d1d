"""Deobfuscate leetspeak, spaced-out words and repeated characters with a noisy channel model.

Each run of a single character in the input has several candidate decodings: the run itself, a shorter run, a
look-alike letter, a word boundary, or a deletion. These candidates form a lattice. The Viterbi algorithm finds the path
that minimises the channel cost plus the cost of the decoded words under a character language model, which is trained
on the corpus itself. Costs are negative log probabilities (base e).
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.arrays import distinct_pairs, find_runs
from paystrata.llm.frames import (
    is_broadcastable,
    join_lookup,
    valid_utf8_text,
    unique_column_name,
)
from paystrata.llm.text import TextBatch, WordBatch, document_frequencies
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    rebatch_by_size,
    make_text_udf,
)
from paystrata.storage.scratch import Scratch, materialize

# Maps each look-alike character to the letters it can replace. An asterisk masks a vowel.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "!": "il",
        "$": "s",
        "(": "c",
        "*": "aeiou",
        "+": "t",
        "@": "a",
        "|": "il",
        "£": "l",
        "€": "e",
    },
    **dict(zip("аеіорсух", "aeiopcyx")),
}

# Channel model: the cost of each type of obfuscation, and of interpreting a digit or rare symbol literally.
_SUBSTITUTION = 2.5
_REPETITION = 3.0
_INSERTED_SIGN = 2.0
_INSERTED_SPACE = 0.3
_STRAY_SIGN = 5.0
# A single space between short fragments is far more likely to be a word boundary than a space in a spaced-out word.
_WORD_SPLIT_COST = 8.0
_PUNCTUATION = ".,;:?\"')]["
_BOUNDARY_SYMBOLS = _PUNCTUATION + "!("
_RARE_SYMBOLS = "$@€£"
_MIN_SPACED_LETTERS = 3
_MAX_FRAGMENT_LENGTH = 3
_CACHE_SIZE = 1 << 17
_BUNDLE_BYTES = 1 << 15

_LATIN = "".join(filter(str.islower, map(chr, [*range(0x80), *range(0xDF, 0x100)])))
# Matches a run of one character, or a sequence of Latin letters with no consecutive repeats.
_RUN_PATTERN = re.compile(rf"(?:([{_LATIN}])(?!\1))++|(.)\2*+", re.DOTALL)
_AMBIGUOUS_PATTERN = "|".join([f"[^{_LATIN}]", *(letter * 2 for letter in _LATIN)])
_CHUNK_PATTERN = re.compile(r"(\S+)(\s*)", re.ASCII)
_NUMBER_PATTERN = re.compile(
    r"[(+-]*(?:[$€£][\d\s.,:/()-]*|[\d\s.,:/()-]*[$€£%]?)[!*+]*"
)
_DIGIT_OR_SYMBOL_PATTERN = re.compile(rf"[\d{_RARE_SYMBOLS}]")

# A candidate decoding: (output text, text scored by the language model, channel cost).
Candidate = tuple[str, str, float]


def _generate_candidates(run: str) -> list[Candidate]:
    char, count = run[0], len(run)
    if run.strip(char):
        return [(run, run, 0.0)]
    category = unicodedata.category(char)[0]
    if category in "LM":
        candidates = [
            (char * n, char * n, 0.0 if n == count else _REPETITION)
            for n in range(1, min(count, 3) + 1)
        ]
    elif category == "N":
        candidates = [(f" {run} ", " ", _STRAY_SIGN)]
    elif char == " ":
        candidates = [(" ", " ", 0.0), ("", "", _INSERTED_SPACE)]
    else:
        penalty = _STRAY_SIGN if char in _RARE_SYMBOLS and count < 3 else 0.0
        candidates = [(" ", " ", penalty), ("", "", penalty + _INSERTED_SIGN)]
    for letter in HOMOGLYPHS.get(char, ""):
        for n in range(1, min(count, 2) + 1):
            candidates.append(
                (letter * n, letter * n, _SUBSTITUTION + (n < count) * _REPETITION)
            )
    return candidates


def _find_best_path(
    lattice: list[list[Candidate]], cost_fn: Callable[[str], float], order: int
) -> tuple[float, str]:
    paths = {" ": (0.0, None)}
    context_start = 1 - order
    for candidates in (*lattice, [("", " ", 0.0)]):
        next_paths = {}
        for prev_state, (prev_cost, backpointer) in paths.items():
            for output, scored_text, cost in candidates:
                state, cost = prev_state, cost + prev_cost
                for char in scored_text:
                    if char != " " or state != " ":
                        state += char
                        cost += cost_fn(state)
                        state = " " if char == " " else state[context_start:]
                if state not in next_paths or cost < next_paths[state][0]:
                    next_paths[state] = cost, (backpointer, output)
        paths = next_paths
    (cost, backpointer), parts = paths[" "], []
    while backpointer:
        backpointer, output = backpointer
        parts.append(output)
    return cost, "".join(reversed(parts))


def _split_runs(text: str) -> list[str]:
    return [
        run[0]
        for run in _RUN_PATTERN.finditer(unicodedata.normalize("NFKC", text).lower())
    ]


def _split_fragments(segment: str) -> Iterator[str]:
    """Split a segment on whitespace, keeping each spaced-out word as a single fragment."""
    for is_single, group in groupby(
        _CHUNK_PATTERN.findall(segment),
        lambda chunk: len(chunk[0].strip(_BOUNDARY_SYMBOLS)) <= 1,
    ):
        chunks = list(group)
        if is_single and len(chunks) >= _MIN_SPACED_LETTERS:
            yield "".join(map("".join, chunks[:-1])) + chunks[-1][0]
        else:
            yield from (chunk for chunk, _ in chunks)


def _decode_letterless(
    cost_fn: Callable[[str], float], order: int, segment: str
) -> str:
    """Decode a segment that contains no letters.

    Return its digits, unless it is not a number or amount and decoding every digit and rare symbol as a letter has a
    lower cost.
    """
    digits = " ".join(re.findall(r"\d+", segment))
    n_symbols = len(_DIGIT_OR_SYMBOL_PATTERN.findall(segment))
    if not n_symbols or _NUMBER_PATTERN.fullmatch(segment):
        return digits
    lattice = [
        [
            candidate
            for candidate in _generate_candidates(run)
            if candidate[0].isalpha() or not _DIGIT_OR_SYMBOL_PATTERN.match(run)
        ]
        for run in _split_runs(segment)
    ]
    if not all(lattice):
        return digits
    cost, words = _find_best_path(lattice, cost_fn, order)
    return " ".join(words.split()) if cost < n_symbols * _STRAY_SIGN else digits


def _decode_segment(cost_fn: Callable[[str], float], order: int, segment: str) -> str:
    """Return the most likely words for a segment. The n-grams passed to ``cost_fn`` do not depend on their costs."""
    fragments = list(map(_split_runs, _split_fragments(segment)))
    if not any(run.isalpha() for runs in fragments for run in runs):
        return _decode_letterless(cost_fn, order, segment)
    boundary = [(" ", " ", 0.0), ("", "", _WORD_SPLIT_COST)]
    lattice = [
        candidates
        for runs in fragments
        for candidates in (boundary, *map(_generate_candidates, runs))
    ][1:]
    if len(lattice) == len(lattice[0]) == 1:
        return fragments[0][0]
    return " ".join(_find_best_path(lattice, cost_fn, order)[1].split())


def _split_segments(column: pa.Array) -> tuple[WordBatch, pa.Array]:
    """Return the independently decodable segments of the texts, and a mask of the ambiguous vocabulary entries.

    Whitespace is always a word boundary unless it lies between three or more single characters, or between two short
    fragments that each contain a letter and are not separated by punctuation.
    """
    texts = TextBatch.of(column)
    chunks = texts.words(~texts.spaces())
    sizes = pc.utf8_length(
        pc.utf8_trim(chunks.vocabulary, _BOUNDARY_SYMBOLS)
    ).to_numpy()
    is_single = (sizes <= 1)[chunks.codes]
    is_continuation = np.zeros(len(is_single) + 1, bool)
    is_continuation[1:-1] = is_single[1:] & is_single[:-1]
    is_continuation[chunks.bounds] = False
    _, run_lengths = find_runs(~is_continuation[:-1])
    is_continuation[:-1] &= np.repeat(run_lengths >= _MIN_SPACED_LETTERS, run_lengths)

    short_codes = np.flatnonzero(sizes <= _MAX_FRAGMENT_LENGTH)
    can_merge_left, can_merge_right = np.zeros((2, len(sizes)), bool)
    for code, chunk in zip(
        short_codes, chunks.vocabulary.take(short_codes).to_pylist()
    ):
        if any(map(str.isalpha, chunk)):
            can_merge_left[code], can_merge_right[code] = (
                chunk[0] not in _PUNCTUATION,
                chunk[-1] not in _PUNCTUATION,
            )
    is_continuation[1:-1] |= (
        can_merge_right[chunks.codes[:-1]] & can_merge_left[chunks.codes[1:]]
    )
    is_continuation[chunks.bounds] = False
    segments = texts.pieces(
        chunks.starts[~is_continuation[:-1]], chunks.ends[~is_continuation[1:]]
    )

    encoded = pc.dictionary_encode(
        pc.utf8_lower(pc.utf8_trim(segments.vocabulary, _PUNCTUATION))
    )
    vocabulary = encoded.dictionary.cast(pa.string())
    segments = segments._replace(
        codes=encoded.indices.to_numpy()[segments.codes], vocabulary=vocabulary
    )
    return segments, pc.match_substring_regex(vocabulary, _AMBIGUOUS_PATTERN)


def _deobfuscate_texts(column: pa.Array, decode: Callable[[str], str]) -> pa.Array:
    segments, is_ambiguous = _split_segments(column)
    decoded = map(
        decode, segments.vocabulary.filter(is_ambiguous).to_numpy(zero_copy_only=False)
    )
    vocabulary = pc.replace_with_mask(
        segments.vocabulary, is_ambiguous, pa.array(decoded, pa.string())
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(segments.bounds, vocabulary.take(segments.codes)), " "
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count character n-grams up to ``order``.

    For each ``ngram``, return its ``count`` and the total (``total``) and distinct (``kinds``) number of characters
    that follow it.
    """
    words = document_frequencies(docs).filter(~F.col("term").rlike(r"\p{N}"))
    letters = words.select(
        F.split(F.concat(F.lit(" "), "term", F.lit(" ")), "").alias("letters"),
        "term_docs",
    )
    ends = letters.selectExpr("*", "explode(sequence(2, size(letters))) as last")
    ngram = F.expr(
        f"array_join(slice(letters, greatest(last - {order} + 1, 1), least(last, {order})), '')"
    )
    longest_ngrams = ends.groupBy(ngram.alias("ngram")).agg(
        F.sum("term_docs").alias("count")
    )
    starts = longest_ngrams.selectExpr(
        "*", "explode(sequence(1, length(ngram))) as first"
    )
    counts = starts.groupBy(F.expr("substring(ngram, first)").alias("ngram")).agg(
        F.sum("count").alias("count")
    )
    stack_expr = (
        "stack(2, ngram, count, 0L, 0L, left(ngram, length(ngram) - 1), 0L, count, 1L)"
    )
    stacked = counts.selectExpr(f"{stack_expr} as (ngram, count, total, kinds)")
    return stacked.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("count", "total", "kinds"))
    )


def _build_cost_function(table: pa.Table) -> Callable[[str], float]:
    """Build a function from n-gram counts that returns the cost of an n-gram's last character given its context."""
    counts = dict(zip(table["ngram"].to_pylist(), table["count"].to_pylist()))
    context_stats = table.filter(pc.greater(table["kinds"], 0)).to_pydict()
    contexts = dict(
        zip(context_stats["ngram"], zip(context_stats["total"], context_stats["kinds"]))
    )

    @lru_cache(_CACHE_SIZE)
    def compute_cost(ngram: str) -> float:
        probability = 1 / (contexts.get("", (0, 0))[1] + 1)
        for start in reversed(range(len(ngram))):
            if context := contexts.get(ngram[start:-1]):
                total, n_distinct = context
                probability = (
                    counts.get(ngram[start:], 0) + n_distinct * probability
                ) / (total + n_distinct)
        return -log(probability)

    return compute_cost


class CharacterModel:
    """A character n-gram language model with Witten-Bell smoothing. Words are padded with a space on each side.

    ``counts`` contains each ``ngram`` of at most ``order`` characters, its ``count``, and the total (``total``) and
    distinct (``kinds``) number of characters that follow it.
    """

    def __init__(self, counts: pa.Table, order: int):
        self.order, self._given = order, counts
        self.cost = _build_cost_function(counts)
        self._restore_afresh = partial(_decode_segment, self.cost, order)
        self._restore_short = lru_cache(_CACHE_SIZE)(self._restore_afresh)

    def __reduce__(self) -> tuple:
        """Pickle only the counts and order; each worker builds its own caches."""
        return CharacterModel, (self._given, self.order)

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4
    ) -> CharacterModel | StoredCharacterModel:
        """Fit the model, counting each word once per document. Return a stored model if too large to broadcast."""
        with Scratch(docs.sparkSession) as scratch:
            counts = scratch.store(_count_ngrams(docs, order))
            if is_broadcastable(counts, 28 + F.octet_length("ngram")):
                return cls(counts.toArrow(), order)
            return StoredCharacterModel(materialize(counts), order)

    def best_path(self, lattice: list[list[Candidate]]) -> tuple[float, str]:
        """Return the cost and text of the Viterbi path through the lattice. Each state is an n-gram context."""
        return _find_best_path(lattice, self.cost, self.order)

    def _restore_segment(self, segment: str) -> str:
        return (
            self._restore_short(segment)
            if len(segment) <= 32
            else self._restore_afresh(segment)
        )

    def restore(self, column: pa.Array) -> pa.Array:
        """Decode each text to its most likely words, lowercased and space-separated. Nulls are treated as empty.

        The lattice splits into independent segments, and each distinct segment is decoded once.
        """
        return _deobfuscate_texts(column, self._restore_segment)

    def with_restored(
        self, docs: DataFrame, output_col: str, kernel: Callable, return_type: str
    ) -> DataFrame:
        """Apply ``kernel`` to the deobfuscated ``text`` and add the result as ``output_col``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        udf = make_text_udf(
            docs.sparkSession,
            lambda texts: kernel(broadcast_model.value.restore(texts)),
            return_type,
        )
        return docs.withColumn(output_col, udf(valid_utf8_text()))


def _extract_ambiguous_segments(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        segments, is_ambiguous = _split_segments(batch["text"])
        mask = is_ambiguous.to_numpy(zero_copy_only=False)[segments.codes]
        row_indices, codes = distinct_pairs(
            segments.owners()[mask], segments.codes[mask]
        )
        yield batch["text_hash"].take(row_indices), segments.vocabulary.take(codes)


def _pack_bundles(order: int, batches: Batches) -> Iterator[tuple]:
    """Yield bundles of segments, each with all the n-grams and contexts needed to decode them."""
    for batch in rebatch_by_size(batches, _BUNDLE_BYTES):
        segments, requested_ngrams = batch["text"].to_pylist(), {}
        for segment in segments:
            _decode_segment(
                lambda ngram: requested_ngrams.setdefault(ngram, 0.0), order, segment
            )
        join_keys = {
            ngram[start:end]
            for ngram in requested_ngrams
            for start in range(len(ngram))
            for end in (-1, None)
        }
        yield [segments], [list(join_keys)]


def _decode_bundles(order: int, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for segments, counts in zip(batch["segments"], batch["counts"]):
            cost_fn = _build_cost_function(pa.Table.from_struct_array(counts.values))
            yield segments.values, [
                _decode_segment(cost_fn, order, segment) for segment in segments.as_py()
            ]


def _deobfuscate_joined(column: pa.Array, decodings: pa.Array) -> pa.Array:
    return _deobfuscate_texts(
        column,
        dict(
            zip(*(field.to_pylist() for field in decodings.flatten().flatten()))
        ).__getitem__,
    )


@dataclass(frozen=True)
class StoredCharacterModel:
    """A model too large to broadcast. Produces the same output by joining ``counts`` to the ambiguous segments."""

    counts: DataFrame
    order: int

    def with_restored(
        self, docs: DataFrame, output_col: str, kernel: Callable, return_type: str
    ) -> DataFrame:
        """Apply ``kernel`` to the deobfuscated ``text`` and add the result as ``output_col``."""
        with Scratch(docs.sparkSession) as scratch:
            texts = docs.select(
                F.xxhash64("text").alias("text_hash"), valid_utf8_text()
            )
            segments = scratch.store(
                map_arrow_partitions(
                    texts, _extract_ambiguous_segments, "text_hash long, segment string"
                )
            )
            distinct = segments.selectExpr("segment as text").distinct()
            pack = partial(_pack_bundles, self.order)
            bundles = map_arrow_partitions(
                distinct, pack, "segments array<string>, ngrams array<string>"
            )
            bundles = scratch.store(
                bundles.withColumn("parcel", F.monotonically_increasing_id())
            )

            counts = bundles.select("parcel", F.explode("ngrams").alias("ngram")).join(
                self.counts, "ngram"
            )
            counts = counts.groupBy("parcel").agg(
                F.collect_list(F.struct(*self.counts.columns)).alias("counts")
            )
            enriched = bundles.join(counts, "parcel", "left").selectExpr(
                "segments", "nvl(counts, array()) as counts"
            )
            decoded = map_arrow_partitions(
                enriched,
                partial(_decode_bundles, self.order),
                "segment string, words string",
            )
            lookup = segments.join(decoded, "segment").groupBy("text_hash")
            lookup = materialize(
                lookup.agg(F.collect_set(F.struct("segment", "words")).alias("decoded"))
            )
        decoded_col = unique_column_name(docs, f"{output_col.lower()}_decoded")
        joined = join_lookup(docs, F.xxhash64("text"), lookup, decoded_col)
        udf = make_text_udf(
            docs.sparkSession,
            lambda *columns: kernel(_deobfuscate_joined(*columns)),
            return_type,
        )
        return joined.withColumn(
            output_col, udf(valid_utf8_text(), F.col(decoded_col))
        ).drop(decoded_col)
