"""Information-theoretic PII sanitisation, based on Sánchez and Batet (2016).

Masking an email address is not enough if a nickname that only appears next to it is left in the text. Every identifier
in the corpus is therefore treated as a protected entity ``c`` with information content ``IC(c) = -log p(c)``. A term
``t`` has the disclosure score ``PMI(c, t) / IC(c)``, estimated from the documents in which the two co-occur within a
window. The score is 1 if the term never occurs without the entity. High-scoring terms are either generalised to a
sufficiently common prefix or removed, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.arrays import counts_to_offsets, distinct_pairs
from paystrata.llm.frames import (
    is_broadcastable,
    join_lookup,
    read_table,
    valid_utf8_text,
    unique_column_name,
)
from paystrata.llm.identifiers import (
    IDENTIFIER_KINDS,
    IDENTIFIER_PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from paystrata.llm.text import TextBatch, WordBatch, document_frequencies
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    rebatch_by_size,
    make_text_udf,
)
from paystrata.operators.sieve import possibly_among
from paystrata.storage.scratch import Scratch, materialize

_MAX_PREFIX_LENGTH = 4
_PAIRS_PER_BATCH = 100_000
_RESULT_SCHEMA = (
    "struct<spans array<struct<kind string, start int, end int>>, text string>"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds and co-occurrence window size.

    A term co-occurs with an entity if it is within ``reach`` terms of a mention. A single co-occurrence counts, since
    a name can reveal an adjacent identifier even if that identifier appears only once. Terms scoring at least
    ``generalise_from`` are truncated to a common prefix, and those scoring at least ``remove_from`` are removed.
    """

    generalise_from: float = 0.95
    remove_from: float = 0.999
    reach: int = 20


def _find_non_identifier_terms(
    terms: WordBatch, row: int, offset: int, identifiers: list[Identifier]
) -> np.ndarray:
    """Return the indices of a text's terms that do not overlap any of its identifiers."""
    row_slice = slice(terms.bounds[row], terms.bounds[row + 1])
    keep_mask = np.ones(row_slice.stop - row_slice.start, bool)
    for identifier in identifiers:
        first_overlap = np.searchsorted(
            terms.ends[row_slice], offset + identifier.start, "right"
        )
        keep_mask[
            first_overlap : np.searchsorted(
                terms.starts[row_slice], offset + identifier.end
            )
        ] = False
    return row_slice.start + np.flatnonzero(keep_mask)


def _extract_co_occurrences(window: int, batches: Batches) -> Iterator[tuple]:
    """Pair each mentioned entity with nearby terms and with null. ``is_first`` marks one row per pair and document."""
    for batch in rebatch_by_size(batches):
        texts = TextBatch.of(batch["text"])
        terms = texts.terms()
        vocabulary = terms.vocabulary.to_numpy(zero_copy_only=False)
        rows = []
        for row, offset in enumerate(texts.offsets[:-1]):
            identifiers = list(
                find_identifiers(texts.data[offset : texts.offsets[row + 1]].tobytes())
            )
            term_indices = _find_non_identifier_terms(terms, row, offset, identifiers)
            seen = set()
            positions = np.searchsorted(
                terms.starts[term_indices],
                [offset + identifier.start for identifier in identifiers],
            )
            for identifier, position in zip(identifiers, positions):
                nearby_terms = vocabulary[
                    terms.codes[
                        term_indices[max(position - window, 0) : position + window]
                    ]
                ]
                entity = xxhash.xxh3_128_digest(
                    identifier.kind.encode() + identifier.value
                )
                for term in {None, *nearby_terms}:
                    rows.append((entity, term, (entity, term) not in seen))
                    seen.add((entity, term))
                if len(rows) >= _PAIRS_PER_BATCH:
                    yield tuple(zip(*rows))
                    rows = []
        if rows:
            yield tuple(zip(*rows))


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its maximum ``disclosure`` score and its ``replacement``.

    A prefix can replace a term if it is frequent enough that its total information content is below the threshold
    for every entity the term discloses. All frequencies are row counts over the whole corpus.
    """
    total_docs = F.lit(float(docs.count()))
    with Scratch(docs.sparkSession) as scratch:
        candidate_docs = docs.select(valid_utf8_text()).filter(
            F.col("text").rlike(IDENTIFIER_PREFILTER_PATTERN)
        )
        schema = "entity binary, term string, is_first boolean"
        pairs = map_arrow_partitions(
            candidate_docs, partial(_extract_co_occurrences, policy.reach), schema
        ).groupBy("entity", "term")
        pairs = scratch.store(pairs.agg(F.count_if("is_first").alias("together")))
        vocabulary = scratch.store(document_frequencies(docs))

        entities = pairs.filter("term is null").select(
            "entity", F.log(total_docs / F.col("together")).alias("content")
        )
        # PMI(c, t) = IC(c) + log p(c | t). An entity present in every document has IC(c) = 0, so its score is null.
        disclosure = 1 + F.try_divide(
            F.log(F.col("together") / F.col("term_docs")), "content"
        )
        scored_pairs = (
            pairs.join(vocabulary, "term")
            .join(entities, "entity")
            .withColumn("disclosure", disclosure)
        )
        risky_terms = scored_pairs.filter(
            F.col("disclosure") >= policy.generalise_from
        ).groupBy("term")
        risky_terms = risky_terms.agg(
            F.max("disclosure").alias("disclosure"), F.min("content").alias("content")
        )

        prefixes = F.expr(
            f"explode(transform(sequence(1, {_MAX_PREFIX_LENGTH}), n -> left(term, n)))"
        )
        stem = F.substring("term", 1, _MAX_PREFIX_LENGTH).alias("term")
        stems = vocabulary.groupBy(stem).agg(F.max("term_docs").alias("docs"))
        doc_freq_lower_bounds = (
            stems.withColumn("prefix", prefixes)
            .groupBy("prefix")
            .agg(F.max("docs").alias("prefix_docs"))
        )
        is_safe = (
            F.log(total_docs / F.col("prefix_docs"))
            < F.col("content") * policy.generalise_from
        )
        can_generalise = (
            is_safe
            & (F.col("prefix") != F.col("term"))
            & (F.col("disclosure") < policy.remove_from)
        )
        candidate_prefixes = (
            risky_terms.withColumn("prefix", prefixes)
            .join(doc_freq_lower_bounds, "prefix")
            .groupBy("term", "disclosure")
        )
        replacement = F.coalesce(
            F.concat(F.max(F.when(can_generalise, F.col("prefix"))), F.lit("*")),
            F.lit(""),
        )
        return materialize(candidate_prefixes.agg(replacement.alias("replacement")))


def _apply_edits(text: bytes, edits: list[tuple[str, int, int, str]]) -> dict:
    """Apply (kind, start, end, replacement) edits at byte offsets. Return the new text and spans in code points."""
    char_offsets = counts_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    chunks, cursor = [], 0
    for _, start, end, replacement in sorted(edits, key=lambda edit: edit[1]):
        if start >= cursor:
            chunks += text[cursor:start], replacement.encode()
        cursor = max(cursor, end)
    spans = [
        (kind, char_offsets[start], char_offsets[end]) for kind, start, end, _ in edits
    ]
    return {"spans": spans, "text": b"".join([*chunks, text[cursor:]]).decode()}


def _sanitise_batch(
    replacements_bc: Broadcast, column: pa.Array, joined_terms: pa.Array
) -> list[dict]:
    """Return each text's PII spans and sanitised text (null if no spans), using broadcast or joined replacements."""
    replacements = replacements_bc.value or dict(
        zip(*(field.to_pylist() for field in joined_terms.flatten().flatten()))
    )
    texts = TextBatch.of(column)
    terms = texts.terms()
    vocabulary = terms.vocabulary.to_numpy(zero_copy_only=False)
    is_disclosing = np.fromiter(
        map(replacements.__contains__, vocabulary), bool, len(vocabulary)
    )[terms.codes]
    matches_prefilter = pc.match_substring_regex(
        column, IDENTIFIER_PREFILTER_PATTERN
    ).to_numpy(zero_copy_only=False)
    results = [{"spans": [], "text": None}] * len(column)
    for row in np.flatnonzero(
        matches_prefilter
        | (np.diff(counts_to_offsets(is_disclosing)[terms.bounds]) > 0)
    ):
        offset = texts.offsets[row]
        text = texts.data[offset : texts.offsets[row + 1]].tobytes()
        identifiers = list(find_identifiers(text))
        edits = [
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in identifiers
        ]
        term_indices = _find_non_identifier_terms(terms, row, offset, identifiers)
        for term_index in term_indices[is_disclosing[term_indices]]:
            replacement = replacements[vocabulary[terms.codes[term_index]]]
            edits.append(
                (
                    "term",
                    terms.starts[term_index] - offset,
                    terms.ends[term_index] - offset,
                    replacement,
                )
            )
        if edits:
            results[row] = _apply_edits(text, edits)
    return results


def _extract_distinct_terms(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        terms = TextBatch.of(batch["text"]).terms()
        rows, codes = distinct_pairs(terms.owners(), terms.codes)
        yield batch["text_hash"].take(rows), terms.vocabulary.take(codes)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the ``pii_spans`` and ``sanitised_text`` columns, preserving all rows and other columns.

    A span has a ``kind`` (email, ip, card, phone or term), a ``start`` and an exclusive ``end`` in code points. Spans
    are ordered by kind as listed, then by start; spans of different kinds may overlap. Each identifier is replaced by
    its kind in brackets. Null text has no spans and stays null. ``terms`` defaults to ``find_disclosing_terms`` of
    ``docs``; it is broadcast if small enough, and joined to the documents otherwise.
    """
    spark = docs.sparkSession
    result_col = unique_column_name(docs, "result")
    terms = (find_disclosing_terms(docs, policy) if terms is None else terms).select(
        "term", "replacement"
    )
    if is_broadcastable(terms, 16 + F.octet_length("term")):
        replacements = dict(zip(*terms.toArrow().to_pydict().values()))
        df = docs.withColumn(
            result_col,
            F.lit(None).cast("array<struct<term string, replacement string>>"),
        )
    else:
        texts = docs.select(F.xxhash64("text").alias("text_hash"), valid_utf8_text())
        # Filter out non-disclosing terms, including the most frequent ones, before the shuffle.
        candidate_terms = possibly_among(
            map_arrow_partitions(
                texts, _extract_distinct_terms, "text_hash long, term string"
            ),
            terms,
            ["term"],
        )
        terms_by_text = candidate_terms.join(terms, "term").groupBy("text_hash")
        replacements = {}
        df = join_lookup(
            docs,
            F.xxhash64("text"),
            terms_by_text.agg(F.collect_set(F.struct("term", "replacement"))),
            result_col,
        )
    sanitise_udf = make_text_udf(
        spark,
        partial(_sanitise_batch, spark.sparkContext.broadcast(replacements)),
        _RESULT_SCHEMA,
    )
    df = df.withColumn(result_col, sanitise_udf(valid_utf8_text(), F.col(result_col)))
    new_columns = {
        "pii_spans": F.col(result_col)["spans"],
        "sanitised_text": F.coalesce(F.col(result_col)["text"], "text"),
    }
    return df.withColumns(new_columns).drop(result_col)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans as ``kind:start:end``."""
    sanitised_docs = sanitise(read_table(spark, data_dir, "documents"))
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    identifier_spans_sql = spans_template.format(
        "filter(pii_spans, span -> span.kind <> 'term')"
    )
    return sanitised_docs.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii_spans, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({identifier_spans_sql}, 256) as base_sha256",
        f"{spans_template.format('pii_spans')} as spans",
    )
