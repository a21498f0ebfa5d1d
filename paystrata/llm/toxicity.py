"""Toxicity scoring on deobfuscated text.

A text is toxic if any part of it is, regardless of its length, so the classifier is a noisy-OR model: each feature
(*cue*), a word or word prefix, independently makes a text toxic with its own probability. The probabilities are fitted
by expectation maximisation (EM), which explains away words that merely co-occur with toxic features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.arrays import counts_to_offsets, distinct_pairs
from paystrata.llm.deobfuscation import CharacterModel, StoredCharacterModel
from paystrata.llm.frames import (
    broadcast_if_small,
    read_table,
    valid_utf8_text,
    unique_column_name,
)
from paystrata.llm.jaccard import group_by_jaccard_similarity
from paystrata.llm.text import TextBatch, WordBatch
from paystrata.llm.workers import (
    Batches,
    map_arrow_partitions,
    to_numpy_columns,
    rebatch_by_size,
)
from paystrata.storage.scratch import Scratch

THRESHOLD = 0.3
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# Pseudo-count of clean texts added to every feature, which shrinks the probabilities of rare features.
_PRIOR_CLEAN_TEXTS = 2.0
# Minimum log-likelihood ratio: a feature must make its texts' labels about 20 times likelier than the base rate does.
_MIN_EVIDENCE = 3.0


def _generate_word_forms(words: WordBatch) -> Iterator[pa.Array]:
    """Yield the vocabulary with a trailing space, then its prefixes of each length (null where a word is too short)."""
    vocabulary = words.vocabulary.cast(pa.string())
    yield pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(vocabulary)
    for length in _PREFIX_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


def _split_words(texts: pa.Array) -> WordBatch:
    batch = TextBatch.of(texts)
    return batch.words(~batch.spaces())


def _find_feature_occurrences(
    texts: pa.Array, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the features found in each text."""
    words = _split_words(texts)
    word_rows = words.owners()
    matched_rows = []
    matched_features = []
    for forms in _generate_word_forms(words):
        feature_ids = pc.index_in(forms, cues).fill_null(-1).to_numpy()[words.codes]
        matched_rows.append(word_rows[feature_ids >= 0])
        matched_features.append(feature_ids[feature_ids >= 0])
    return distinct_pairs(
        np.concatenate(matched_rows), np.concatenate(matched_features)
    )


def _score_texts(
    texts: pa.Array, cues: pa.Array, probs: np.ndarray, background: float
) -> np.ndarray:
    rows, feature_ids = _find_feature_occurrences(texts, cues)
    return 1 - (1 - background) * np.exp(
        np.bincount(rows, np.log1p(-probs)[feature_ids], len(texts))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR toxicity classifier.

    ``chances`` holds one probability per feature in ``cues``. ``background`` is the probability that a text with no
    matching feature is toxic.
    """

    characters: CharacterModel | StoredCharacterModel
    cues: pa.Array
    chances: np.ndarray
    background: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score texts locally. Requires an in-memory character model; ``with_toxicity`` also supports stored ones."""
        return _score_texts(
            self.characters.restore(texts), self.cues, self.chances, self.background
        )


def _count_word_forms(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        words, (toxic, weights) = _split_words(batch["text"]), to_numpy_columns(
            batch, "toxic", "weight"
        )
        word_rows, codes = distinct_pairs(words.owners(), words.codes)
        for forms in _generate_word_forms(words):
            encoded = pc.dictionary_encode(forms, "encode")
            rows, form_ids = distinct_pairs(
                word_rows, encoded.indices.to_numpy()[codes]
            )
            counts = (
                np.bincount(form_ids, w[rows], len(encoded.dictionary))
                for w in (weights, weights * toxic)
            )
            yield encoded.dictionary, *counts


def _extract_features(cues: Broadcast, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        rows, feature_ids = _find_feature_occurrences(batch["text"], cues.value)
        offsets = counts_to_offsets(np.bincount(rows, minlength=batch.num_rows))
        yield pa.ListArray.from_arrays(offsets, feature_ids.astype(np.int32)), batch[
            "weight"
        ]


def _with_weights(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a ``weight`` column that sums to 1 over each group of near-duplicates with the same label."""
    members = examples.select("doc_id", "toxic").join(
        group_by_jaccard_similarity(examples), "doc_id"
    )
    group_weights = members.groupBy("component_id", "toxic").agg(
        (1 / F.count("*")).alias("weight")
    )
    weights = scratch.store(
        members.join(group_weights, ["component_id", "toxic"]).select(
            "doc_id", "weight"
        )
    )
    return examples.join(broadcast_if_small(weights, 16), "doc_id")


def _sum_weights(weights: Column | str) -> Column:
    """Sum weights, rounding so that each group totals exactly 1 regardless of summation order."""
    return F.round(F.coalesce(F.sum(weights), F.lit(0.0)), 6)


def _select_features(counts: DataFrame, base_rate: float) -> pa.Table:
    """Select the features whose toxic rate is significantly above ``base_rate``, by log-likelihood ratio."""
    toxic = F.col("toxic")
    clean = F.col("texts") - F.col("toxic")
    rate = toxic / (F.col("texts") + _PRIOR_CLEAN_TEXTS)
    log_ratio = toxic * F.log(F.try_divide(rate, F.lit(base_rate))) + clean * F.log(
        (1 - rate) / (1 - base_rate)
    )
    selected = counts.filter(
        (toxic > 1) & (rate > base_rate) & (log_ratio >= _MIN_EVIDENCE)
    )
    return selected.toArrow().sort_by("cue")


def _fit_noisy_or(
    toxic_texts: pa.ListArray,
    weights: np.ndarray,
    doc_frequencies: np.ndarray,
    n_texts: float,
) -> tuple[np.ndarray, float]:
    """Estimate the feature and background probabilities by EM, given each toxic text's features and weight.

    Small samples stop early: run to convergence, the fit would explain away real features with chance co-occurrences.
    """
    rows = toxic_texts.value_parent_indices().to_numpy()
    feature_ids = toxic_texts.flatten().to_numpy()
    smoothed_counts = doc_frequencies + _PRIOR_CLEAN_TEXTS
    probs = (
        np.bincount(feature_ids, weights[rows], len(smoothed_counts))
        / smoothed_counts
        / 2
    )
    background = 0.01
    for _ in range(np.clip(round(weights.sum()) // 5, 20, 500)):
        clean_probs = (1 - background) * np.exp(
            np.bincount(rows, np.log1p(-probs)[feature_ids], len(toxic_texts))
        )
        scaled_weights = weights / np.maximum(1 - clean_probs, 1e-12)
        probs = (
            probs
            * np.bincount(feature_ids, scaled_weights[rows], len(smoothed_counts))
            / smoothed_counts
        )
        background = background * scaled_weights.sum() / (n_texts + _PRIOR_CLEAN_TEXTS)
    return probs, float(background)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns; examples are sampled by a hash of the id. Null ids and labels other
    than 0 and 1 are ignored. Exact duplicates become one example, which is toxic if any of them is labelled toxic.
    Near-duplicates with the same label share the weight of one example. Every feature that passes selection is fitted.
    If there are no toxic examples, every score is 0.
    """
    spark = docs.sparkSession
    character_model = CharacterModel.fit(docs)
    toxic = F.col("toxic").cast("int")
    with Scratch(spark) as scratch:
        valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
        valid_labels = valid_labels.groupBy("doc_id").agg(
            F.max(toxic == 1).alias("toxic")
        )
        sampled_labels = scratch.store(
            valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        examples = docs.select("doc_id", valid_utf8_text()).join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = character_model.with_restored(
            examples, "text", lambda texts: texts, "string"
        )
        examples = _with_weights(
            scratch.store(
                examples.withColumn("doc_id", F.monotonically_increasing_id())
            ),
            scratch,
        )
        n_texts, n_toxic = examples.agg(
            _sum_weights("weight"), _sum_weights(F.col("weight") * toxic)
        ).first()

        counts = map_arrow_partitions(
            examples, _count_word_forms, "cue string, texts double, toxic double"
        ).filter("cue is not null")
        counts = counts.groupBy("cue").agg(
            _sum_weights("texts").alias("texts"), _sum_weights("toxic").alias("toxic")
        )
        selected = _select_features(counts, n_toxic / (n_texts + _PRIOR_CLEAN_TEXTS))
        cues = selected["cue"].combine_chunks()
        extractor = partial(_extract_features, spark.sparkContext.broadcast(cues))
        features = map_arrow_partitions(
            examples.filter("toxic"), extractor, "cues array<int>, weight double"
        ).toArrow()
    toxic_texts = features["cues"].combine_chunks()
    weights = features["weight"].to_numpy()
    probs, background = _fit_noisy_or(
        toxic_texts, weights, selected["texts"].to_numpy(), n_texts
    )
    return ToxicityModel(
        character_model, cues.filter(probs > 1e-6), probs[probs > 1e-6], background
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that ``text`` is toxic, keeping all rows and other columns.

    A score depends only on the text. Null and empty texts get the model's background probability.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.cues, model.chances, model.background)
    )
    scored = model.characters.with_restored(
        docs,
        output_col,
        lambda texts: _score_texts(texts, *broadcast_params.value),
        "double",
    )
    return scored.withColumn(output_col, F.round(output_col, 9))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
