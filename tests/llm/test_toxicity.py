"""Tests for toxicity filtering. The insults and their obfuscated forms are synthetic."""

from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystrata.llm import toxicity
from paystrata.llm.deobfuscation import CharacterModel, StoredCharacterModel
from paystrata.llm.frames import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    random_text,
)
from tests.support import to_multiset, create_dataframe, get_sample_dir

LABEL_FIELDS = {"doc_id": "bigint", "toxic": "int"}
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "IDIOT!!": "idiot",
    "stuuuupiddd": "stupid",
    "a s t u p i d book": "a stupid book",
    "i.d.i.o.t,": "idiot",
    "1 d 1 0 t": "idiot",
    "st*pid": "stupid",
    "id iot": "idiot",
    "a st u pid book": "a stupid book",
    "іdiоt": "idiot",
}


def small_model(spark) -> toxicity.ToxicityModel:
    insults = ["idiot", "stupid"]
    clean_words = ["good", "book", "list", "stone", "pupil", "radio"]
    rows = [
        (n, f"a {(insults + clean_words)[n % 8]} book number {n}") for n in range(240)
    ]
    labels = [(n, int(n % 8 < 2)) for n in range(240)] + [
        (None, 1),
        (9001, None),
        (9004, 7),
        (0, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_dataframe(spark, labels, LABEL_FIELDS),
    )


@pytest.fixture(scope="module")
def model(spark):
    return small_model(spark)


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    cases = OBFUSCATIONS | {
        "A good book, 1984.": "a good book 1984",
        "stone,radio": "stone radio",
        None: "",
    }
    assert model.characters.restore(pa.array(list(cases))).to_pylist() == list(
        cases.values()
    )


def test_best_path_has_minimum_cost(model, rng):
    char_model = model.characters

    def compute_path_cost(path: tuple) -> float:
        words = [
            f" {word} " for word in "".join(spelling for _, spelling, _ in path).split()
        ]
        ngrams = (
            word[:end][-char_model.order :]
            for word in words
            for end in range(2, len(word) + 1)
        )
        return sum(map(char_model.cost, ngrams)) + sum(
            channel_cost for *_, channel_cost in path
        )

    for _ in range(20):
        lattice = [
            [
                (text, text, rng.random())
                for text in rng.sample(["", " ", *"idot", "oo"], 3)
            ]
            for _ in range(6)
        ]
        assert char_model.best_path(lattice)[0] == pytest.approx(
            min(map(compute_path_cost, product(*lattice)))
        )


def test_language_model_resolves_ambiguous_characters(spark):
    for word in ("lime", "iime"):
        char_model = CharacterModel.fit(documents(spark, [(n, word) for n in range(9)]))
        assert char_model.restore(pa.array(["1ime"])).to_pylist() == [word]


def test_restores_non_alphabetic_words_and_preserves_numbers_and_short_words(spark):
    char_model = CharacterModel.fit(
        documents(spark, [(n, "an ass is in to it as an idiot") for n in range(9)])
    )
    cases = {
        "@$$": "ass",
        "an 4$$!": "an ass",
        "@ 5 $": "ass",
        "an 1d iot": "an idiot",
        "id, iot": "id iot",
    }
    cases |= {
        "$45 45$ 455 (45) +1": "45 45 455 45 1",
        "it is in 12 to an ass": "it is in 12 to an ass",
        "|": "",
    }
    assert char_model.restore(pa.array(list(cases))).to_pylist() == list(cases.values())


def test_minority_language_ngrams_are_retained_alongside_large_alphabet(spark, rng):
    cjk_chars = list(map(chr, range(0x4E00, 0x5E00)))
    cjk_text = " ".join("".join(rng.choices(cjk_chars, k=10)) for _ in range(22_000))
    char_model = CharacterModel.fit(
        documents(spark, list(enumerate([cjk_text] * 4 + ["idiot"] * 3)))
    )
    restored_df = char_model.with_restored(
        documents(spark, [(1, "1d10t")]), "words", lambda words: words, "string"
    )
    assert restored_df.first().words == "idiot"


def test_stored_model_matches_broadcast_model(spark, model, rng, nothing_is_small):
    stored_model = small_model(spark)
    assert isinstance(stored_model.characters, StoredCharacterModel)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*OBFUSCATIONS, "1984 | $5", random_text(rng, 500)]),
    ]
    restored_df = stored_model.characters.with_restored(
        documents(spark, rows), "words", lambda words: words, "string"
    )
    scored_df = toxicity.with_toxicity(restored_df, stored_model)
    ids, texts, words, scores = map(
        list, zip(*scored_df.select("doc_id", "text", "words", "score").collect())
    )
    assert (
        Counter(zip(ids, texts)) == Counter(rows)
        and scored_df.columns == restored_df.columns
    )
    assert words == model.characters.restore(pa.array(texts)).to_pylist()
    assert scores == pytest.approx(model.score(pa.array(texts)), abs=1e-8)


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model, rng):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(rng, 100_000)),
        (2, "x1" * 5000 + "!" * 50_000),
    ]
    toxic_rows = [(100, text) for text in OBFUSCATIONS] + [
        (101, f"{random_text(rng, 100_000)} 1d10t")
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, clean_rows + toxic_rows), model)
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert keeps_extra_columns(filtered_df)


def test_word_with_two_spurious_toxic_labels_is_not_flagged(spark):
    rows = [(n, f"{'idiot' if n % 4 == 0 else 'good'} book {n}") for n in range(80)]
    rows += [(80, "good book violin"), (84, "violin good book")]
    labels = create_dataframe(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABEL_FIELDS
    )
    benign_score, insult_score = toxicity.fit_toxicity(
        documents(spark, rows), labels
    ).score(pa.array(["violin", "idiot"]))
    assert benign_score < toxicity.THRESHOLD < insult_score


def rare_words(rng, n_words: int) -> str:
    return " ".join("".join(rng.sample(ascii_lowercase, 9)) for _ in range(n_words))


def train_toxicity_model(
    spark, rng, extra_toxic_texts: list[str]
) -> toxicity.ToxicityModel:
    """Train a model on 600 clean texts, 20 texts containing an insult, and ``extra_toxic_texts``."""
    clean_texts = [random_text(rng, 30) for _ in range(600)]
    texts = [
        *clean_texts,
        *(f"{random_text(rng, 30)} idiot" for _ in range(20)),
        *extra_toxic_texts,
    ]
    labels = create_dataframe(
        spark,
        [(n, int(n >= len(clean_texts))) for n in range(len(texts))],
        LABEL_FIELDS,
    )
    return toxicity.fit_toxicity(documents(spark, list(enumerate(texts))), labels)


def test_toxic_near_duplicates_count_as_one_training_example(spark, rng):
    long_text = rare_words(rng, 1500)
    fitted_model = train_toxicity_model(
        spark, rng, [f"{apply_random_edits(rng, long_text, 3)} {n}" for n in range(60)]
    )
    insult_score, long_text_score = fitted_model.score(pa.array(["idiot", long_text]))
    assert long_text_score < toxicity.THRESHOLD < insult_score


def test_insult_is_flagged_despite_many_stronger_features(spark, rng):
    words = rare_words(rng, 1500).split()
    fitted_model = train_toxicity_model(
        spark, rng, [" ".join(rng.sample(words, len(words))) for _ in range(30)]
    )
    assert fitted_model.score(pa.array(["idiot"]))[0] > toxicity.THRESHOLD


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_scores_are_zero_without_labels(spark, rows):
    docs = documents(spark, rows)
    scored_df = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity(docs, create_dataframe(spark, [], LABEL_FIELDS))
    )
    assert [row.score for row in scored_df.collect()] == [0.0] * len(rows)


def test_held_out_f1_stays_high_when_held_out_labels_are_flipped(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.1")
    labels = read_table(spark, sample_dir, "labels")
    flipped_label = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = toxicity.toxicity_scores(spark, str(tmp_path))
    confusion = to_multiset(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )
