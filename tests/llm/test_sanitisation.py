"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm.frames import read_table
from paystrata.llm.identifiers import find_identifiers
from paystrata.llm.sanitisation import (
    DisclosurePolicy,
    find_disclosing_terms,
    personal_data_spans,
    sanitise,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, keeps_extra_columns
from tests.support import (
    to_multiset,
    create_dataframe,
    get_sample_dir,
    count_shuffled_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (a0",
    "b.c",
    "1.2",
    ".255",
    ".256",
    "4111 1111-1111",
    "1111",
    "+1 (555) 010",
    "0000000",
]


def is_valid(kind: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def expected_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text.encode())
    ] == expected_spans(text)


def test_long_non_matching_runs_are_skipped_in_one_pass():
    text = (
        b"a" * 2_000_000
        + b" @ "
        + b"7" * 2_000_000
        + b".1.1.1 "
        + b"0" * 5000
        + b"1.2.3.4"
    )
    assert [identifier.value for identifier in find_identifiers(text)] == [b"1.2.3.4"]


@pytest.fixture
def rows():
    """Rows where "Zebulon" always and "Quimby" usually co-occur with one email, and "copied" is only in duplicates."""
    texts = [
        f"é note{chr(97 + n)} for Zebulon of Quimby: write to Z@example.org"
        for n in range(8)
    ]
    texts += [
        "Quimby is quiet",
        *["copied 192.0.2.1"] * 3,
        *["é quiet for of write to"] * 188,
    ]
    return list(enumerate(texts))


def test_disclosure_is_mutual_information_over_information_content(spark, rows):
    terms = find_disclosing_terms(
        documents(spark, rows), DisclosurePolicy(generalise_from=0.9)
    ).collect()
    quimby_score = log((8 / 200) / (8 / 200 * 9 / 200)) / -log(8 / 200)
    single_passage_terms = [
        (term, 1.0, "")
        for term in ["copied", *(f"note{letter}" for letter in "abcdefgh")]
    ]
    multi_passage_terms = [
        ("quimby", pytest.approx(quimby_score), "qui*"),
        ("zebulon", 1.0, ""),
    ]
    assert sorted(map(tuple, terms)) == single_passage_terms + multi_passage_terms


@pytest.mark.parametrize("copies", [1, 3])
def test_redacts_name_cooccurring_with_single_passage_identifier(spark, copies):
    texts = ["write to Ottoline at o@example.org"] * copies + [
        "write to us at noon"
    ] * 50
    expected = {("write to  at [EMAIL]",): copies, ("write to us at noon",): 50}
    assert (
        to_multiset(
            sanitise(documents(spark, list(enumerate(texts)))), "sanitised_text"
        )
        == expected
    )


def test_replaces_all_disclosing_terms_and_preserves_other_texts(spark, rows, large):
    long_row = (500, "😀 word " * 100_000 + "+4111111111111111@example.org")
    result = sanitise(documents(spark, [*rows, *EDGE_CASE_ROWS, long_row]))
    redacted = {
        row.doc_id: row for row in result.filter("size(pii_spans) > 0").collect()
    }
    assert set(redacted) == {*range(12), 500}
    assert redacted[0].sanitised_text == "é  for  of qui*: write to [EMAIL]"
    spans = [("email", 40, 53), ("term", 2, 7), ("term", 12, 19), ("term", 23, 29)]
    assert list(map(tuple, redacted[0].pii_spans)) == spans
    assert (redacted[8].sanitised_text, redacted[9].sanitised_text) == (
        "qui* is quiet",
        " [IP]",
    )
    spans = [("email", 700_000, 700_029), ("card", 700_001, 700_017)]
    assert list(map(tuple, redacted[500].pii_spans)) == spans + [
        ("term", n, n + 4) for n in range(2, 700_000, 7)
    ]
    assert redacted[500].sanitised_text == "😀  " * 100_000 + "[EMAIL]"
    assert to_multiset(
        result.filter("size(pii_spans) = 0"), "doc_id", "sanitised_text"
    ) == Counter(rows[12:] + EDGE_CASE_ROWS)
    assert keeps_extra_columns(result)


def test_term_join_does_not_shuffle_non_disclosing_terms(spark, nothing_is_small):
    docs = documents(spark, [(1, " ".join(f"word{n}" for n in range(5000)))])
    terms = create_dataframe(
        spark, [("word7", "")], {"term": "string", "replacement": "string"}
    )
    assert (
        count_shuffled_rows(spark, lambda: sanitise(docs, terms=terms).collect()) < 100
    )


def test_sample_report_spans_match_reference_regexes(spark):
    sample_dir = get_sample_dir("sf0.01")
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *counts, digest, spans in personal_data_spans(
        spark, sample_dir
    ).collect():
        expected = expected_spans(texts.pop(doc_id))
        serialised = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert digest == sha256(serialised.encode()).hexdigest() and spans.startswith(
            serialised
        )
    assert not texts


def test_empty_input_produces_no_spans(spark):
    assert sanitise(documents(spark, [])).collect() == []
