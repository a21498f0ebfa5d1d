import re
from collections import Counter
from hashlib import sha256

from paystrata.llm import decontamination
from paystrata.llm.frames import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, keeps_extra_columns, random_text
from tests.support import (
    to_multiset,
    create_dataframe,
    get_sample_dir,
    count_shuffled_rows,
)

ITEM_FIELDS = {"item_id": "bigint", "text": "string"}


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_report(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    report = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        report[
            doc_id,
            len(words),
            len(matched_positions),
            ",".join(sorted(map(str, matched_item_ids - {None}))),
        ] += 1
    return report


def test_contamination_matches_brute_force_ngram_search(spark, rng, large):
    long_text = random_text(rng, 25)
    short_text = random_text(rng, 14)
    items = [
        (2, long_text),
        (2, long_text),
        (10, f"{short_text} {long_text}"),
        (3, "Same ROW"),
    ]
    items += [(4, None), (5, "?!"), (None, "negative id")]
    rows = EDGE_CASE_ROWS + [
        (
            1,
            f"{random_text(rng, 50_000)} {long_text.title().replace(' ', ', ')} {random_text(rng, 9)} {short_text}",
        ),
        (2, " ".join(long_text.split()[:9])),
        (3, long_text.upper()),
        (4, "same_row same-row samerow"),
    ]
    report_df = decontamination.contamination(
        documents(spark, rows), create_dataframe(spark, items, ITEM_FIELDS)
    )
    assert to_multiset(
        report_df.selectExpr("doc_id", "n_words", "n_hit", "concat_ws(',', items)")
    ) == expected_report(rows, items)


def test_sample_report_matches_brute_force_ngram_search(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(items.split(",")) if items else 0,
            sha256(items.encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, items in expected_report(
            rows, read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    assert (
        to_multiset(decontamination.benchmark_contamination(spark, sample_dir))
        == expected
    )
    assert any(row[-1] for row in expected)


def test_unmatched_ngrams_are_not_shuffled_regardless_of_benchmark_size(
    spark, rng, large
):
    docs_df = documents(spark, [(n, random_text(rng, 5000)) for n in range(4)])
    benchmark_df = create_dataframe(spark, [(1, random_text(rng, 20))], ITEM_FIELDS)
    assert (
        count_shuffled_rows(
            spark, lambda: decontamination.find_hits(docs_df, benchmark_df)
        )
        < 500
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_dataframe(
        spark, [(1, "a b c d"), (2, "first text")], ITEM_FIELDS
    )
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "  Keep; A, b. C! this b c"), (2, "b c d")]
    )
    clean_rows = Counter(EDGE_CASE_ROWS) - Counter([(9007, "one id with a first text")])
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df, 3)
    spans_removed_df = decontamination.remove_contaminated_spans(
        docs_df, benchmark_df, 3
    )
    assert to_multiset(filtered_df, "doc_id", "text") == clean_rows
    assert to_multiset(spans_removed_df, "doc_id", "text") == clean_rows + Counter(
        [(1, "  Keep; this b c"), (2, ""), (9007, "one id with a ")]
    )
    assert (
        filtered_df.columns == spans_removed_df.columns == docs_df.columns
        and keeps_extra_columns(spans_removed_df)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontamination.contamination(
        documents(spark, []), create_dataframe(spark, [(1, "a")], ITEM_FIELDS)
    ).isEmpty()
    report_df = decontamination.contamination(
        documents(spark, EDGE_CASE_ROWS), create_dataframe(spark, [], ITEM_FIELDS)
    )
    assert to_multiset(report_df, "n_hit") == {(0,): len(EDGE_CASE_ROWS)}
