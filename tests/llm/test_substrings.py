"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

from pyspark.sql.functions import lit

from tests.build import sort_rows, listed, ordered
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    text_of,
    split_on_whitespace,
)
from tillbook.llm.substrings import find_duplicate_spans, remove_repeated_passages
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING


def brute_force_deduplicate(rows, min_words):
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - min_words + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + min_words]), doc_id
            )
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - min_words + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + min_words])] < doc_id:
                removed.update(range(start, start + min_words))
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def assert_matches_brute_force(spark, rows, min_words):
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words
    )
    actual = listed(deduplicated_df, "doc_id", "n_words", "n_removed", "text")
    actual = [(*counts, split_on_whitespace(text)) for *counts, text in actual]
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, min_words))


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    long_doc = random_words(0, 20_000)
    shared_words = random_words(1, 50)
    rows = [
        (-5, text_of(long_doc)),
        (1, text_of(long_doc[:1500], ["edited"], long_doc[1501:])),
        (2, text_of(random_words(2, 30), long_doc[480:529], random_words(3, 30))),
        (3, "\t\n".join([*random_words(4, 7), *long_doc[480:530]])),
        (4, text_of(random_words(5, 80), random_words(5, 80))),
        (5, text_of(random_words(6, 60), long_doc[:70])),
        (5, text_of(long_doc[:70], random_words(6, 60))),
        *[(6, text_of(long_doc[100:200]))] * 2,
        (None, text_of(shared_words, long_doc[:90])),
        *(
            (7 + n, text)
            for n, text in enumerate([None, "", " \n", "la " * 700, "la " * 900])
        ),
        *(
            (n, text_of(random_words(n, 9), shared_words, random_words(1000 + n, 9)))
            for n in range(100, 500)
        ),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_overlapping_factors_from_small_vocabulary_match_brute_force(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "0")
    rng = Random(1)
    rows = [(n, text_of(rng.choices("ab", k=rng.randrange(700)))) for n in range(25)]
    assert_matches_brute_force(spark, rows, 14)


def test_finds_duplicate_span_across_factor_boundary(spark):
    rows = [(1, "a b c d e - c d e f g"), (2, "a b c d e f g h")]
    spans_df = find_duplicate_spans(create_documents_df(spark, rows), min_words=4)
    assert ordered(spans_df, "doc_id", "start", "end", "source_id") == [
        (2, 0, 5, 1),
        (2, 2, 7, 1),
    ]


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "x y z"), (2, " one\n\ntwo x  y z\tthree\nx y z\n"), (3, None)]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"spans": lit("mine"), "n_words": lit("old")}
    )
    deduplicated_df = remove_repeated_passages(docs_df, min_words=3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "spans",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert ordered(deduplicated_df)[1:] == [
        (2, " one\n\ntwo three", "mine", 9, 6, [(2, 5), (6, 9)]),
        (3, None, "mine", 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
