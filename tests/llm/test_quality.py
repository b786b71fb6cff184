"""Tests for quality signals against a Python reference, rule ordering and short-circuiting."""

from collections import Counter
from random import Random

from pyspark.sql.functions import (
    array_repeat,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from tests.build import sort_rows, listed, ordered
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    text_of,
    split_on_whitespace,
)
from tillbook.llm import quality
from tillbook.llm.quality import (
    RuleEstimate,
    QualityRule,
    rank_rules_by_efficiency,
    estimate,
    evaluate_quality,
    filter_by_quality,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_WORDS = random_words(1, 60)


def expected_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "a ", "😊#\xa0 ", "\n", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        text_of(random_words(2, 40_000), random_words(2, 20)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    actual = ordered(
        evaluate_quality(create_documents_df(spark, rows), report=COUNT_COLUMNS),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == sort_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )


def test_rejects_low_quality_text_by_matching_rule_and_keeps_prose(spark):
    texts_by_rule = {
        None: text_of(GOOD_WORDS),
        "too_short": text_of(GOOD_WORDS[:19]),
        "repetitive": text_of(GOOD_WORDS, GOOD_WORDS[:15]),
        "repeated_lines": text_of(GOOD_WORDS) + "\nmenu" * 5,
        "symbols": " | ".join(GOOD_WORDS),
        "shouting": text_of(GOOD_WORDS).upper(),
        "few_letters": text_of(map(str, range(60))),
    }
    docs_df = create_documents_df(spark, enumerate(texts_by_rule.values())).withColumn(
        "kept", lit("mine")
    )
    actual = listed(evaluate_quality(docs_df).orderBy("doc_id"), "rejected_by", "kept")
    assert actual == [(rule, rule is None) for rule in texts_by_rule]
    assert listed(filter_by_quality(docs_df)) == [(0, text_of(GOOD_WORDS), "mine")]


def test_sample_estimates_rank_cheap_selective_rules_first(spark):
    def slow_predicate(signals):
        digests = transform(
            array_repeat(signals["text"], 300), lambda text: sha2(text, 512)
        )
        return (size(digests) > 0) & (signals["n_words"] < 40)

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda signals: signals["n_words"] < 40),
    ]
    estimates = estimate(
        create_documents_df(
            spark, [(n, text_of(GOOD_WORDS[: n % 60])) for n in range(599)]
        ),
        rules,
    )
    assert [round(rule_estimate.rejection_rate, 2) for rule_estimate in estimates] == [
        0.67,
        0.67,
    ]
    assert rank_rules_by_efficiency(estimates) == rules[::-1]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    raising_rule = QualityRule(
        "trap", lambda s: when(s["n_words"] < 20, raise_error("reached")).isNotNull()
    )
    estimates = [
        RuleEstimate(raising_rule, 0.9, 1000),
        RuleEstimate(quality.TOO_SHORT, 0.1, 10),
    ]
    monkeypatch.setattr(quality, "estimate", lambda *_: estimates)
    docs_df = create_documents_df(spark, [(1, "short"), (2, text_of(GOOD_WORDS))])
    assert ordered(evaluate_quality(docs_df), "doc_id", "kept") == [
        (1, False),
        (2, True),
    ]
    assert listed(filter_by_quality(docs_df), "doc_id") == [(2,)]


def test_rules_avoid_udfs_and_shuffles_and_handle_empty_input(spark):
    plan = get_physical_plan(
        evaluate_quality(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert filter_by_quality(create_documents_df(spark, [])).count() == 0
