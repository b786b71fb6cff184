"""Heuristic quality rules, run as a short-circuit cascade of native expressions.

The cost and the rejection rate of every rule are measured on a sample. The rules then become the
branches of one CASE expression, in order of rejections per unit of cost, so that a costly rule
only sees what the cheap ones let through. The sample decides the order and never a verdict.
Nothing is shuffled and no Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    reflect,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.columns import quoted
from tillbook.llm.expressions import let, with_struct_fields
from tillbook.llm.words import WHITE_SPACE, split_words

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000

Signals = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named reason to reject a text, as a condition on its :func:`signals`."""

    name: str
    rejects: Callable[[Signals], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule did on the sample."""

    rule: QualityRule
    rejection_rate: float
    nanoseconds: float


def max_percent_rule(name: str, part: str, percent: int, whole: str) -> QualityRule:
    """The rule that one signal must not exceed a percentage of another."""
    return QualityRule(
        name, lambda signal: 100 * signal[part] > percent * signal[whole]
    )


TOO_SHORT = QualityRule("too_short", lambda signal: signal["n_words"] < 20)
REPETITIVE = max_percent_rule("repetitive", "n_repeat_words", 30, "n_words")
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    max_percent_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    max_percent_rule("symbols", "n_symbols", 25, "n_words"),
    max_percent_rule("shouting", "n_capitals", 50, "word_chars"),
    max_percent_rule("few_letters", "n_non_letters", 50, "word_chars"),
)


def build_signals(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask about a text. A signal costs nothing until a rule is reached that uses it.

    Besides ``text`` and ``words`` these are counts: ``word_chars`` of the code points in words,
    ``n_lines`` of the lines with a word, ``n_dup_lines`` of those equal to an earlier line, and
    ``n_repeat_words`` of the words in any run of :data:`REPEAT_WINDOW` that occurs twice or more.
    """

    def characters(kind: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{kind}+", ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_non_letters": characters(rf"[^\p{{L}}\p{{M}}{WHITE_SPACE}]"),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return {"text": text, "words": words} | {
        k: count.cast("long") for k, count in counts.items()
    }


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the signals named in ``report``.

    A text is kept if no rule rejects it; a rule that yields null does not. ``rejected_by`` is the
    first rule of the cascade that does, so among several it follows the measured order. Reported
    signals are computed for every row, once, and the rules reuse them.

    A null text counts as empty, and a long one is judged whole. Rows are judged one by one,
    repeated or not. Other columns are kept unless they have one of the new names.
    """
    estimates = estimate(docs, rules, report, text, sample_rows)

    def verdict(signal: Signals) -> Column:
        first = lit(None).cast("string")
        for rule in reversed(rank_rules_by_efficiency(estimates)):
            first = when(rule.rejects(signal), rule.name).otherwise(first)
        reported = [signal[name].alias(name) for name in report]
        return struct(*reported, first.alias("rejected_by"))

    judged = with_struct_fields(docs, _with_signals(text, report, verdict))
    return judged.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The rows that :func:`judge` keeps, with their columns unchanged."""
    ordered = rank_rules_by_efficiency(estimate(docs, rules, (), text, sample_rows))

    def passes(signal: Signals) -> Column:
        passed = lit(True)
        for rule in ordered:
            passed &= ~rule.rejects(signal).eqNullSafe(True)
        return passed

    return docs.filter(_with_signals(text, (), passes))


def estimate(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Run every rule on about ``sample_rows`` random rows, between two readings of the clock."""

    def clock() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: QualityRule, signal: Signals) -> Column:
        rejected = rule.rejects(signal).alias("rejected")
        return struct(clock().alias("began"), rejected, clock().alias("ended"))

    if not rules:
        return []
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    trials = _with_signals(
        text, report, lambda s: array(*(trial(rule, s) for rule in rules))
    )
    # Half a rejection is granted, so that rules which never fired are still ordered by cost.
    rate = (count_if("col.rejected") + 0.5) / (F.count("*") + 1)
    cost = greatest(avg(col("col.ended") - col("col.began")), lit(1.0))
    rows = sample.select(posexplode(trials)).groupBy("pos").agg(rate, cost).collect()
    measured = {position: figures for position, *figures in rows}
    return [
        RuleEstimate(rule, *measured.get(n, (0.5, 1.0))) for n, rule in enumerate(rules)
    ]


def rank_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """The rules by rejections per unit of cost; ties stay in their given order."""
    return [
        e.rule
        for e in sorted(estimates, key=lambda e: -e.rejection_rate / e.nanoseconds)
    ]


def _with_signals(
    text: str, report: Sequence[str], body: Callable[[Signals], Column]
) -> Column:
    """``body`` of a text's signals, with the words and the reported signals computed once."""
    content = coalesce(col(quoted(text)), lit(""))

    def of_words(words: Column) -> Column:
        lazy = build_signals(content, words)
        eager = struct(*(lazy[name].alias(name) for name in report))
        return let(
            eager, lambda known: body(lazy | {name: known[name] for name in report})
        )

    return let(split_words(content), of_words)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Equal windows are found by sorting, so a long text costs n log n and not n squared.

    Most texts have none, which a hash of every other word of each window shows much more cheaply.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def sketch(start: Column) -> Column:
        return xxhash64(
            *(words[start + step] for step in (0, *range(1, REPEAT_WINDOW, 2)))
        )

    def entry(start: Column) -> Column:
        window = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return one["window"].isin(
                *(get(ranked, at + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    def covered(found: Column) -> Column:
        full = lit(REPEAT_WINDOW)
        reach = transform(
            found, lambda start, at: least(get(found, at + 1) - start, full)
        )
        return aggregate(reach, lit(0), lambda total, more: total + more)

    may_repeat = (size(words) > REPEAT_WINDOW) & (
        let(transform(starts, sketch), _count_duplicates) > 0
    )
    found = let(sort_array(transform(starts, entry)), repeated_starts)
    return when(may_repeat, let(found, covered)).otherwise(0)
