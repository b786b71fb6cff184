"""Finding the licences of documents by sentence rules, with native expressions only.

A text is split into sentences, each is normalised and mapped to the identifiers of known licence
sentences, and the sequence of identifiers is matched against ordered rules. See German, Manabe
and Inoue, "A sentence-matching method for automatic license identification of source code files",
ASE 2010. The scan is a single projection: nothing is shuffled and no Python runs on executors.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.functions.columns import quoted
from tillbook.llm.expressions import let, with_struct_fields
from tillbook.llm.license_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

# So many other sentences, such as the numbers of a list, may stand between two of a rule.
MAX_GAP = 3

_UNMATCHED_SENTENCE_ID = "-"
# A line break is no boundary, because licence headers are wrapped in the middle of sentences.
_SENTENCE_END = r"[.!?]\s+(?!\d\.\d)"
_NORMALISATION_RULES = (
    (r"[^\p{L}\p{N}]+", " "),
    ("licenc", "licens"),
    (r"(?:(?<=gpl)| )v(?:ersion)? ?(?=\d)", " "),
    (r"(?<=\d) 0\b", ""),
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add the sorted ``licenses``, their strictest ``terms``, and the ``sentence_ids`` as evidence.

    Texts of any length are read whole. One that is null, empty or names no licence has empty lists
    and null terms. A licence that is stated twice is listed once. Every row gives one row, and
    other columns are kept unless they have one of the new names.
    """
    lowered = lower(coalesce(col(quoted(text)), lit("")))

    def describe(ids: Column) -> Column:
        return let(
            _match_rules(ids, rules),
            lambda found: struct(
                sort_array(array_distinct(found["license"])).alias("licenses"),
                get(
                    lit(list(LICENSE_CATEGORIES)), array_max(found["strictness"])
                ).alias("terms"),
                array_remove(ids, _UNMATCHED_SENTENCE_ID).alias("sentence_ids"),
            ),
        )

    ids = let(lowered, lambda whole: _sentence_ids(whole, sentences, keywords))
    return with_struct_fields(docs, let(ids, describe))


def _sentence_ids(
    text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """The identifiers of a text's sentences in order; a sentence may have several."""

    def known(sentence: Column) -> Column:
        hits = [
            struct(
                regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(name).alias("id"),
            )
            for name, pattern in sentences.items()
        ]
        return sort_array(F.filter(array(*hits), lambda hit: hit["at"] > 0))["id"]

    def identify(sentence: Column) -> Column:
        normalised = reduce(
            lambda s, step: regexp_replace(s, *step), _NORMALISATION_RULES, sentence
        )
        ids = when(
            reduce(or_, map(sentence.contains, keywords)), let(normalised, known)
        )
        return let(
            ids,
            lambda found: when(size(found) > 0, found).otherwise(
                lit([_UNMATCHED_SENTENCE_ID])
            ),
        )

    return flatten(transform(split(text, _SENTENCE_END), identify))


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Try the rules in order, blanking the sentences of each one that matches."""

    def attempt(rule: LicenseRule, state: Column) -> Column:
        others = rf"((?: \S+){{0,{MAX_GAP}}}?)"
        pattern = others.join(
            f" {re.escape(sentence)}(?= )" for sentence in rule.sentences
        )
        blanked = "".join(
            f" {_UNMATCHED_SENTENCE_ID}${gap}" for gap in range(1, len(rule.sentences))
        )
        strictness = lit(LICENSE_CATEGORIES.index(rule.terms)).alias("strictness")
        finding = struct(lit(rule.license).alias("license"), strictness)
        applies = state["rest"].rlike(pattern)
        if rule.fallback:
            applies &= size(state["found"]) == 0
        matched = struct(
            regexp_replace(
                state["rest"], pattern, f"{blanked} {_UNMATCHED_SENTENCE_ID}"
            ).alias("rest"),
            array_append(state["found"], finding).alias("found"),
        )
        return when(applies, matched).otherwise(state)

    nothing = array().cast("array<struct<license string, strictness int>>")
    spaced = concat(lit(" "), array_join(ids, " "), lit(" "))
    start = struct(spaced.alias("rest"), nothing.alias("found"))

    def step(state: Column, number: Column) -> Column:
        branches = (
            when(number == n, attempt(rule, state)) for n, rule in enumerate(rules)
        )
        return coalesce(*branches, state)

    found = aggregate(sequence(lit(0), lit(len(rules))), start, step)["found"]
    return when(
        exists(ids, lambda name: name != _UNMATCHED_SENTENCE_ID), found
    ).otherwise(nothing)
