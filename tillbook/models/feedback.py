"""Detect themes and complaints in free-text feedback without manual labels.

Feedback is split into statements, which are classified with naive Bayes. A word indicates a
complaint if it co-occurs with delivery problems or known negative phrases far more often than with
on-time deliveries. A word that appears in both complaints and non-complaints indicates a topic
rather than sentiment, and is used as the statement's theme.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    bool_or,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillbook.functions.numbers import safe_divide
from tillbook.operators.joins import Lookup
from tillbook.plans.sales.prepare import is_complaint
from tillbook.storage import materialize

# Lowercased status of an on-time delivery.
ON_TIME = "no prazo"
# Statements end at punctuation, at line breaks and at the Portuguese "and" and "but".
_STATEMENT_END = r"[.,;:!?\r\n]+|\s(?:e|mas)\s"
_WORD = r"[\p{L}\p{M}\p{N}]+|\p{So}"
# Smoothing pseudocount: a word needs about this many occurrences to outweigh the prior.
_PRIOR_MENTIONS = 5


def discover_complaints(raw_sales: DataFrame, min_score: float = 2 / 3) -> DataFrame:
    """Return one row per distinct statement, with its theme and complaint score.

    ``n_rows`` counts the sales rows containing the statement. For complaints, ``n_missed`` counts
    the rows that the fixed negative phrases do not match.
    """
    statements = materialize(_aggregate_statements(raw_sales), "statements")
    occurrences = statements.select(
        "*", posexplode("words").alias("place", "word")
    ).drop("words")
    word_scores = Lookup(_word_log_likelihood_ratios(statements, occurrences))
    classified = materialize(
        word_scores.join_to(occurrences, ["word"])
        .groupBy("statement", "n_rows", "n_known")
        .agg((1 / (1 + exp(-F.sum("evidence")))).alias("complaint_score"))
        .withColumn("is_complaint", col("complaint_score") >= min_score),
        "judged",
    )

    classified_words = occurrences.select("statement", "place", "word").join(
        classified, "statement"
    )
    complaint = col("is_complaint")
    min_class_count = least(count_if(complaint), count_if(~complaint))
    theme_scores = Lookup(
        classified_words.groupBy("word").agg(min_class_count.alias("two_sided"))
    )
    n_missed = when(complaint, col("n_rows") - col("n_known")).otherwise(0)
    return (
        theme_scores.join_to(classified_words, ["word"])
        .groupBy(*classified.columns)
        .agg(min_by("word", struct(-col("two_sided"), "place")).alias("theme"))
        .select(
            "theme",
            "statement",
            "n_rows",
            "complaint_score",
            complaint,
            n_missed.alias("n_missed"),
        )
    )


def accuracy(statements: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall for the fixed phrases and for :func:`discover_complaints`.

    Each distinct text counts once and is labelled by majority vote; ties are excluded. The
    discovery method predicts a complaint if any statement in the text is classified as one.
    """
    vote_margin = count_if("is_complaint") - count_if(~col("is_complaint"))
    texts = labels.groupBy("feedback_cliente").agg(vote_margin.alias("lead"))
    labelled_statements = (
        texts.dropna()
        .filter("lead != 0")
        .withColumn("statement", explode(_split_statements()))
    )
    predictions = Lookup(statements.select("statement", "is_complaint"))
    actual = col("lead") > 0
    predicted = col("flagged")
    true_positives = count_if(actual & predicted)
    return (
        predictions.join_to(labelled_statements, ["statement"], "left")
        .groupBy("feedback_cliente", "lead")
        .agg(bool_or("is_complaint").alias("discovery"))
        .withColumn("fixed_phrases", is_complaint())
        .unpivot("lead", ["fixed_phrases", "discovery"], "method", "flagged")
        .groupBy("method")
        .agg(
            F.count("*").alias("n_texts"),
            count_if(actual).alias("n_complaints"),
            safe_divide(true_positives, count_if(predicted)).alias("precision"),
            safe_divide(true_positives, count_if(actual)).alias("recall"),
        )
    )


def _split_statements() -> Column:
    """Split a row's feedback into distinct lowercase statements without punctuation."""

    def normalize(fragment: Column) -> Column:
        return array_join(regexp_extract_all(fragment, lit(_WORD), 0), " ")

    fragments = split(lower("feedback_cliente"), _STATEMENT_END)
    return array_distinct(transform(fragments, normalize))


def _aggregate_statements(raw_sales: DataFrame) -> DataFrame:
    """Return distinct statements with their words and counts, splitting each distinct text once."""
    on_time = lower(trim("status_entrega")) == ON_TIME
    counts = {
        "n_rows": F.count("*"),
        "n_known": count_if(is_complaint()),
        "n_bad": count_if(is_complaint() | ~on_time),
        "n_good": count_if(~is_complaint() & on_time),
    }
    words = array_distinct(split("statement", " "))
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese"))), " "
    )
    content_words = array_except(words, stop_words)
    return (
        raw_sales.filter(col("feedback_cliente").isNotNull())
        .groupBy("feedback_cliente")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(explode(_split_statements()).alias("statement"), *counts)
        .filter(col("statement") != "")
        .groupBy("statement")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "words", when(size(content_words) > 0, content_words).otherwise(words)
        )
    )


def _word_log_likelihood_ratios(
    statements: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Compute each word's smoothed log-likelihood ratio of negative to positive experiences."""
    total_negative, total_positive = statements.agg(
        F.sum("n_bad"), F.sum("n_good")
    ).first()
    base_rate = ((total_negative or 0) + 1) / (
        (total_negative or 0) + (total_positive or 0) + 2
    )
    negative_weight = F.sum("n_bad") / base_rate + _PRIOR_MENTIONS
    positive_weight = F.sum("n_good") / (1 - base_rate) + _PRIOR_MENTIONS
    return occurrences.groupBy("word").agg(
        log(negative_weight / positive_weight).alias("evidence")
    )
