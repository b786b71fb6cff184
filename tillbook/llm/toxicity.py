"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text
contributes the dot product of their vectors. The model can therefore learn interactions that a
linear model cannot, such as an insult and a group mention being more toxic together than the sum
of their individual effects. See Rendle, "Factorization Machines", ICDM 2010.

A text is represented as a set of terms: its lowercased alphanumeric tokens and their stems.
Scoring reads texts in full, needs no shuffle, and ships only the small model to the tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.functions.columns import quoted
from tillbook.llm.batches import (
    lists_by_row,
    map_arrow_slices,
    find_run_starts,
    iter_slices,
)
from tillbook.llm.learning import Adam, sigmoid
from tillbook.llm.words import TokenizedTexts, hash_values
from tillbook.sources.tables import create_local_dataframe
from tillbook.storage import materialize, temporary_scratch

THRESHOLD = 0.3
STEM_LENGTHS = (4, 6)

_MODEL_SCHEMA = "terms array<long>, bias double, weights array<double>, factors array<array<double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``max_examples * max_terms`` bounds the data collected to the driver."""

    max_examples: int = 40_000
    max_terms: int = 2048
    factors: int = 8
    penalty: float = 0.3
    steps: int = 600
    batch_rows: int = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``terms`` is sorted, and ``weights`` and ``factors`` are aligned with it."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, term_indices = _term_sets(texts, among=self.terms)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values[term_indices], len(texts))

        interactions = (
            sum(
                sum_by_row(factor) ** 2 - sum_by_row(factor**2)
                for factor in self.factors.T
            )
            / 2
        )
        return sigmoid(self.bias + sum_by_row(self.weights) + interactions)

    def score(self, text: Column) -> Column:
        """Apply :meth:`scores` to a column using an Arrow UDF."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [[], *(self.scores(texts[s]) for s in iter_slices([texts]))]
                )
            )

        return toxicity(text.cast("string"))


def save(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model as a new one-row Parquet table."""
    row = (
        model.terms.tolist(),
        model.bias,
        model.weights.tolist(),
        model.factors.T.tolist(),
    )
    create_local_dataframe(
        spark, [row], StructType.fromDDL(_MODEL_SCHEMA)
    ).write.parquet(path)


def load(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save`."""
    terms, bias, weights, factors = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    return ToxicityModel(
        np.array(terms, np.int64), bias, np.array(weights), np.array(factors).T
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on document ``text``, joined by ``doc_id`` to ``toxic`` labels (0 or 1).

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. Spark selects the
    ``max_terms`` most informative terms, and the model is fitted on that vocabulary.
    Null labels and ids are ignored, and an id with multiple labels is toxic if any is positive.
    With no training examples, every text gets the same score, which is below :data:`THRESHOLD`.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("int") != 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    with temporary_scratch(docs.sparkSession):
        sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        examples = materialize(_with_terms(sample), "examples")
        vocabulary = _select_informative_terms(examples, config.max_terms)

        def encode_terms(term_lists: pa.Array) -> list[pa.Array]:
            in_vocabulary, indices = _search_sorted(
                term_lists.flatten().to_numpy(), vocabulary
            )
            rows = pc.list_parent_indices(term_lists).to_numpy()
            return [
                lists_by_row(
                    rows[in_vocabulary], indices[in_vocabulary], len(term_lists)
                )
            ]

        encoded = map_arrow_slices(
            examples, ["terms"], encode_terms, "terms array<int>"
        )
        collected = (
            encoded.orderBy("doc_id", "terms").limit(config.max_examples).toArrow()
        )
    return _fit(
        vocabulary,
        collected["terms"].combine_chunks(),
        collected["toxic"].to_numpy(),
        config,
    )


def classify(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    Null and empty texts have no terms and are scored from the bias alone. Long texts are not
    truncated, and identical texts get identical scores. Other columns pass through unread;
    existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(col(quoted(text_col))))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows that :func:`classify` predicts to be toxic, leaving the columns unchanged."""
    return docs.filter(model.score(col(quoted(text_col))) < threshold)


def _term_sets(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, 32-bit term hash) pairs, or (row, index into ``among``) if given."""
    words = TokenizedTexts(texts)
    codes, unique_words = words.dictionary()
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(unique_words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = token_lists.flatten()
    parent_indices = pc.list_parent_indices(token_lists).to_numpy()
    token_lengths = pc.utf8_length(tokens).to_numpy()

    pairs = []
    for stem_length in (0, *STEM_LENGTHS):
        length_mask = token_lengths > stem_length
        stems = pc.utf8_slice_codeunits(
            tokens.filter(length_mask), 0, stem_length or None
        ).dictionary_encode()
        hashes = (hash_values(stems.dictionary) >> 32).astype(np.int64) ^ stem_length
        terms = hashes[stems.indices.to_numpy()]
        word_indices = parent_indices[length_mask]
        if among is not None:
            in_vocabulary, indices = _search_sorted(terms, among)
            terms = indices[in_vocabulary]
            word_indices = word_indices[in_vocabulary]
        pairs.append(word_indices << 32 | terms)

    terms_by_word = lists_by_row(
        *_distinct_pairs(np.concatenate(pairs)), len(unique_words)
    ).take(codes)
    rows = words.rows()[pc.list_parent_indices(terms_by_word).to_numpy()]
    return _distinct_pairs(rows << 32 | terms_by_word.flatten().to_numpy())


def _distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(packed)
    return np.divmod(packed[find_run_starts(packed)], 1 << 32)


def _search_sorted(
    values: np.ndarray, among: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(among, values)
    return np.append(among, -1)[indices] == values, indices


def _with_terms(docs: DataFrame) -> DataFrame:
    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        return [lists_by_row(*_term_sets(texts), len(texts))]

    return map_arrow_slices(docs, ["text"], extract_terms, "terms array<long>")


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms whose toxicity rate differs most from the base rate, by likelihood ratio."""
    n_toxic, n_total = examples.agg(count_if("toxic"), count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_total + 1)

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return observed * log(greatest(observed, lit(1)) / (count("*") * expected_rate))

    positives = count_if("toxic")
    negatives = count_if(~col("toxic"))
    top_terms = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            (
                log_likelihood_ratio(positives, base_rate)
                + log_likelihood_ratio(negatives, 1 - base_rate)
            ).alias("ratio")
        )
        .orderBy(desc("ratio"), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row["term"] for row in top_terms.collect()], np.int64))


def _fit(
    vocabulary: np.ndarray,
    term_sets: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the log loss with L1 regularisation, which zeroes out most terms.

    This sparsity keeps the scores of long, non-toxic texts from drifting.
    """
    rng = np.random.default_rng(0)
    # Smooth the initial bias with a prior toxicity rate of 10%.
    bias = Adam(np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 9)]))
    weights = Adam(np.zeros(len(vocabulary)))
    factors = Adam(rng.normal(0, 0.05, (len(vocabulary), config.factors)))
    for step in range(config.steps if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        batch = term_sets.take(batch_indices)
        features = np.zeros((len(batch_indices), len(vocabulary)), np.float32)
        features[
            pc.list_parent_indices(batch).to_numpy(), batch.flatten().to_numpy()
        ] = 1

        factor_sums = features @ factors.value
        adjusted_weights = weights.value - (factors.value**2).sum(axis=1) / 2
        logits = (
            bias.value + features @ adjusted_weights + (factor_sums**2).sum(axis=1) / 2
        )
        errors = (
            (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        ).astype(np.float32)
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * factor_sums)
            - weight_grad[:, None] * factors.value
        )

        lr_scale = 1 - step / config.steps
        penalty = config.penalty / len(labels)
        bias.step(errors.sum(keepdims=True), 0.1 * lr_scale)
        weights.step(weight_grad, 0.2 * lr_scale, lasso=penalty)
        factors.step(factor_grad, 0.03 * lr_scale, lasso=4 * penalty)
    return ToxicityModel(
        vocabulary,
        float(bias.value[0]),
        weights.value.astype(float),
        factors.value.astype(float),
    )
