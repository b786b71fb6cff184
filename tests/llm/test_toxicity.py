"""Tests for the toxicity model on held-out texts. Insults and group names are made-up words."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from tests.build import create_df, listed, ordered
from tests.llm.corpus import create_documents_df, random_words, text_of
from tillbook.llm import queries, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER = random_words(1, 300)
# XOR labels: each word insults one group and compliments the other, so no single word is predictive.
PHRASE_LABELS = {"zork blips": 1, "zork quams": 0, "yurp blips": 0, "yurp quams": 1}


def generate_labelled_texts(seed, count):
    rng = Random(seed)
    phrases = [list(PHRASE_LABELS)[n % 4] for n in range(count)]
    return [text_of(rng.choices(FILLER, k=8), [p]) for p in phrases], [
        PHRASE_LABELS[p] for p in phrases
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(1, 1200)
    texts += [text_of(Random(n).sample(FILLER, 9)) for n in range(300)]
    labels += [0] * 300
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, "no id"), (-1, None)]
    )
    edge_case_labels = [(None, 1), (0, None), (0, 0), (-1, 0), (9999, 1)]
    return toxicity.train(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
    )


def test_learns_nonlinear_word_interaction(model):
    texts, labels = generate_labelled_texts(2, 400)
    assert (
        (model.scores(pa.array(texts)) >= toxicity.THRESHOLD) == labels
    ).mean() > 0.98


def test_scores_edge_case_rows_without_truncating_long_text(spark, model):
    long_text = "harmless " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "ZORK, Blips!"),
        (None, "?"),
        (2, ""),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("score", lit("mine"))
    scored_rows = ordered(
        toxicity.classify(docs_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored_rows] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert all(0 <= row[2] <= 1 for row in scored_rows)
    non_toxic_rows = ordered(toxicity.drop_toxic(docs_df, model), "doc_id", "score")
    assert non_toxic_rows == [(doc_id, "mine") for doc_id in (None, 1, 2, 2, 3)]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    toxicity.save(spark, model, str(tmp_path / "model"))
    texts = pa.array(generate_labelled_texts(3, 20)[0])
    loaded_model = toxicity.load(spark, str(tmp_path / "model"))
    assert (loaded_model.scores(texts) == model.scores(texts)).all()


def test_empty_training_set_predicts_non_toxic(spark):
    model = toxicity.train(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert listed(
        toxicity.classify(create_documents_df(spark, [(1, "any")]), model), "predicted"
    ) == [(0,)]
    assert toxicity.classify(create_documents_df(spark, []), model).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
