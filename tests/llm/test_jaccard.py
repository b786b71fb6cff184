"""Tests for the similarity join, using a brute-force all-pairs comparison as the reference."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.build import sort_rows, ordered
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    reference_connected_components,
    text_of,
    split_on_whitespace,
)
from tillbook.llm import jaccard
from tillbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING


def brute_force_clusters(rows, config):
    def get_shingles(text):
        words = split_on_whitespace((text or "").encode().lower().decode())
        starts = range(max(len(words) - config.words, 0) + 1 if words else 0)
        return {tuple(words[start : start + config.words]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left_shingles), (right_id, right_shingles) in combinations(
            shingle_sets, 2
        )
        if left_shingles and None not in (left_id, right_id)
        if 100 * len(left_shingles & right_shingles)
        >= config.percent * len(left_shingles | right_shingles)
    ]
    components = reference_connected_components(dict(shingle_sets), edges)
    return sort_rows(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )


def test_matches_brute_force_on_duplicates_thresholds_and_edge_cases(spark):
    base_words = random_words(1, 134)
    long_doc_words = random_words(2, 30_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "Two Words",
        "two\twords",
        "two",
        "Één",
        "één",
        "la " * 99,
    ]
    # Sharing 104 of 130 shingles meets the threshold and 103 does not; the sets span two size bands.
    texts += [
        text_of(base_words),
        text_of(base_words[:108]),
        text_of(base_words[27:]),
        "LA " * 5,
    ]
    texts += [
        text_of(long_doc_words),
        text_of(long_doc_words[:15_000], ["edited"], long_doc_words[15_000:]),
        text_of(long_doc_words[::-1]),
    ]
    texts += [
        text_of(long_doc_words[start : start + 100]) for start in range(0, 200, 10)
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "two words"),
        (90, "two"),
        (90, "two"),
        (90, "Één"),
    ]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows))
    assert ordered(clusters_df) == brute_force_clusters(rows, SimilarityConfig())


@pytest.mark.parametrize(("percent", "most_edits"), [(80, 14), (40, 70)])
def test_matches_brute_force_on_dense_tiles_near_threshold(
    spark, configure, monkeypatch, percent, most_edits
):
    monkeypatch.setattr(jaccard, "_CELL_MEMBERS", 8)
    configure(BROADCAST_LIMIT_SETTING, "0" if percent == 80 else "1000000")
    rng = Random(percent)
    vocabulary = random_words(3, 600)
    texts = []
    for _ in range(400):
        words = rng.choice(texts)[:] if len(texts) > 3 else rng.sample(vocabulary, 64)
        for _ in range(rng.randrange(most_edits)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.sample(vocabulary, rng.randrange(3))
        texts.append(words)
    rows = list(zip(rng.sample(range(1000), 400), map(text_of, texts)))
    config = SimilarityConfig(words=1, percent=percent)
    expected = brute_force_clusters(rows, config)
    assert 20 < len({row[2] for row in expected}) < 300
    assert (
        ordered(cluster_near_duplicates(create_documents_df(spark, rows), config))
        == expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(1, "same"), (1, "same"), (2, "SAME"), (3, None), (4, None), (None, "same")]
    docs = create_documents_df(spark, rows).select(
        lit("mine").alias("component_id"), "text", "doc_id"
    )
    expected = [
        ("mine", None, 3),
        ("mine", None, 4),
        ("mine", "same", None),
        ("mine", "same", 1),
    ]
    assert ordered(drop_near_duplicates(docs)) == expected


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
