"""Tests for full-table queries against reference SQL or the tokenizers library."""

import html
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.build import ordered
from tests.compare import assert_matches_sql
from tillbook.expected import expected_sql
from tillbook.llm import queries
from tillbook.llm.bpe import ID


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_documents,
        queries.quality_verdicts,
        queries.near_duplicate_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), expected_sql(query), medium_dir)


def test_round_trip_digests_match_tokenizers_library(spark, small_dir, tokenizer):
    expected = []
    docs_df = queries.read_table(spark, small_dir, "documents")
    for doc_id, text in ordered(docs_df, "doc_id", "text"):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID)
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert ordered(queries.token_round_trip(spark, small_dir)) == expected


def test_packing_utilization_exceeds_99_percent(spark, medium_dir):
    packed_df = queries.packed_pieces(spark, medium_dir)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert 0.99 < num_tokens / (1024 * num_sequences) <= 1


def test_page_texts_extracts_exact_article_text(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = ordered(queries.read_table(spark, medium_dir, "pages"), "page_id", "html")
    actual = ordered(queries.page_texts(spark, medium_dir), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]


def test_detects_licenses_only_in_documents_with_license_notice(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    expected_df = docs_df.filter(col("text").rlike("(?i)license|rights reserved"))
    actual_df = queries.document_licenses(spark, medium_dir).filter(
        "size(licenses) > 0"
    )
    assert ordered(actual_df, "doc_id") == ordered(expected_df, "doc_id")
