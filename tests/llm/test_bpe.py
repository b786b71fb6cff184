"""Tests for the BPE codec, using the tokenizers library as the reference."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import create_df, ordered
from tests.llm.corpus import create_documents_df, random_words, text_of
from tillbook.llm import bpe

# Special cases for the pre-tokenization regex, to be combined at random.
TEXT_FRAGMENTS = [
    *"'stremvld \n\t\x1c1.é\x85\xa0　€😊",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "  ",
    "౜",
]


def encode_to_ids(codec, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    return [np.frombuffer(ids, bpe.ID).tolist() for ids in encoded.to_pylist()]


def expected_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encode_matches_reference_on_random_edge_case_fragments(codec, tokenizer):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert encode_to_ids(codec, texts) == expected_ids(tokenizer, texts)


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text(), max_size=20))
def test_arbitrary_text_matches_reference_and_round_trips(codec, tokenizer, texts):
    assert encode_to_ids(codec, texts) == expected_ids(tokenizer, texts)
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_encode_handles_varied_word_lengths_and_tied_merge_ranks(codec, tokenizer):
    long_word = "".join(random_words(2, 2000))
    texts = [
        long_word,
        "a" * 5001,
        *(word[:n] for n in range(1, 140) for word in (long_word, "=" * 140)),
    ]
    assert encode_to_ids(codec, texts) == expected_ids(tokenizer, texts)


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 10)
    codec = bpe.BytePairCodec()
    for seed in (1, 2, 1):
        texts = [text_of(random_words(seed, 50)) + "<|endoftext|>"]
        assert encode_to_ids(codec, texts) == expected_ids(tokenizer, texts)


def test_special_token_matching_can_be_disabled():
    (ids,) = encode_to_ids(
        bpe.BytePairCodec(match_special_tokens=False), ["<|endoftext|>"]
    )
    assert len(ids) > 1


def test_decode_matches_reference_on_unknown_ids_and_truncated_utf8(codec, tokenizer):
    ids = [*expected_ids(tokenizer, ["a😊"])[0][:-1], 60_000, 50_256]
    decoded = codec.decode(pa.array([np.array(ids, bpe.ID).tobytes(), None]))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False), ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark, codec):
    long_text = text_of(random_words(3, 1000)) * 500
    rows = [
        (None, None, 0),
        (1, "", 1),
        (2, "twice", 2),
        (2, "twice", 2),
        (3, long_text, None),
    ]
    docs = create_df(spark, "doc_id long, text string, `a.b` int", rows).selectExpr(
        "*", "7 AS IDS"
    )
    decoded_df = bpe.decode(bpe.encode(docs, codec), codec)
    assert ordered(decoded_df, "doc_id", "text", "`a.b`") == [
        (doc_id, text or "", extra) for doc_id, text, extra in rows
    ]
    assert bpe.round_trip(create_documents_df(spark, []), codec).count() == 0
