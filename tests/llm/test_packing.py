"""Tests that sequence packing keeps each token exactly once and maximizes sequence utilization."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.build import create_df, sort_rows, listed, ordered
from tests.llm.corpus import create_documents_df, random_words, text_of
from tillbook.llm.bpe import ID
from tillbook.llm.packing import (
    assemble_sequences,
    best_plan,
    tokenize_and_chunk,
    pack_sequences,
    plan,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.mark.parametrize("seed", range(20))
def test_plan_maximizes_sequence_fill_given_longest_chunk(seed):
    rng = Random(seed)
    remaining = Counter(rng.randint(1, 40) for _ in range(11))
    for combination, num_sequences in plan(dict(remaining), 50):
        *others, longest = sorted(remaining.elements())
        sums = (
            longest + sum(subset)
            for n in range(11)
            for subset in combinations(others, n)
        )
        assert sum(combination.elements()) == max(
            total for total in sums if total <= 50
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in combination.items()}
        )
    assert set(remaining.values()) == {0}


def test_plan_beats_best_fit_decreasing_and_does_not_grow_with_corpus():
    # Best fit would put the two 3s together and then need a third sequence.
    assert list(plan({3: 2 * 10**12, 2: 4 * 10**12}, 7)) == [
        (Counter([3, 2, 2]), 2 * 10**12)
    ]


def test_best_plan_uses_tolerance_only_to_reduce_sequence_count():
    savings = []
    for seed in range(5):
        rng = Random(seed)
        lengths = Counter(
            int(rng.lognormvariate(6.3, 0.8)) % 1024 + 1 for _ in range(1500)
        )
        exact_count, best_count = (
            sum(n for _, n in planner(lengths, 1024)) for planner in (plan, best_plan)
        )
        savings.append(exact_count - best_count)
    assert min(savings) >= 0 and max(savings) > 0


def test_packing_preserves_token_ids_of_edge_case_documents(spark, codec, tokenizer):
    rows = [(n, text_of(random_words(n, n % 23))) for n in range(60)]
    rows += [
        (60, None),
        (None, "no id"),
        (61, "x" + " x" * 30),
        (62, text_of(random_words(62, 5000))),
    ]
    rows += rows[5:6]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, chunk_index, start, ids[start:end]))

    packed_df = pack_sequences(
        tokenize_and_chunk(create_documents_df(spark, rows), codec, capacity=32),
        capacity=32,
    )
    sequences = dict(listed(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 32 * ID.itemsize
    assert (
        sum(map(len, sequences.values()))
        == sum(len(chunk[3]) for chunk in expected) * ID.itemsize
    )
    actual = []
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], ID)[row.offset :][: row.length]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    assert sort_rows(actual) == sort_rows(expected)


def test_packing_skewed_lengths_fills_each_slot_once_and_preserves_other_columns(spark):
    chunks_df = create_df(spark, PIECES_SCHEMA, [(n, 0, 5) for n in range(999)])
    chunks_df = chunks_df.withColumns(
        {name: lit("mine") for name in ("rank", "row", "offset")}
    )
    slots = ordered(
        pack_sequences(chunks_df, capacity=16), "sequence_id", "offset", "rank", "row"
    )
    assert slots == [(n // 3, n % 3 * 5, "mine", "mine") for n in range(999)]


def test_empty_input_returns_no_sequences(spark, codec):
    assert (
        pack_sequences(
            tokenize_and_chunk(create_documents_df(spark, []), codec)
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_sequences(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=8)
