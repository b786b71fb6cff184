"""Deduplicate long passages across documents using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words. Each block is parsed greedily against
reference blocks from documents with a smaller id, and every match (LZ factor) of at least
``min_words`` becomes a duplicate span (after Kuruppu, Puglisi and Zobel, SPIRE 2010). Plain greedy
parsing would miss a passage that straddles the end of a match, so the parser checks every window
across that boundary before continuing. Matches are verified word for word; hashes are only used to
select candidate references.

All blocks are indexed sparsely. A *window* is ``min_words`` consecutive words, its *minimizer*
(``anchor``) is the shorter n-gram inside it with the lowest hash, and a *segment* is a run of
consecutive windows with the same minimizer. Equal windows have equal minimizers, so one index entry
per segment finds every duplicate, with about a fifteenth of the shuffle volume of one per window.
A segment references the earliest block containing the same segment. Individual windows are looked
up only where segments share a minimizer but differ in content, such as at the ends of a passage.
Each lookup is a min aggregation, combined map-side before the shuffle, so even a passage found in a
third of all documents costs only one reference per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    inline,
    min_by,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillbook.functions.columns import quoted, unique_column_name
from tillbook.llm.batches import lists_by_row, map_arrow_slices, find_run_starts
from tillbook.llm.expressions import let
from tillbook.llm.words import TokenizedTexts, ngram_hashes
from tillbook.operators.joins import Lookup, salted_join
from tillbook.storage import materialize, materialize_steps

MIN_WORDS = 50

# A block contains the segments that start within one stride of words, plus all words they cover.
_BLOCK_STRIDE = 512
# A block key packs the text hash into the high bits and the first word's position into the low
# bits. The hash distinguishes rows that share an id but have different texts.
_POSITION_BITS = 32
_BLOCK_KEYS = ["doc_id", "block"]
_SPANS_TYPE = "array<struct<start int, end int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, report: bool = True
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words also found under a smaller ``doc_id``.

    If ``report`` is set, add ``n_words`` (before removal), ``n_removed``, and ``removed_spans`` as
    end-exclusive word positions. Duplicates are detected on the original input, not on the
    remaining text. Repeats within a document and whitespace between remaining words are preserved.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows
    that share an id are not deduplicated against each other, and rows with a null id are neither
    modified nor used as references. Other columns are preserved unless their names collide with
    the new ones.
    """
    spans_col = unique_column_name("spans", docs)
    duplicates = find_duplicate_spans(docs, min_words)
    span = struct("text_hash", "start", "end")
    spans_by_doc = Lookup(
        duplicates.groupBy("doc_id").agg(sort_array(collect_set(span)).alias(spans_col))
    )
    with_spans = spans_by_doc.join_to(docs, ["doc_id"], "left")
    row_spans = let(
        _text_hash(),
        lambda row_hash: F.filter(spans_col, lambda s: s["text_hash"] == row_hash),
    )
    with_spans = with_spans.withColumn(
        spans_col, when(col(spans_col).isNotNull(), row_spans)
    )

    report_cols = (
        {"n_words": "long", "n_removed": "long", "removed_spans": _SPANS_TYPE}
        if report
        else {}
    )
    output_schema = ", ".join(
        ["text string", *(f"{name} {dtype}" for name, dtype in report_cols.items())]
    )
    retained_cols = [name for name in docs.columns if name.lower() not in report_cols]
    deduplicated = map_arrow_slices(
        with_spans,
        ["text", spans_col],
        lambda *arrays: _remove_spans(*arrays)[: 1 + len(report_cols)],
        output_schema,
    )
    return deduplicated.select(*map(quoted, retained_cols), *report_cols)


def find_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``text_hash``, ``start``, ``end`` and ``source_id``.

    Positions are word offsets, and ``end`` is exclusive. Spans may overlap.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    spark = docs.sparkSession
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", col("text").cast("string")
    )
    texts = texts.withColumn("text_hash", _text_hash())

    def compute_spans() -> DataFrame:
        segments = materialize_steps(
            spark, "index", lambda: _find_shared_segments(texts, min_words)
        )
        blocks = materialize(_get_block_texts(texts, segments, min_words), "blocks")
        unmatched = segments.filter(col("source_id").isNull() & col("varies"))
        windows = _with_source_block(
            materialize(_build_window_index(unmatched, blocks, min_words), "windows")
        )

        source_keys = ["source_id", "source_block"]
        pairs = segments.select(*_BLOCK_KEYS, *source_keys).union(
            windows.select(*_BLOCK_KEYS, *source_keys)
        )
        pairs = materialize(
            pairs.filter(col("source_id").isNotNull()).distinct(), "references"
        )
        pairs = salted_join(
            pairs, blocks.toDF(*source_keys, "reference"), source_keys
        ).join(blocks, _BLOCK_KEYS)
        matches = map_arrow_slices(
            pairs,
            ["text", "reference"],
            lambda *arrays: _find_reference_matches(*arrays, min_words),
            f"factors {_SPANS_TYPE}",
        )
        block_offset = _block_position(col("block"))
        return matches.select("*", inline("factors")).select(
            "doc_id",
            shiftright("block", _POSITION_BITS).alias("text_hash"),
            (block_offset + col("start")).cast("int").alias("start"),
            (block_offset + col("end")).cast("int").alias("end"),
            "source_id",
        )

    return materialize_steps(spark, "duplicate-spans", compute_spans)


def _text_hash() -> Column:
    return F.hash(col("text").cast("string")).cast("long")


def _block_position(block_key: Column) -> Column:
    return block_key.bitwiseAND((1 << _POSITION_BITS) - 1)


def _find_shared_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Find segments whose minimizer is in multiple documents; ``varies`` flags differing content."""
    entry_type = "struct<anchor long, content long, start int, size int>"
    doc_segments = map_arrow_slices(
        texts,
        ["text"],
        lambda t: _compute_segments(t, min_words),
        f"found array<{entry_type}>",
    )
    offset_in_block = col("start") % _BLOCK_STRIDE
    block_key = shiftleft("text_hash", _POSITION_BITS) + (
        col("start") - offset_in_block
    )
    segments = materialize(doc_segments, "stretches").select("*", inline("found"))
    segments = segments.select(
        "anchor",
        "content",
        "doc_id",
        block_key.alias("block"),
        offset_in_block.alias("start"),
        "size",
    )
    minimizers = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varies"),
    )
    shared_segments = Lookup(minimizers.filter("shared").drop("shared")).join_to(
        segments, ["anchor"]
    )
    return _with_source_block(materialize(shared_segments, "shared-stretches"))


def _with_source_block(entries: DataFrame) -> DataFrame:
    """Add the earliest block with the same minimizer and content, if it is in another document."""
    join_keys = ["anchor", "content"]
    first_occurrences = entries.groupBy(*join_keys).agg(
        F.min("doc_id").alias("source_id"),
        min_by("block", "doc_id").alias("source_block"),
        F.max("doc_id").alias("last_id"),
    )
    sources = Lookup(first_occurrences.filter("source_id < last_id").drop("last_id"))
    earlier_source_id = when(col("source_id") < col("doc_id"), col("source_id"))
    return sources.join_to(entries, join_keys, "left").withColumn(
        "source_id", earlier_source_id
    )


def _compute_segments(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """Compute each text's segments, fingerprinting ``content`` as the sum of the window hashes."""
    words = TokenizedTexts(texts)
    hashes, rows = words.hashes(), words.rows()
    minimizer_length = -(-min_words // 3)
    ngrams = ngram_hashes(hashes, minimizer_length)
    minimizer_indices = _minimizer_positions(ngrams, min_words - minimizer_length + 1)

    windows = np.flatnonzero(rows[: len(minimizer_indices)] == rows[min_words - 1 :])
    run_starts = find_run_starts(minimizer_indices[windows])
    starts = windows[run_starts]
    fields = {
        "anchor": ngrams[minimizer_indices[starts]].view(np.int64),
        "content": np.add.reduceat(
            ngram_hashes(hashes, min_words)[windows], run_starts
        ).view(np.int64),
        "start": starts - words.first[rows[starts]],
        "size": np.diff(run_starts, append=len(windows)),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [lists_by_row(rows[starts], entries, len(texts))]


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _get_block_texts(
    texts: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    """Return ``doc_id``, ``block`` and ``text`` for each block containing any of the segments."""

    def extract_blocks(text_batch: pa.Array, positions: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(text_batch)
        rows = pc.list_parent_indices(positions).to_numpy()
        first = words.first[rows] + positions.flatten().to_numpy()
        last = (
            np.minimum(first + _BLOCK_STRIDE + 2 * min_words, words.first[rows + 1]) - 1
        )
        blocks = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first], words.ends[last])
        ]
        return [
            positions,
            lists_by_row(rows, pa.array(blocks, pa.string()), len(text_batch)),
        ]

    text_hash = shiftright("block", _POSITION_BITS).alias("text_hash")
    block_positions = segments.groupBy("doc_id", text_hash).agg(
        collect_set(_block_position(col("block"))).alias("position")
    )
    matched_texts = Lookup(block_positions).join_to(texts, ["doc_id", "text_hash"])
    output_schema = "position array<long>, text array<string>"
    doc_blocks = map_arrow_slices(
        matched_texts, ["text", "position"], extract_blocks, output_schema
    )
    blocks = doc_blocks.select(
        "doc_id", "text_hash", inline(arrays_zip("position", "text"))
    )
    block_key = shiftleft("text_hash", _POSITION_BITS) + col("position")
    return blocks.select("doc_id", block_key.alias("block"), "text").distinct()


def _build_window_index(
    segments: DataFrame, blocks: DataFrame, min_words: int
) -> DataFrame:
    """Build one index entry per window in the given segments."""

    def expand_segments(texts: pa.Array, segment_lists: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        rows = pc.list_parent_indices(segment_lists).to_numpy()
        minimizers, starts, sizes = (
            field.to_numpy() for field in segment_lists.flatten().flatten()
        )
        offsets = np.cumsum(sizes) - sizes
        positions = np.repeat(words.first[rows] + starts - offsets, sizes) + np.arange(
            sizes.sum()
        )
        window_hashes = ngram_hashes(words.hashes(), min_words)[positions].view(
            np.int64
        )
        fields = {"anchor": minimizers.repeat(sizes), "content": window_hashes}
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [lists_by_row(rows.repeat(sizes), entries, len(texts))]

    segment_set = collect_set(struct("anchor", "start", "size")).alias("wanted")
    block_segments = (
        segments.groupBy(*_BLOCK_KEYS).agg(segment_set).join(blocks, _BLOCK_KEYS)
    )
    output_schema = "found array<struct<anchor long, content long>>"
    expanded = map_arrow_slices(
        block_segments, ["text", "wanted"], expand_segments, output_schema
    )
    return expanded.select(*_BLOCK_KEYS, inline("found"))


def _find_reference_matches(
    texts: pa.Array, references: pa.Array, min_words: int
) -> list[list]:
    words = TokenizedTexts(pa.concat_arrays([texts, references]))
    codes = words.dictionary()[0]
    window_hashes = ngram_hashes(codes.astype(np.uint64), min_words)

    def get_block(row: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = words.first[row : row + 2]
        return codes[start:end], window_hashes[start : max(end - min_words + 1, start)]

    n_pairs = len(texts)
    return [
        [
            list(_greedy_matches(*get_block(i), *get_block(n_pairs + i), min_words))
            for i in range(n_pairs)
        ]
    ]


def _greedy_matches(
    words: np.ndarray,
    window_hashes: np.ndarray,
    reference: np.ndarray,
    reference_hashes: np.ndarray,
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Parse a block greedily against a reference, yielding matches of at least ``min_words``."""
    sort_order = reference_hashes.argsort()
    sorted_hashes = reference_hashes[sort_order]
    low = sorted_hashes.searchsorted(window_hashes)
    high = sorted_hashes.searchsorted(window_hashes, "right")
    seeds = np.flatnonzero(low < high)
    while len(seeds):
        start = int(seeds[0])
        occurrences = sort_order[low[start] : high[start]]
        length = max(
            _common_prefix_length(words[start:], reference[offset:])
            for offset in occurrences
        )
        if length >= min_words:
            yield start, start + length
        # Resume at the first window that extends past the end of this match.
        seeds = seeds[seeds > start + max(length - min_words, 0)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = TokenizedTexts(texts)
    has_spans = spans.value_lengths().fill_null(0).to_numpy() > 0
    n_removed = np.zeros(len(texts), np.int64)
    merged_spans = [[]] * len(texts)
    replacements = []
    for row in np.flatnonzero(has_spans).tolist():
        merged = merged_spans[row] = _merged(spans[row].as_py())
        n_removed[row] = sum(end - start for start, end in merged)
        # Also remove the whitespace after each span, or before it if the span ends the text.
        word_slice = slice(*words.first[row : row + 2])
        byte_offsets = np.append(
            words.starts[word_slice], words.text_starts[row + 1] - 1
        )
        boundaries = [
            words.text_starts[row],
            *byte_offsets[np.ravel(merged)],
            byte_offsets[-1],
        ]
        remaining = b"".join(
            words.data[a:b].tobytes()
            for a, b in zip(boundaries[0::2], boundaries[1::2])
        )
        replacements.append(
            remaining.rstrip() if merged[-1][1] == words.counts[row] else remaining
        )
    cleaned_texts = pc.replace_with_mask(
        texts, pa.array(has_spans), pa.array(replacements, texts.type)
    )
    return [cleaned_texts, words.counts, n_removed, merged_spans]


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
