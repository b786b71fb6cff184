"""Pack documents into fixed-capacity training sequences using minimum bin slack.

Each sequence starts with the longest remaining chunk, and a bitset-based subset-sum over the
available lengths fills as much of the rest as possible. Chunks of equal length are interchangeable,
so the plan is built from the length histogram, whose size is bounded by the capacity, and each
combination is repeated until its chunks run out. The whole corpus therefore shares one plan, and
Spark only has to rank the chunks of each length to assign them a sequence and an offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.functions.columns import quoted
from tillbook.llm.batches import (
    binary_array,
    lists_by_row,
    map_arrow_slices,
    get_bytes_and_offsets,
)
from tillbook.llm.bpe import ID, BytePairCodec
from tillbook.sources.tables import create_local_dataframe
from tillbook.storage import materialize

MAX_SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, "
    "first_offset long"
)


def tokenize_and_chunk(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and ``ids``; other input
    columns are not read. Only a document's first chunk can be shorter than ``capacity``. A null or
    empty text yields one single-token chunk. Rows with a null or duplicate ``doc_id`` are chunked
    like any other.
    """

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        end_bytes = np.array(end_id, ID).tobytes()
        encoded = pc.binary_join_element_wise(
            codec.encode(texts).cast(pa.binary()), end_bytes, b""
        )
        data, offsets = get_bytes_and_offsets(encoded)
        token_counts = np.diff(offsets) // ID.itemsize
        chunk_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = (
            np.arange(len(row_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
        )
        ends = (
            token_counts[row_indices]
            - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        token_ids = binary_array(
            data, np.append(offsets[row_indices] + starts * ID.itemsize, len(data))
        )
        fields = {
            "piece": chunk_indices,
            "start": starts,
            "length": ends - starts,
            "ids": token_ids,
        }
        chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [lists_by_row(row_indices, chunks, len(texts))]

    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    chunks_df = map_arrow_slices(
        docs.select("doc_id", "text"), ["text"], chunk_batch, schema
    )
    return chunks_df.select("doc_id", inline("pieces"))


def pack_sequences(
    chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``chunks_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Chunks of equal
    length are distributed by a hash of ``doc_id`` and ``piece``, which mixes the corpus. Duplicate
    rows each get their own position.
    """
    spark = chunks_df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    input_df = chunks_df.drop("sequence_id", "offset")
    salted_df = materialize(
        input_df.select(
            struct(*map(quoted, input_df.columns)).alias("row"),
            col("length").cast("long"),
            pmod(xxhash64("doc_id", "piece"), lit(num_buckets)).alias("lane"),
        ),
        "pieces",
    )
    histogram = dict(salted_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    placements = _iter_placements(best_plan(histogram, capacity))
    placements = create_local_dataframe(
        spark, placements, StructType.fromDDL(_PLACEMENT_SCHEMA)
    )

    # Lengths can be heavily skewed, so rank each length in parallel across salt buckets ("lane").
    cumulative_window = Window.partitionBy("length").orderBy("lane")
    bucket_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select(
            "length",
            "lane",
            (F.sum("count").over(cumulative_window) - col("count")).alias("lane_start"),
        )
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    relative_rank = col("rank") - col("first_rank")
    return (
        salted_df.join(bucket_offsets_df, ["length", "lane"])
        .withColumn("rank", col("lane_start") + row_number().over(bucket_window) - 1)
        .join(broadcast(placements), "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )


def best_plan(histogram: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return the zero-tolerance :func:`plan`, unless a small tolerance needs fewer sequences.

    In a small corpus, filling the first sequences completely can exhaust the short chunks
    that later ones need (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing").
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for tolerance in (0, capacity // 512, capacity // 128, capacity // 32):
        combinations = list(plan(histogram, capacity, tolerance))
        plans.setdefault(
            sum(num_sequences for _, num_sequences in combinations), combinations
        )
        if lower_bound in plans:
            break
    return plans[min(plans)]


def plan(
    histogram: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, sequence count) pairs that together cover the histogram.

    Each combination either has the minimum slack possible given its longest chunk, or leaves at
    most ``tolerance`` tokens unused.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = Counter(
            [
                longest,
                *_solve_subset_sum(capacity - longest, tolerance, lengths, remaining),
            ]
        )
        remaining[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield combination, num_sequences


def _solve_subset_sum(
    target: int, tolerance: int, lengths: Sequence[int], remaining: Counter
) -> list[int]:
    """Return the available chunk lengths whose sum is closest to ``target`` without exceeding it.

    The search stops once a sum is within ``tolerance`` of the target. Bit ``s`` of ``sums`` is set
    if some subset adds up to ``s``. Long chunks are tried first, which saves the short ones for
    gaps that nothing else can fill.
    """
    eligible_lengths = reversed(lengths[: bisect_right(lengths, target)])
    candidates = (
        length
        for length in eligible_lengths
        for _ in range(min(remaining[length], target // length))
    )
    sums, mask, history = 1, (2 << target) - 1, []
    for length in candidates:
        history.append((length, sums))
        sums |= (sums << length) & mask
        if sums >> max(target - tolerance, 0):
            break

    total, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _iter_placements(combinations: Sequence[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield one row per combination and length, mapping a rank range to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for combination, num_sequences in combinations:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += count * length
        first_sequence += num_sequences
