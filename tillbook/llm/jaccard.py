"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

Prefix filtering groups documents into tiles. A tile is keyed by a set size band (one power of two
to the next) and a shingle from the set's prefix under a global order, rare shingles first. Two sets
that meet the threshold always share a tile in which the smaller is a *resident*: its size is in the
band, and the shingle is in the shorter prefix required of the smaller set (Xiao et al., WWW 2008).

Within a tile, the Hamming distance between hashed bitmaps gives an upper bound on overlap (Sandes
et al., "Bitmap filter", 2020). Only pairs that pass are verified by intersecting sorted shingles.

Large duplicate groups avoid an all-pairs comparison. Identical sets are deduplicated first. Each
tile's members are then compared with two of its residents, the *leaders*, which connects most near
duplicates. An exhaustive second pass compares only non-leaders still in different clusters.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.columns import quoted, unique_column_name
from tillbook.llm.batches import (
    Batches,
    map_batches,
    map_arrow_slices,
    find_run_starts,
    iter_slices,
)
from tillbook.llm.words import TokenizedTexts, ngram_hashes, mix64
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import Lookup, salted_join
from tillbook.storage import materialize, materialize_steps

# Maximum number of common shingles moved to the end of the order; affects performance only.
_MAX_COMMON_SHINGLES = 500_000
_CELL_MEMBERS = 1024
_MAX_BITMAP_WIDTH = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the near-duplicate Jaccard threshold in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def needed_overlap(self, size, other_size):
        """Return the minimum intersection size for sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        tokens = TokenizedTexts(pc.ascii_lower(texts.cast(pa.string())))
        hashes = tokens.hashes()
        shingles = ngram_hashes(hashes, self.words)
        sets = []
        for start, end in pairwise(tokens.first.tolist()):
            if end - start >= self.words:
                doc_shingles = np.sort(shingles[start : end - self.words + 1])
                sets.append(doc_shingles[find_run_starts(doc_shingles)])
            else:
                sets.append(mix64(ngram_hashes(hashes[start:end], end - start)))
        return sets


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.

    Returns one row per input row and reads only ``doc_id`` and the full ``text``. A text shorter
    than the shingle length forms a single shingle. Null or blank texts have no shingles and are
    never linked. Neither are rows with a null id, whose component is null. Rows with the same id
    are treated as one document, linked through any of its texts.
    """
    texts = docs.select("doc_id", col("text").cast("string"))

    def build_clusters() -> DataFrame:
        signatures = materialize(_compute_signatures(texts, config), "signatures")
        distinct, duplicate_links = _deduplicate_sets(signatures)
        members = materialize_steps(
            docs.sparkSession, "tiles", lambda: _find_shared_tiles(distinct)
        )

        def find_links(assignments: DataFrame) -> DataFrame:
            return _verify_candidate_pairs(
                _find_candidate_pairs(assignments, distinct, config), texts, config
            )

        initial_clusters = materialize(
            connected_components(find_links(_assign_leader_comparisons(members))),
            "classes",
        )
        cross_links = find_links(
            _assign_cross_cluster_comparisons(
                members.filter("NOT leader"), initial_clusters
            )
        )
        clusters = connected_components(
            initial_clusters.toDF("a", "b").union(cross_links).union(duplicate_links)
        )
        joined = signatures.join(
            clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component = coalesce("component", "doc_id").alias("component_id")
        return joined.select("doc_id", col("size").alias("n_shingles"), component)

    return materialize_steps(docs.sparkSession, "near-duplicates", build_clusters)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, with its columns unchanged.

    Ties on that id are broken by keeping one row whose text sorts first. Rows with a null id are
    always kept.
    """
    clusters = cluster_near_duplicates(docs, config).filter(col("doc_id").isNotNull())
    id_counts = clusters.groupBy("doc_id", "component_id").count()
    is_canonical = col("doc_id") == col("component_id")
    is_repeated = col("count") > 1
    columns = list(map(quoted, docs.columns))
    excluded_ids = Lookup(
        id_counts.filter(~is_canonical | is_repeated).select("doc_id")
    )
    unique_docs = excluded_ids.join_to(docs, ["doc_id"], "left_anti").select(*columns)

    repeated_ids = Lookup(id_counts.filter(is_canonical & is_repeated).select("doc_id"))
    if repeated_ids.rows.isEmpty():
        return unique_docs
    row_col = unique_column_name("row", docs)
    first_row = min_by(struct(*columns), coalesce("text", lit(""))).alias(row_col)
    deduplicated = (
        repeated_ids.join_to(docs, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def _find_common_shingles(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and the floored log2 of their counts.

    All texts are scanned, but each slice only emits shingles found in at least three of its texts.
    This finds boilerplate without shuffling the long tail of shingles that occur once.
    """

    def count_frequent_shingles(batches: Batches) -> Batches:
        for column in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch.columns)
        ):
            hashes = np.sort(np.concatenate(config.shingle_sets(column))).view(np.int64)
            starts = find_run_starts(hashes)
            counts = np.diff(starts, append=len(hashes))
            yield pa.record_batch([hashes[starts], counts], ["shingle", "n"]).filter(
                counts >= 3
            )

    partial_counts = map_batches(
        texts.select("text"), count_frequent_shingles, "shingle long, n long"
    )
    level = floor(log2(F.sum("n"))).alias("level")
    shingle_levels = materialize(
        partial_counts.groupBy("shingle").agg(level), "common-shingles"
    )
    level_sizes = dict(shingle_levels.groupBy("level").count().collect())
    top_levels = [
        x
        for x in level_sizes
        if sum(n for y, n in level_sizes.items() if y >= x) <= _MAX_COMMON_SHINGLES
    ]
    top_shingles = shingle_levels.filter(col("level").isin(top_levels)).toArrow()
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top_shingles["level"].to_numpy()[order].astype(np.uint8)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, digest, bitmap, tiles and fraction of common shingles."""
    common, levels = _find_common_shingles(texts, config)
    common, levels = np.append(common, np.uint64(2**64 - 1)), np.append(
        levels, np.uint8(0)
    )

    def build_signature(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        if not size:
            return 0, None, None, None, None, None
        indices = common.searchsorted(shingles)
        level = levels[indices] * (common[indices] == shingles)
        rare_first = shingles[level.argsort(kind="stable")].view(np.int64)
        min_size = -(-size * config.percent // 100)
        tiles = []
        for band in range(size.bit_length(), min_size.bit_length() - 1, -1):
            other_size = max(min_size, 1 << band - 1)
            tiles.append(
                rare_first[: size - config.needed_overlap(size, other_size) + 1] ^ band
            )
        n_resident = size - config.needed_overlap(size, size) + 1
        digest = xxhash.xxh3_128_digest(shingles)
        common_fraction = np.count_nonzero(level) / size
        return (
            size,
            digest,
            _build_bitmap(shingles),
            np.concatenate(tiles),
            n_resident,
            common_fraction,
        )

    def build_signature_columns(column: pa.Array) -> list[tuple]:
        return list(zip(*map(build_signature, config.shingle_sets(column))))

    schema = (
        "size long, digest binary, bitmap binary, tiles array<long>, n_resident int"
    )
    return map_arrow_slices(
        texts, ["text"], build_signature_columns, f"{schema}, typical float"
    )


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap; each bit that differs between two bitmaps implies an unshared shingle."""
    n_bits = min(max(2 << len(shingles).bit_length(), 64), _MAX_BITMAP_WIDTH)
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _deduplicate_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the signature of each set's lowest-id document, and links to its exact duplicates."""
    valid = signatures.filter(col("doc_id").isNotNull() & (col("size") > 0))
    id_ranges = valid.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b")
    )
    canonical_ids = Lookup(id_ranges.filter(col("a") < col("b")).drop("b"))
    duplicates = canonical_ids.join_to(valid.select("digest", "doc_id"), ["digest"])
    duplicates = Lookup(duplicates.filter(col("a") < col("doc_id")))
    distinct = duplicates.join_to(valid, ["doc_id", "digest"], "left_anti")
    return distinct, duplicates.rows.select("a", col("doc_id").alias("b"))


def _find_shared_tiles(signatures: DataFrame) -> DataFrame:
    """Return the members of tiles that contain a resident and at least one other document.

    Near duplicates share many tiles, so tiles with identical membership are deduplicated. The
    leaders are the resident with the highest fraction of common shingles, which is likely the
    group's original, and an arbitrary resident chosen by hash.
    """
    entries = signatures.select("*", posexplode("tiles").alias("place", "tile")).select(
        "tile",
        "doc_id",
        (col("place") < col("n_resident")).alias("resident"),
        "typical",
    )
    is_shared = (count("*") > 1) & bool_or("resident")
    tiles = entries.groupBy("tile").agg(is_shared.alias("shared"))
    members = Lookup(tiles.filter("shared").select("tile")).join_to(
        entries, ["tile"], "left_semi"
    )
    members = materialize(members.distinct(), "members")

    membership_hash = bit_xor(xxhash64("doc_id", "resident", "typical")).alias("roster")
    resident_hash = when(col("resident"), xxhash64("doc_id"))
    # The scaled-down hash breaks ties consistently across tiles, so they pick the same leaders.
    tile_leaders = members.groupBy("tile").agg(
        membership_hash,
        min_by("doc_id", resident_hash / 2.0**90 - col("typical")).alias("central"),
        min_by("doc_id", resident_hash).alias("drawn"),
    )
    distinct_tiles = tile_leaders.groupBy("roster", "central", "drawn").agg(
        F.min("tile").alias("tile")
    )
    is_leader = col("doc_id").isin(col("central"), col("drawn")).alias("leader")
    members = Lookup(distinct_tiles.drop("roster")).join_to(members, ["tile"])
    return members.select("tile", "doc_id", "resident", is_leader)


def _assign_join_side(members: DataFrame, left: bool, product: int = 0) -> DataFrame:
    """Assign members to one side of a cross join within their tile, identified by ``product``."""
    product = lit(product).alias("product")
    left = lit(left).alias("left")
    return members.select("tile", product, left, "doc_id", "class")


def _assign_leader_comparisons(members: DataFrame) -> DataFrame:
    """Assign join sides to compare every member of a tile with its leaders."""
    members = members.withColumn("class", col("doc_id"))
    return _assign_join_side(members.filter("leader"), left=True).union(
        _assign_join_side(members, left=False)
    )


def _assign_cross_cluster_comparisons(
    members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Assign join sides for all resident-member pairs, except within a tile's largest cluster."""
    members = members.join(clusters.toDF("doc_id", "class"), "doc_id", "left")
    members = members.withColumn("class", coalesce("class", "doc_id"))
    sizes = members.groupBy("tile", "class").agg(
        count_if("resident").alias("residents")
    )
    largest = F.max(struct("residents", "class"))["class"].alias("largest")
    mixed_tiles = (
        sizes.groupBy("tile")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    members = materialize(Lookup(mixed_tiles).join_to(members, ["tile"]), "mixed-tiles")

    is_resident = col("resident")
    in_largest = col("class") == col("largest")
    return (
        _assign_join_side(members.filter(is_resident & ~in_largest), left=True)
        .union(_assign_join_side(members, left=False))
        .union(
            _assign_join_side(
                members.filter(~is_resident & ~in_largest), left=True, product=1
            )
        )
        .union(
            _assign_join_side(
                members.filter(is_resident & in_largest), left=False, product=1
            )
        )
    )


def _find_candidate_pairs(
    assignments: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the left-right document pairs that pass the bitmap filter.

    Each side of a cross join is hashed into buckets of about :data:`_CELL_MEMBERS` rows. A cell
    compares one bucket from each side, which spreads a skewed tile over many tasks.
    """
    join_keys = ["tile", "product"]
    is_left = col("left")
    bucket_counts = assignments.groupBy(*join_keys).agg(
        ceil(count_if(is_left) / _CELL_MEMBERS).alias("rows"),
        ceil(count_if(~is_left) / _CELL_MEMBERS).alias("columns"),
    )
    assignments = Lookup(bucket_counts.filter("rows > 0 AND columns > 0")).join_to(
        assignments, join_keys
    )
    assignments = assignments.join(
        signatures.select("doc_id", "size", "bitmap"), "doc_id"
    )
    for axis, is_hashed in (("rows", is_left), ("columns", ~is_left)):
        bucket = array(pmod(xxhash64("doc_id"), axis))
        all_buckets = sequence(lit(0).cast("long"), col(axis) - 1)
        assignments = assignments.withColumn(
            axis, explode(when(is_hashed, bucket).otherwise(all_buckets))
        )
    member = struct("doc_id", "class", "left", "size", "bitmap")
    cells = assignments.groupBy(*join_keys, "rows", "columns").agg(
        collect_list(member).alias("seats")
    )

    id_type = signatures.schema["doc_id"].dataType.simpleString()
    schema = f"pairs array<struct<a {id_type}, b {id_type}>>"
    candidates = map_arrow_slices(
        cells.select("seats"), ["seats"], lambda c: _pairs(c, config), schema
    )
    ordered_ids = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        candidates.select(inline("pairs")).select(*ordered_ids).distinct(), "candidates"
    )


def _pairs(cells: pa.ListArray, config: SimilarityConfig) -> list[list]:
    ids, clusters, is_left, sizes, bitmaps = (
        field.to_numpy(zero_copy_only=False) for field in cells.flatten().flatten()
    )
    end_offsets = np.cumsum(cells.value_lengths().to_numpy()).tolist()
    result = []
    for start, end in pairwise([0, *end_offsets]):
        folded = _fold_bitmaps(bitmaps[start:end])
        sides = np.flatnonzero(is_left[start:end]), np.flatnonzero(~is_left[start:end])
        small_side, large_side = sorted(sides, key=len)
        other_bitmaps = folded[large_side]
        other_sizes = sizes[start + large_side]
        large_side = start + large_side
        pairs = []
        for i in (start + small_side).tolist():
            hamming = np.bitwise_count(other_bitmaps ^ folded[i - start]).sum(
                axis=1, dtype=int
            )
            max_overlap = (sizes[i] + other_sizes - hamming) // 2
            max_overlap = np.minimum(max_overlap, np.minimum(sizes[i], other_sizes))
            candidates = large_side[
                max_overlap >= config.needed_overlap(sizes[i], other_sizes)
            ]
            pairs += [
                (ids[i], other_id)
                for other_id in ids[candidates[clusters[candidates] != clusters[i]]]
            ]
        result.append(pairs)
    return [result]


def _fold_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """XOR-fold bitmaps to the narrowest width and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps))
    chunk_counts = np.fromiter(map(len, bitmaps), int) // width
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width // 8)
    return np.bitwise_xor.reduceat(chunks, np.cumsum(chunk_counts) - chunk_counts)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact shingle overlap meets the threshold."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        if not len(left) or not len(right):
            return False
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return overlap >= config.needed_overlap(len(left), len(right))

    def verify_batch(*text_columns: pa.Array) -> list[list[bool]]:
        return [list(map(is_similar, *map(config.shingle_sets, text_columns)))]

    candidate_ids = Lookup(
        pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    )
    texts = materialize(candidate_ids.join_to(texts, ["doc_id"], "left_semi"), "texts")
    for side in "ba":
        pairs = salted_join(pairs, texts.toDF(side, f"text_{side}"), [side])
    compared = map_arrow_slices(
        pairs, ["text_a", "text_b"], verify_batch, "similar boolean"
    )
    return compared.filter("similar").select("a", "b")
