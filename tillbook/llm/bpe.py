"""Byte-level BPE encoding and decoding, with token ids matching the ``tokenizers`` library.

Short words are merged in contiguous arrays that hold their tokens and the merge rank of each
adjacent pair. Each step scans for the lowest rank, merges that pair and recomputes the two
adjacent ranks. Words with the same token count are rows of one matrix, so each step is vectorised
over thousands of words, and a cache lets a task merge each distinct word only once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which training
code can read with ``numpy.frombuffer``. No shuffle is required.
"""

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.batches import binary_array, map_arrow_slices, get_bytes_and_offsets
from tillbook.llm.pretokens import PreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID = np.dtype("<u4")

_SHORT_WORD_BYTES = 128
_REMEMBERED_WORDS = 300_000
_NO_MERGE = np.iinfo(ID).max


class BytePairCodec:
    """BPE codec whose vocabulary and merges are loaded on the driver from a ``tokenizers`` file.

    ``path`` defaults to :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``. Special token strings in
    the input are encoded as those tokens unless ``match_special_tokens`` is false. The file's
    truncation and padding settings are ignored.
    """

    def __init__(self, path: str | None = None, match_special_tokens: bool = True):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        base_tokens = vocab.keys() - added_tokens.keys()
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token)) for token in base_tokens
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        # Reserve the id after the vocabulary as a sentinel: it has no bytes and never merges.
        self._blank = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self._blank + 1)
        ]
        self._spelling = pa.array(token_bytes, pa.large_binary())
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], ID
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], "int64")
        self._merged = np.array([vocab[a + b] for a, b in merges], ID)

        special_tokens = added_tokens if match_special_tokens else {}
        self._cutter = PreTokenizer(special_tokens)
        self._n_special = len(special_tokens)
        self._known_words = pa.array(list(special_tokens), pa.large_binary())
        self._known_ids = _ids_to_binary(
            np.array(list(special_tokens.values()), ID).reshape(-1, 1)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. A null text produces no ids."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cutter.word_offsets(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = get_bytes_and_offsets(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return binary_array(ids, offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, offsets = get_bytes_and_offsets(ids)
        text, token_offsets = get_bytes_and_offsets(
            self._spelling.take(np.minimum(data.view(ID), self._blank))
        )
        texts = binary_array(text, token_offsets[offsets // ID.itemsize])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if len(self._known_words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = self._n_special + _REMEMBERED_WORDS // 2
            self._known_words, self._known_ids = (
                self._known_words[:n_retained],
                self._known_ids[:n_retained],
            )
        cache_indices = np.array(pc.index_in(words, self._known_words).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            word_indices, tokens = zip(*self._merge(words.take(misses)))
            misses = misses[np.concatenate(word_indices)]
            cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, *map(_ids_to_binary, tokens)]
            )
        return self._known_ids.take(cache_indices)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. For unknown pairs, -1 wraps around to ``_NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(pairs.ravel()).astype(ID).reshape(pairs.shape)

    def _merge(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding word indices and token ids in groups of equal token count.

        Each row of ``tokens`` is padded with a sentinel at both ends, and ``ranks[:, i]`` is the
        rank of the pair starting at ``tokens[:, i]``. Each step removes one column, then adds the
        words whose byte length matches the new width.
        """
        data, offsets = get_bytes_and_offsets(words)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            yield [word_idx], self._merge_long_word(
                byte_ids[offsets[word_idx] : offsets[word_idx + 1]]
            )

        max_length = lengths[lengths <= _SHORT_WORD_BYTES].max(initial=0)
        active = np.empty(0, np.int64)
        tokens = np.empty((0, max_length + 2), ID)
        ranks = np.empty((0, max_length + 1), ID)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_indices), width + 2), self._blank, ID)
            new_tokens[:, 1:-1] = byte_ids[
                offsets[new_indices, None] + np.arange(width)
            ]
            active = np.append(active, new_indices)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] != _NO_MERGE
            yield active[~can_merge], tokens[~can_merge, 1:-1]
            active = active[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]

            rows = np.arange(len(active))
            merged_ids = tokens[rows, pos + 1] = self._merged[ranks[rows, pos]]
            tokens = _delete_per_row(tokens, pos)
            ranks = _delete_per_row(ranks, pos)
            ranks[rows, pos - 1] = self._rank(tokens[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._rank(merged_ids, tokens[rows, pos + 1])

    def _merge_long_word(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges using a heap, since scanning would be quadratic in the word length."""
        tokens = [self._blank, *byte_ids.tolist(), self._blank]
        ranks = self._rank(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                self._blank,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                pair, ranks[left] = (
                    tokens[left] << 32 | tokens[next_pos[left]],
                    _NO_MERGE,
                )
                if pair in self._pairs:
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([[token for token in tokens if token != self._blank]], ID)


def encode(docs_df: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Replace the text column with its token ``ids`` and token count, ``n_tokens``.

    Null or empty text produces no ids, and text is never truncated. Each input row produces one
    output row, including duplicates. Other columns are kept unless an output has the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, _count_tokens(ids)]

    return map_arrow_slices(docs_df, [text], encode_batch, "ids binary, n_tokens long")


def decode(encoded_df: DataFrame, codec: BytePairCodec, ids: str = "ids") -> DataFrame:
    """Replace the ids with decoded ``text``, keeping special tokens. Null ids give empty text."""
    return map_arrow_slices(
        encoded_df, [ids], lambda column: [codec.decode(column)], "text string"
    )


def round_trip(
    docs_df: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Like :func:`encode`, but also add the ``decoded`` text to check a vocabulary in one pass."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, _count_tokens(ids), codec.decode(ids)]

    return map_arrow_slices(
        docs_df, [text], round_trip_batch, "ids binary, n_tokens long, decoded string"
    )


def _count_tokens(ids: pa.Array) -> pa.Array:
    return pc.divide(pc.binary_length(ids), ID.itemsize)


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer.")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; the rest use U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(non_printable)
    }


def _ids_to_binary(ids: np.ndarray) -> pa.Array:
    """Pack each row of a token id matrix into one binary value."""
    return binary_array(
        ids.ravel(), np.arange(len(ids) + 1) * ids.shape[1] * ID.itemsize
    )


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete the entry at ``columns[i]`` from each row ``i``, shifting later entries left."""
    n_rows, n_cols = matrix.shape
    return matrix[np.arange(n_cols) != columns[:, None]].reshape(n_rows, n_cols - 1)
