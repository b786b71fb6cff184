"""Tokenize batches of texts into flat word arrays and compute n-gram hashes.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed
and carriage return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from tillbook.llm.batches import binary_array, get_bytes_and_offsets

WHITE_SPACE = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split text into a Spark array of words. Null text produces an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITE_SPACE}]"), "")


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes in UTF-8 data."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        # Append a space to each text so that words cannot span text boundaries.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_starts = get_bytes_and_offsets(padded)
        self._edges = np.flatnonzero(np.diff(is_white_space(self.data), prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the distinct values."""
        words_and_separators = binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        codes, unique_words = self.dictionary()
        return hash_values(unique_words)[codes]


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive hashes, indexed by start position.

    The n-gram size doubles on each pass up to ``length``, so the cost is logarithmic in ``length``.
    """
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] + np.uint64(current_length)) + hashes[step:]
        current_length += step
    return hashes
