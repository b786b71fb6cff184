r"""Vectorised pre-tokenization: split texts into the words within which byte-level BPE merges.

The word boundaries match those of the published pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

That is, a word is a run of characters of the same class with an optional leading space, and an
English contraction is a separate word.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import pre_tokenizers

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)


class PreTokenizer:
    """Finds word boundaries. A special token is treated as a single word wherever it occurs."""

    def __init__(self, special_tokens: Iterable[str] = ()):
        longest_first = sorted(map(str.encode, special_tokens), key=len, reverse=True)
        self._special = b"|".join(map(re.escape, longest_first))
        self._kind_of = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn(range(0x100))

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's byte offset in a batch of UTF-8 texts, followed by the end offset."""
        # No match or lookahead crosses a hard boundary. The padding allows contraction lookahead.
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[text_offsets] = True
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1 : len(data)] |= char_classes[1:] != char_classes[:-1]
        is_space = char_classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)]
        )
        is_boundary[last_space + 1] = data[last_space] != 0x20
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        for contraction in _CONTRACTIONS:
            matches = apostrophes[is_boundary[apostrophes]]
            for offset, letter in enumerate(contraction[1:], 1):
                positions = matches + offset
                matches = matches[
                    ~is_hard_boundary[positions]
                    & (data.take(positions, mode="clip") == letter)
                ]
            is_boundary[matches + 1], is_boundary[matches + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        pattern = re.compile(self._special)
        if not self._special or not pattern.search(data):
            return []
        text_spans = zip(text_offsets, text_offsets[1:])
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kind_of[:0x100].tobytes()), np.uint8
        )
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            self._learn(
                np.unique(code_points[self._kind_of[code_points] == _UNKNOWN]).tolist()
            )
            char_classes[starts[:, None] + np.arange(width)] = self._kind_of[
                code_points, None
            ]
        return char_classes

    def _learn(self, code_points: Iterable[int]) -> None:
        """Classify and cache code points using ``tokenizers``, as Unicode tables vary by version."""
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _SPACE: "\n"}
        for code_point in code_points:
            matching_classes = (
                c
                for c in samples
                if len(pre_tokenize(samples[c] + chr(code_point))) == 1
            )
            self._kind_of[code_point] = next(matching_classes, _OTHER)
