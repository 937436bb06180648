r"""Pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes separately.

The split is equivalent to the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, vectorized over a
whole block using the classes of adjacent characters.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex, normalizers

from fieldtally.llm.blocks import TextBlock

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CLASSES = {r"\p{L}": 1, r"\p{N}": 2, r"\s": 3}
_SPACE = _CLASSES[r"\s"]
_UNICODE_PLANE_SIZE = 0x10000


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the ``tokenizers`` library's Unicode version."""
    chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for pattern, class_id in _CLASSES.items():
        keep_matches = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str
        for start in range(0, len(chars), _UNICODE_PLANE_SIZE):
            classes[
                _code_points(keep_matches(chars[start : start + _UNICODE_PLANE_SIZE]))
            ] = class_id
    return classes


def split_words(
    block: TextBlock, classes: np.ndarray, special_tokens: Iterable[bytes]
) -> TextBlock:
    """Split a block's bytes into words, treating each special token as a separate word."""
    code_points = _code_points(block.data.tobytes().decode())
    byte_offsets = np.append(np.flatnonzero(block.data & 0xC0 != 0x80), len(block.data))
    special_spans = np.searchsorted(byte_offsets, _special_spans(block, special_tokens))
    boundaries = np.zeros(len(byte_offsets), bool)
    boundaries[np.searchsorted(byte_offsets, block.offsets)] = boundaries[
        special_spans
    ] = True

    starts = _word_starts(code_points, classes[code_points], boundaries)
    for start, end in special_spans:
        starts[start + 1 : end] = False
    return TextBlock(block.data, byte_offsets[starts])


def _word_starts(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word. No rule crosses ``boundaries``."""
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    last_ws = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~boundaries[1:-1]
    )
    starts[last_ws] = True
    starts[last_ws[code_points[last_ws] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _special_spans(block: TextBlock, special_tokens: Iterable[bytes]) -> np.ndarray:
    longest_first = sorted(special_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(block.offsets, block, strict=False)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
