r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The splits match the regex below, but are computed for a whole batch of texts by comparing adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import string
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from shelfmark.llm import batches

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _BLANK = _KINDS = np.arange(1, 4, dtype=np.uint8)
_ASCII_CHAR_SETS = (string.ascii_letters, string.digits, string.whitespace)
_ASCII_CHAR_CLASSES = np.select(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _ASCII_CHAR_SETS],
    _KINDS,
)


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return each word's start offset in the UTF-8 buffer, plus the final end offset. A special token is one word."""
    special_spans = _find(special_tokens, data, text_offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.intp)] = True
    char_classes = _classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    is_whitespace = char_classes == _BLANK
    word_starts = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]) + 1
    )
    separator_offsets = word_starts - 1
    while (is_continuation_byte := data[separator_offsets] >> 6 == 0b10).any():
        separator_offsets -= is_continuation_byte
    is_start[separator_offsets] = True
    is_start[word_starts[data[separator_offsets] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(contraction)] = False, True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte, or 0 if its character is not a letter, number or whitespace."""
    byte_classes = _ASCII_CHAR_CLASSES.take(data)
    non_ascii_offsets = np.flatnonzero(data > 127)
    non_ascii_bytes = data[non_ascii_offsets]
    is_lead_byte = non_ascii_bytes >> 6 == 0b11
    characters = batches.pack(
        non_ascii_bytes, np.append(np.flatnonzero(is_lead_byte), len(non_ascii_bytes))
    )
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    char_classes = np.select(
        [
            predicate(characters).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ],
        _KINDS,
    )
    byte_classes[non_ascii_offsets] = char_classes[np.cumsum(is_lead_byte) - 1]
    return byte_classes


def _find(
    tokens: Collection[bytes], data: np.ndarray, text_offsets: np.ndarray
) -> list[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    if not tokens or not pattern.search(data):
        return []
    return [
        match.span()
        for start, end in pairwise(text_offsets)
        for match in pattern.finditer(data, start, end)
    ]
