r"""Split texts into pre-tokens, whose boundaries BPE merges never cross. Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

For non-ASCII characters, the pattern depends only on the character class: letter, number, whitespace or other.
Each text is therefore first mapped to an ASCII "outline" that replaces them with ASCII characters of the same class.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmart.llm.arrays import make_binary_array, to_bytes

OUTLINE_PATTERN = re.compile(
    rb"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)

# Maximum number of characters the pattern reads past the end of a pre-token. It needs no lookbehind.
LOOKAHEAD = 2

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE = 4
_CHAR_CLASSES = bytes(
    char.isalpha() + 2 * char.isdigit() + _SPACE * char.isspace()
    for char in map(int.to_bytes, range(256))
)


def build_ascii_substitution_table() -> np.ndarray:
    """Build a lookup table mapping each code point to an ASCII character of the same class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<i4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    chars = make_binary_array(data, _char_offsets(data)).cast(pa.string())
    class_masks = (
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.utf8_is_space(chars),
    )
    return np.select(
        [code_points < 128, *map(np.asarray, class_masks)],
        [code_points, *b"a0\t"],
        ord("!"),
    ).astype(np.uint8)


def outline(text: str, substitutions: np.ndarray) -> bytes:
    """Map each character to a single ASCII byte using the substitution table."""
    return (
        text.encode()
        if text.isascii()
        else substitutions.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ).tobytes()
    )


def split_texts(
    texts: pa.Array, substitutions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as a flat binary array, plus the count per text. Nulls are treated as empty strings.

    This is a vectorized equivalent of ``OUTLINE_PATTERN`` that finds boundaries by comparing adjacent characters.
    """
    data, offsets = to_bytes(texts)
    ascii_text = outline(data.tobytes().decode(), substitutions)
    char_offsets = _char_offsets(data)
    chars = np.frombuffer(ascii_text, np.uint8)
    char_classes = np.frombuffer(ascii_text.translate(_CHAR_CLASSES), np.uint8)
    is_text_start = np.zeros(len(chars) + 1, bool)
    is_text_start[char_offsets.searchsorted(offsets)] = True

    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # The last whitespace character before non-whitespace starts a new pre-token; a literal space joins what follows.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_token_start[:-2] |= is_last_space
    is_token_start[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_token_start[:-1] & (chars == ord("'")))
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(contraction, 1):
            positions = positions[
                ~is_text_start[positions + step]
                & (chars.take(positions + step, mode="clip") == letter)
            ]
        (
            is_token_start[positions + 1],
            is_token_start[positions + 1 + len(contraction)],
        ) = (False, True)

    token_offsets = char_offsets[is_token_start]
    return make_binary_array(data, token_offsets), np.diff(
        token_offsets.searchsorted(offsets)
    )


def _char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the final end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
