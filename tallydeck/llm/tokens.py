"""Vectorized tokenization of text batches into lowercase words without punctuation."""

import re
import unicodedata

import numpy as np
import pyarrow as pa

from tallydeck.llm.arrays import SpanHasher
from tallydeck.llm.tables import UNSPACED_SCRIPT_RANGES

_SPACE = ord(" ")
_UNSPACED_SCRIPT_RE = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")


class Tokens:
    """Tokens of a batch of UTF-8 texts: lowercased runs of letters, including digits if ``digits`` is set.

    Combining marks belong to the adjacent token. All texts are concatenated into one code point array, with separators
    replaced by spaces: ``starts`` and ``ends`` index into it, ``hasher`` hashes its spans, and ``rows`` maps each token
    to its text. With ``split_unspaced``, each character of a script written without spaces is a separate token.
    """

    def __init__(
        self, texts: pa.Array, digits: bool = False, split_unspaced: bool = False
    ) -> None:
        normalized = [
            unicodedata.normalize("NFC", text.decode(errors="replace")).lower()
            for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            f" {' '.join(normalized)} ".encode("utf-32-le"), np.uint32
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
        )
        is_word_char = np.zeros(alphabet[-1] + 1, bool)
        is_word_char[alphabet] = (categories == "L") | (digits & (categories == "N"))
        translation_table = np.full(len(is_word_char), _SPACE, np.uint32)
        translation_table[alphabet] = np.where(
            is_word_char[alphabet] | (categories == "M"), alphabet, _SPACE
        )

        code_points = translation_table[code_points]
        starts, ends = (
            (np.flatnonzero(np.diff(code_points != _SPACE)) + 1).reshape(-1, 2).T
        )
        if split_unspaced:
            is_unspaced = np.zeros_like(is_word_char)
            is_unspaced[alphabet] = is_word_char[alphabet] & [
                bool(_UNSPACED_SCRIPT_RE.match(chr(code_point)))
                for code_point in alphabet
            ]
            if is_unspaced.any():
                boundaries = _find_token_boundaries(
                    code_points, is_word_char, is_unspaced
                )
                starts = np.sort(np.append(starts, boundaries))
                ends = np.sort(np.append(ends, boundaries))
        if "M" in categories:
            has_word_char = np.logical_or.reduceat(is_word_char[code_points], starts)
            starts = starts[has_word_char]
            ends = ends[has_word_char]
        text_ends = np.cumsum([len(text) + 1 for text in normalized])
        self.starts, self.ends = starts, ends
        self.counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        self.rows = np.repeat(np.arange(len(normalized)), self.counts)
        self.hasher = SpanHasher(code_points)
        self.hashes = self.hasher(starts, ends)


def _find_token_boundaries(
    code_points: np.ndarray, is_word_char: np.ndarray, is_unspaced: np.ndarray
) -> np.ndarray:
    """Return split offsets within letter runs: before each unspaced-script character and after it and its marks."""
    offsets = np.flatnonzero(is_word_char[code_points] | (code_points == _SPACE))
    before = code_points[offsets[:-1]]
    after = code_points[offsets[1:]]
    return offsets[1:][
        is_word_char[before]
        & is_word_char[after]
        & (is_unspaced[before] | is_unspaced[after])
    ]
