"""Tokenize a batch of texts into words by splitting on ASCII whitespace."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedstats.llm.arrays import RollingHash, hash_spans, concat_ranges, get_text_bytes

# Translation tables for ``bytes.translate``.
ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * len(string.digits))
PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes that appear in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    A newline is appended to each text so that no word or line spans two texts.

    ``data`` holds the bytes after applying ``translation``. ``starts`` and ``ends`` are the byte offsets of the
    words, and ``text_bounds`` those of the texts. ``bounds`` holds the word offsets of the texts, and ``counts``
    the number of words per text.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        self.data, self.text_bounds = get_text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        if translation:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation), np.uint8
            )
        word_boundaries = np.flatnonzero(
            np.diff(is_whitespace(self.data), prepend=True)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def rolling(self) -> RollingHash:
        return RollingHash(self.hashes)

    def window_counts(self, window_size: int) -> np.ndarray:
        """Count the sliding windows (n-grams) of ``window_size`` words in each text."""
        return np.maximum(self.counts - window_size + 1, 0)

    def windows(self, window_size: int) -> np.ndarray:
        """Return the starting word index of every sliding window of ``window_size`` words."""
        return concat_ranges(self.bounds[:-1], self.window_counts(window_size))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1
