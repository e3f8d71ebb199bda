"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

A pre-token is an English contraction, a run of letters, numbers or other symbols with an optional leading space, or
a run of whitespace. The ``tokenizers`` library pre-tokenizes at about 1 MB/s, which would dominate the cost of token
counting. Here its pre-tokenizer only classifies characters, so the results match regardless of its Unicode version.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedstats.llm.arrays import to_string_array, get_text_bytes

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def validate_byte_level(config: dict) -> None:
    """Raise ``ValueError`` unless the config describes a plain byte-level tokenizer that this module supports."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_options = any(
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or changes_text
        or has_options
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "counting by pre-tokens needs a plain byte-level tokenizer without normaliser or prefix space"
        )


class PreTokenizer:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            pre_tokens.to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int32())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order and each text's offsets into them. Each added token is a single pre-token."""
        data, byte_bounds = get_text_bytes(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        bounds = np.searchsorted(byte_offsets, byte_bounds)
        joined = data.tobytes().decode()
        added_spans = [
            match.span()
            for span in zip(bounds, bounds[1:])
            for match in self._added.finditer(joined, *span)
        ]

        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = is_boundary[np.array(added_spans, np.int64)] = True
        is_start = self._beginnings(code_points, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        split_indices = np.flatnonzero(is_start)
        return to_string_array(data, byte_offsets[split_indices]), np.searchsorted(
            split_indices, bounds
        )

    def _beginnings(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token start positions. Neither pre-tokens nor lookaheads cross a boundary."""
        char_classes = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(contraction)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        cache_misses = np.flatnonzero(char_classes == _UNKNOWN)
        for code_point in np.unique(code_points[cache_misses]):
            self._kinds[code_point] = self._kind(chr(code_point))
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character by which example the library groups it with, defaulting to whitespace."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(split(example + character)) == 1
            ),
            _SPACE,
        )
