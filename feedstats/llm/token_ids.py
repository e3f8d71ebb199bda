"""Encodes texts to token ids with a word-level cache, calling the tokenizer only on cache misses."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from feedstats.llm.arrays import (
    sizes_to_offsets,
    hash_spans,
    to_list_array,
    concat_ranges,
    to_string_array,
    get_text_bytes,
)
from feedstats.llm.words import is_in, is_whitespace

# The cache's hash table and id buffer use a combined 88 MiB per Python worker.
_SLOTS = 1 << 22
_REMEMBERED_IDS = 6 << 20
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 64
# A Unicode noncharacter, reserved for internal use by applications.
_SEPARATOR = "\uffff"

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# The UTF-8 lead byte of accented Latin-1 letters, and the continuation bytes of the two non-letters in that range.
_ACCENTED, _NOT_LETTERS = 0xC3, b"\x97\xb7"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_BEFORE_WIDE_SPACE = b"\xc2\x80\x81\x9a\xa0"
# Synthetic text covering every kind of boundary that ``_find_word_boundaries`` detects.
_VALIDATION_TEXT = "It's the  end.\n\n Of it, 3.14; a:b  c!\t(d)?\r\nÉté à Zoë:  www.example.com... \n  x = [1,2]\n.\n"
_VALIDATION_TEXT += "".join(
    f" it{symbol}s 1{symbol}0 é{symbol}{symbol}" for symbol in string.punctuation
)


class WordwiseEncoder:
    """A caching encoder that matches ``Tokenizer.encode`` without special tokens and is many times faster on prose.

    Caching requires that no token spans a word boundary. If the tokenizer fails a check for this on sample texts,
    the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            _SLOTS, [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
        )
        self._ids = np.zeros(_REMEMBERED_IDS, np.uint32)
        self._used = 0
        self._separating = _with_separator(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._stops = string.punctuation.encode().translate(
            None, "".join(added_tokens).encode()
        )
        validation_texts = pa.array(
            [_VALIDATION_TEXT, *(f"a {token} b" for token in added_tokens)]
        )
        self.is_wordwise = np.array_equal(
            self._encode_words(validation_texts)[0],
            _encode_texts(tokenizer, validation_texts)[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        return (
            self._encode_words(texts)
            if self.is_wordwise
            else _encode_texts(self._tokenizer, texts)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _REMEMBERED_IDS * 0.9:
            self._slots[:], self._used = 0, 0
        data, text_bounds = get_text_bytes(texts)
        word_bounds = _find_word_boundaries(data, text_bounds, self._stops)
        hashes = hash_spans(data, word_bounds[:-1], word_bounds[1:])
        slots = hashes.view(np.int64) & (_SLOTS - 1)
        entries = self._slots.take(slots)

        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        uncached_words = (
            to_string_array(data, word_bounds).take(cache_misses).dictionary_encode()
        )
        bounds = self._remember(*self._ask_together(uncached_words.dictionary))
        codes = uncached_words.indices.to_numpy()
        entries[cache_misses] = np.rec.fromarrays(
            [hashes[cache_misses], bounds[codes], np.diff(bounds)[codes]], entries.dtype
        )
        self._slots[slots[cache_misses]] = entries[cache_misses]

        ids = self._ids[concat_ranges(entries["start"], entries["size"])]
        return (
            ids,
            sizes_to_offsets(entries["size"])[
                np.searchsorted(word_bounds, text_bounds)
            ],
        )

    def _remember(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start + bounds

    def _ask_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-joined batches, as the tokenizer's per-text overhead exceeds its per-word cost."""
        batches = to_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        )
        ids, _ = _encode_texts(
            self._separating,
            pc.binary_join_element_wise(
                pc.binary_join(batches, _SEPARATOR), "", _SEPARATOR
            ),
        )
        separator_indices = np.flatnonzero(
            ids == self._separating.token_to_id(_SEPARATOR)
        )
        if len(separator_indices) != len(words):
            return _encode_texts(self._tokenizer, words)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _with_separator(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer on the same model with ``_SEPARATOR`` added, so separated segments are encoded independently."""
    separator_tokenizer = Tokenizer(tokenizer.model)
    separator_tokenizer.normalizer, separator_tokenizer.pre_tokenizer = (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    added_tokens = [
        token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())
    ]
    separator_tokenizer.add_tokens(
        [*added_tokens, AddedToken(_SEPARATOR, normalized=False)]
    )
    return separator_tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = [], [0]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids += encoding.ids
            bounds.append(len(ids))
    return np.array(ids, np.uint32), np.array(bounds)


def _find_word_boundaries(
    data: np.ndarray, text_bounds: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return word boundary offsets: before each whitespace run, and before delimiters that follow a letter or digit."""
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= ~is_in(data[:-2], _BEFORE_WIDE_SPACE)
    delimiter_indices = np.flatnonzero(is_in(data[1:], delimiters)) + 1
    follows_accented = (data[delimiter_indices - 2] == _ACCENTED) & ~is_in(
        data[delimiter_indices - 1], _NOT_LETTERS
    )
    is_boundary[
        delimiter_indices[
            follows_accented | is_in(data[delimiter_indices - 1], _ALPHANUMERIC)
        ]
    ] = True
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
