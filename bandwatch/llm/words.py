"""Vectorized tokenization, normalization and hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bandwatch.llm.batches import get_list_offsets

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = get_list_offsets(word_lists)
    offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets
    )


def normalize_ascii(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    raw = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [text.translate(_ASCII_NORMALIZATION_TABLE) for text in raw], pa.binary()
    ).view(pa.string())


def normalize_unicode(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts and replace all but Unicode letters, marks and digits with spaces."""
    lowercased = pc.utf8_lower(texts)
    return normalize_ascii(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def normalize_whitespace(texts: pa.StringArray) -> list[str]:
    """Trim each text and collapse consecutive ASCII whitespace into a single space."""
    return [
        b" ".join(text.split()).decode() for text in texts.view(pa.binary()).to_pylist()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two shorter ones that cover it."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words."""
    return sliding_reduce(word_hashes, width, lambda left, right: mix64(left) + right)
