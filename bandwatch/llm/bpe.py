"""Byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

An encoding is valid if and only if every pair of adjacent tokens is *compatible*: applying BPE to
their bytes yields the same two tokens. Every prefix of a text therefore has a unique last token.
An Aho-Corasick automaton finds the tokens that are suffixes of the prefix, the one compatible with
the preceding token is stored, and backtracking from the end recovers the IDs (van Antwerpen and
Neubeck, 2024). Unlike iterative merging, this runs in linear time on words of any length.

Documents are encoded without a shuffle; only the vocabulary is broadcast.
"""

import functools
import json
import os
import re
import struct
import sys
from collections.abc import Callable
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

from bandwatch.llm.batches import Columns, get_list_offsets, with_computed_columns

# Per-task word cache limits: the entry count at which it is cleared, and the longest word cached.
REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_CHARS = 64
# Uncached words mostly reuse the same few token pairs, so compatibility checks are cached too.
REMEMBERED_PAIRS = 500_000

_NO_MERGE_RANK = sys.maxsize

# Vocabulary files represent these bytes as themselves, and map the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)


class Vocabulary(NamedTuple):
    """BPE tokens indexed by ID, as strings with one character per byte, and their merge rules.

    `made_by` maps each reachable token to its (rank, left ID, right ID), with rank -1 for a single
    byte. `specials` holds the special tokens, which are matched before any other tokenization.
    """

    tokens: list[str]
    merge_ranks: dict[tuple[int, int], int]
    made_by: dict[int, tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a file of the tokenizers library, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

        Its truncation, padding and post-processing are not applied.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            id_: token.translate(_CODE_POINT_TO_BYTE)
            for token, id_ in token_to_id.items()
        }
        id_to_token |= {
            id_: token.encode().decode("latin-1")
            for token, id_ in special_tokens.items()
        }
        tokens = [id_to_token.get(id_, "") for id_ in range(max(id_to_token) + 1)]
        byte_tokens = {
            id_: (-1, id_, id_) for token, id_ in token_to_id.items() if len(token) == 1
        }
        if len(byte_tokens) < 256:
            raise ValueError(f"{path} lacks a token for some bytes")
        vocabulary = cls(tokens, {}, byte_tokens, special_tokens)
        for rank, merge in enumerate(config["model"]["merges"]):
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left_id = token_to_id[left_token]
            right_id = token_to_id[right_token]
            if left_id not in vocabulary.made_by or right_id not in vocabulary.made_by:
                raise ValueError(
                    f"merge {rank} of {path} uses a token that no earlier one makes"
                )
            if vocabulary.compatible(left_id, right_id):
                vocabulary.merge_ranks[left_id, right_id] = rank
                vocabulary.made_by[token_to_id[left_token + right_token]] = (
                    rank,
                    left_id,
                    right_id,
                )
        return vocabulary

    def compatible(self, left_id: int, right_id: int) -> bool:
        """Check whether two tokens can be adjacent in a valid encoding.

        Undo their merges in reverse rank order, checking that no merge across the token boundary
        would have taken priority.
        """
        _, merge_ranks, made_by, _ = self
        left_rank, _, left_suffix = made_by[left_id]
        right_rank, right_prefix, _ = made_by[right_id]
        min_allowed_rank = _NO_MERGE_RANK
        while merge_ranks.get((left_id, right_id), _NO_MERGE_RANK) >= min_allowed_rank:
            if left_rank > right_rank:
                min_allowed_rank, left_id = left_rank, left_suffix
                left_rank, _, left_suffix = made_by[left_id]
            elif right_rank >= 0:
                # On a rank tie the leftmost merge applies first, which is the cross-boundary one.
                min_allowed_rank = right_rank + 1
                right_id = right_prefix
                right_rank, right_prefix, _ = made_by[right_id]
            else:
                return True
        return False


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each document, adding `token_ids` and the token count `n_tokens`.

    IDs are returned as an array or, if `packed`, as a binary of little-endian 32-bit integers, the
    layout that training data loaders memory-map. No special tokens are added.

    Null or empty text yields no IDs, and long text is never truncated. Every row is encoded,
    including duplicates and rows without a document ID. Empty input produces empty output. Input
    columns with the same names as the output columns are replaced.
    """
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    # Character classes beyond the Basic Multilingual Plane are slow, so omit them for BMP-only text.
    bmp_pattern = _compile_pretokenizer_pattern(0x10000)
    full_pattern = _compile_pretokenizer_pattern(0x40000)
    specials_longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
    )
    word_cache = _WordCache(
        lambda: _build_word_encoder(Vocabulary(*vocab_broadcast.value))
    )
    special_ids = {
        token: struct.pack("<I", id_) for token, id_ in vocabulary.specials.items()
    }

    def encode_segment(segment: str) -> bytes:
        if segment in special_ids:
            return special_ids[segment]
        word_pattern = (
            bmp_pattern
            if len(segment.encode("utf-16-le")) == 2 * len(segment)
            else full_pattern
        )
        return b"".join(map(word_cache.__getitem__, word_pattern.findall(segment)))

    def encode_texts(texts: pa.Array) -> Columns:
        ids = [
            b"".join(map(encode_segment, special_pattern.split(text or "")))
            for text in texts.to_pylist()
        ]
        token_counts = [len(row) // 4 for row in ids]
        return (
            ids if packed else [np.frombuffer(row, "<i4") for row in ids]
        ), token_counts

    schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"
    return with_computed_columns(docs_df, ["text"], encode_texts, schema)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or array `token_ids` into a `text` column, keeping special tokens.

    Null `token_ids` yield empty text, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    Each input row produces one output row, and any existing `text` column is replaced.
    """
    unknown_id = len(vocabulary.tokens)
    token_bytes = pa.array(
        [token.encode("latin-1") for token in [*vocabulary.tokens, ""]]
    )

    def decode_ids(column: pa.Array) -> Columns:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(unknown_id).to_numpy()
            row_offsets = get_list_offsets(column)
        else:
            packed = column.fill_null(b"").to_pylist()
            ids = np.frombuffer(b"".join(packed), "<u4")
            row_offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        _, token_offsets, data = token_bytes.take(ids).buffers()
        text_offsets = np.frombuffer(token_offsets, np.int32, len(ids) + 1)[row_offsets]
        return [
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(text_offsets)
            ]
        ]

    return with_computed_columns(rows, ["token_ids"], decode_ids, "text STRING")


def _build_word_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build a function that encodes a single word as packed token IDs."""
    token_lengths = [len(token) for token in vocabulary.tokens]
    automaton = ahocorasick.Automaton()
    for token_id in vocabulary.made_by:
        # The dict caches this token's compatibility with each preceding token checked so far.
        automaton.add_word(
            vocabulary.tokens[token_id], (token_id, -token_lengths[token_id], {})
        )
    automaton.make_automaton()
    check_counter = count(1)

    def check_and_cache_pair(
        prev_id: int | None, token_id: int, pair_cache: dict
    ) -> bool:
        if next(check_counter) % REMEMBERED_PAIRS == 0:
            for *_, cache in automaton.values():
                cache.clear()
        pair_cache[prev_id] = prev_id is None or vocabulary.compatible(
            prev_id, token_id
        )
        return pair_cache[prev_id]

    def encode_word(word: str) -> bytes:
        last_ids: list[int | None] = [None]
        prefix_len = 0
        for end, match in automaton.iter(word.encode().decode("latin-1")):
            if end == prefix_len:
                token_id, prev_index, pair_cache = match
                is_valid = pair_cache.get(last_ids[prev_index])
                if (
                    is_valid
                    or is_valid is None
                    and check_and_cache_pair(last_ids[prev_index], token_id, pair_cache)
                ):
                    last_ids.append(token_id)
                    prefix_len += 1
        ids = []
        while prefix_len:
            ids.append(last_ids[prefix_len])
            prefix_len -= token_lengths[last_ids[prefix_len]]
        return struct.pack(f"<{len(ids)}I", *ids[::-1])

    return encode_word


class _WordCache(dict):
    """Cache of packed token IDs by word. The encoder is built in the task on the first miss."""

    def __init__(self, encoder_factory: Callable[[], Callable[[str], bytes]]) -> None:
        self._build, self._encode = encoder_factory, None

    def __missing__(self, word: str) -> bytes:
        self._encode = self._encode or self._build()
        ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


@functools.cache
def _compile_pretokenizer_pattern(code_points: int) -> re.Pattern:
    """Compile the byte-level pre-tokenizer regex, with character classes below `code_points`.

    Character categories vary by Unicode version, so the classes are derived from the `tokenizers`
    library. A newer or older Unicode table would split some words differently and change the IDs.
    """
    chars = "".join(
        chr(0 if 0xD800 <= cp < 0xE000 else cp) for cp in range(code_points)
    )

    def get_char_ranges(char_class: str) -> str:
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(f"[^{char_class}]+"), "removed"
        )
        runs = (run for run, _ in splitter.pre_tokenize_str(chars))
        return "".join(f"{run[0]}-{run[-1]}" for run in runs)

    letter, digit, space = map(get_char_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f" ?+[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?+[^{space}{letter}{digit}]++| ?+[{digit}]++"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )
