"""Backtracking byte-level BPE encoder (van Antwerpen and Neubeck, 2024) and offset-table decoder.

A token sequence matches the standard BPE output if and only if every adjacent pair is compatible,
meaning it re-encodes to the same pair in isolation. The encoder takes the longest token at each
position, found with an Aho-Corasick automaton, and falls back to shorter ones until one is compatible
with the previous token. Failed positions are never retried, so encoding runs in linear time.
"""

import json
import re
import string
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.arrays import list_lengths, lengths_to_offsets, concat_ranges
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.tasks import CHUNK_BYTES, Columns, with_computed_columns
from tillwatch.llm.text import as_strings, unflatten_bytes, flatten_bytes
from tillwatch.llm.tokens import WordCache

_NUM_BYTE_VALUES = 256
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 17

# Vocabulary files map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(_NUM_BYTE_VALUES + index): byte
    for index, byte in enumerate(
        sorted(set(range(_NUM_BYTE_VALUES)) - set(_PRINTABLE_BYTES))
    )
}

# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]

_BYTE_LEVEL_SPACE = next(
    char for char, byte in _CHAR_TO_BYTE.items() if byte == ord(" ")
)
_ASCII_WORD = re.compile(" ?[A-Za-z]+")


def encode(documents_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Tokenize `text` into a `token_ids` column using the byte-level BPE model in a `tokenizers` JSON file.

    No special tokens are added and there is no truncation or padding; a special token that appears
    in the text is mapped to its id. Null or empty text yields no tokens. Rows are encoded
    independently, so duplicates get identical results. An existing `token_ids` column is replaced.
    """
    broadcast_spec = documents_df.sparkSession.sparkContext.broadcast(
        read_tokenizer_spec(tokenizer_path)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": _get_encoder(broadcast_spec.value).encode(texts)}

    return with_computed_columns(
        documents_df, encode_batch, [text_or_empty()], "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` column.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 bytes
    become U+FFFD. An existing `decoded` column is replaced.
    """
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(read_tokenizer_spec(tokenizer_path))
    )

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": broadcast_decoder.value.decode(ids)}

    return with_computed_columns(
        encoded_df,
        decode_batch,
        [F.col("token_ids")],
        "decoded string",
        CHUNK_BYTES // 8,
    )


def round_trip(documents_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two."""
    spec_json = read_tokenizer_spec(tokenizer_path)
    sc = documents_df.sparkSession.sparkContext
    broadcast_spec = sc.broadcast(spec_json)
    broadcast_decoder = sc.broadcast(Decoder(spec_json))

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = _get_encoder(broadcast_spec.value).encode(texts)
        return {"token_ids": ids, "decoded": broadcast_decoder.value.decode(ids)}

    return with_computed_columns(
        documents_df,
        round_trip_batch,
        [text_or_empty()],
        "token_ids array<int>, decoded string",
    )


def read_tokenizer_spec(path: str | Path) -> str:
    """Return the JSON text of a tokenizer file. Raise ValueError unless it describes plain byte-level BPE."""
    spec_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(spec_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec_json


class Encoder:
    """Backtracking BPE encoder. Tokens are indexed internally in merge order."""

    def __init__(self, spec_json: str) -> None:
        spec = json.loads(spec_json)
        token_strings = list(_CHAR_TO_BYTE)
        ranks = {token_str: token for token, token_str in enumerate(token_strings)}
        self._halves: list[tuple[int, int]] = [
            (token, token) for token in range(_NUM_BYTE_VALUES)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                self._halves.append((ranks[left], ranks[right]))
                self._merged[self._halves[-1]] = ranks[left + right] = len(
                    token_strings
                )
                token_strings.append(left + right)

        self._ids = [spec["model"]["vocab"][token_str] for token_str in token_strings]
        self._lengths = [len(token_str) for token_str in token_strings]
        self._shorter = [
            next(
                (
                    ranks[token_str[:end]]
                    for end in range(len(token_str) - 1, 0, -1)
                    if token_str[:end] in ranks
                ),
                _NO_TOKEN,
            )
            for token_str in token_strings
        ]
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # The automaton reports matches by end position, longest first, so match in reverse to get start positions.
        self._backwards = ahocorasick.Automaton()
        for token, token_str in enumerate(token_strings):
            self._backwards.add_word(token_str[::-1], token)
        self._backwards.make_automaton()

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_special = re.compile(f"({special_pattern or '(?!)'})").split
        # The set of letters depends on the Unicode version, so use the `tokenizers` library's own pre-tokenizer.
        self._split_pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        punctuation = set(string.punctuation).difference(*self._special)
        self._is_mark = np.isin(
            np.arange(_NUM_BYTE_VALUES), list(map(ord, punctuation))
        )
        self._cache = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        word_offsets = np.flatnonzero(
            _find_word_boundaries(data, offsets, self._is_mark)
        )
        return self._cache.ids(
            unflatten_bytes(data, word_offsets),
            np.diff(np.searchsorted(word_offsets, offsets)),
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._split_special(word):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pre_token in self._pieces(part):
                    ids += map(self._ids.__getitem__, self._backtrack(pre_token))
        return ids

    def _pieces(self, text: str) -> list[str]:
        """Split `text` into pre-tokens in the byte-level alphabet. Merges never cross pre-token boundaries."""
        if _ASCII_WORD.fullmatch(text):
            return [text.replace(" ", _BYTE_LEVEL_SPACE)]
        return [pre_token for pre_token, _ in self._split_pieces(text)]

    def _backtrack(self, pre_token: str) -> list[int]:
        """Encode one pre-token. Positions count down from `len(pre_token) - 1` to 0."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_matches = [
            next(matches)[1]
            for _, matches in groupby(
                self._backwards.iter(pre_token[::-1]), itemgetter(0)
            )
        ]
        tokens, failed_positions = [], set()
        pos = len(pre_token) - 1
        token = longest_matches[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest_matches[next_pos]
            elif prefix_tokens[token] != _NO_TOKEN:
                token = prefix_tokens[token]
            else:
                failed_positions.add(pos)
                token = tokens.pop()
                pos += lengths[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_VALUES:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Equal-rank merges apply left to right, so the one crossing the boundary takes priority.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class Decoder:
    """BPE decoder backed by a flat buffer of token bytes and an offset table indexed by token id."""

    def __init__(self, spec_json: str) -> None:
        spec = json.loads(spec_json)
        bytes_by_id = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets(list(map(len, tokens)))

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(list_lengths(token_ids))
        ]
        return as_strings(
            unflatten_bytes(self._bytes[concat_ranges(starts, lengths)], text_offsets)
        )


@lru_cache(maxsize=1)
def _get_encoder(spec_json: str) -> Encoder:
    return Encoder(spec_json)


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return a mask of split points that no pre-token crosses.

    Splits occur at text boundaries and where ASCII whitespace follows non-whitespace. A byte flagged
    in `is_punctuation` is also split from a preceding ASCII letter, so that a word is encoded once
    rather than once per trailing punctuation mark.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_space[2:] & ~is_space[1:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 1] = (
        False
    )
    lowercased = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        (lowercased >= ord("a")) & (lowercased <= ord("z")) & is_punctuation[data[1:]]
    )
    is_boundary[offsets] = True
    return is_boundary
