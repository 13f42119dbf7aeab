"""Shared utilities for the tokenising operators: tokenizer file lookup and a per-word encoding cache."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import to_list_array, lengths_to_offsets
from tillwatch.llm.text import as_bytes, flatten_bytes

# These limits bound worker memory. Words that are not cached are re-encoded when they recur.
_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder that holds the tokenizer files, or set TOKENIZER_DIR"
        )
    return Path(folder, name)


class WordCache:
    """Encodes pre-tokenised texts, caching the token ids of each word. Tokens must not span word boundaries."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: pa.Array, word_counts: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened `words` and the number of words per text."""
        dict_encoded = words.dictionary_encode()
        unique_words = as_bytes(dict_encoded.dictionary).tolist()
        packed_ids = list(map(self._known.get, unique_words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode(
            [unique_words[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, encoded, strict=True):
            packed_ids[index] = array("i", ids).tobytes()
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(unique_words[index]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[unique_words[index]] = packed_ids[index]
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = data.view(np.int32)
        return to_list_array(
            ids, np.diff(offsets[lengths_to_offsets(word_counts)]) // ids.itemsize
        )
