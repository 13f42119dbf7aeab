"""Vectorized word splitting and sliding windows that avoid creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.arrays import (
    list_lengths,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Base of the polynomial rolling hash. Any odd 64-bit number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a `bytes` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text to `str`. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in as_bytes(texts)]


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase each text, replacing invalid UTF-8 with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(as_strings(texts))
    return pc.utf8_lower(texts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_parts(parts: pa.Array, lengths: np.ndarray, separator: str) -> pa.Array:
    """Join consecutive `parts` with `separator`, in groups whose sizes are given by `lengths`."""
    return pc.binary_join(
        to_list_array(parts, lengths), pa.scalar(separator, parts.type)
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the `window_size` values starting at each position, zero-padding the end of the sequence."""
    combined = hashes.copy()
    for step in range(1, window_size):
        combined *= _HASH_BASE
        combined[:-step] += hashes[step:]
    return mix64(combined)


class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace (space and bytes 9 to 13)."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = word_lists.flatten()
        self.counts = list_lengths(word_lists)
        self.offsets = lengths_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        vocab, codes = self.vocabulary
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(vocab)), np.uint64, len(vocab)
        )[codes]

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `window_size`-word window within a single text."""
        n_windows = np.maximum(self.counts - window_size + 1, 0)
        return parent_indices(n_windows), concat_ranges(self.offsets[:-1], n_windows)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces."""
        return join_parts(
            self.values.take(concat_ranges(starts, lengths)), lengths, " "
        )
