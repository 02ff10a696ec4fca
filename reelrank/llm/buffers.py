"""Helpers for processing Arrow string and list arrays as flat NumPy buffers, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class WordBatch(NamedTuple):
    """Words from a batch of texts. Positions are byte offsets from the start of the first text."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: (
        np.ndarray
    )  # The words of text i are values[text_offsets[i]:text_offsets[i + 1]].


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of segments totaling at most ``max_elements`` elements. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and each text's offset. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, delimited by ``offsets``, into a single list."""
    return build_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def build_word_alphabet(ascii_chars: str) -> bytes:
    """Build a translation table for `split_words` that lowercases A-Z and keeps ``ascii_chars`` and non-ASCII bytes."""
    lowercase_bytes = bytes(range(256)).lower()
    return bytes(
        byte if byte >= 0x80 or chr(byte) in ascii_chars else 0
        for byte in lowercase_bytes
    )


def split_words(texts: pa.Array, alphabet: bytes) -> WordBatch:
    """Split each text into maximal runs of word characters, as defined by a `build_word_alphabet` table."""
    data, offsets = to_byte_buffer(texts)
    normalized = data.tobytes().translate(alphabet)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = from_byte_buffer(
        normalized.translate(None, b"\0"), lengths_to_offsets(ends - starts)
    )
    return WordBatch(values, starts, ends, np.searchsorted(starts, offsets))
