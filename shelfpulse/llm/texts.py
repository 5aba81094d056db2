"""Vectorised tokenisation and hashing of Arrow text batches, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges, mix64

_WHITESPACE_BYTES = frozenset(string.whitespace.encode())
_ALPHANUMERIC_BYTES = frozenset(
    (string.ascii_letters + string.digits).encode()
) | frozenset(range(128, 256))

# Byte-to-class lookup tables for tokenisation. A word is a run of bytes in the same non-zero class.
NON_WHITESPACE_CLASSES = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
WORD_PUNCT_CLASSES = bytes(
    (byte not in _WHITESPACE_BYTES) + (byte in _ALPHANUMERIC_BYTES)
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_BYTES = 256


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes + _ROW_BYTES, target_bytes):
            yield batch[row_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one UTF-8 buffer, with their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in ``data``; ``counts`` holds the word count of each text."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, sizes[indices] - offsets),
        )
        return hashes


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE_CLASSES, lower: bool = False
) -> Words:
    """Split each text into words. ``lower`` lowercases ASCII letters only."""
    data, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        data.lower() if lower else data,
        starts,
        boundaries[word_indices + 1] - starts,
        counts,
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the n-gram count of each text.

    With ``keep_short``, a text with at least one but fewer than ``n`` words yields one n-gram.
    """
    offsets = sizes_to_offsets(word_counts + n - 1)
    padded = np.zeros(offsets[-1] + n - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = padded[: offsets[-1]].copy()
    for step in range(1, n):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, (word_counts > 0) & keep_short)
    return (
        mix64(rolling_hashes[concat_ranges(offsets[:-1], ngram_counts)]),
        ngram_counts,
    )
