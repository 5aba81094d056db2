"""Batch tokenisation with a ``tokenizers`` tokenizer, without adding special tokens."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfpulse.llm.arrays import sizes_to_offsets, concat_ranges
from shelfpulse.llm.texts import to_utf8_buffer

TOKEN_TYPE = np.dtype("<u4")

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Returns the concatenated token ids and the token count per text. Null texts have no tokens."""

_REMEMBERED_BYTES = 1 << 24
_WORDS_PER_CALL = 64

# UTF-8 leading bytes of all whitespace characters. Also matches some other characters.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer at ``path`` and its token byte lengths (None unless byte-level)."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_byte_level(tokenizer):
        return tokenizer, None
    added_tokens = tokenizer.get_added_tokens_decoder()
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return tokenizer, np.bincount(list(lengths), list(lengths.values())).astype(
        np.int64
    )


def build_text_encoder(tokenizer: Tokenizer, token_bytes: np.ndarray | None) -> Encoder:
    """Build a word-caching encoder for byte-level tokenizers, or a whole-text encoder otherwise."""
    if token_bytes is None:
        return lambda texts: _encode_texts(tokenizer, texts.fill_null("").to_pylist())
    return _CachingEncoder(tokenizer, token_bytes).encode


class _CachingEncoder:
    """Splits texts before each word's leading space and caches token ids per distinct word."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffer(texts)
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(data, boundaries).dictionary_encode()
        entries = self._entries_of(words.dictionary)
        indices = words.indices.to_numpy()
        starts = self._offsets[entries][indices]
        sizes = np.diff(self._offsets)[entries][indices]
        token_counts = np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]
        )
        pa.default_memory_pool().release_unused()
        return self._ids[concat_ranges(starts, sizes)], token_counts

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, TOKEN_TYPE), np.zeros(1, np.int64)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, adding any that are missing."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        batch_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        entries = np.full(len(words) + 1, -1)
        entries[batch_indices] = np.arange(len(batch_indices))
        cache_misses = np.flatnonzero(entries[:-1] < 0)
        entries[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._remember(words.take(cache_misses))
        return entries[:-1]

    def _remember(self, words: pa.Array) -> None:
        """Cache each word's token ids, tokenising in chunks to amortise per-call overhead."""
        data, offsets = to_utf8_buffer(words)
        continues_chunk = _word_start_mask(data, offsets)[offsets]
        continues_chunk[::_WORDS_PER_CALL] = False
        ids, _ = _encode_texts(
            self._tokenizer,
            _to_string_array(data, offsets[~continues_chunk]).to_pylist(),
        )
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)


def _encode_texts(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, token_counts = [], []
    for text in texts:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids += encoding.ids
        token_counts.append(len(encoding))
    return np.array(ids, TOKEN_TYPE), np.array(token_counts, np.int64)


def _word_start_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a non-whitespace character in the same text."""
    byte_values = np.frombuffer(data, np.uint8)
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    mask[spaces] = ~_MAY_BEGIN_SPACE[byte_values[spaces + 1]]
    mask[offsets - 1] = False
    return mask


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that tokens map exactly to input bytes and never span a word's leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )
