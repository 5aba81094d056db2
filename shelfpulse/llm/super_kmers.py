"""Word-level super-k-mers: runs of consecutive windows that share a minimiser.

A window's minimiser is the minimum hash of its short n-grams. Identical windows have the same
minimiser, so partitioning runs by minimiser co-locates them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_equal_runs,
)
from shelfpulse.llm.texts import hash_ngrams, split_words

_MAX_RUN_WINDOWS = 1024


def find_runs(
    texts: pa.Array, window: int, ngram_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each run's row index, ``minimiser``, ``start`` word index and ``windows`` count."""
    words = split_words(texts)
    min_hashes, ngram_counts = hash_ngrams(words.hashes(), words.counts, ngram_size)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    window_counts = np.maximum(words.counts - window + 1, 0)
    rows = list_parent_indices(window_counts)
    starts = concat_ranges(0, window_counts)
    minimisers = min_hashes[sizes_to_offsets(ngram_counts)[rows] + starts].view(
        np.int64
    )
    run_starts, run_lengths = find_equal_runs(
        rows, minimisers, starts // _MAX_RUN_WINDOWS
    )
    return rows[run_starts], dict(
        minimiser=minimisers[run_starts], start=starts[run_starts], windows=run_lengths
    )


def min_doc_id_per_window(
    packed_runs: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the smallest id of any document containing each window, in packed run order.

    Words are dictionary-encoded and the windows of word ids are sorted, so the comparison is
    exact and unaffected by hash collisions.
    """
    encoded_runs = packed_runs.dictionary_encode()
    run_ids = encoded_runs.indices.to_numpy()
    words = pc.split_pattern(encoded_runs.dictionary, " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    window_counts = words.value_lengths().to_numpy() - window + 1
    starts = concat_ranges(words.offsets.to_numpy()[:-1], window_counts)
    windows = sliding_window_view(word_ids, window)[starts]
    _, window_ids = np.unique(
        windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True
    )
    window_ids = window_ids[
        concat_ranges(sizes_to_offsets(window_counts)[run_ids], window_counts[run_ids])
    ]
    min_doc_ids = np.full(len(windows), doc_ids.max())
    np.minimum.at(min_doc_ids, window_ids, np.repeat(doc_ids, window_counts[run_ids]))
    return min_doc_ids[window_ids]
