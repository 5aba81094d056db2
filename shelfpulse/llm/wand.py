"""Build inverted index shards and search them with block-max WAND (Ding and Suel, 2011).

Blocks are ranges of document indices shared by all posting lists. Queries traverse them in batches
using vectorised operations instead of per-list cursors. A document is a pivot for a query if its
short-list scores plus the long lists' block maxima reach the query's threshold. A block's long
lists are read only for queries with a pivot in that block, and each block read may raise their
thresholds.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    slice_by_size,
    concat_ranges,
    find_equal_runs,
    value_counts,
)
from shelfpulse.llm.texts import ALPHANUMERIC_CLASSES, split_words

SCORE_DECIMALS = 6
MAX_SHARD_DOCUMENTS = 1 << 16
SHARD_COLUMNS = """
    doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<long>,
    documents binary, frequencies binary
"""

_POSTING_DTYPE = np.dtype([("document", "<u2"), ("gain", "<f8")])
_TIE_TOLERANCE = 0.1**SCORE_DECIMALS
_BLOCK_DOCUMENTS = 128
_LONG_LIST_SHARE = 1 / 12
_MAX_LONG_LISTS = 1024
_CELLS_PER_BATCH = 1 << 21
_POSTINGS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Queries:
    """Queries as lists of ``terms`` that index into a ``vocabulary`` with corpus-wide weights."""

    sizes: np.ndarray
    terms: np.ndarray
    vocabulary: pd.Index
    weights: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term hashes and the term count per text."""
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    return words.hashes().view(np.int64), words.counts


def build_inverted_shard(
    doc_ids: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> dict:
    """Build a ``SHARD_COLUMNS`` row from the documents' term hashes.

    Documents are ordered by their most frequent term, then by length. This clusters similar
    documents in the same block, which keeps the block maxima tight.
    """
    term_ids, terms = pd.factorize(hashes)
    postings, frequencies = value_counts(
        term_ids * len(doc_ids) + list_parent_indices(lengths)
    )
    list_ids, doc_indices = np.divmod(postings, len(doc_ids))
    top_term_keys = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(
        top_term_keys,
        doc_indices,
        frequencies * len(hashes) + np.bincount(term_ids)[list_ids] - 1,
    )
    order = np.lexsort((-lengths, -(top_term_keys % max(len(hashes), 1))))
    return {
        "doc_ids": doc_ids[order],
        "lengths": lengths[order],
        "terms": terms,
        "list_sizes": np.bincount(list_ids),
        "documents": np.argsort(order)[doc_indices].astype("<u2").tobytes(),
        "frequencies": frequencies.astype(
            np.min_scalar_type(frequencies.max(initial=0))
        ).tobytes(),
    }


class TopK:
    """Tracks the top k documents per query by rounded score, breaking ties by the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -1.0)
        self.doc_ids = np.zeros((queries, k), np.int64)

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score that could tie with each query's k-th result; always above 0."""
        return np.maximum(
            self.scores[queries, -1] - _TIE_TOLERANCE, np.finfo(float).tiny
        )

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge qualifying documents into the top k, given one row of ``scores`` per query."""
        k = self.scores.shape[1]
        is_candidate = scores >= self.thresholds(queries)[:, None]
        if len(
            overflow_rows := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
        ):
            kth_scores = np.partition(scores[overflow_rows], -k)[:, [-k]]
            is_candidate[overflow_rows] &= (
                scores[overflow_rows] >= kth_scores - _TIE_TOLERANCE
            )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(doc_ids))
        starts, counts = find_equal_runs(row)
        updated_queries = queries[row[starts]]
        query_ids = np.concatenate([np.repeat(updated_queries, k), queries[row]])
        doc_ids = np.concatenate(
            [self.doc_ids[updated_queries].ravel(), doc_ids[column]]
        )
        scores = np.append(
            self.scores[updated_queries], scores[row, column].round(SCORE_DECIMALS)
        )
        order = np.lexsort((doc_ids, -scores, query_ids))
        top_indices = order[sizes_to_offsets(counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_indices],
            doc_ids[top_indices],
        )


class Shard:
    """An index shard loaded for a set of queries, with per-posting BM25 scores and their maxima."""

    def __init__(
        self,
        row: pa.StructScalar,
        queries: Queries,
        k1: float,
        b: float,
        avg_doc_length: float,
    ):
        self._doc_ids, lengths, terms, sizes = (
            row[name].values.to_numpy()
            for name in ("doc_ids", "lengths", "terms", "list_sizes")
        )
        doc_indices = np.frombuffer(row["documents"].as_buffer(), "<u2")
        buffer = row["frequencies"].as_buffer()
        frequencies = np.frombuffer(
            buffer, f"u{max(buffer.size, 1) // max(len(doc_indices), 1)}"
        )

        term_ids = queries.vocabulary.get_indexer(terms)
        queried_lists = np.flatnonzero(term_ids >= 0)
        self._queries = queries
        self._sizes = sizes[queried_lists]
        self._list_of_term = np.full(len(queries.vocabulary), -1, np.int32)
        self._list_of_term[term_ids[queried_lists]] = np.arange(len(queried_lists))
        postings = concat_ranges(sizes_to_offsets(sizes)[queried_lists], self._sizes)
        doc_indices = doc_indices[postings]
        frequencies = frequencies[postings]
        scores = np.repeat(
            queries.weights[term_ids[queried_lists]] * (k1 + 1), self._sizes
        )
        scores *= frequencies / (
            frequencies + (k1 * (1 - b + b * lengths / avg_doc_length))[doc_indices]
        )

        offsets = sizes_to_offsets(self._sizes)
        self._lists = _postings_to_binary(
            np.rec.fromarrays([doc_indices, scores], _POSTING_DTYPE), offsets
        )
        self._list_maxima = np.maximum.reduceat(scores, offsets[:-1])

        long_lists = np.flatnonzero(self._sizes >= _LONG_LIST_SHARE * len(lengths))
        long_lists = long_lists[np.argsort(-self._sizes[long_lists])[:_MAX_LONG_LISTS]]
        self._long_numbers = np.full(len(queried_lists), -1, np.int32)
        self._long_numbers[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(offsets[long_lists], self._sizes[long_lists])
        self._long_gains = np.zeros((len(lengths), len(long_lists)))
        self._long_gains[
            doc_indices[postings], list_parent_indices(self._sizes[long_lists])
        ] = scores[postings]
        self._blocks = np.arange(0, len(lengths), _BLOCK_DOCUMENTS)
        self._block_maxima = np.maximum.reduceat(self._long_gains, self._blocks)

    def search(self, top_k: TopK) -> int:
        """Update ``top_k`` with this shard's candidates and return the number of blocks read."""
        sizes = self._queries.sizes
        offsets = sizes_to_offsets(self._queries.sizes)
        batch_size = _CELLS_PER_BATCH // max(len(self._doc_ids), _MAX_LONG_LISTS)
        partial_scores = np.empty((batch_size, len(self._doc_ids)))
        blocks_read = 0
        for start in range(0, len(sizes), batch_size):
            query_ids = np.arange(start, min(start + batch_size, len(sizes)))
            term_ids = self._queries.terms[offsets[start] : offsets[query_ids[-1] + 1]]
            query_rows, list_ids = self._lists_to_open(
                term_ids, sizes[query_ids], top_k.thresholds(query_ids)
            )
            long_ids = self._long_numbers.take(list_ids)
            long_pairs = np.flatnonzero(long_ids >= 0)
            short_pairs = np.flatnonzero(long_ids < 0)
            long_list_mask = np.zeros((len(query_ids), self._long_gains.shape[1]))
            long_list_mask[query_rows[long_pairs], long_ids[long_pairs]] = 1
            self._merge_lists(
                query_rows[short_pairs],
                list_ids[short_pairs],
                partial_scores[: len(query_ids)],
            )
            blocks_read += self._walk(
                query_ids, partial_scores[: len(query_ids)], long_list_mask, top_k
            )
        return blocks_read

    def _lists_to_open(
        self, term_ids: np.ndarray, sizes: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, posting list) pairs for queries whose upper bound meets the threshold."""
        list_ids = self._list_of_term.take(term_ids)
        in_shard = np.flatnonzero(list_ids >= 0)
        query_rows = list_parent_indices(sizes)[in_shard]
        list_ids = list_ids[in_shard]
        upper_bounds = np.bincount(
            query_rows, self._list_maxima.take(list_ids), len(sizes)
        )
        meets_threshold = (upper_bounds >= thresholds)[query_rows]
        return query_rows[meets_threshold], list_ids[meets_threshold]

    def _merge_lists(
        self, query_rows: np.ndarray, list_ids: np.ndarray, partial_scores: np.ndarray
    ) -> None:
        """Fill each query's row of ``partial_scores`` with the sum of its short posting lists."""
        query_offsets = np.searchsorted(query_rows, np.arange(len(partial_scores) + 1))
        posting_counts = np.diff(
            sizes_to_offsets(self._sizes.take(list_ids))[query_offsets]
        )
        for batch in slice_by_size(posting_counts, _POSTINGS_PER_BATCH):
            batch_list_ids = pa.array(
                list_ids[query_offsets[batch.start] : query_offsets[batch.stop]]
            )
            postings = np.frombuffer(
                self._lists.take(batch_list_ids).buffers()[2], _POSTING_DTYPE
            )
            doc_indices = postings["document"]
            scores = postings["gain"]
            ranges = pairwise(sizes_to_offsets(posting_counts[batch]).tolist())
            for sums, (start, end) in zip(partial_scores[batch], ranges):
                sums[:] = np.bincount(
                    doc_indices[start:end], scores[start:end], len(sums)
                )

    def _walk(
        self,
        query_ids: np.ndarray,
        partial_scores: np.ndarray,
        long_list_mask: np.ndarray,
        top_k: TopK,
    ) -> int:
        upper_bounds = np.maximum.reduceat(partial_scores, self._blocks, axis=1)
        upper_bounds += long_list_mask @ self._block_maxima.T
        blocks_read = 0
        for upper_bound, block_start in zip(upper_bounds.T, self._blocks):
            active_rows = np.flatnonzero(upper_bound >= top_k.thresholds(query_ids))
            block = slice(block_start, block_start + _BLOCK_DOCUMENTS)
            scores = long_list_mask[active_rows] @ self._long_gains[block].T
            scores += partial_scores[active_rows, block]
            top_k.offer(query_ids[active_rows], self._doc_ids[block], scores)
            blocks_read += len(active_rows)
        return blocks_read


def _postings_to_binary(postings: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each posting list into one binary value so Arrow copies it in bulk, not per element."""
    buffers = [None, pa.py_buffer(offsets * postings.itemsize), pa.py_buffer(postings)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
