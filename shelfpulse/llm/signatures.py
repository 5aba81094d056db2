"""Shingle sets, MinHash signatures and the per-block similarity join."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from shelfpulse.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    to_list_array,
    value_counts,
)
from shelfpulse.llm.components import union_pairs
from shelfpulse.llm.texts import hash_ngrams, split_words


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent``. The false negative probability is at most ``miss_chance``
    for a pair exactly at the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6

    def min_collisions(self) -> int:
        """Return how many signature coordinates must match before shingle sets are compared."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        collisions = sum(
            probability <= self.miss_chance for probability in binomial_cdf
        )
        if not 0 < self.percent <= 100 or collisions == 0:
            raise ValueError(
                f"{n} coordinates cannot find a similarity of {self.percent} percent"
            )
        return collisions

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's shingle hash set, along with its size, fingerprint and signature.

        Each signature entry hashes a coordinate together with its minimum hash value, so it can
        be used as a posting list key.
        """
        words = split_words(texts, lower=True)
        hashes, counts = hash_ngrams(
            words.hashes(), words.counts, self.shingle_words, keep_short=True
        )
        shingle_sets = [
            value_counts(doc_hashes)[0]
            for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        shingles = np.concatenate(shingle_sets)
        sizes = np.array([len(hash_set) for hash_set in shingle_sets])
        nonempty_rows = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[nonempty_rows]
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        min_hashes = np.zeros((len(shingle_sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            min_hashes[nonempty_rows, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        keys = mix64(min_hashes + multipliers).view(np.int64).ravel()
        return {
            "n_shingles": pa.array(sizes),
            "fingerprint": pa.array(
                [
                    xxhash.xxh3_128_digest(hash_set.tobytes())
                    for hash_set in shingle_sets
                ]
            ),
            "signature": to_list_array(
                keys, np.full(len(shingle_sets), self.coordinates)
            ),
            "shingles": to_list_array(shingles.view(np.int64), sizes),
        }


class _ShingleSets:
    """A block's shingle sets, indexed for one-to-many Jaccard comparisons."""

    def __init__(self, column: pa.ChunkedArray, percent: int):
        shingles, self._sizes = flatten_list_array(column)
        _, self._shingles, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._offsets = sizes_to_offsets(self._sizes)
        self._shareable = np.diff(
            sizes_to_offsets(doc_freqs[self._shingles] > 1)[self._offsets]
        )
        self._marked = np.zeros(len(doc_freqs), bool)
        self._percent = percent

    def within_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard upper bound with ``row`` meets the threshold."""
        max_overlap = np.minimum(self._shareable[row], self._shareable[candidates])
        return self._passing(row, candidates, max_overlap)

    def _passing(
        self, row: int, candidates: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= self._percent * union_sizes]

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._marked[row_shingles] = True
        is_shared = self._marked[
            self._shingles[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._passing(row, candidates, intersection_sizes)


def join_block(
    block: pa.Table, is_indexed: np.ndarray, is_probe: np.ndarray, minhash: MinHash
) -> np.ndarray:
    """Join probe rows to similar indexed rows and return the first row of each row's component.

    A probe merges only the short posting lists in its ``prefix``. Long lists are skipped: their
    collisions are counted only for the candidates found by the merge. Rows already in the probe's
    connected component are also skipped, so a cluster of near-duplicates costs one full set
    comparison per document.
    """
    signatures = flatten_list_array(block["signature"])[0].reshape(len(block), -1)
    shingle_sets = _ShingleSets(block["shingles"], minhash.percent)
    min_collisions = minhash.min_collisions()
    prefixes = block["prefix"].to_pylist()
    rows_by_key = defaultdict(list)
    for row in np.flatnonzero(is_indexed):
        for key in prefixes[row]:
            rows_by_key[key].append(row)
    postings = {key: np.array(rows) for key, rows in rows_by_key.items()}

    roots = np.arange(len(block))
    for row in np.flatnonzero(is_probe):
        is_candidate = np.zeros(len(block), bool)
        for key in postings.keys() & prefixes[row]:
            is_candidate[postings[key]] = True
        if is_indexed[row]:
            is_candidate[row:] &= ~is_probe[row:]
        candidates = shingle_sets.within_reach(
            row, np.flatnonzero(is_candidate & (roots != roots[row]))
        )
        collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
        ranked_candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        for batch in (ranked_candidates[:1], ranked_candidates[1:]):
            if len(batch := batch[roots[batch] != roots[row]]):
                matches = shingle_sets.similar(row, batch)
                union_pairs(roots, np.full(len(matches), row), matches)
    return roots
