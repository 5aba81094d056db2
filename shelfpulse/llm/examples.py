"""Sparse hashed text features and size-limited sampling of training examples."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    value_counts,
)
from shelfpulse.llm.frames import checkpoint_small, bottom_k_sample, with_text_columns

_FEATURE_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like matrix with flat ``features`` and ``values`` arrays and per-row ``sizes``."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        entries = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[indices]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per stored entry."""
        sums = np.zeros((len(self.sizes), *terms.shape[1:]))
        non_empty_rows = np.flatnonzero(self.sizes)
        sums[non_empty_rows] = np.add.reduceat(
            terms, sizes_to_offsets(self.sizes)[non_empty_rows]
        )
        return sums

    def unit_values(self) -> np.ndarray:
        """Return the values with each row L2-normalised."""
        norms = np.sqrt(self.row_sums(self.values**2), dtype=np.float32)
        return self.values / np.repeat(norms, self.sizes)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 1 << 25


@dataclass(frozen=True)
class TrainingSchedule:
    """Mini-batch training schedule. Small samples get extra epochs to reach ``min_steps``."""

    batch_rows: int
    epochs: int
    min_steps: int

    def batches(self, num_rows: int) -> Iterator[np.ndarray]:
        """Yield batches of row indices, shuffled with a fixed seed."""
        rng = np.random.default_rng(0)
        steps_per_epoch = math.ceil(num_rows / self.batch_rows)
        for _ in range(
            max(self.epochs, math.ceil(self.min_steps / steps_per_epoch))
            if num_rows
            else 0
        ):
            yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


def count_features(
    feature_groups: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
) -> SparseRows:
    """Count hashed features per text, given each group's flat hashes and hash count per text."""
    keys = []
    for hashes, counts in feature_groups:
        keys.append(
            list_parent_indices(counts) << bits | (hashes >> 64 - bits).view(np.int64)
        )
    unique_keys, frequencies = value_counts(np.concatenate(keys))
    sizes = np.diff(np.searchsorted(unique_keys, np.arange(len(counts) + 1) << bits))
    return SparseRows(
        unique_keys & (1 << bits) - 1, frequencies.astype(np.float32), sizes
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return the full ``text`` and ``label`` of the documents with the lowest id hash (``draw``).

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, including null, are
    ignored. Documents are deduplicated by id, and multiple labels for a document are averaged.
    """
    label = col("label").cast("double")
    valid_labels = checkpoint_small(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    texts = checkpoint_small(
        docs.select("doc_id", "text")
        .join(
            broadcast(bottom_k_sample(valid_labels, col("draw"), limits.rows)), "doc_id"
        )
        .groupBy("draw", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
    )
    sizes = (
        texts.select("draw", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > limits.text_bytes
    ]
    return texts.filter(col("draw") < int(over_limit[0])) if len(over_limit) else texts


def collect_examples(
    sample: DataFrame, featurise: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurise the output of ``sample_labelled_documents`` and collect its features and labels.

    Feature indices and values must fit in 32 bits.
    """

    def serialise_features(texts: pa.Array) -> list[list[bytes]]:
        rows = featurise(texts)
        entries = np.rec.fromarrays([rows.features, rows.values], _FEATURE_DTYPE)
        return [
            [part.tobytes() for part in np.split(entries, np.cumsum(rows.sizes)[:-1])]
        ]

    featurised = with_text_columns(sample, serialise_features, "entries binary")
    examples = sorted(featurised.select("draw", "label", "entries").toLocalIterator())
    entries = np.frombuffer(b"".join(row.entries for row in examples), _FEATURE_DTYPE)
    sizes = np.array(
        [len(row.entries) // _FEATURE_DTYPE.itemsize for row in examples], np.int64
    )
    labels = np.array([row.label for row in examples])
    return SparseRows(entries["feature"], entries["value"], sizes), labels
